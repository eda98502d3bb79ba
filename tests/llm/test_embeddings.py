import numpy as np

from tests.comparing import assert_same_rows
from tests.llm.corpora import brute_force_components, table
from tierline.llm import candidates, embeddings, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_edges_and_components_match_brute_force_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_HOME_VECTORS", 32)
    monkeypatch.setattr(candidates, "_BLOCK", 48)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))[[*[0] * 300, *rng.integers(1, 60, 300)]]
    # Cosine similarities within a cluster fall on both sides of the threshold. The arc forms one long path graph.
    clusters = centres + rng.normal(scale=0.14, size=centres.shape)
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.15)],
        ((0, 0), (0, 30)),
    )
    vectors = np.vstack([clusters, clusters[:20], arc])
    labels = np.append(rng.integers(0, 2, len(vectors) - len(arc)), [0] * len(arc))
    ids = rng.permutation(len(vectors))

    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )
    components = brute_force_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, degree, min(components[vec_id]), vec_id == min(components[vec_id]))
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]
    rows = zip(ids.tolist(), vectors.tolist(), labels.tolist())
    assert_same_rows(
        near_duplicate_vectors(table(spark, rows, SCHEMA), within="label"), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    cases = [
        ((3, [1.0, 2.0], 1), (5, 1)),
        ((3, [1.0, 2.0], 1), (5, 1)),
        ((1, [1e200, 2e200], 1), (5, 1)),
        ((2, [1e-200, 2.1e-200], 1), (5, 1)),
        ((4, [2.0, 4.0], 1), (5, 1)),
        ((None, [1.0, 2.0], 1), (5, 1)),
        ((5, [1.0, 2.0], 2), (0, 5)),
        ((6, [1.0, 2.0], None), (0, 6)),
        ((7, [1.0, 2.0], None), (0, 7)),
        ((8, [1.0, 2.0, 0.0], 1), (0, 8)),
        ((9, [-1.0, -2.0], 1), (0, 9)),
        ((None, [5.0, -1.0], 1), (0, None)),
        ((10, [1.0] * 3000, 1), (1, 10)),
        ((11, [1.0] * 2999 + [0.0], 1), (1, 10)),
        *(
            ((vec_id, vector, 1), (0, vec_id))
            for vec_id, vector in enumerate(invalid_vectors * 2, 20)
        ),
    ]
    result = near_duplicate_vectors(
        table(spark, [row for row, _ in cases], SCHEMA), within="label"
    )
    assert_same_rows(
        result,
        [
            (row[0], degree, group_id, row[0] == group_id)
            for row, (degree, group_id) in cases
        ],
    )
