from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import check_and_drop_passthrough_columns, table
from tierline.llm import Mixture, cycling_weights, mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped_weights.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize("limits", ["spark", "no_shortcuts"])
def test_plan_redistributes_excess_and_meets_targets(spark, request, limits):
    request.getfixturevalue(limits)
    counts = {
        "": 1,
        "B": 3000,
        "a": 9,
        "b": 560,
        "c": 40,
        "d": 2000,
        "é": 3,
        "\uffff": 700,
        "😀": 50,
        None: 5,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = table(
        spark,
        [(doc_id, "two\twords ", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )
    sizes = {source: 2 * count for source, count in counts.items()}
    targets = compute_capped_targets(sizes, dict(zip(counts, cycle([5, 2, 1]))))

    sampled_sizes = Counter()
    for row in plan_mix(docs, cycling_weights(docs, [5, 2, 1])).collect():
        assert (row.size, row.source_size, row.target) == (
            2,
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.copies - targets[row.source] / sizes[row.source]) < 1
            and row.copies <= 3
        )
        sampled_sizes[row.source] += row.size * row.copies
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 1 + 0.3 * counts[source] ** 0.5
        for source in counts
    )


def test_mix_matches_plan_on_edge_cases(spark):
    rows = [
        *((doc_id, "a b c", "x") for doc_id in range(10, 60)),
        *[(1, "repeated row", "x")] * 2,
        (None, "no\u00a0id", None),
        (2, None, None),
        (3, "", "wordless"),
        (4, "word " * 100_000, "long"),
        (5, "left out", "unweighted"),
        (6, "left out", "negative"),
    ]
    weights = [
        ("x", 0.5),
        ("x", 0.5),
        (None, 1.0),
        ("wordless", 9.0),
        ("long", 400.0),
        ("negative", -1.0),
    ]
    docs, weights = table(spark, rows, SCHEMA), table(
        spark, weights, "source string, weight double"
    )
    plan = {row.doc_id: row for row in plan_mix(docs, weights).collect()}
    assert [plan[doc_id].size for doc_id in (None, 2, 3, 4)] == [1, 0, 0, 100_000]
    assert [plan[doc_id].copies for doc_id in (None, 2, 3, 5, 6)] == [3, 3, 0, 0, 0]
    assert {plan[doc_id].copies for doc_id in range(10, 60)} == {1, 2}

    mixed = check_and_drop_passthrough_columns(
        mix_sources(docs.repartition(5), weights), docs
    )
    assert_same_rows(mixed, [row for row in rows for _ in range(plan[row[0]].copies)])
    assert Counter(
        check_and_drop_passthrough_columns(
            mix_sources(docs, weights, Mixture(seed=1)), docs
        )
    ) != Counter(mixed)
