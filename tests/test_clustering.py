"""Tests for the clustering methods, both task-local and as distributed DataFrame aggregations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparing import assert_same_rows, to_rows
from tierline.operators.clustering import (
    Models,
    Points,
    adapt,
    bands,
    fit_best_of_restarts,
    fit_mllib,
    fit_optimal,
    fit_random,
    fit_repeatable,
    kernels,
    lloyd,
    optimal_bands,
    refit,
)
from tierline.session import BROADCAST_ROWS, TASK_ROWS, session_settings


def make_points_on_line(freqs, slope: float) -> list[tuple]:
    return [(float(freq), float(int(freq * slope))) for freq in freqs]


LARGE_CLOSE_POINTS = make_points_on_line(
    [10**9 + offset for offset in (4, 7, 8, 16, 36, 48, 51, 54)], 62_500 / (10**9 + 28)
)


def make_points(spark, groups: dict) -> Points:
    rows = [
        (group, list(point)) for group, points in groups.items() for point in points
    ]
    return Points.of(
        spark.createDataFrame(rows, "brandid int, point array<double>"),
        ["brandid"],
        len(rows[0][1]),
    )


def make_group(points) -> kernels.Group:
    distinct, counts = np.unique(np.array(points), axis=0, return_counts=True)
    return kernels.Group(distinct, counts.astype(float))


@pytest.fixture(scope="module")
def groups() -> dict:
    """Edge cases: null key with an outlier, negative slope, exact ties, constant score, too few points, large close values."""
    rng = random.Random(3)
    return {
        None: make_points_on_line(
            [int(rng.expovariate(0.02)) / 4 - 3 for _ in range(300)] + [10**12], 7.3
        ),
        1: make_points_on_line(
            [-rng.randint(1, 40) for _ in range(60)] + [-(10**12)], -0.4
        ),
        2: make_points_on_line(range(12), 2),
        3: make_points_on_line([rng.randint(0, 30) for _ in range(50)], 0),
        4: make_points_on_line([1, 1, 2, 2, 2, 9], 10),
        5: LARGE_CLOSE_POINTS,
    }


@settings(deadline=None, max_examples=150, database=None)
@given(
    freqs=st.lists(st.integers(-12, 30), min_size=1, max_size=12),
    slope=st.sampled_from([0, 1, 0.3, -2.5, 512.7]),
    k=st.integers(1, 6),
)
def test_band_search_matches_brute_force(freqs, slope, k):
    points = make_points_on_line(freqs, slope)
    actual = {
        fit: list(breaks)
        for fit, breaks in kernels.band_breaks(make_group(points), [k]).items()
    }
    if len(set(points)) < k:
        assert actual == {}
    else:
        assert actual == {
            k: [band[0][0] for band in brute_force.best_split_by_enumeration(points, k)]
        }


@pytest.mark.parametrize("size", [9, 10, 64, 65, 66, 513, 900])
def test_band_search_is_exact_at_stride_boundaries(size):
    rng = random.Random(size)
    points = make_points_on_line(
        [
            freq
            for freq in rng.sample(range(-50, 5000), size)
            for _ in range(rng.randint(1, 4))
        ],
        0.7,
    )
    for k, centres in kernels.band_starts(make_group(points), range(2, 9)).items():
        assert np.allclose(centres, brute_force.optimal_centres(points, k), rtol=1e-12)


def test_extreme_outlier_does_not_reduce_precision_of_other_bands(groups):
    for points in (groups[None], groups[1]):
        centres = kernels.band_starts(make_group(points), [5])[5]
        inlier_centres = centres[np.abs(centres[:, 0]) < 10**6]
        assert np.allclose(
            inlier_centres, brute_force.optimal_centres(points[:-1], 4), rtol=1e-12
        )


@pytest.mark.parametrize(
    ("solve", "broadcast_rows"),
    [
        (optimal_bands, 0),
        (lambda points: fit_optimal(points, [2, 3]).centres(), BROADCAST_ROWS.default),
        (lambda points: fit_repeatable(points).profile(points), BROADCAST_ROWS.default),
        (lambda points: fit_random(points).centres(), BROADCAST_ROWS.default),
        (
            lambda points: adapt(
                points, fit_repeatable(points, max_iterations=1), 2
            ).centres(),
            BROADCAST_ROWS.default,
        ),
    ],
    ids=["bands", "optimal", "repeatable", "random", "adapted"],
)
def test_distributed_result_matches_single_task_result(
    spark, groups, solve, broadcast_rows
):
    points = make_points(spark, groups)
    single_task_result = to_rows(solve(points))
    with session_settings(
        spark, {TASK_ROWS.key: 8, BROADCAST_ROWS.key: broadcast_rows}
    ):
        assert_same_rows(solve(points), single_task_result)


def test_multi_pass_band_search_stays_exact_and_plannable(
    spark, groups, small_tasks, monkeypatch
):
    monkeypatch.setattr(bands, "_FAN_OUT", 2)
    points = groups[None][:-1]
    actual = optimal_bands(make_points(spark, {1: points})).orderBy("cluster").collect()
    assert np.allclose(
        [band.centre for band in actual],
        brute_force.optimal_centres(points, 5),
        rtol=1e-12,
    )


def test_tied_splits_prefer_smaller_leading_bands(spark, groups):
    actual = (
        optimal_bands(make_points(spark, {2: groups[2], 4: groups[4]}))
        .orderBy("cluster")
        .collect()
    )
    assert [(band.brandid, band.members) for band in actual] == [
        (2, 2),
        (2, 2),
        (2, 2),
        (2, 3),
        (2, 3),
    ]


def test_row_order_and_partitioning_do_not_change_repeatable_centres(spark):
    rng = random.Random(5)
    points = make_points_on_line([rng.randint(1, 500) * 0.1 for _ in range(400)], 3.3)
    baseline = to_rows(fit_repeatable(make_points(spark, {1: points})).rows)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert (
            to_rows(fit_repeatable(make_points(spark, {1: points[::-1]})).rows)
            == baseline
        )


@pytest.mark.parametrize("task_rows", [3, 100])
def test_empty_cluster_keeps_centre_and_ties_use_lowest_index(spark, task_rows):
    points = make_points(
        spark,
        {
            1: make_points_on_line([0, 2, 4, 6], 0),
            2: make_points_on_line([1, 2, 3, 4], 0),
        },
    )
    initial_rows = [(1, 0, [[1.0, 0.0], [3.0, 0.0], [900.0, 9.0]])]
    initial_df = spark.createDataFrame(
        initial_rows, "brandid int, fit int, centres array<array<double>>"
    )
    initial_models = Models.of(initial_df, ["brandid"], 2)
    with session_settings(spark, {TASK_ROWS.key: task_rows}):
        assert to_rows(refit(points, initial_models).rows) == [
            (1, 0, [[1.0, 0.0], [5.0, 0.0], [900.0, 9.0]])
        ]


@pytest.mark.parametrize("task_rows", [5, 100])
def test_optimal_fit_is_numerically_stable_for_large_close_values(spark, task_rows):
    points = make_points(spark, {1: LARGE_CLOSE_POINTS})
    with session_settings(spark, {TASK_ROWS.key: task_rows}):
        assert fit_optimal(points).costs(points).first().cost == pytest.approx(
            13.17, abs=0.01
        )


def test_single_task_and_distributed_sums_are_bitwise_equal(spark):
    samples = (
        np.random.default_rng(2).lognormal(size=(150, 3))
        + np.repeat(np.arange(3) * 30.1, 50)[:, None]
    )
    points = make_points(spark, {1: samples.tolist()})
    single_task_result = to_rows(fit_best_of_restarts(points, k=3, restarts=2).rows)
    with session_settings(
        spark, {TASK_ROWS.key: 8, "spark.sql.adaptive.enabled": False}
    ):
        assert (
            to_rows(fit_best_of_restarts(points, k=3, restarts=2).rows)
            == single_task_result
        )


def test_restarts_on_large_group_converge_on_all_points(spark):
    blobs = (
        np.random.default_rng(4).normal(size=(600, 2))
        + np.repeat(np.arange(5) * 20, 120)[:, None]
    )
    with session_settings(spark, {TASK_ROWS.key: 40}):
        centres = (
            fit_best_of_restarts(make_points(spark, {1: blobs.tolist()}))
            .in_score_order()
            .rows.first()
            .centres
        )
    assert np.allclose(centres, blobs.reshape(5, 120, 2).mean(axis=1))


@pytest.mark.parametrize("max_iterations", [25, 300])
def test_large_group_runs_multiple_iterations_per_pass(
    spark, monkeypatch, max_iterations
):
    samples = np.random.default_rng(5).normal(size=(6000, 3))
    passes = []
    run_pass = lloyd.materialise_measured
    group = make_group(samples)
    initial_centres = kernels.spread_start(group, 5)[0]
    assert not np.array_equal(
        kernels.run_lloyd(group, initial_centres, 40),
        kernels.run_lloyd(group, initial_centres, 41),
    )
    monkeypatch.setattr(
        lloyd,
        "materialise_measured",
        lambda df, **metrics: passes.append(1) or run_pass(df, **metrics),
    )
    monkeypatch.setattr(lloyd, "_BLOCK", 1000, raising=False)
    with session_settings(spark, {TASK_ROWS.key: 2000}):
        fitted = fit_repeatable(
            make_points(spark, {1: samples.tolist()}), max_iterations=max_iterations
        )
    assert (
        fitted.rows.first().centres
        == kernels.run_lloyd(group, initial_centres, max_iterations).tolist()
    )
    assert len(passes) <= 12


def test_mllib_fits_always_have_five_centres(spark, groups):
    pairs = make_points_on_line([1, 3, 30, 34, 80, 84, 150, 154, 242, 246], 2)
    models = fit_mllib(
        make_points(spark, {None: pairs, 4: groups[4]}), restarts=2
    ).in_score_order()
    centres = {row.brandid: row.centres for row in models.rows.collect()}
    assert centres[None] == [[2, 4], [32, 64], [82, 164], [152, 304], [244, 488]]
    assert len(centres[4]) == 5 and {tuple(centre) for centre in centres[4]} == set(
        groups[4]
    )
