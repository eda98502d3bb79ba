"""K-means fitting strategies, which differ in how they initialise Lloyd's algorithm."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering import bands, kernels, lloyd, starts
from tierline.operators.clustering.models import Models
from tierline.operators.clustering.points import Points
from tierline.operators.joins import join_lookup, union_all
from tierline.subjects import NUM_CLUSTERS

MAX_ITERATIONS = 300
RESTARTS = 10

# Maps points to a DataFrame with the group columns, ``fit`` and ``centres``.
_Fitter = Callable[[Points], DataFrame]


def fit_optimal(points: Points, ks: Sequence[int] = (NUM_CLUSTERS,)) -> Models:
    """Fit globally optimal centres to points along a line for each ``k``, with ``k`` stored in ``fit``.

    The result is deterministic. A group with fewer than ``k`` points gets one centre per point, padded with duplicates.
    """
    fit_in_tasks = _task_fitter(partial(kernels.band_starts, ks=ks))
    return _fit(
        points,
        max(ks),
        fit_in_tasks,
        _aggregation_fitter(partial(bands.band_starts, ks=ks)),
    )


def fit_repeatable(
    points: Points, k: int = NUM_CLUSTERS, max_iterations: int = MAX_ITERATIONS
) -> Models:
    """Fit k-means deterministically, with initial centres spread evenly over the distinct points."""
    fit_in_tasks = _task_fitter(partial(kernels.spread_start, k=k), max_iterations)
    return _fit(
        points,
        k,
        fit_in_tasks,
        _aggregation_fitter(partial(starts.spread_starts, k=k), max_iterations),
    )


def fit_random(
    points: Points, k: int = NUM_CLUSTERS, restarts: int = RESTARTS, seed: int = 0
) -> Models:
    """Fit one model to convergence for each independent k-means++ initialisation."""
    initial = starts.init_kmeans_plus_plus(points, k, restarts, seed)

    def fit_in_tasks(small_groups: Points) -> DataFrame:
        df = join_lookup(
            small_groups.rows,
            initial.rows.withColumnRenamed("fit", "start"),
            small_groups.group,
            initial.size,
        )
        per_restart = replace(
            small_groups,
            rows=df,
            group=(*small_groups.group, "start"),
            groups=initial.size,
        )
        return _task_fitter(kernels.stored_start)(per_restart).selectExpr(
            *small_groups.group, "start AS fit", "centres"
        )

    return _fit(points, k, fit_in_tasks, _aggregation_fitter(initial.of_groups))


def fit_best_of_restarts(
    points: Points, k: int = NUM_CLUSTERS, restarts: int = RESTARTS, seed: int = 0
) -> Models:
    """Run standard k-means with several k-means++ restarts and keep each group's lowest-cost model."""
    return fit_random(points, k, restarts, seed).cheapest(points)


def refit(
    points: Points, previous: Models, max_iterations: int = MAX_ITERATIONS
) -> Models:
    """Warm-start from one previous model per group, preserving cluster IDs. Groups without one are skipped."""
    previous = replace(previous, rows=previous.rows.withColumn("fit", F.lit(0)))
    fit_in_tasks = _task_fitter(kernels.stored_start, max_iterations, previous)
    return _fit(
        points,
        previous.k,
        fit_in_tasks,
        _aggregation_fitter(previous.of_groups, max_iterations),
    )


def adapt(points: Points, previous: Models, iterations: int) -> Models:
    """Run a few iterations from each group's previous model, relocating one centre if that lowers the cost.

    Without relocation, a centre whose members have drifted away would stay stuck in place.
    """

    def fit_by_aggregation(large_groups: Points) -> DataFrame:
        refined = lloyd.run_lloyd(
            large_groups,
            replace(previous, rows=previous.of_groups(large_groups)),
            iterations,
        )
        return (
            lloyd.run_lloyd(
                large_groups,
                starts.init_by_centre_relocation(large_groups, refined),
                iterations,
            )
            .cheapest(large_groups)
            .rows
        )

    init = partial(kernels.jump_starts, iterations=iterations)
    return _fit(
        points,
        previous.k,
        _task_fitter(init, iterations, previous, kernels.cheapest_lloyd),
        fit_by_aggregation,
    )


def _fit(
    points: Points, k: int, fit_in_tasks: _Fitter, fit_by_aggregation: _Fitter
) -> Models:
    """Fit small groups in tasks and large ones by aggregation. Both use the same initialisation and updates."""
    small_groups, large_groups = points.split(points.task_limit(k))
    fitted = [
        fitter(subset)
        for fitter, subset in (
            (fit_in_tasks, small_groups),
            (fit_by_aggregation, large_groups),
        )
        if subset
    ]
    return Models.of(union_all(fitted), points.group, points.dimensions)


def _aggregation_fitter(init: _Fitter, max_iterations: int = MAX_ITERATIONS) -> _Fitter:
    def fit(points: Points) -> DataFrame:
        return lloyd.run_lloyd(
            points,
            Models.of(init(points), points.group, points.dimensions),
            max_iterations,
        ).rows

    return fit


def _task_fitter(
    init: kernels.Solver,
    max_iterations: int = MAX_ITERATIONS,
    previous: Models | None = None,
    solver: Callable = kernels.lloyd,
) -> _Fitter:
    def fit(points: Points) -> DataFrame:
        if previous:
            points = replace(
                points,
                rows=join_lookup(
                    points.rows, previous.rows, points.group, previous.size
                ),
            )
        solve = partial(solver, starts=init, max_iterations=max_iterations)
        return points.solve_in_tasks(solve, "centres", "array<array<double>>")

    return fit
