"""NumPy kernels for groups whose distinct points fit in one task, and for blocks of larger groups.

A solver takes a :class:`Group` and returns a mapping from fit ID to result. This module is pickled
by value for executors, so it must not import anything else from the package.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Factor by which the number of solved start indices grows with each pass of the band search.
FAN_OUT = 8
# Relative cost tolerance within which splits or fits are considered tied.
COST_TOLERANCE = 1e-12
# Number of parts each weighted coordinate is split into for exact summation.
MASS_PARTS = 3
# Widens distance bounds by a margin far larger than any floating-point error.
_SAFETY_FACTOR = 1 + 1e-9


class Group(NamedTuple):
    """A group's points in ascending order, their member counts as weights, and optional stored centres."""

    points: np.ndarray
    weights: np.ndarray
    centres: np.ndarray | None = None


Solver = Callable[[Group], dict[int, np.ndarray]]


def make_group_task(keys: Sequence[str], solver: Solver, output_col: str) -> Callable:
    """Wrap a solver for ``applyInArrow``. Points are sorted first, so row order has no effect."""

    def solve(table):
        points = (
            table["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )
        order = np.lexsort(points.T[::-1])
        centres = (
            np.array(table["centres"][0].as_py())
            if "centres" in table.column_names
            else None
        )
        results = solver(
            Group(
                points[order], table["members"].to_numpy()[order].astype(float), centres
            )
        )
        if not results:
            return pa.table({})
        key_table = table.select(keys).take([0] * len(results))
        fits = key_table.append_column("fit", pa.array(results.keys(), pa.int32()))
        return fits.append_column(
            output_col, pa.array([values.tolist() for values in results.values()])
        )

    return solve


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        (centres[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def point_costs(group: Group, centres: np.ndarray) -> np.ndarray:
    """Return each point's weighted squared distance to its nearest centre."""
    return group.weights * squared_distances(group.points, centres).min(axis=0)


def split_for_exact_sum(
    values: np.ndarray, size: int, max_abs: float
) -> list[np.ndarray]:
    """Split values into parts whose sums are exact and therefore order-independent (Demmel and Nguyen, 2013).

    Adding and subtracting a bound on the total rounds every value to the same coarse grid. The
    residual is split again on a finer grid. The full sum has ``size`` terms of magnitude at most ``max_abs``.
    """
    headroom, parts = 4.0 * size, []
    grid = max_abs * headroom
    for _ in range(MASS_PARTS):
        parts.append(values + grid - grid)
        values = values - parts[-1]
        grid = grid * headroom / 2**52
    return parts


def _point_contributions(
    group: Group, size: int, peaks: Iterable[float]
) -> list[np.ndarray]:
    """Return each point's terms in the cluster totals: its weight, then the parts of each weighted coordinate."""
    weighted_axes = zip(group.points.T * group.weights, peaks)
    return [
        group.weights,
        *(
            part
            for axis, peak in weighted_axes
            for part in split_for_exact_sum(axis, size, peak)
        ),
    ]


def _cluster_totals(terms: list[np.ndarray], labels: np.ndarray, k: int) -> np.ndarray:
    return np.array([np.bincount(labels, term, k) for term in terms])


def _lloyd_step(
    group: Group,
    terms: list[np.ndarray],
    centres: np.ndarray,
    settled: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the centres after one iteration. ``settled`` holds cluster totals for other, already assigned points."""
    totals = settled + _cluster_totals(
        terms, squared_distances(group.points, centres).argmin(axis=0), len(centres)
    )
    sizes = totals[0][:, None]
    sums = sum(totals[1 + part :: MASS_PARTS] for part in range(MASS_PARTS)).T
    return np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)


def run_lloyd(group: Group, centres: np.ndarray, max_iterations: int) -> np.ndarray:
    """Run Lloyd's algorithm. Ties go to the first centre, and empty clusters keep their centres."""
    terms = _point_contributions(
        group, len(group.points), np.abs(group.points.T * group.weights).max(axis=1)
    )
    for _ in range(max_iterations):
        new_centres = _lloyd_step(group, terms, centres)
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _unpack_block(block: np.ndarray) -> Group:
    columns = np.asfortranarray(block)
    return Group(columns[:, :-1], columns[:, -1])


def make_block_summary_task(max_border_points: int) -> Callable:
    """Build a ``mapInArrow`` function that splits each ``block`` into border and interior points given its ``centres``.

    ``border`` holds the points closest to changing cluster, up to the block's share of ``max_border_points``. The
    rest are aggregated into ``settled`` and keep their assignments while every centre moves less than ``leeway``.
    """

    def summarise_block(block, centres, size, peaks):
        centres = np.array(centres)
        block = block.reshape(-1, len(peaks) + 1)
        group, k = _unpack_block(block), len(centres)
        distances = squared_distances(group.points, centres)
        nearest = second_nearest = np.full(len(block), np.inf)
        for row in distances:
            nearest, second_nearest = np.minimum(nearest, row), np.minimum(
                second_nearest, np.maximum(nearest, row)
            )
        margins = (
            np.sqrt(second_nearest) / _SAFETY_FACTOR - np.sqrt(nearest) * _SAFETY_FACTOR
        ) / 2
        quota = min(len(block) * max_border_points // size, len(block) - 1)
        order = np.argpartition(margins, quota)
        labels = distances.argmin(axis=0)
        labels[order[:quota]] = k
        settled = _cluster_totals(
            _point_contributions(group, size, peaks), labels, k + 1
        )[:, :k]
        return {
            "settled": settled.ravel(),
            "leeway": margins[order[quota]],
            "border": block[order[:quota]].ravel(),
        }

    def summarise_batches(batches):
        for batch in batches:
            models = batch.select(["centres", "size", "peaks"]).to_pylist()
            summaries = [
                summarise_block(block.values.to_numpy(), **model)
                for block, model in zip(batch["block"], models)
            ]
            batch = batch.select(
                [name for name in batch.schema.names if name != "block"]
            )
            summary_batch = pa.RecordBatch.from_pylist(summaries)
            yield pa.record_batch(
                batch.columns + summary_batch.columns,
                batch.schema.names + summary_batch.schema.names,
            )

    return summarise_batches


def make_centre_update_task(keys: Sequence[str]) -> Callable:
    """Build an ``applyInArrow`` function that runs up to ``steps_left`` iterations while block summaries stay valid."""

    def update_centres(table):
        model = (
            table.select(["centres", "steps_left", "size", "peaks"])
            .slice(0, 1)
            .to_pylist()[0]
        )
        initial_centres = centres = np.array(model["centres"])
        settled, border = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("settled", "border")
        )
        settled = settled.reshape(table.num_rows, -1, len(centres)).sum(axis=0)
        border = _unpack_block(border.reshape(-1, centres.shape[1] + 1))
        terms = _point_contributions(border, model["size"], model["peaks"])
        steps_left = model["steps_left"]
        margin = table["leeway"].to_numpy().min()
        while steps_left:
            previous_centres = centres
            centres = _lloyd_step(border, terms, centres, settled)
            steps_left = (
                0
                if np.array_equal(previous_centres, centres, equal_nan=True)
                else steps_left - 1
            )
            if (
                not np.linalg.norm(centres - initial_centres, axis=1).max()
                * _SAFETY_FACTOR
                < margin
            ):
                break
        updated = (
            table.select(keys)
            .slice(0, 1)
            .append_column("centres", pa.array([centres.tolist()]))
        )
        return updated.append_column("steps_left", pa.array([steps_left], pa.int32()))

    return update_centres


def lloyd(group: Group, starts: Solver, max_iterations: int) -> dict[int, np.ndarray]:
    """Run Lloyd's algorithm from each initialisation and return the centres by fit ID."""
    return {
        fit_id: run_lloyd(group, centres, max_iterations)
        for fit_id, centres in starts(group).items()
    }


def cheapest_lloyd(
    group: Group, starts: Solver, max_iterations: int
) -> dict[int, np.ndarray]:
    """Return the lowest-cost fitted centres across all initialisations. Ties go to the first."""
    fits = list(lloyd(group, starts, max_iterations).values())
    costs = np.array([point_costs(group, centres).sum() for centres in fits])
    return {0: fits[np.argmax(costs <= costs.min() * (1 + COST_TOLERANCE))]}


def stored_start(group: Group) -> dict[int, np.ndarray]:
    """Initialise from the group's stored centres."""
    return {0: group.centres}


def jump_starts(group: Group, iterations: int) -> dict[int, np.ndarray]:
    """Return the refined stored centres, plus one variant per centre that relocates it to the highest-cost point."""
    refined = run_lloyd(group, group.centres, iterations)
    highest_cost_point = group.points[point_costs(group, refined).argmax()]
    relocated = [
        np.where(mask[:, None], highest_cost_point, refined)
        for mask in np.eye(len(refined), dtype=bool)
    ]
    return dict(enumerate([refined, *relocated]))


def spread_start(group: Group, k: int) -> dict[int, np.ndarray]:
    """Initialise from the middle point of each of ``k`` equal-sized buckets of the sorted distinct points."""
    return {0: group.points[(2 * np.arange(k) + 1) * len(group.points) // (2 * k)]}


def band_starts(group: Group, ks: Iterable[int]) -> dict[int, np.ndarray]:
    """Return the optimal band means for each ``k``, padding with the last point if there are fewer than ``k``."""
    weighted_points = group.points * group.weights[:, None]
    means = {
        k: np.add.reduceat(weighted_points, start_indices)
        / np.add.reduceat(group.weights, start_indices)[:, None]
        for k, start_indices in _find_optimal_bands(group, ks).items()
    }
    return {
        k: means.get(k, group.points[np.minimum(np.arange(k), len(group.points) - 1)])
        for k in ks
    }


def band_breaks(group: Group, ks: Iterable[int]) -> dict[int, np.ndarray]:
    """Return the optimal bands' lower bounds on the first coordinate, for each ``k``."""
    return {
        k: group.points[start_indices, 0]
        for k, start_indices in _find_optimal_bands(group, ks).items()
    }


def search_strides(starts: int, fan_out: int) -> list[int]:
    """Return descending powers of ``fan_out``. Each pass solves the start indices that are multiples of its stride."""
    strides = [1]
    while strides[0] * fan_out < starts:
        strides.insert(0, strides[0] * fan_out)
    return strides


def _find_optimal_bands(group: Group, ks: Iterable[int]) -> dict[int, list[int]]:
    """Return the band start indices of the optimal split, for each ``k`` up to the number of points.

    See ``bands`` for a description of the algorithm and its DataFrame implementation for larger groups.
    """
    size = len(group.points)
    ks = [k for k in ks if k <= size]
    cost_fn = _make_band_cost_fn(group)
    layers = [cost_fn(np.arange(size), np.full(size, size))]
    while len(layers) < max(ks, default=0) - 1:
        layers.append(_add_band(cost_fn, layers[-1]))

    def backtrack(k):
        start_indices = [0]
        for suffix_costs in reversed(layers[: k - 1]):
            ends = np.arange(start_indices[-1] + 1, len(suffix_costs))
            totals = (
                cost_fn(np.full(len(ends), start_indices[-1]), ends)
                + suffix_costs[ends]
            )
            start_indices.append(
                ends[np.argmax(totals <= totals.min() * (1 + COST_TOLERANCE))]
            )
        return start_indices

    return {k: backtrack(k) for k in ks}


def _make_band_cost_fn(group: Group) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function returning the weighted sum of squared distances to the mean for points in ``[start, end)``."""
    # Accumulate outward from the middle so an extreme outlier cannot degrade the precision of the other sums.
    middle = len(group.points) // 2
    offsets = (group.points - group.points[middle]).T
    moments = (
        np.vstack([np.ones(len(group.points)), (offsets**2).sum(axis=0), offsets])
        * group.weights
    )
    lower_sums = -moments[:, :middle][:, ::-1].cumsum(axis=1)[:, ::-1]
    sums = np.hstack(
        [lower_sums, np.zeros((len(moments), 1)), moments[:, middle:].cumsum(axis=1)]
    )

    def compute_cost(starts, ends):
        members, sum_squares, *axis_totals = sums.take(ends, axis=1) - sums.take(
            starts, axis=1
        )
        squared_error = sum_squares - sum(total**2 for total in axis_totals) / members
        return np.where(ends - starts > 1, np.maximum(squared_error, 0), 0)

    return compute_cost


def _add_band(cost_fn: Callable, suffix_costs: np.ndarray) -> np.ndarray:
    """Compute the next layer: for each start index, the minimum cost of one band plus the remaining suffix."""
    last = len(suffix_costs) - 1
    best_end = np.full(last + 1, last)
    best_end[0] = 1
    for stride in search_strides(last, FAN_OUT):
        starts = np.arange(0, last, stride)
        solved_starts = starts - starts % (stride * FAN_OUT)
        low = np.maximum(best_end[solved_starts], starts + 1)
        counts = (
            np.maximum(
                best_end[np.minimum(solved_starts + stride * FAN_OUT, last)], low
            )
            - low
            + 1
        )
        offsets = counts.cumsum() - counts
        ends = np.arange(counts.sum()) + (low - offsets).repeat(counts)
        totals = cost_fn(starts.repeat(counts), ends) + suffix_costs[ends]
        min_costs = np.minimum.reduceat(totals, offsets)
        best_end[starts] = np.minimum.reduceat(
            np.where(totals == min_costs.repeat(counts), ends, last), offsets
        )
    return min_costs
