"""The best possible split of each group's points into consecutive bands.

Scores rise or fall with ``freq``, so a group's points lie along one line and clustering them means
choosing where to cut it. That has an exact answer by dynamic programming (Fisher, 1958). Layer ``m``
holds, for every start, the least cost of covering the points from there on with ``m`` bands.

The best end of the first band never moves back when its start moves forward. So a layer is solved
at ever finer strides, each start searching only between the ends chosen by its two solved
neighbours. A group of ``d`` points takes on the order of ``d log d`` candidates, not all pairs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.geometry import weighted_mean
from tierline.operators.clustering import kernels
from tierline.operators.clustering.models import CENTRES_IN_ORDER
from tierline.operators.clustering.points import Points
from tierline.operators.clustering.starts import with_point_index
from tierline.operators.joins import join_lookup, join_null_safe, union_all
from tierline.operators.ordered import with_preceding_totals
from tierline.session import BROADCAST_ROWS
from tierline.subjects import NUM_CLUSTERS
from tierline.workspace import materialise, materialise_as_table, materialise_and_count

# Long runs of candidates are dealt out to tasks in chunks of this many.
_CHUNK_SIZE = 4096
# A pass here costs several jobs, so passes are fewer and wider than in a task.
_FAN_OUT = 64


def optimal_bands(points: Points, k: int = NUM_CLUSTERS) -> DataFrame:
    """The ``k`` bands of least summed squared distance, for each group that has ``k`` points.

    One row per group and ``cluster``, with its mean ``centre``, its ``members``, and the ``lowest``
    and ``highest`` first coordinate in it. Of equally good splits, the one whose earlier bands are
    smallest wins. All other coordinates must rise or fall with the first.
    """
    small, large = points.split(points.task_limit(k))
    breaks = []
    if small:
        breaks.append(
            small.solve_in_tasks(
                partial(kernels.band_breaks, ks=[k]), "breaks", "array<double>"
            )
        )
    if large:
        breaks.append(_BandSearch(large).breaks([k]))
    return _summarise_bands(points, union_all(breaks), points.groups).drop("fit")


def band_starts(points: Points, ks: Sequence[int]) -> DataFrame:
    """For each large group and ``k``, the means of the best bands as ``centres``, with ``k`` as ``fit``."""
    bands = _summarise_bands(
        points, _BandSearch(points).breaks(ks), points.groups * len(ks)
    )
    return bands.groupBy(*points.group, "fit").agg(
        F.expr(f"{CENTRES_IN_ORDER} AS centres")
    )


def _summarise_bands(points: Points, breaks: DataFrame, break_rows: int) -> DataFrame:
    return (
        join_lookup(points.rows, breaks, points.group, break_rows)
        .groupBy(
            *points.group,
            "fit",
            F.expr("size(filter(breaks, edge -> edge <= point[0])) - 1 AS cluster"),
        )
        .agg(
            F.expr(f"{weighted_mean('point', 'members', points.dimensions)} AS centre"),
            F.expr("sum(members) AS members"),
            F.expr("min(point[0]) AS lowest"),
            F.expr("max(point[0]) AS highest"),
        )
    )


class _BandSearch:
    """The dynamic programme as joins and aggregations over all large groups together.

    Its tables have one row per group and point: the point's zero-based ``place``, its first
    coordinate as ``edge``, and ``sums``, the running members, squared offsets and offsets from the
    group's middle point. The cost of any band follows from the ``sums`` at its two ends.
    """

    def __init__(self, points: Points):
        self.points = points
        self.group = list(points.group)
        axes = range(points.dimensions)
        self.moments = [
            "CAST(members AS double)",
            f"members * ({' + '.join(f'offset[{axis}] * offset[{axis}]' for axis in axes)})",
            *(f"members * offset[{axis}]" for axis in axes),
        ]
        members, squares, *totals = (
            f"(end_sums[{i}] - sums[{i}])" for i in range(len(self.moments))
        )
        spread = f"{squares} - ({' + '.join(f'{total} * {total}' for total in totals)}) / {members}"
        self.band_cost = f"if(end_place - place > 1, greatest({spread}, 0d), 0d)"

    def breaks(self, ks: Sequence[int]) -> DataFrame:
        """One row per group and ``k``, as ``fit``, with the ``breaks`` at which its bands begin."""
        first_layer, size = materialise_and_count(self._one_band())
        layers = [first_layer]
        while len(layers) < max(ks) - 1:
            layers.append(self._add_band(layers[-1], size))

        paths = first_layer.filter("place = 0").selectExpr(
            *self.group,
            f"explode(array({', '.join(map(str, ks))})) AS fit",
            "place",
            "sums",
            "array(edge) AS breaks",
        )
        for bands_left in reversed(range(1, max(ks))):
            extended = self._extend(
                paths.filter(f"fit > {bands_left}"), layers[bands_left - 1], len(ks)
            )
            paths = materialise_as_table(
                extended.unionByName(paths.filter(f"fit <= {bands_left}"))
            )
        return paths.select(*self.group, "fit", "breaks")

    def _one_band(self) -> DataFrame:
        """The first layer: the ``cost`` of one band from each point to the end of its group."""
        # Sums run outward from the middle, so neither large values nor a huge outlier can swamp small gaps.
        placed = materialise(with_point_index(self.points))
        middles = placed.filter("place = size div 2").selectExpr(
            *self.group, "point AS middle"
        )
        offsets = ", ".join(
            f"point[{axis}] - middle[{axis}]" for axis in range(self.points.dimensions)
        )
        sides = join_lookup(placed, middles, self.group, self.points.groups).selectExpr(
            "*",
            "point[0] AS edge",
            f"array({offsets}) AS offset",
            "place < size div 2 AS below",
            "size AS end_place",
        )
        totals = {f"moment_{i}": moment for i, moment in enumerate(self.moments)}
        outward = [F.expr("abs(place - size div 2)")]
        running = with_preceding_totals(
            sides, [*self.group, "below"], outward, totals, self.points.largest_group
        )
        sums = ", ".join(
            f"if(below, -({name} + {moment}), {name})"
            for name, moment in totals.items()
        )
        end_sums = ", ".join(f"sum(if(below, 0d, {moment}))" for moment in self.moments)
        ends = sides.groupBy(self.group).agg(F.expr(f"array({end_sums}) AS end_sums"))
        return (
            join_lookup(running, ends, self.group, self.points.groups)
            .withColumn("sums", F.expr(f"array({sums})"))
            .selectExpr(
                *self.group,
                "place",
                "edge",
                "sums",
                "end_place - 1 AS last_place",
                f"{self.band_cost} AS cost",
            )
        )

    def _as_ends(self, layer: DataFrame) -> DataFrame:
        return layer.selectExpr(
            *self.group,
            "place AS end_place",
            "edge AS end_edge",
            "sums AS end_sums",
            "cost AS rest",
        )

    def _add_band(self, layer: DataFrame, size: int) -> DataFrame:
        """The next layer: one more band in front of those that ``layer`` has priced."""
        starts = layer.filter("place < last_place").drop("cost")
        solved = None
        for stride in kernels.search_strides(self.points.largest_group, _FAN_OUT):
            chunks = (
                self._with_search_range(
                    starts.filter(f"place % {stride} = 0"), solved, stride * _FAN_OUT
                )
                .withColumn(
                    "chunk", F.expr(f"explode(sequence(low, high, {_CHUNK_SIZE}))")
                )
                .repartition(*self.group, "place", "chunk")
            )
            # A join that cannot broadcast reads its rows twice, the first time to find the hot keys.
            if size > BROADCAST_ROWS.of(layer.sparkSession):
                chunks = materialise(chunks)
            ends = F.expr(
                f"explode(sequence(chunk, least(chunk + {_CHUNK_SIZE - 1}, high)))"
            )
            solved = materialise_as_table(
                join_lookup(
                    chunks.withColumn("end_place", ends),
                    self._as_ends(layer),
                    [*self.group, "end_place"],
                    size,
                )
                .withColumn("cost", F.expr(f"{self.band_cost} + rest"))
                .groupBy(*self.group, "place")
                .agg(
                    F.expr("min(cost) AS cost"),
                    F.expr("min_by(end_place, cost) AS best_end"),
                )
            )
        priced = join_null_safe(starts, solved.drop("best_end"), [*self.group, "place"])
        return materialise_as_table(
            priced.withColumn("last_place", F.expr("last_place - 1"))
        )

    def _with_search_range(
        self, starts: DataFrame, solved: DataFrame | None, solved_stride: int
    ) -> DataFrame:
        """Add ``low`` and ``high``, between which each start's best end must lie."""
        if solved is None:
            return starts.selectExpr("*", "place + 1 AS low", "last_place AS high")
        block = f"place div {solved_stride}"
        key = [*self.group, "block"]
        before = solved.selectExpr(*self.group, f"{block} AS block", "best_end AS low")
        after = solved.selectExpr(
            *self.group, f"{block} - 1 AS block", "best_end AS high"
        )
        return (
            join_null_safe(
                join_null_safe(starts.withColumn("block", F.expr(block)), before, key),
                after,
                key,
                "left",
            )
            .withColumn("low", F.expr("greatest(low, place + 1)"))
            .withColumn("high", F.expr("greatest(coalesce(high, last_place), low)"))
        )

    def _extend(
        self, paths: DataFrame, layer: DataFrame, paths_per_group: int
    ) -> DataFrame:
        """End each path's current band at the earliest place from which it stays a cheapest split."""
        key = [*self.group, "fit"]
        path_count = self.points.groups * paths_per_group
        options = (
            join_lookup(self._as_ends(layer), paths, self.group, path_count)
            .filter("end_place > place")
            .withColumn("cost", F.expr(f"{self.band_cost} + rest"))
        )
        cheapest = options.groupBy(key).agg(F.expr("min(cost) AS least_cost"))
        step = "struct(end_place AS place, end_sums AS sums, array_append(breaks, end_edge) AS breaks)"
        return (
            join_lookup(options, cheapest, key, path_count)
            .filter(f"cost <= least_cost * (1 + {kernels.COST_TOLERANCE})")
            .groupBy(key)
            .agg(F.expr(f"min({step}) AS step"))
            .select(*key, "step.*")
        )
