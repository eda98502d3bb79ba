"""Distributed Lloyd's algorithm. Performs exactly the same updates as ``kernels.run_lloyd``."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering import kernels
from tierline.operators.clustering.models import Models
from tierline.operators.clustering.points import Points
from tierline.operators.joins import join_lookup
from tierline.session import TASK_ROWS, partitions_for
from tierline.workspace import materialise, materialise_measured

# Approximate number of points packed into each row.
_BLOCK = 1 << 13

_MODEL_SCHEMA = "fit int, centres array<array<double>>, steps_left int"
_BLOCK_SUMMARY_SCHEMA = "size long, peaks array<double>, settled array<double>, leeway double, border array<double>"


def run_lloyd(points: Points, models: Models, max_iterations: int) -> Models:
    """Run Lloyd's algorithm on every model that has points, until convergence or ``max_iterations``.

    One pass over the points covers multiple iterations of every unconverged model. It pre-aggregates
    interior points and sends those nearest a cluster border to the model's task, up to the per-task
    row limit. That task iterates until the centres have moved far enough that a pre-aggregated
    point could change cluster. Sums are order-independent, so a centre converges as soon as its
    assignments stop changing.
    """
    blocks = materialise(_blocks(points))
    summarise_batches = kernels.make_block_summary_task(
        TASK_ROWS.of(blocks.sparkSession)
    )
    state = models.rows.selectExpr(
        *models.key, "centres", f"{max_iterations} AS steps_left"
    )
    for _ in range(max_iterations):
        summaries = (
            join_lookup(
                blocks, state.filter("steps_left > 0"), models.group, models.size
            )
            .select(*state.columns, "size", "peaks", "block")
            .mapInArrow(
                summarise_batches,
                f"{points.group_schema}, {_MODEL_SCHEMA}, {_BLOCK_SUMMARY_SCHEMA}",
            )
        )
        per_model = replace(
            points, rows=summaries, group=(*points.group, "fit"), groups=models.size
        )
        updated = per_model.apply_in_tasks(
            kernels.make_centre_update_task(models.key),
            f"{points.group_schema}, {_MODEL_SCHEMA}",
        )
        # Repartition so the union does not increase the partition count on every pass.
        state = updated.unionByName(state.filter("steps_left = 0")).repartition(
            *models.key
        )
        state, metrics = materialise_measured(state, moving="count_if(steps_left > 0)")
        if not metrics["moving"]:
            break
    return replace(models, rows=state.drop("steps_left"))


def _blocks(points: Points) -> DataFrame:
    """Pack points into rows with a flat ``block`` array of each point's coordinates followed by its member count.

    The group's ``size`` and ``peaks`` (maximum absolute weighted coordinate per axis) set the grid for exact summation.
    """
    peaks = F.array(
        *(
            F.expr(f"max(abs(point[{axis}] * members))")
            for axis in range(points.dimensions)
        )
    )
    group_stats = points.rows.groupBy(*points.group).agg(
        F.expr("count(*) AS size"), peaks.alias("peaks")
    )
    num_partitions = partitions_for(
        points.rows.sparkSession, points.groups * points.largest_group
    )
    return (
        points.with_group_columns(group_stats)
        .rows.withColumn(
            "block_no", F.expr(f"pmod(xxhash64(point), ceil(size / {_BLOCK}))")
        )
        .repartition(
            min(num_partitions, points.groups * -(-points.largest_group // _BLOCK)),
            *points.group,
            "block_no",
        )
        .groupBy(*points.group, "block_no", "size", "peaks")
        .agg(
            F.expr(
                "flatten(collect_list(concat(point, array(double(members))))) AS block"
            )
        )
    )
