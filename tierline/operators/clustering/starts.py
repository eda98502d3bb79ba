"""Centre initialisation for Lloyd's algorithm, using DataFrame aggregations over all points."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering.models import CENTRES_IN_ORDER, Models
from tierline.operators.clustering.points import Points
from tierline.operators.ordered import with_preceding_totals
from tierline.workspace import materialise


def spread_starts(points: Points, k: int) -> DataFrame:
    """Initialise each group's centres at the middle points of ``k`` equal-sized buckets of its sorted points."""
    return (
        with_point_index(points)
        .withColumn("cluster", F.expr(f"explode(sequence(0, {k - 1}))"))
        .filter(f"place = ((2 * cluster + 1) * size) div {2 * k}")
        .withColumnRenamed("point", "centre")
        .groupBy(*points.group)
        .agg(F.expr("0 AS fit"), F.expr(f"{CENTRES_IN_ORDER} AS centres"))
    )


def with_point_index(points: Points) -> DataFrame:
    """Add each point's zero-based ascending index within its group (``place``) and the group's ``size``."""
    with_size = points.with_group_columns(
        points.rows.groupBy(*points.group).agg(F.expr("count(*) AS size"))
    )
    return with_preceding_totals(
        with_size.rows, points.group, ["point"], {"place": "1"}, points.largest_group
    )


def init_kmeans_plus_plus(points: Points, k: int, restarts: int, seed: int) -> Models:
    """Initialise each restart independently with k-means++ over all members (Arthur and Vassilvitskii, 2007).

    Each centre takes one pass of weighted sampling: every point gets an exponentially distributed
    key with its weight as the rate, and the point with the smallest key is selected. The keys are
    derived from hashes, so the sample does not depend on partitioning.
    """

    def sample_point(step: int, weight: str) -> str:
        uniform = f"(shiftrightunsigned(xxhash64({seed}, fit, {step}, point), 12) + 0.5d) / {2**52}d"
        # Existing centres sort last and are sampled again only if no other points remain.
        sample_key = f"-ln({uniform}) / greatest({weight}, 1e-300d)"
        return f"array({', '.join(f'min_by(point[{axis}], {sample_key})' for axis in range(points.dimensions))})"

    per_restart = points.rows.withColumn(
        "fit", F.expr(f"explode(sequence(0, {restarts - 1}))")
    )
    initial = per_restart.groupBy(*points.group, "fit").agg(
        F.expr(f"array({sample_point(0, 'members')}) AS centres")
    )
    models = Models.of(initial, points.group, points.dimensions)
    for step in range(1, k):
        next_centre = F.expr(f"{sample_point(step, 'members * distance')} AS drawn")
        sampled_df = (
            models.assign(points.rows).groupBy(*models.key, "centres").agg(next_centre)
        )
        centres_df = sampled_df.selectExpr(
            *models.key, "array_append(centres, drawn) AS centres"
        )
        models = replace(models, rows=materialise(centres_df), k=step + 1)
    return models


def init_by_centre_relocation(points: Points, models: Models) -> Models:
    """Return each group's single model, plus one variant per centre that moves it to the highest-cost point."""
    highest_cost_point = F.expr(
        "min(struct(-members * distance, point)).point AS costliest"
    )
    candidates = (
        models.assign(points.rows)
        .groupBy(*models.group, "centres")
        .agg(highest_cost_point)
        .withColumn("fit", F.expr("explode(sequence(0, size(centres)))"))
        .withColumn(
            "centres",
            F.expr(
                "transform(centres, (centre, place) -> if(place = fit - 1, costliest, centre))"
            ),
        )
    )
    return Models.of(candidates, models.group, models.dimensions)
