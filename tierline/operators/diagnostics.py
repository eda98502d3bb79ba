"""Quality and stability metrics for fitted clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.geometry import squared_distance, weighted_mean
from tierline.functions.scores import assign_tier
from tierline.operators.clustering import Models, Points, fit_optimal
from tierline.operators.joins import join_lookup
from tierline.operators.tiers import CUTS, cut_points
from tierline.workspace import materialise


def sweep_cluster_counts(points: Points, ks: Sequence[int]) -> DataFrame:
    """Return each group's optimal ``centres`` and ``cost`` for every ``k`` up to its distinct point count."""
    costs = fit_optimal(points, ks).in_score_order().costs(points)
    return costs.withColumnRenamed("fit", "k").filter("points >= k")


def compute_silhouettes(points: Points, models: Models) -> DataFrame:
    """Compute the member count and mean ``silhouette`` of each non-empty cluster, using squared distance.

    The mean squared distance from a point to a cluster's members is its squared distance to their
    mean plus their variance, so the result is exact over all members without pairwise distances.
    The silhouette is null for a model with only one non-empty cluster.
    """
    dimensions = points.dimensions
    assignments = models.assign(points.rows)
    cluster_stats = (
        assignments.groupBy(*models.key, "cluster", "centre")
        .agg(
            F.expr("sum(members) AS size"),
            F.expr(f"{weighted_mean('point', 'members', dimensions)} AS mean"),
            F.expr("sum(members * distance) / sum(members) AS spread"),
        )
        .withColumn(
            "variance",
            F.expr(
                f"greatest(spread - {squared_distance('mean', 'centre', dimensions)}, 0d)"
            ),
        )
        .groupBy(models.key)
        .agg(
            F.expr(
                "collect_list(struct(cluster AS id, size, mean, variance)) AS clusters"
            )
        )
    )

    def mean_distance(cluster: str) -> str:
        return f"({squared_distance('point', f'{cluster}.mean', dimensions)} + {cluster}.variance)"

    other_distances = f"transform(filter(clusters, other -> other.id != cluster), other -> {mean_distance('other')})"
    silhouette = """CASE
        WHEN to_nearest IS NULL THEN NULL
        WHEN to_own IS NULL OR greatest(to_own, to_nearest) = 0 THEN 0d
        ELSE (to_nearest - to_own) / greatest(to_own, to_nearest) END"""
    return (
        join_lookup(assignments, cluster_stats, models.key, models.size)
        .withColumn("own", F.expr("filter(clusters, other -> other.id = cluster)[0]"))
        .withColumn(
            "to_own",
            F.expr(f"try_divide({mean_distance('own')} * own.size, own.size - 1)"),
        )
        .withColumn("to_nearest", F.expr(f"array_min({other_distances})"))
        .groupBy(*models.key, "cluster")
        .agg(
            F.expr("sum(members) AS members"),
            F.expr(f"sum(members * {silhouette}) / sum(members) AS silhouette"),
        )
    )


def compare_fits(points: Points, models: Models) -> DataFrame:
    """Rank each group's models by cost (``place``) and count members whose tier differs from the best model's."""
    cost_window = Window.partitionBy(*models.group).orderBy("cost", "fit")
    best_cuts = {f"best_{cut}": F.first(cut).over(cost_window) for cut in CUTS}
    ranked_models = materialise(
        join_lookup(models.costs(points), cut_points(models), models.key, models.size)
        .withColumns({"place": F.row_number().over(cost_window), **best_cuts})
        .drop("members")
    )
    tier_changed = assign_tier("point[1]", *CUTS) != assign_tier("point[1]", *best_cuts)
    return (
        join_lookup(points.rows, ranked_models, models.group, models.size)
        .withColumn("changed", tier_changed)
        .groupBy(*models.key, "place", "centres", *CUTS, "cost")
        .agg(
            F.expr("sum(members) AS members"),
            F.expr("sum(if(changed, members, 0)) AS changed_members"),
        )
    )
