"""Fitted k-means models, with cluster assignment and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tierline.functions.geometry import centre_distances
from tierline.operators.clustering.kernels import COST_TOLERANCE
from tierline.operators.clustering.points import Points
from tierline.operators.joins import join_lookup
from tierline.workspace import materialise_measured

CENTRES = ArrayType(ArrayType(DoubleType()))
# Collects a model's ``centre`` values in ``cluster`` order. The list is small: only k rows per model.
CENTRES_IN_ORDER = "array_sort(collect_list(struct(cluster, centre))).centre"


@dataclass(frozen=True)
class Models:
    """One or more k-means models per group.

    Attributes:
        rows: The ``group`` columns, ``fit`` to identify a model within its group, and ``centres`` as
            an array of points. A centre's index in that array is its cluster ID.
        size, k: Upper bounds on the number of models and the number of centres per model.
    """

    rows: DataFrame
    group: tuple[str, ...]
    dimensions: int
    size: int
    k: int

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str], dimensions: int) -> "Models":
        """Materialise the models and compute their size once, so all downstream uses see the same centres."""
        materialised, metrics = materialise_measured(
            df.select(*group_cols, "fit", "centres"),
            size="count(*)",
            k="max(size(centres))",
        )
        return cls(
            materialised,
            tuple(group_cols),
            dimensions,
            metrics["size"],
            metrics["k"] or 1,
        )

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a model."""
        return [*self.group, "fit"]

    def of_groups(self, points: Points) -> DataFrame:
        """Return the model rows for groups present in ``points``."""
        return join_lookup(
            self.rows,
            points.rows.select(*self.group).distinct(),
            self.group,
            points.groups,
            "semi",
        )

    def in_score_order(self) -> "Models":
        """Renumber clusters by ascending score (the last coordinate), breaking ties on the other coordinates."""
        ordered = "transform(array_sort(transform(centres, centre -> reverse(centre))), centre -> reverse(centre))"
        return replace(self, rows=self.rows.withColumn("centres", F.expr(ordered)))

    def centres(self) -> DataFrame:
        """Return one row per model and ``cluster``, with its ``centre``."""
        return self.rows.selectExpr(
            *self.key, "posexplode(centres) AS (cluster, centre)"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row's ``point`` to its nearest centre, once per model in its group.

        Adds the model's columns, ``cluster``, ``centre`` and the squared ``distance``. Ties go to
        the lowest cluster ID. Rows in groups without a model are dropped.
        """
        return (
            join_lookup(df, self.rows, self.group, self.size)
            .withColumn(
                "_distances",
                F.expr(centre_distances("point", "centres", self.k, self.dimensions)),
            )
            .withColumn("distance", F.expr("array_min(_distances)"))
            .withColumn(
                "cluster",
                F.expr("CAST(array_position(_distances, distance) - 1 AS int)"),
            )
            .withColumn("centre", F.expr("centres[cluster]"))
            .drop("_distances")
        )

    def profile(self, points: Points) -> DataFrame:
        """Return each ``centre`` with its total ``members`` and ``cost``; both are 0 for an empty cluster."""
        keys = [*self.key, "cluster"]
        totals = (
            self.assign(points.rows)
            .groupBy(keys)
            .agg(
                F.expr("sum(members) AS members"),
                F.expr("sum(members * distance) AS cost"),
            )
        )
        return join_lookup(
            self.centres(), totals, keys, self.size * self.k, "left"
        ).fillna(0, ["members", "cost"])

    def costs(self, points: Points) -> DataFrame:
        """Return each model's ``points`` and ``members`` counts and ``cost``, the weighted sum of squared distances."""
        return (
            self.assign(points.rows)
            .groupBy(*self.key, "centres")
            .agg(
                F.expr("count(*) AS points"),
                F.expr("sum(members) AS members"),
                F.expr("sum(members * distance) AS cost"),
            )
        )

    def cheapest(self, points: Points) -> "Models":
        """Return each group's lowest-cost model as ``fit`` 0. Ties go to the lowest fit ID."""
        best_models = (
            self.costs(points)
            .withColumn(
                "least_cost", F.min("cost").over(Window.partitionBy(*self.group))
            )
            .filter(f"cost <= least_cost * (1 + {COST_TOLERANCE})")
            .groupBy(*self.group)
            .agg(F.expr("0 AS fit"), F.expr("min_by(centres, fit) AS centres"))
        )
        return Models.of(best_models, self.group, self.dimensions)
