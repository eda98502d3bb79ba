"""Clustering input: the distinct points of each group, weighted by member count."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering import kernels
from tierline.operators.joins import join_lookup
from tierline.schemas import INT
from tierline.session import TASK_ROWS
from tierline.workspace import materialise, materialise_measured

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)


@dataclass(frozen=True)
class Points:
    """Weighted points in groups that are clustered independently.

    Attributes:
        rows: The ``group`` columns, ``point`` as an array of doubles, and ``members``.
        groups, largest_group: Upper bounds on the number of groups and on the points per group.
    """

    rows: DataFrame
    group: tuple[str, ...]
    dimensions: int
    groups: int
    largest_group: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        dimensions: int,
        members: str = "1",
        min_members: int = 1,
    ) -> "Points":
        """Aggregate rows by group and ``point``, dropping groups with fewer than ``min_members`` members."""
        distinct = materialise(
            df.groupBy(*group_cols, "point").agg(F.expr(f"sum({members}) AS members"))
        )
        sizes = distinct.groupBy(*group_cols).agg(
            F.expr("count(*) AS size"), F.expr("sum(members) AS group_members")
        )
        eligible_groups, metrics = materialise_measured(
            sizes.filter(f"group_members >= {min_members}"),
            groups="count(*)",
            largest="max(size)",
        )
        points_df = join_lookup(
            distinct, eligible_groups, group_cols, metrics["groups"], "semi"
        )
        return cls(
            points_df,
            tuple(group_cols),
            dimensions,
            metrics["groups"],
            metrics["largest"] or 0,
        )

    @property
    def group_schema(self) -> str:
        """The DDL schema string of the ``group`` columns."""
        return ", ".join(
            f"`{name}` {self.rows.schema[name].dataType.simpleString()}"
            for name in self.group
        )

    def with_group_columns(self, lookup_df: DataFrame, how: str = "inner") -> "Points":
        """Join the points to a lookup table with at most one row per group."""
        return replace(
            self, rows=join_lookup(self.rows, lookup_df, self.group, self.groups, how)
        )

    def task_limit(self, k: int) -> int:
        """Return the maximum number of points for fitting ``k`` centres in a single task."""
        return max(TASK_ROWS.of(self.rows.sparkSession), k)

    def split(self, limit: int) -> tuple["Points | None", "Points | None"]:
        """Split into groups of at most ``limit`` points and larger groups. An empty side is ``None``."""
        if self.largest_group <= limit:
            return self, None
        sizes, metrics = materialise_measured(
            self.rows.groupBy(*self.group).agg(
                F.expr(f"count(*) > {limit} AS is_large")
            ),
            small="count_if(NOT is_large)",
            large="count_if(is_large)",
        )
        if not metrics["large"]:
            return replace(self, largest_group=limit), None
        large_groups = sizes.filter("is_large")
        small = replace(
            self.with_group_columns(large_groups, "anti"),
            groups=metrics["small"],
            largest_group=limit,
        )
        large = self.with_group_columns(large_groups, "semi")
        # Large groups are scanned repeatedly, so materialise them in evenly sized partitions.
        balanced_df = materialise(large.rows.repartition(*self.group, "point"))
        return small if metrics["small"] else None, replace(
            large, rows=balanced_df, groups=metrics["large"]
        )

    def solve_in_tasks(
        self, solver: Callable, result_col: str, result_type: str
    ) -> DataFrame:
        """Run a solver from ``kernels`` on each group, returning the ``group`` columns, ``fit`` and ``result_col``.

        Each group must fit in a single task; use ``split`` to ensure this first.
        """
        schema = f"{self.group_schema}, fit int, {result_col} {result_type}"
        return self.apply_in_tasks(
            kernels.make_group_task(self.group, solver, result_col), schema
        )

    def apply_in_tasks(self, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each group as an Arrow table. Each group must fit in a single task."""
        # The data is small but compute-heavy, so it must not be coalesced into a single partition.
        num_tasks = max(
            1, min(self.groups, self.rows.sparkSession.sparkContext.defaultParallelism)
        )
        # Group keys are mostly consecutive integers, which partition more evenly by modulo than by hash.
        int_keys = [
            name if self.rows.schema[name].dataType == INT else f"hash({name})"
            for name in self.group
        ]
        task_expr = f"CAST(pmod({' + '.join(f'coalesce({key}, 0L)' for key in int_keys)}, {num_tasks}) AS int)"
        partitioned_df = self.rows.withColumn(
            "task", F.expr(task_expr)
        ).repartitionById(num_tasks, "task")
        return partitioned_df.groupBy("task", *self.group).applyInArrow(func, schema)
