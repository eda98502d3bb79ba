"""Stored tables that are updated incrementally instead of being fully rebuilt."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tierline.functions.scores import truncate_to_month
from tierline.operators import history
from tierline.operators.joins import join_lookup
from tierline.operators.periods import load_months, month_end_scores
from tierline.operators.range_log import CURRENT_RANGES, RANGE_KEYS, get_latest_ranges
from tierline.operators.scoring import aggregate_member_freq, apply_weights
from tierline.operators.weights import Weights
from tierline.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MEMBER_FREQ,
    MEMBER_TIERS,
    RANGE_LOG,
    SUBJECT_MEMBER,
    TIER_HISTORY,
    conform_to_schema,
    schema_of,
)
from tierline.sources.keyed_table import KeyedTable
from tierline.sources.tables import ParquetTable, empty_table
from tierline.workspace import materialise, materialise_as_table, materialise_and_count

MERGED_FREQ = schema_of(MEMBER_FREQ, batches=BIGINT, last_month=DATE)
MONTH_END_SCORES = schema_of(schema_of(load_month=DATE), MEMBER_FREQ, fraction=BIGINT)
COMPACTED_HISTORY = schema_of(
    MEMBER_TIERS, first_run=INT, last_run=INT, runs=BIGINT, is_current=BOOLEAN
)

# The scale is large enough for any weighted sum.
_WIDEST_DECIMAL = DecimalType(38, 18)


class FrequencyTable(KeyedTable):
    """Cumulative ``freq`` per subject and member, with the number of monthly ``batches`` and the latest month.

    Each batch stores only its delta. Deltas are summed on read and during periodic compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schema_of(MERGED_FREQ, decimal_freq=_WIDEST_DECIMAL),
            SUBJECT_MEMBER,
        )

    def merge_month(self, freq: DataFrame, month: date) -> bool:
        """Merge the member frequencies for one load month, skipping it if it has already been merged.

        Merged months keep the weights they were computed with, so build a new table if the weights change.
        """
        is_decimal = isinstance(freq.schema["freq"].dataType, DecimalType)
        decimal_freq = F.when(
            F.lit(is_decimal), F.col("freq").try_cast(_WIDEST_DECIMAL)
        )
        # Store decimal and double sums in separate columns so that both stay exact.
        freq_cols = {
            "decimal_freq": decimal_freq,
            "freq": F.when(decimal_freq.isNull(), F.col("freq").cast("double")),
        }
        return self.upsert(
            freq.withColumns(
                {**freq_cols, "batches": F.lit(1), "last_month": F.lit(month)}
            ),
            month,
        )

    def read(self) -> DataFrame:
        total_freq = F.expr(
            "coalesce(freq, 0d) + coalesce(CAST(decimal_freq AS double), 0d)"
        )
        return super().read().withColumn("freq", total_freq).drop("decimal_freq")

    def _merged(self, versions: DataFrame) -> DataFrame:
        sum_exprs = [
            F.expr(f"sum({column}) AS {column}")
            for column in ("freq", "decimal_freq", "batches")
        ]
        return versions.groupBy(self.key).agg(
            *sum_exprs, F.expr("max(last_month) AS last_month")
        )


def monthly_batches(
    activity: DataFrame, weights: Weights
) -> list[tuple[date, DataFrame]]:
    """Return the member frequencies for each load month, oldest first, using a single pass over ``activity``."""
    freq = aggregate_member_freq(
        apply_weights(activity, weights).withColumn(
            "load_month", truncate_to_month("load_time")
        ),
        ["load_month"],
    )
    materialised_freq = materialise_as_table(freq, "load_month")
    months = sorted(
        row.load_month
        for row in materialised_freq.select("load_month").distinct().collect()
    )
    return [
        (month, materialised_freq.filter(f"load_month = DATE '{month}'"))
        for month in months
    ]


class TierTable(KeyedTable):
    """The current tier for each subject and member."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MEMBER_TIERS, SUBJECT_MEMBER)

    def merge_run(self, members: DataFrame, run_id: str) -> DataFrame:
        """Insert, update and delete rows so that each subject in the run matches ``members`` exactly.

        Returns one row per member in the run or the table, with the post-merge values, the
        ``previous_tier`` and the ``change``: ``new``, ``up``, ``down``, ``same``, ``gone``, or
        ``kept`` for subjects that have no rows in the run. Merging an already applied run is a
        no-op, so all stored members are reported as ``kept``.
        """
        value_cols = ("freq", "fraction", "clu_category")
        members = members.select(MEMBER_TIERS.names)
        if self.has_applied(run_id):
            members = members.limit(0)
        combined = members.withColumn("is_new", F.lit(True)).unionByName(
            self.read(), allowMissingColumns=True
        )
        old_and_new = combined.groupBy(self.key).agg(
            *(
                F.expr(f"max(if(is_new, {column}, NULL)) AS new_{column}")
                for column in value_cols
            ),
            *(
                F.expr(f"max(if(is_new, NULL, {column})) AS old_{column}")
                for column in value_cols
            ),
        )
        refreshed_subjects, subject_count = materialise_and_count(
            members.selectExpr("classification", "true AS refreshed").distinct()
        )
        change_expr = """CASE
            WHEN refreshed IS NULL THEN 'kept'
            WHEN new_clu_category IS NULL THEN 'gone'
            WHEN old_clu_category IS NULL THEN 'new'
            WHEN new_clu_category > old_clu_category THEN 'up'
            WHEN new_clu_category < old_clu_category THEN 'down'
            ELSE 'same' END"""
        changes = materialise(
            join_lookup(
                old_and_new,
                refreshed_subjects,
                ["classification"],
                subject_count,
                "left",
            )
            .withColumns(
                {
                    column: F.expr(f"if(refreshed, new_{column}, old_{column})")
                    for column in value_cols
                }
            )
            .selectExpr(
                *MEMBER_TIERS.names,
                "old_clu_category AS previous_tier",
                f"{change_expr} AS change",
            )
        )
        self.replace(changes.filter("change != 'gone'"), run_id)
        return changes


class CurrentRanges(KeyedTable):
    """The latest published cut points for each subject, brand and shard."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CURRENT_RANGES, RANGE_KEYS)

    def merge_log(self, range_log: DataFrame) -> None:
        """Merge any subset of the range log. An older or replayed row never replaces a newer one."""
        self.replace(
            get_latest_ranges(conform_to_schema(range_log, RANGE_LOG), self.read()),
            len(self.batches),
        )


class CompactedHistory(KeyedTable):
    """The latest row for each subject and member, with its first run, last run and run count."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, COMPACTED_HISTORY, SUBJECT_MEMBER)

    def rebuild(self, tier_history: DataFrame) -> None:
        """Overwrite the table with the compacted ``tier_history``."""
        self.replace(
            history.compact_history(conform_to_schema(tier_history, TIER_HISTORY)),
            len(self.batches),
        )


def backfill_month_ends(
    activity: DataFrame,
    weights: Weights,
    path: str,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the month-end scores for ``months`` (all by default) and return the full stored table.

    The table is partitioned by month, so other months are unchanged. If a backfilled month no
    longer produces any scores, its partition is emptied.
    """
    table = ParquetTable(activity.sparkSession, path, MONTH_END_SCORES)
    months = load_months(activity) if months is None else months
    observation = Observation()
    scores = month_end_scores(activity, weights, months).observe(
        observation, F.expr("collect_set(load_month) AS months")
    )
    table.replace_partitions(scores, "load_month")
    for month in set(months) - set(observation.get["months"]):
        table.put_partition(
            empty_table(table.spark, MONTH_END_SCORES), "load_month", month
        )
    return table.read()
