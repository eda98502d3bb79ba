"""Dashboard metrics computed from fixed-size sketches to avoid shuffling all members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.scores import member_hash
from tierline.operators.joins import join_lookup
from tierline.schemas import SUBJECT_MEMBER
from tierline.session import session_settings
from tierline.subjects import SUBJECTS
from tierline.workspace import materialise

# 2^14 HyperLogLog registers give a standard error of about 0.8% in 16 KB.
_SKETCH_BITS = 14
_SKETCHES_PER_TASK = 4_096
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_HASH_BUCKETS = 4_096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_members(eligible_activity: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct member counts at brand and subject ``level``."""
    group_cols = ["classification", "brandid"]
    return (
        _member_sketches(eligible_activity, group_cols)
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            F.expr("if(grouping(brandid) = 0, 'brand', 'subject') AS level"),
            *_sketch_merge_aggregates(),
        )
        .select("classification", "level", "brandid", "activity_rows", "members")
    )


def estimate_rolling_members(
    eligible_activity: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return exact row counts and approximate distinct member counts over a rolling window.

    Each window spans ``window_days`` and ends on a day with activity. Rows are aggregated once into
    daily sketches, and only those sketches are replicated to later days.
    """
    dated_activity = eligible_activity.filter("act_time IS NOT NULL").withColumn(
        "day", F.expr("CAST(act_time AS date)")
    )
    return (
        _member_sketches(dated_activity, ["classification", "day"])
        .withColumn("age", F.expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy("classification", F.expr("date_add(day, age) AS act_day"))
        .agg(*_sketch_merge_aggregates(), F.expr("min(age) = 0 AS has_activity"))
        .filter("has_activity")
        .drop("has_activity")
    )


def _member_sketches(df: DataFrame, group_cols: list[str]) -> DataFrame:
    sketch = F.hll_sketch_agg(member_hash(), _SKETCH_BITS).alias("sketch")
    # By default, a task with more than 128 sketch groups falls back to sort-based aggregation.
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _SKETCHES_PER_TASK
    }
    with session_settings(df.sparkSession, hash_agg_conf):
        return materialise(
            df.groupBy(group_cols).agg(F.expr("count(*) AS activity_rows"), sketch)
        )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.expr("sum(activity_rows) AS activity_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS members"),
    ]


def score_quantiles(scores: DataFrame) -> DataFrame:
    """Return the exact member count and approximate score quantiles per subject and brand."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    return (
        scores.groupBy("classification", "brandid")
        .agg(
            F.expr("count(*) AS members"),
            F.expr(
                f"percentile_approx(fraction, array({probabilities}), {_QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"quantiles[{index}]")
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("quantiles")
    )


def find_heavy_hitters(eligible_activity: DataFrame, k: int = 200) -> DataFrame:
    """Return members who account for at least ``1 / k`` of a subject's rows, with exact counts.

    The first pass counts rows per hash bucket, like one row of a count-min sketch. Any bucket that
    contains a heavy hitter meets the threshold, and a subject has at most ``k`` such buckets. The
    second pass groups only the rows in those buckets by member.
    """
    bucketed = eligible_activity.withColumn(
        "bucket", F.pmod(member_hash(), F.lit(_HASH_BUCKETS))
    )
    heavy_buckets = (
        bucketed.groupBy("classification", "bucket")
        .agg(F.expr("count(*) AS bucket_rows"))
        .withColumn(
            "subject_rows",
            F.sum("bucket_rows").over(Window.partitionBy("classification")),
        )
        .filter(f"bucket_rows * {k} >= subject_rows")
    )
    return (
        join_lookup(
            bucketed, heavy_buckets, ["classification", "bucket"], len(SUBJECTS) * k
        )
        .groupBy(*SUBJECT_MEMBER)
        .agg(
            F.expr("count(*) AS activity_rows"),
            F.expr("max(subject_rows) AS subject_rows"),
        )
        .filter(f"activity_rows * {k} >= subject_rows")
    )
