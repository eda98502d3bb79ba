"""Retention metrics: distance to the next tier, inactive members and cohort activity.

A row's ``act_time`` is valid if it falls within the five years up to its ``load_time``. Null
timestamps, future timestamps and placeholders such as 1970 fall back to ``load_time``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.scores import truncate_to_month
from tierline.schemas import SUBJECT_MEMBER
from tierline.subjects import TIERS

_EVENT_TIME_EXPR = "if(act_time BETWEEN load_time - INTERVAL 5 YEARS AND load_time, act_time, load_time)"


def distance_to_next_tier(tiered: DataFrame) -> DataFrame:
    """Return the next tier, its minimum score and the score gap for each member below the top tier.

    If no integer score lies between the two cut points, the next tier after tier 1 is tier 3.
    """
    return (
        tiered.filter(f"clu_category < {TIERS[-1]}")
        .withColumn(
            "next_score",
            F.expr("if(clu_category = 1, floor(low_cut) + 1, ceil(high_cut))"),
        )
        .selectExpr(
            *SUBJECT_MEMBER,
            "fraction",
            "clu_category",
            "if(next_score >= high_cut, 3, 2) AS next_tier",
            "next_score",
            "next_score - fraction AS score_gap",
        )
    )


def last_active() -> Column:
    """Return an aggregate expression for the date of a member's latest row with a positive count."""
    return F.expr(
        f"CAST(max(if(`count` > 0, {_EVENT_TIME_EXPR}, NULL)) AS date) AS last_active"
    )


def find_inactive_members(
    tiered: DataFrame, as_of_date: date | None, idle_days: int = 60
) -> DataFrame:
    """Return members above the lowest tier whose ``last_active`` is at least ``idle_days`` before ``as_of_date``."""
    return (
        tiered.withColumn("idle_days", F.datediff(F.lit(as_of_date), "last_active"))
        .filter(f"clu_category > {TIERS[0]} AND idle_days >= {idle_days}")
        .select(*SUBJECT_MEMBER, "fraction", "clu_category", "last_active", "idle_days")
    )


def cohort_activity(eligible_activity: DataFrame) -> DataFrame:
    """Count monthly active members per cohort, where a member's cohort is their first active month.

    Only rows with a positive count qualify as activity. Each window partition holds one row per month.
    """
    cohort_window = Window.partitionBy("classification", "cohort_month")
    return (
        eligible_activity.filter("`count` > 0")
        .select(*SUBJECT_MEMBER, truncate_to_month(_EVENT_TIME_EXPR).alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*SUBJECT_MEMBER))
        )
        .withColumn(
            "months_later", F.expr("CAST(months_between(month, cohort_month) AS int)")
        )
        .groupBy("classification", "cohort_month", "months_later")
        .agg(F.expr("count(*) AS members"))
        .withColumn("share", F.col("members") / F.max("members").over(cohort_window))
    )
