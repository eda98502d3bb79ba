"""Data quality checks for issues in the activity table that would distort a run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.schemas import MEMBER
from tierline.subjects import SUBJECTS

_ACTIVITY_CODES = ", ".join(str(code) for subject in SUBJECTS for code in subject.codes)
_VERDICT_EXPR = f"""CASE
    WHEN acttype IS NULL THEN 'null_type'
    WHEN acttype NOT IN ({_ACTIVITY_CODES}) THEN 'unused_type'
    WHEN `count` IS NULL THEN 'null_count'
    ELSE 'counted' END AS verdict"""


def find_excluded_rows(activity: DataFrame) -> DataFrame:
    """Return the rows excluded from every subject, with the reason in ``verdict``."""
    return activity.filter(
        f"acttype IS NULL OR acttype NOT IN ({_ACTIVITY_CODES}) OR `count` IS NULL"
    ).selectExpr("*", _VERDICT_EXPR)


def load_delays(valid_activity: DataFrame) -> DataFrame:
    """Count rows per subject and event-to-load delay in calendar days, with the cumulative ``loaded_share``.

    The delay is negative if the event date is after the load date. Rows with no event time are excluded.
    """
    window = Window.partitionBy("classification")
    row_count = F.sum("activity_rows")
    return (
        valid_activity.filter("act_time IS NOT NULL")
        .groupBy(
            "classification", F.expr("datediff(load_time, act_time) AS delay_days")
        )
        .agg(F.expr("count(*) AS activity_rows"))
        .withColumn(
            "loaded_share",
            row_count.over(window.orderBy("delay_days")) / row_count.over(window),
        )
    )


def summarise_data_quality(activity: DataFrame) -> DataFrame:
    """Count total rows, null member keys, negative counts and duplicates per verdict and activity code.

    A duplicate matches another row on every column except ``load_time``.
    """
    has_null_key = " OR ".join(f"{column} IS NULL" for column in MEMBER)
    return (
        activity.groupBy(activity.drop("load_time").columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(F.expr(_VERDICT_EXPR), "acttype")
        .agg(
            F.expr("sum(copies) AS activity_rows"),
            F.expr(f"sum(if({has_null_key}, copies, 0)) AS null_key_rows"),
            F.expr("sum(if(`count` < 0, copies, 0)) AS negative_rows"),
            F.expr("sum(copies - 1) AS repeated_rows"),
        )
    )
