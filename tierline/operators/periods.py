"""Scores over time periods: a recent lookback window or cumulative month-end snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.scores import truncate_to_month
from tierline.operators.histogram import ScoreHistogram
from tierline.operators.scoring import aggregate_member_freq, apply_weights, with_scores
from tierline.operators.weights import Weights
from tierline.schemas import MEMBER, SUBJECT_MEMBER
from tierline.workspace import materialise


def latest_load_day(activity: DataFrame) -> date | None:
    """Return the latest load date, or ``None`` if the table is empty."""
    return activity.agg(F.expr("CAST(max(load_time) AS date)")).first()[0]


def load_months(activity: DataFrame) -> list[date]:
    """Return the first day of each distinct load month, in ascending order."""
    load_dates = activity.selectExpr("CAST(load_time AS date) AS day").distinct()
    return sorted({row.day.replace(day=1) for row in load_dates.collect()})


def filter_by_load_month(activity: DataFrame, month_start: date) -> DataFrame:
    """Return the rows loaded in the month beginning on ``month_start``."""
    start_ts = f"TIMESTAMP_NTZ '{month_start}'"
    return activity.filter(
        f"load_time >= {start_ts} AND load_time < {start_ts} + INTERVAL 1 MONTH"
    )


def filter_recent_activity(activity: DataFrame, days: int = 90) -> DataFrame:
    """Return the rows with an event time in the last ``days`` days, up to and including the latest load date.

    The bounds are literals in the query plan, so the scan can skip files outside the range.
    """
    end_date = latest_load_day(activity)
    if end_date is None:
        return activity
    midnight = f"TIMESTAMP_NTZ '{end_date}'"
    return activity.filter(
        f"act_time >= {midnight} - INTERVAL {days - 1} DAYS AND act_time < {midnight} + INTERVAL 1 DAY"
    )


def histograms_around_latest_month(
    activity: DataFrame, weights: Weights
) -> tuple[ScoreHistogram, ScoreHistogram]:
    """Build score histograms excluding and including the latest load month, with a single shuffle by member."""
    month_start = (latest_load_day(activity) or date.min).replace(day=1)
    member_freq = materialise(
        apply_weights(activity, weights)
        .groupBy(*SUBJECT_MEMBER)
        .agg(
            F.expr("sum(value) AS freq"),
            F.expr(
                f"sum(if(load_time < TIMESTAMP_NTZ '{month_start}', value, NULL)) AS earlier_freq"
            ),
        )
        .drop(*MEMBER)
    )
    previous_freq = member_freq.filter("earlier_freq IS NOT NULL").selectExpr(
        "classification", "earlier_freq AS freq"
    )
    return ScoreHistogram(previous_freq, weights), ScoreHistogram(member_freq, weights)


def month_end_scores(
    activity: DataFrame, weights: Weights, months: Sequence[date]
) -> DataFrame:
    """Compute scores as of the end of each load month in ``months``, given as month start dates.

    Activity is aggregated once per member and month, regardless of how many months are requested.
    """
    cutoff = (
        f"load_time < TIMESTAMP_NTZ '{max(months)}' + INTERVAL 1 MONTH"
        if months
        else "false"
    )
    weighted_df = apply_weights(activity.filter(cutoff), weights).withColumn(
        "load_month", truncate_to_month("load_time")
    )
    member_freq = _cumulative_freq(
        aggregate_member_freq(weighted_df, ["load_month"]), SUBJECT_MEMBER, months
    )
    monthly_totals = weighted_df.groupBy("load_month", "classification").agg(
        F.expr("sum(value) AS freq")
    )
    totals = _cumulative_freq(
        monthly_totals, ["classification"], months
    ).withColumnRenamed("freq", "total")
    scores = with_scores(
        member_freq,
        totals,
        weights,
        ["load_month"],
        len(months) * len(weights.subjects),
    )
    return scores.select("load_month", *SUBJECT_MEMBER, "freq", "fraction")


def _cumulative_freq(
    monthly_freq: DataFrame, keys: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Compute the running total of ``freq`` per key, forward-filling months with no activity."""
    month_window = Window.partitionBy(*keys).orderBy("load_month")
    dates_sql = ", ".join(f"DATE '{month}'" for month in sorted(set(months)))
    in_range = (
        "month -> month >= load_month AND (next_month IS NULL OR month < next_month)"
    )
    return monthly_freq.withColumns(
        {
            "freq": F.sum("freq").over(month_window),
            "next_month": F.lead("load_month").over(month_window),
        }
    ).selectExpr(
        *keys,
        "freq",
        f"explode(filter(CAST(array({dates_sql}) AS array<date>), {in_range})) AS load_month",
    )
