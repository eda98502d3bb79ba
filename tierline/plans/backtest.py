"""Backtest how well tiers predict engagement by comparing historical tiers with subsequent activity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.clustering import fit_repeatable
from tierline.operators.histogram import ScoreHistogram
from tierline.operators.periods import latest_load_day
from tierline.operators.scoring import apply_weights
from tierline.operators.tiers import with_tiers
from tierline.operators.weights import Weights
from tierline.schemas import SUBJECT_MEMBER
from tierline.workspace import materialise

# The ``clu_category`` of members who had no tier before the holdout period.
NEW_MEMBER_TIER = 0


def backtest_tiers(
    activity: DataFrame, weights: Weights, holdout_days: int = 90
) -> DataFrame:
    """Assign tiers excluding the last ``holdout_days`` of loads, then measure each tier's activity in that period.

    Returns, per subject and ``clu_category``: ``members``, ``active_members`` (those with any holdout
    row), ``later_freq`` and ``lift`` (holdout activity per member relative to that of all tiered members).
    Lift is null for new members, and for every tier if the tiered members' holdout activity sums to 0.
    Subjects that could not be tiered before the holdout period are omitted.
    """
    if holdout_days < 1:
        raise ValueError("A backtest needs at least one day")
    holdout_start = (latest_load_day(activity) or date.max) - timedelta(
        days=holdout_days - 1
    )
    bins = materialise(
        _outcomes_by_earlier_freq(apply_weights(activity, weights), holdout_start)
    )
    existing_member_bins = bins.filter("freq IS NOT NULL")
    new_member_bins = bins.filter("freq IS NULL").withColumn(
        "clu_category", F.lit(NEW_MEMBER_TIER)
    )
    histogram = ScoreHistogram(existing_member_bins, weights)
    tiered = with_tiers(
        histogram.score(existing_member_bins), fit_repeatable(histogram.points())
    )

    group_cols = ["classification", "clu_category"]
    measures = ["members", "active_members", "later_freq"]
    all_bins = tiered.select(*group_cols, *measures).union(
        new_member_bins.select(*group_cols, *measures)
    )
    return _with_lift(
        all_bins.groupBy(*group_cols).agg(
            *(F.sum(measure).alias(measure) for measure in measures)
        )
    )


def _outcomes_by_earlier_freq(weighted: DataFrame, holdout_start: date) -> DataFrame:
    """Aggregate holdout outcomes by subject and pre-holdout ``freq``.

    Members with the same ``freq`` share a tier, so member-level rows are not needed after the first shuffle.
    """
    in_holdout = f"load_time >= TIMESTAMP_NTZ '{holdout_start}'"
    return (
        weighted.groupBy(*SUBJECT_MEMBER)
        .agg(
            F.expr(f"sum(value) FILTER (WHERE NOT {in_holdout}) AS freq"),
            F.expr(f"sum(value) FILTER (WHERE {in_holdout}) AS later_freq"),
        )
        .groupBy("classification", "freq")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("sum(freq) AS freq_sum"),
            F.expr("count(later_freq) AS active_members"),
            F.expr("coalesce(sum(later_freq), 0) AS later_freq"),
        )
    )


def _with_lift(tier_stats: DataFrame) -> DataFrame:
    is_tiered = F.col("clu_category") != NEW_MEMBER_TIER
    baseline_totals = {
        f"all_{column}": F.sum(F.when(is_tiered, F.col(column))).over(
            Window.partitionBy("classification")
        )
        for column in ("members", "later_freq")
    }
    lift = F.expr(
        "try_divide(later_freq / members, CAST(all_later_freq AS double) / all_members)"
    )
    return (
        tier_stats.withColumns(baseline_totals)
        .filter("all_members IS NOT NULL")
        .withColumn("later_freq", F.col("later_freq").cast("double"))
        .select(*tier_stats.columns, F.when(is_tiered, lift).alias("lift"))
    )
