"""Audience queries for tier upgrade and win-back campaigns."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import retention
from tierline.operators.clustering import fit_repeatable
from tierline.operators.histogram import ScoreHistogram
from tierline.operators.periods import latest_load_day
from tierline.operators.scoring import (
    filter_eligible_activity,
    aggregate_member_freq,
    apply_weights,
)
from tierline.operators.tiers import with_tiers
from tierline.plans.backtest import backtest_tiers
from tierline.queries.tiers import repeatable_tiers
from tierline.sources.data_folder import DataFolder
from tierline.workspace import materialise


def tier_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score gap to the next tier for each member below the top tier."""
    return retention.distance_to_next_tier(repeatable_tiers(spark, data_dir))


def lapsed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return middle- and high-tier members who have been inactive in the subject for at least 60 days."""
    data = DataFolder(spark, data_dir)
    activity = data.timed_activity()
    weights = data.weights()
    freq = materialise(
        aggregate_member_freq(
            apply_weights(activity, weights), extra=[retention.last_active()]
        )
    )
    histogram = ScoreHistogram(freq, weights)
    tiered = with_tiers(histogram.score(freq), fit_repeatable(histogram.points()))
    return retention.find_inactive_members(tiered, latest_load_day(activity))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates per subject, with cohorts defined by each member's first active month."""
    return retention.cohort_activity(
        filter_eligible_activity(DataFolder(spark, data_dir).timed_activity())
    )


def tier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tiers as of 90 days ago with subsequent activity to check whether tiers predict engagement."""
    data = DataFolder(spark, data_dir)
    return backtest_tiers(data.timed_activity(), data.weights())
