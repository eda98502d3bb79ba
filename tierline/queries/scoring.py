"""Queries for weights, frequencies and scores."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import cards, periods, ranking, rescoring, scoring
from tierline.operators.weights import Weights, resolve_weights
from tierline.plans.maintenance import backfill_month_ends
from tierline.plans.segmentation import score_histogram, scored_population
from tierline.plans.sql_views import WEIGHTED_VIEW, register_activity_views
from tierline.queries import staging
from tierline.schemas import MEMBER_FREQ, conform_to_schema
from tierline.sources.data_folder import DataFolder
from tierline.subjects import REVIEW
from tierline.workspace import get_scratch_path


def resolved_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the nine scoring weights from the settings in a database table."""
    return resolve_weights(
        staging.create_weight_table(DataFolder(spark, data_dir)).read()
    )


def weighted_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible activity row with its subject and weighted value, read from the registered SQL view."""
    data = DataFolder(spark, data_dir)
    register_activity_views(data.activity(), data.weights())
    return spark.sql(f"SELECT * FROM {WEIGHTED_VIEW}")


def member_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weighted activity per member and subject."""
    data = DataFolder(spark, data_dir)
    return conform_to_schema(
        scoring.aggregate_member_freq(
            scoring.apply_weights(data.activity(), data.weights())
        ),
        MEMBER_FREQ,
    )


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's share of the subject total as an integer score."""
    data = DataFolder(spark, data_dir)
    return scoring.score_members(data.activity(), data.weights())


def member_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first scored member of each subject as a quick check that there is data to publish."""
    data = DataFolder(spark, data_dir)
    weights = data.weights()
    return ranking.score_first_members(
        scoring.apply_weights(data.activity(), weights), weights
    )


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each subject can be published and, if not, why. Nothing is fitted or written."""
    data = DataFolder(spark, data_dir)
    return scoring.subject_status(data.activity(), data.weights())


def recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members using only the last 90 days of activity."""
    data = DataFolder(spark, data_dir)
    return scoring.score_members(
        periods.filter_recent_activity(data.timed_activity()), data.weights()
    )


def month_end_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores as of the end of each load month, writing one partition per month."""
    data = DataFolder(spark, data_dir)
    return backfill_month_ends(
        data.timed_activity(), data.weights(), get_scratch_path(spark, "month-ends")
    )


def high_resolution_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard scores alongside scores whose scale grows with the member count."""
    data = DataFolder(spark, data_dir)
    return rescoring.with_high_resolution_scores(
        *scored_population(data.activity(), data.weights())
    )


def weight_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's score under the current and the original weights."""
    data = DataFolder(spark, data_dir)
    settings = data.weight_settings()
    current_weights = Weights.from_settings(settings)
    original_weights = Weights.from_settings(settings, oldest=True)
    return rescoring.compare_weights(data.activity(), current_weights, original_weights)


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each member's score comes from duplicate deliveries of the same row."""
    data = DataFolder(spark, data_dir)
    return rescoring.compare_deduplicated_scores(data.timed_activity(), data.weights())


def card_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score by card number, so that a name change or a second brand does not split one person's activity."""
    data = DataFolder(spark, data_dir)
    return cards.score_cards(data.timed_activity(), data.weights())


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's rank within the subject and the share of members ranked the same or higher."""
    data = DataFolder(spark, data_dir)
    return ranking.rank_members(*scored_population(data.activity(), data.weights()))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's full score histogram with cumulative shares of members and activity."""
    data = DataFolder(spark, data_dir)
    return ranking.cumulative_scores(score_histogram(data.activity(), data.weights()))


def opinion_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top ten members by weighted reviews and referrals, including ties."""
    data = DataFolder(spark, data_dir)
    return ranking.top_reviewers(
        scoring.apply_weights(data.activity(), data.weights([REVIEW]))
    )
