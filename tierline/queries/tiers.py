"""Queries that assign members to three tiers and build tier reports for campaigns."""

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.scores import truncate_to_month
from tierline.operators import tiers
from tierline.operators.clustering import fit_optimal, fit_repeatable
from tierline.operators.range_log import published_cuts
from tierline.operators.scoring import score_members, score_weighted, apply_weights
from tierline.operators.text_lines import OK, parse_deliveries
from tierline.plans.saved_models import ModelStore
from tierline.plans.segmentation import score_histogram, scored_population, segment
from tierline.schemas import SUBJECT_MEMBER
from tierline.sources.data_folder import DataFolder
from tierline.workspace import materialise, get_scratch_path

# A member with more than this share of a subject's total is treated as a shared account.
OUTLIER_SHARE = 0.05


def repeatable_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign member tiers using the repeatable fit, which is deterministic for a given input."""
    data = DataFolder(spark, data_dir)
    return segment(data.activity(), data.weights(), "repeatable").members()


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's repeatable cuts, min/max scores and member counts for review before publishing."""
    data = DataFolder(spark, data_dir)
    histogram = score_histogram(data.activity(), data.weights())
    return tiers.summarise_tiers(histogram, fit_repeatable(histogram.points()))


def monthly_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeatable tiers independently for each calendar month of activity."""
    data = DataFolder(spark, data_dir)
    dated = (
        data.timed_activity()
        .filter("act_time IS NOT NULL")
        .withColumn("act_month", truncate_to_month("act_time"))
    )
    return segment(dated, data.weights(), "repeatable", by=["act_month"]).members()


def tiers_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeatable tiers, excluding shared accounts from the fit so they do not monopolise the top tier."""
    data = DataFolder(spark, data_dir)
    return segment(
        data.activity(), data.weights(), "repeatable", outlier_share=OUTLIER_SHARE
    ).members()


def tiers_from_published_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers to current scores using the latest published cuts, without refitting."""
    data = DataFolder(spark, data_dir)
    scores = score_members(data.activity(), data.weights())
    return tiers.with_tiers_from_cuts(scores, published_cuts(data.range_log())).select(
        *tiers.TIERED_COLUMNS
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save centres on existing activity, then use that model to tier existing and new activity together."""
    data = DataFolder(spark, data_dir)
    weights = data.weights()
    store = ModelStore(spark, get_scratch_path(spark, "centres"))
    freq, histogram = scored_population(data.activity(), weights)
    store.save(fit_optimal(histogram.points()))

    existing = freq.selectExpr(*SUBJECT_MEMBER, "freq AS value")
    incoming = apply_weights(
        parse_deliveries(data.delivered_lines()).filter(f"status = '{OK}'"), weights
    )
    return store.tier(
        score_weighted(
            existing.unionByName(materialise(incoming.select(existing.columns))),
            weights,
        )
    )


def member_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member with scores and tiers for all four subjects, for selecting campaign audiences."""
    return tiers.engagement_profiles(repeatable_tiers(spark, data_dir))


def tier_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up member counts per tier by brand, company and subject."""
    return tiers.tier_mix(repeatable_tiers(spark, data_dir))
