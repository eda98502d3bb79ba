"""Queries for fitted cluster centres and clustering diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import diagnostics, personas
from tierline.operators.clustering import (
    Models,
    Points,
    fit_optimal,
    fit_random,
    fit_repeatable,
    optimal_bands,
)
from tierline.operators.histogram import SCORE_POINT
from tierline.operators.joins import union_all
from tierline.operators.periods import histograms_around_latest_month
from tierline.operators.scoring import apply_weights
from tierline.operators.tiers import CUTS
from tierline.plans.saved_models import ModelStore
from tierline.plans.segmentation import FIT_METHODS, score_histogram, scored_population
from tierline.schemas import SUBJECT_MEMBER
from tierline.sources.data_folder import DataFolder
from tierline.subjects import NUM_CLUSTERS
from tierline.workspace import get_scratch_path

CENTRE_COLUMNS = ("centre[0] AS centre_freq", "centre[1] AS centre_fraction")
CENTRE_LISTS = (
    "transform(centres, centre -> centre[0]) AS centre_freqs",
    "transform(centres, centre -> centre[1]) AS centre_fractions",
)


def _score_points(
    spark: SparkSession, data_dir: str, min_members: int = NUM_CLUSTERS
) -> Points:
    data = DataFolder(spark, data_dir)
    return score_histogram(data.activity(), data.weights()).points(min_members)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's five optimal centres in score order, with cluster sizes and costs."""
    points = _score_points(spark, data_dir)
    profile = fit_optimal(points).in_score_order().profile(points)
    return profile.selectExpr(
        "classification",
        "cluster",
        *CENTRE_COLUMNS,
        "members AS num_categories",
        "cost",
    )


def cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to the nearest of the subject's five optimal centres."""
    data = DataFolder(spark, data_dir)
    freq, histogram = scored_population(data.activity(), data.weights())
    models = fit_optimal(histogram.points()).in_score_order()
    assigned = models.assign(
        histogram.score(freq).selectExpr("*", f"{SCORE_POINT} AS point")
    )
    return assigned.selectExpr(
        *SUBJECT_MEMBER, "freq", "fraction", "cluster", *CENTRE_COLUMNS
    )


def repeatable_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five reproducible centres per subject using Lloyd's algorithm with deterministic initialisation."""
    points = _score_points(spark, data_dir)
    return (
        fit_repeatable(points)
        .profile(points)
        .selectExpr("classification", "cluster", *CENTRE_COLUMNS, "members")
    )


def optimal_score_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal split of each subject's members into five contiguous activity bands."""
    return optimal_bands(_score_points(spark, data_dir)).selectExpr(
        "classification",
        "cluster",
        *CENTRE_COLUMNS,
        "members",
        "lowest AS min_freq",
        "highest AS max_freq",
    )


def warm_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres fitted before the latest load month alongside a warm-start refit from their saved copy."""
    data = DataFolder(spark, data_dir)
    previous, current = histograms_around_latest_month(
        data.timed_activity(), data.weights()
    )
    store = ModelStore(spark, get_scratch_path(spark, "centres"))
    store.save(fit_repeatable(previous.points()))
    return store.warm_start(current.points()).selectExpr(
        "classification",
        "cluster",
        *CENTRE_COLUMNS,
        "members",
        "previous[0] AS previous_freq",
        "previous[1] AS previous_fraction",
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's best fit and its cost for k = 2 to 8, to validate the choice of five clusters."""
    sweep = diagnostics.sweep_cluster_counts(
        _score_points(spark, data_dir, min_members=2), range(2, 9)
    )
    return sweep.selectExpr("classification", "k", "members", *CENTRE_LISTS, "cost")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score of each cluster in the repeatable fit, averaged over all its members."""
    points = _score_points(spark, data_dir)
    return diagnostics.compute_silhouettes(points, fit_repeatable(points)).drop("fit")


def restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ten random restarts per subject by ascending cost and count members tiered differently from the best."""
    points = _score_points(spark, data_dir)
    fits = diagnostics.compare_fits(points, fit_random(points).in_score_order())
    return fits.selectExpr(
        "classification",
        "place AS restart",
        "members",
        *CENTRE_LISTS,
        "cost",
        "changed_members",
    )


def fit_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tier thresholds and cost of the ``optimal``, ``repeatable`` and ``restarts`` methods.

    ``changed_members`` counts the members whose tier differs from the lowest-cost fit.
    """
    points = _score_points(spark, data_dir)
    methods = ("optimal", "repeatable", "restarts")
    fits = union_all(
        FIT_METHODS[method](points).rows.withColumn("fit", F.lit(method))
        for method in methods
    )
    comparison = diagnostics.compare_fits(
        points, Models.of(fits, points.group, points.dimensions)
    )
    return comparison.selectExpr(
        "classification", "fit AS method", "members", *CUTS, "cost", "changed_members"
    )


def engagement_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member one of five personas based on engagement across the four subjects."""
    data = DataFolder(spark, data_dir)
    return personas.find_personas(
        personas.engagement_features(apply_weights(data.activity(), data.weights()))
    )
