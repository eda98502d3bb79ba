"""Core segmentation job: score members, fit cluster centres and assign each member to one of three tiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering import (
    Models,
    Points,
    fit_best_of_restarts,
    fit_mllib,
    fit_optimal,
    fit_repeatable,
)
from tierline.operators.histogram import SCORE_POINT, ScoreHistogram
from tierline.operators.scoring import (
    fill_missing_subjects,
    aggregate_member_freq,
    apply_weights,
    with_status,
)
from tierline.operators.tiers import (
    TIERED_COLUMNS,
    to_range_rows,
    summarise_tiers,
    format_totals_report,
    with_tiers,
)
from tierline.operators.weights import Weights
from tierline.schemas import ACTIVITY, conform_to_schema
from tierline.subjects import NUM_CLUSTERS, PROGRAMME_BRAND, PROGRAMME_SHARD
from tierline.workspace import materialise

FIT_METHODS = {
    "optimal": fit_optimal,
    "repeatable": fit_repeatable,
    "restarts": fit_best_of_restarts,
    "mllib": fit_mllib,
}


@dataclass(frozen=True)
class Segmentation:
    """Result of a single fit. Its components are materialised, so all derived tables are consistent."""

    freq: DataFrame
    histogram: ScoreHistogram
    models: Models
    outlier_share: float | None = None

    def members(self) -> DataFrame:
        """Return one row per group and member: ``freq``, score ``fraction``, tier ``clu_category`` and thresholds."""
        tiered = with_tiers(self.histogram.score(self.freq), self.models)
        columns = [
            *(column for column in self.histogram.by if column not in TIERED_COLUMNS),
            *TIERED_COLUMNS,
        ]
        if self.outlier_share is not None:
            columns.append(f"{_is_outlier(self.outlier_share)} AS is_outlier")
        return tiered.selectExpr(*columns)

    def summary(self) -> DataFrame:
        """Return tier thresholds, min/max scores and member counts per fitted group, without scanning member rows."""
        return summarise_tiers(self.histogram, self.models)

    def ranges(
        self, brand: int = PROGRAMME_BRAND, shard: int = PROGRAMME_SHARD
    ) -> DataFrame:
        """Return the summary as range rows. Groups fitted by brand are labelled with their own brand."""
        return to_range_rows(
            self.summary(),
            F.col("brandid") if "brandid" in self.histogram.by else brand,
            shard,
        )

    def status(self) -> DataFrame:
        """Return the tiering status of each group, including the reason if it was skipped."""
        weights = self.histogram.weights
        sizes = self.histogram.sizes
        by = self.histogram.by
        return with_status(
            sizes if by else fill_missing_subjects(sizes, weights.subjects), weights, by
        )

    def totals(self) -> DataFrame:
        """Return the single-row totals report."""
        return format_totals_report(
            self.histogram.sizes.groupBy("classification").agg(
                F.expr("sum(total) AS total")
            )
        )


def segment(
    activity: DataFrame,
    weights: Weights,
    method: str = "optimal",
    by: Sequence[str] = (),
    outlier_share: float | None = None,
    store: Callable[[DataFrame], DataFrame] = materialise,
) -> Segmentation:
    """Score and tier the members of all subjects in ``weights``, with one scan and one shuffle of ``activity``.

    A group with invalid weights, a total of 0 or fewer than five members produces no member rows and
    does not block the other groups.

    Args:
        method: Clustering method: ``optimal``, ``repeatable``, ``restarts`` or ``mllib``.
        by: Grouping columns of ``activity``. Each group gets its own totals, centres and tier thresholds.
        outlier_share: Members above this share of their group's total are tiered but excluded from the fit.
        store: Materialises the member frequencies once and returns the persisted DataFrame.
    """
    if method not in FIT_METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {', '.join(FIT_METHODS)}"
        )
    freq, histogram = scored_population(
        conform_to_schema(activity, ACTIVITY, keep=by), weights, by, store
    )
    points = (
        histogram.points()
        if outlier_share is None
        else _points_without_outliers(histogram, outlier_share)
    )
    return Segmentation(freq, histogram, FIT_METHODS[method](points), outlier_share)


def scored_population(
    activity: DataFrame,
    weights: Weights,
    by: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] = materialise,
) -> tuple[DataFrame, ScoreHistogram]:
    """Return the materialised member frequencies and their histogram, for jobs with member-level output."""
    freq = store(
        aggregate_member_freq(
            apply_weights(activity, weights, keep_unweighable=True), by
        )
    )
    return freq, ScoreHistogram(freq, weights, by)


def score_histogram(
    activity: DataFrame, weights: Weights, by: Sequence[str] = ()
) -> ScoreHistogram:
    """Build the histogram without materialising member frequencies, for jobs that only need aggregates."""
    return ScoreHistogram(
        aggregate_member_freq(apply_weights(activity, weights), by), weights, by
    )


def _is_outlier(max_share: float) -> str:
    return f"try_divide(freq, total) > {float(max_share)!r}d"


def _points_without_outliers(histogram: ScoreHistogram, max_share: float) -> Points:
    inliers = (
        histogram.bins()
        .filter(f"NOT {_is_outlier(max_share)}")
        .withColumn("point", F.expr(SCORE_POINT))
    )
    return Points.of(
        inliers,
        histogram.group,
        dimensions=2,
        members="members",
        min_members=NUM_CLUSTERS,
    )
