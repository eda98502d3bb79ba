"""Compare standard scores with scores from a different scale, different weights or deduplicated activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.histogram import ScoreHistogram
from tierline.operators.scoring import (
    filter_eligible_activity,
    apply_weights,
    with_scores,
)
from tierline.operators.weights import Weights
from tierline.schemas import DELIVERED_ACTIVITY, SUBJECT_MEMBER


def with_high_resolution_scores(
    freq: DataFrame, histogram: ScoreHistogram, average_score: int = 1000
) -> DataFrame:
    """Add ``fine_fraction``, a score whose scale is proportional to the member count.

    At a fixed scale, most scores in a large programme truncate to zero. At ``score_scale``, a member
    with average activity scores about ``average_score`` times the score weight, regardless of programme size.
    """
    return (
        histogram.score(freq)
        .withColumn("score_scale", F.expr(f"group_members * {average_score}"))
        .withColumn(
            "fine_fraction", histogram.weights.score(scale=F.col("score_scale"))
        )
        .select(*SUBJECT_MEMBER, "freq", "fraction", "score_scale", "fine_fraction")
    )


def compare_weights(
    activity: DataFrame, current_weights: Weights, old_weights: Weights
) -> DataFrame:
    """Return each member's current score with ``old_freq`` and ``old_fraction`` computed from ``old_weights``."""
    return _compare_scores(
        apply_weights(activity, current_weights).withColumn(
            "other_value", old_weights.row_value()
        ),
        current_weights,
        old_weights,
        "old",
    )


def compare_deduplicated_scores(activity: DataFrame, weights: Weights) -> DataFrame:
    """Return each member's score with ``distinct_freq`` and ``distinct_fraction`` from deduplicated activity.

    Rows are duplicates if they match on every column except ``load_time``.
    """
    deduplicated = apply_weights(
        filter_eligible_activity(activity).select(DELIVERED_ACTIVITY.names).distinct(),
        weights,
    )
    # Sum the original rows, because multiplying a wide decimal by its duplicate count would lose decimal places.
    combined = apply_weights(activity, weights).unionByName(
        deduplicated.withColumnRenamed("value", "other_value"), allowMissingColumns=True
    )
    return _compare_scores(combined, weights, weights, "distinct")


def _compare_scores(
    weighted: DataFrame, weights: Weights, other_weights: Weights, prefix: str
) -> DataFrame:
    """Score ``value`` and ``other_value`` against their respective totals, with a single shuffle by member."""
    freq = weighted.groupBy(*SUBJECT_MEMBER).agg(
        F.expr("sum(value) AS freq"),
        F.expr(f"CAST(sum(other_value) AS double) AS {prefix}_freq"),
    )
    totals = weighted.groupBy("classification").agg(
        F.expr("sum(value) AS total"), F.expr("sum(other_value) AS other_total")
    )
    return (
        with_scores(freq, totals, weights)
        .withColumn(
            f"{prefix}_fraction", other_weights.score(f"{prefix}_freq", "other_total")
        )
        .select(
            *SUBJECT_MEMBER, "freq", "fraction", f"{prefix}_freq", f"{prefix}_fraction"
        )
        .withColumn("fraction_change", F.expr(f"fraction - {prefix}_fraction"))
    )
