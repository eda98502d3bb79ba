"""Named views for people who would rather write SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.scoring import apply_weights
from tierline.operators.weights import Weights

ACTIVITY_VIEW = "activity"
WEIGHTED_VIEW = "weighted_activity"


def register_activity_views(activity: DataFrame, weights: Weights) -> None:
    """Offer the input as ``activity``, and its counted rows with subject and value as ``weighted_activity``."""
    activity.createOrReplaceTempView(ACTIVITY_VIEW)
    weighted = apply_weights(activity, weights).withColumn(
        "value", F.expr("CAST(value AS double)")
    )
    weighted.createOrReplaceTempView(WEIGHTED_VIEW)
