"""Engagement personas, derived by clustering members across all four subjects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering import Points, fit_best_of_restarts
from tierline.schemas import MEMBER
from tierline.subjects import NUM_CLUSTERS, SUBJECTS
from tierline.workspace import materialise


def engagement_features(weighted_df: DataFrame) -> DataFrame:
    """Build each member's ``features`` vector: ln(1 + freq) per subject, or 0 if freq is missing or negative."""
    feature_exprs = [
        f"ln(1 + greatest(CAST(sum(if(classification = {subject.id}, value, NULL)) AS double), 0d))"
        for subject in SUBJECTS
    ]
    return weighted_df.groupBy(*MEMBER).agg(
        F.expr(f"array({', '.join(feature_exprs)}) AS features")
    )


def find_personas(
    features: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Assign each member to the nearest of ``k`` fitted centres, adding ``persona`` and ``centre``.

    Initial centres are sampled from all distinct points, and every restart runs to convergence:
    locally within tasks for small inputs, and otherwise in distributed passes shared by all restarts.
    """
    members = materialise(
        features.selectExpr(*MEMBER, "features AS point", "0 AS programme")
    )
    models = fit_best_of_restarts(
        Points.of(members, ["programme"], len(SUBJECTS)), k, seed=seed
    )
    return models.assign(members).selectExpr(
        *MEMBER, "point AS features", "cluster AS persona", "centre"
    )
