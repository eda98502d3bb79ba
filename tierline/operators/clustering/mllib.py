"""K-means fitting with MLlib, for comparison with existing MLlib models."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tierline.operators.clustering.fitting import MAX_ITERATIONS, RESTARTS, refit
from tierline.operators.clustering.models import CENTRES, Models
from tierline.operators.clustering.points import Points
from tierline.schemas import INT, schema_of
from tierline.subjects import NUM_CLUSTERS, SUBJECTS
from tierline.workspace import materialise


def fit_mllib(
    points: Points, k: int = NUM_CLUSTERS, restarts: int = RESTARTS, seed: int = 0
) -> Models:
    """Run MLlib k-means with several restarts and keep each group's lowest-cost model.

    MLlib fits one group at a time, so use this only for subject-level groups. It can return too few
    centres and means with last-digit rounding errors; refitting from its result corrects both.
    """
    if points.groups > len(SUBJECTS):
        raise ValueError(
            "MLlib fits one group at a time; choose another method for many groups"
        )
    group_keys = points.rows.select(*points.group).distinct()
    kmeans = KMeans(weightCol="members", k=k, maxIter=MAX_ITERATIONS)
    initial_models = []
    for key in group_keys.collect():
        group_df = points.rows
        for column in points.group:
            group_df = group_df.filter(F.col(column).eqNullSafe(key[column]))
        vectors = materialise(
            group_df.select(array_to_vector("point").alias("features"), "members")
        )
        fits = (
            kmeans.setSeed(seed + restart).fit(vectors) for restart in range(restarts)
        )
        centres = [
            centre.tolist()
            for centre in min(
                fits, key=lambda fit: fit.summary.trainingCost
            ).clusterCenters()
        ]
        initial_models.append((*key, 0, centres + centres[-1:] * (k - len(centres))))
    df = group_keys.sparkSession.createDataFrame(
        initial_models, schema_of(group_keys.schema, fit=INT, centres=CENTRES)
    )
    return refit(
        points, Models(df, points.group, points.dimensions, len(initial_models), k)
    )
