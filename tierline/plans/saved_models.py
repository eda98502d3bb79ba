"""Persistence of fitted cluster centres for reuse across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.clustering import CENTRES, Models, Points, refit
from tierline.operators.joins import join_lookup
from tierline.operators.tiers import TIERED_COLUMNS, with_tiers
from tierline.schemas import INT, schema_of
from tierline.sources.tables import ParquetTable

SAVED_CENTRES = schema_of(classification=INT, centres=CENTRES)


class ModelStore:
    """Parquet-backed store of each subject's ``(freq, fraction)`` cluster centres."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path, SAVED_CENTRES)

    def save(self, models: Models) -> None:
        """Overwrite the centres of the subjects in ``models`` (one fit each). Other partitions are unchanged."""
        self._table.replace_partitions(
            models.rows.select(SAVED_CENTRES.names), "classification"
        )

    def load(self) -> Models:
        return Models.of(
            self._table.read().withColumn("fit", F.lit(0)),
            ["classification"],
            dimensions=2,
        )

    def tier(self, scores: DataFrame) -> DataFrame:
        """Assign tiers to scored members from the saved centres, without refitting. Subjects with none are dropped."""
        return with_tiers(scores, self.load()).select(*TIERED_COLUMNS)

    def warm_start(self, points: Points) -> DataFrame:
        """Refit from the saved centres and return one row per cluster with ``centre``, ``members`` and ``previous``."""
        saved = self.load()
        previous = saved.centres().withColumnRenamed("centre", "previous")
        return join_lookup(
            refit(points, saved).profile(points),
            previous,
            [*saved.key, "cluster"],
            saved.size * saved.k,
        )
