"""Reader for an export of the programme's tables, with one Parquet file or directory per table."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline import schemas
from tierline.operators.weights import Weights
from tierline.subjects import SUBJECTS, Subject


@dataclass(frozen=True)
class DataFolder:
    """Reads ``<path>/<table>.parquet`` and validates each table's schema."""

    spark: SparkSession
    path: str

    def location(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return schemas.conform_to_schema(
            self.spark.read.parquet(self.location(table_name)), schema
        )

    def activity(self) -> DataFrame:
        """Read the member, ``acttype`` and ``count`` columns of the activity table."""
        return self._read("member_activity", schemas.ACTIVITY)

    def timed_activity(self) -> DataFrame:
        """Read the activity table, including event time and load time."""
        return self._read("member_activity", schemas.TIMED_ACTIVITY)

    def weight_settings(self) -> DataFrame:
        return self._read("weight_config", schemas.WEIGHT_SETTINGS)

    def weights(self, subjects: Iterable[Subject] = SUBJECTS) -> Weights:
        """Load the current weights for ``subjects``."""
        return Weights.from_settings(self.weight_settings(), subjects)

    def delivered_lines(self) -> DataFrame:
        """Read the raw lines of activity files awaiting ingestion."""
        return self._read("activity_drops", schemas.FILE_LINES)

    def tier_history(self) -> DataFrame:
        """Read the member rows from previous runs."""
        return self._read("tier_history", schemas.TIER_HISTORY)

    def history_lines(self) -> DataFrame:
        """Read the raw records of the legacy CSV files that runs were appended to."""
        return self._read("history_lines", schemas.FILE_LINES)

    def range_log(self) -> DataFrame:
        """Read the tier summaries published by all sites."""
        return self._read("range_log", schemas.RANGE_LOG)
