"""The single-line text report of subject totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierline.sources.files import Folder

_FILE_NAME = "totals.txt"


@dataclass(frozen=True)
class TotalsFile:
    """Reads and writes the report at ``folder/totals/totals.txt``. Nothing else in ``folder`` is modified."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/totals"

    def replace(self, report: DataFrame) -> None:
        """Write the ``value`` of the single-row ``report``, keeping the old file until the new one is complete."""
        (row,) = report.select("value").collect()
        Folder(self.spark, self.path).replace_text(_FILE_NAME, f"{row.value}\n")

    def read(self) -> DataFrame:
        """Read the report into a ``value`` column, one row per line."""
        return self.spark.read.text(f"{self.path}/{_FILE_NAME}")
