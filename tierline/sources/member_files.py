"""File storage for member rows: staged as Parquet, published as UTF-8 CSV with a header, partitioned by subject."""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tierline.schemas import MEMBER_TIERS
from tierline.sources.files import Folder
from tierline.sources.tables import (
    append_writer,
    empty_table,
    partition_overwrite_writer,
)

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing spaces are literal.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Names can contain line breaks, so the files are not splittable and must stay small.
_WRITE_OPTIONS = {**_PRESERVE_WHITESPACE_OPTIONS, "maxRecordsPerFile": 2_000_000}
_FILE_PATH_EXPR = "_metadata.file_path AS file"


class MemberStore(Protocol):
    """A directory of member data whose files can be rewritten individually."""

    spark: SparkSession
    path: str

    def read_with_files(self) -> DataFrame:
        """Read all rows, with the source file URI in the ``file`` column."""

    def save(self, writer: DataFrameWriter, path: str) -> None:
        """Write rows to another directory in this store's format."""


@dataclass(frozen=True)
class StagedMembers:
    """Member frequencies that a run has staged for publishing."""

    spark: SparkSession
    path: str

    def read_with_files(self) -> DataFrame:
        return self.spark.read.parquet(self.path).selectExpr("*", _FILE_PATH_EXPR)

    def save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)


@dataclass(frozen=True)
class MemberFiles:
    """A directory of CSV files that round-trip losslessly: null is an empty field, an empty string is ``""``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the rows for all subjects."""
        if not Folder(self.spark, self.path).exists():
            return empty_table(self.spark, MEMBER_TIERS)
        return self.read_with_files().drop("file")

    def read_with_files(self) -> DataFrame:
        # Spark parses both empty fields and `nullValue` as null, so use a sentinel that no name will match.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        return (
            reader.schema(MEMBER_TIERS)
            .csv(self.path)
            .selectExpr(*MEMBER_TIERS.names, _FILE_PATH_EXPR)
        )

    def save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**_PRESERVE_WHITESPACE_OPTIONS).csv(path)

    @staticmethod
    def _by_subject(members: DataFrame) -> DataFrame:
        # Partition on a copy: Spark omits partition columns from the files, which must contain all eight columns.
        return members.selectExpr(*MEMBER_TIERS.names, "classification AS subject")


class Snapshots(MemberFiles):
    """The latest member snapshot for each subject, partitioned as ``subject=N``."""

    def replace(self, members: DataFrame) -> None:
        """Overwrite the snapshots for the subjects in ``members``, leaving other subjects unchanged."""
        partition_overwrite_writer(self._by_subject(members), "subject").options(
            **_WRITE_OPTIONS
        ).csv(self.path)


class History(MemberFiles):
    """Member rows from every run, partitioned as ``subject=N/run=ID``."""

    def append(self, members: DataFrame, run_id: str) -> None:
        """Append a run as new files, creating a subject's history if it does not exist."""
        append_writer(self._by_run(members, run_id), "subject", "run").options(
            **_WRITE_OPTIONS
        ).csv(self.path)

    def rewrite_run(self, members: DataFrame, run_id: str) -> None:
        """Overwrite a run's partitions, replacing any partial output from an interrupted append."""
        partition_overwrite_writer(
            self._by_run(members, run_id), "subject", "run"
        ).options(**_WRITE_OPTIONS).csv(self.path)

    def _by_run(self, members: DataFrame, run_id: str) -> DataFrame:
        return self._by_subject(members).withColumn("run", F.lit(run_id))
