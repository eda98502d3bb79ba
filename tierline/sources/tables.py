"""A common read and append interface for catalog, JDBC and Parquet tables."""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline.sources.files import Folder


class Table(Protocol):
    """The table interface that jobs depend on."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones, creating the table if it does not exist."""


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session catalog, such as a Hive table."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        if self.spark.catalog.tableExists(self.name):
            df.to(self.read().schema).write.insertInto(self.name)
        else:
            df.write.saveAsTable(self.name)


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC. ``properties`` holds the credentials and any Spark JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.name, properties=dict(self.properties)
        )

    def append(self, df: DataFrame) -> None:
        """Insert only the columns in ``df``, so the database generates any ID. Uses one transaction per partition."""
        df.write.jdbc(
            self.url, self.name, mode="append", properties=dict(self.properties)
        )


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files. If a schema is given, a missing directory reads as an empty DataFrame."""

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def read(self) -> DataFrame:
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        if not Folder(self.spark, self.path).exists():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        append_writer(df).parquet(self.path)

    def put_partition(self, df: DataFrame, column: str, value: object) -> None:
        """Write ``df`` as the partition ``column=value``, overwriting that partition if it exists."""
        partition = f"{column}={value}"
        mode = (
            "overwrite" if Folder(self.spark, self.path).exists(partition) else "append"
        )
        df.drop(column).write.parquet(f"{self.path}/{partition}", mode=mode)

    def replace_partitions(self, df: DataFrame, *partition_by: str) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        partition_overwrite_writer(df, *partition_by).parquet(self.path)


def append_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own files.

    Appends to a path normally share one staging directory and also commit any files left by a failed job.
    A random attempt ID gives this writer a separate staging directory.
    """
    attempt_id = secrets.randbits(30) + 1
    return (
        df.write.partitionBy(*partition_by)
        .mode("append")
        .option("mapreduce.job.application.attempt.id", attempt_id)
    )


def partition_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``, making reruns idempotent."""
    return (
        df.write.partitionBy(*partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    columns = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def small_table(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
