"""Catalog and database staging tables for jobs that run on a folder of Parquet files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.publication import Destinations, Sources
from tierline.schemas import RANGE_LOG
from tierline.session import is_local_mode
from tierline.sources.data_folder import DataFolder
from tierline.sources.tables import (
    CatalogTable,
    DatabaseTable,
    ParquetTable,
    Table,
    empty_table,
)
from tierline.workspace import get_scratch_path

JDBC_URL = "spark.tierline.stagingJdbcUrl"


def embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of an in-memory Derby database local to this process."""
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:tierline;create=true"


def create_database_table(spark: SparkSession, name: str, df: DataFrame) -> Table:
    """Create a table from ``df`` in the database configured by ``spark.tierline.stagingJdbcUrl``.

    If the URL is unset, local mode uses the embedded Derby database that ships with Spark.
    Remote executors cannot access it, so a cluster falls back to a Parquet table in its shared folder.
    """
    url = spark.conf.get(JDBC_URL, None) or (
        embedded_database(spark) if is_local_mode(spark) else None
    )
    if url:
        table = DatabaseTable(spark, url, f"{name}_{uuid.uuid4().hex}")
    else:
        table = ParquetTable(spark, get_scratch_path(spark, name), df.schema)
    table.append(df)
    return table


def create_weight_table(data: DataFolder) -> Table:
    """Load the weight settings into a database table.

    The database cannot store NaN or infinity, so they are written as null, which is also an invalid weight.
    """
    settings = data.weight_settings().withColumn(
        "weight", F.expr("if(abs(weight) < double('inf'), weight, NULL)")
    )
    return create_database_table(data.spark, "weight_config", settings)


def create_range_table(spark: SparkSession) -> Table:
    """Create an empty database table for range rows."""
    return create_database_table(spark, "range_log", empty_table(spark, RANGE_LOG))


def create_empty_destinations(spark: SparkSession) -> Destinations:
    return Destinations.under(
        spark, get_scratch_path(spark, "published"), create_range_table(spark)
    )


@contextmanager
def run_sources(data: DataFolder) -> Iterator[Sources]:
    """Yield sources with the folder's activity as a temporary view and its weight settings as a database table."""
    view_name = f"member_activity_{uuid.uuid4().hex}"
    data.spark.read.parquet(data.location("member_activity")).createTempView(view_name)
    try:
        yield Sources(CatalogTable(data.spark, view_name), create_weight_table(data))
    finally:
        data.spark.catalog.dropTempView(view_name)
