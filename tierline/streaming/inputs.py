"""Streaming file sources, and a helper to replay a stored table as a file stream."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tierline.schemas import TIMED_ACTIVITY
from tierline.sources.files import Folder

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def _file_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = TIMED_ACTIVITY,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, reading about ``batch_bytes`` per micro-batch."""
    return _file_reader(spark, batch_bytes).schema(schema).parquet(folder)


def text_line_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of text files recursively from ``folder``. ``line_id`` is always null."""
    lines = _file_reader(spark, batch_bytes).text(folder, lineSep="\n")
    return lines.selectExpr(
        "CAST(NULL AS bigint) AS line_id",
        "_metadata.file_path AS file_name",
        "value AS line",
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    columns: Sequence[str],
    folder: str,
    num_deliveries: int = 3,
    size: Observation | None = None,
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream, to backfill a new job or test it on known data.

    Rows are split into ``num_deliveries`` equal-width ranges of ``arrival_col``, a time or an increasing number.
    Each iteration publishes the next delivery under ``folder`` and yields a stream of all deliveries so far.
    From the first iteration on, ``size`` reports the table's total row count as its ``rows`` metric.
    """
    spark = df.sparkSession
    replay_dir = Folder(df.sparkSession, folder)
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival is None:
        return
    arrival_type = df.schema[arrival_col].dataType.simpleString()
    bounds = [
        min_arrival + (max_arrival - min_arrival) * index // num_deliveries
        for index in range(1, num_deliveries)
    ]
    delivery_expr = " + ".join(
        [
            "0",
            *(
                f"if({arrival_col} > CAST('{end}' AS {arrival_type}), 1, 0)"
                for end in bounds
            ),
        ]
    )
    replay_df = df.select(*columns, F.expr(f"{delivery_expr} AS delivery"))
    replay_df = replay_df.observe(size or Observation(), F.expr("count(*) AS rows"))
    # Each delivery has only a few files, so use small row groups to split each file across many tasks.
    replay_df.write.partitionBy("delivery").option(
        "parquet.block.size", 4 * 2**20
    ).parquet(f"{replay_dir.path}/waiting")

    for index in range(num_deliveries):
        if replay_dir.exists(f"waiting/delivery={index}"):
            replay_dir.move(f"waiting/delivery={index}", f"arrived/{index}")
            yield parquet_stream(
                spark, f"{replay_dir.path}/arrived", replay_df.drop("delivery").schema
            )
