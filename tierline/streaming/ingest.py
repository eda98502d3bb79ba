"""Streaming ingestion jobs that load delivered files and deduplicate redelivered rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.loading import DeliveryStore
from tierline.schemas import DELIVERED_ACTIVITY, FILE_LINES, conform_to_schema
from tierline.sources.keyed_table import StreamTable
from tierline.sources.tables import ParquetTable
from tierline.streaming.job import LARGE_STATE_CONF, StreamingJob


class FileIngestStream(StreamingJob):
    """Loads raw lines into a typed table, quarantines invalid ones and maintains a per-file ledger."""

    reads = FILE_LINES.names
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = DeliveryStore(spark, self.folder, StreamTable)

    def transform(self, stream: DataFrame) -> DataFrame:
        return conform_to_schema(stream, FILE_LINES)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load_batch(batch_df, f"stream-{batch_id}")

    def is_written(self, batch_id: int) -> bool:
        return self.store.ledger.has_applied(f"stream-{batch_id}")

    def result(self) -> DataFrame:
        return self.store.ledger.read()


class DeduplicationStream(StreamingJob):
    """Appends the first occurrence of each activity to a table and drops duplicates, however late they arrive.

    Rows are duplicates if they match on every column except ``load_time``.
    """

    reads = DELIVERED_ACTIVITY.names
    settings = LARGE_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.activity = ParquetTable(
            spark, f"{self.folder}/activity", DELIVERED_ACTIVITY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # A streaming `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial
        # aggregation combines them before the shuffle. In a stream, `current_timestamp` is the micro-batch
        # timestamp, so an activity is new if and only if all its occurrences share the same timestamp.
        return (
            stream.withColumn("seen", F.current_timestamp())
            .groupBy(DELIVERED_ACTIVITY.names)
            .agg(F.expr("min(seen) = max(seen) AS is_new"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.activity.put_partition(
            batch_df.filter("is_new").drop("is_new"), "batch", batch_id
        )

    def is_written(self, batch_id: int) -> bool:
        return False

    def result(self) -> DataFrame:
        return self.activity.read()
