"""Base classes for streaming jobs: the job directory, query startup and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierline.operators.weights import Weights
from tierline.session import SHUFFLE_PARTITIONS, session_settings
from tierline.sources.files import Folder

# Per-member or per-activity state outgrows the heap, so store it on disk in RocksDB.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Per-subject or per-day state is pre-aggregated before the shuffle, and each partition writes a file per batch.
SMALL_STATE_CONF = {SHUFFLE_PARTITIONS: "4"}


class StreamingJob(ABC):
    """A streaming transformation with exactly-once micro-batch writes.

    After a failure, Spark replays the last batch with the same ID, so :meth:`write_batch` must
    be idempotent until :meth:`is_written` reports the batch as complete.

    Attributes:
        reads: The columns required from the input stream.
        settings: The session settings applied to the job's query.
    """

    reads: Sequence[str]
    settings: Mapping[str, str] = {}
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformation to the input stream."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch to the job's tables."""

    @abstractmethod
    def is_written(self, batch_id: int) -> bool:
        """Return whether :meth:`write_batch` is known to have completed for this batch."""

    def after_batch(self, batch_id: int) -> None:
        """Update outputs derived from the written rows. Also runs for replayed batches."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as ``"5 minutes"``. If omitted, process available data and stop.

        ``partitions`` sets the partition count for large state and defaults to the session's shuffle
        partitions. It cannot be changed after the first start.
        """
        writer = (
            self.transform(stream.select(*self.reads))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._write_once)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        partition_settings = {SHUFFLE_PARTITIONS: partitions} if partitions else {}
        with session_settings(
            stream.sparkSession, {**partition_settings, **self.settings}
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, partitions=partitions).awaitTermination()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_written(batch_id):
            # Write to the no-op sink, because the state store only advances when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write_batch(batch_df, batch_id)
        self.after_batch(batch_id)


class WeightedStreamingJob(StreamingJob):
    """A streaming job whose state holds weighted sums.

    The sums are only valid for one set of weights, so the weights are persisted in the job directory
    on the first start. Restarts use the persisted values instead of the ones passed in.
    """

    def __init__(self, spark: SparkSession, folder: str, weights: Weights):
        super().__init__(spark, folder)
        job_dir = Folder(spark, self.folder)
        if not job_dir.exists("weights.json"):
            job_dir.write_text("weights.json", weights.to_json())
        self.weights = Weights.from_json(
            job_dir.read_text("weights.json"), weights.subjects
        )
