"""Spark session creation and runtime configuration helpers."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size limit for a fast path. Larger inputs fall back to a fully distributed plan."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = SizeThreshold("spark.tierline.broadcastRows", 250_000)
# Maximum number of pre-aggregated rows per group that a single task may cluster or sort.
TASK_ROWS = SizeThreshold("spark.tierline.taskRows", 200_000)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates more classes than the default codegen cache holds, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Prevents one thread from saving another thread's temporary override as the value to restore.
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. ``spark-submit`` sets ``master`` itself."""
    builder = SparkSession.builder.appName("tierline").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for a shuffle Spark cannot coalesce, capped at the session's shuffle partitions."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // TASK_ROWS.of(spark)
    )
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS)), target_partitions)


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Request garbage collection on the executors, using one task per core, to release unused heap.

    The JVM otherwise retains all memory used by earlier jobs, leaving less for its Python workers.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.range(cores, numPartitions=cores).select(
        F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    ).collect()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
