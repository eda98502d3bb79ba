"""Materialise intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or current_checkpoint_dir
        or _get_temp_dir(sc.master)
    )
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tierline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``rows`` as a Parquet table in the shared directory.

    A checkpoint retains the planner's size estimate, whereas a table reports its actual size. This matters
    for iterative self-joins, where the estimate is squared on every iteration until planning stalls.
    """
    path = get_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_measured(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``rows`` and evaluate the named SQL aggregates over them in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in measures.items()
    ]
    checkpointed_df = materialise(rows.observe(observation, *aggregates))
    return checkpointed_df, observation.get


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = materialise_measured(rows, size="count(*)")
    return checkpointed_df, metrics["size"]
