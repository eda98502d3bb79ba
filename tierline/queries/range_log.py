"""Queries on the shared log of tier ranges that all sites publish to."""

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.loading import unpack_range_log
from tierline.plans.maintenance import CurrentRanges
from tierline.sources.data_folder import DataFolder
from tierline.workspace import get_scratch_path


def range_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published range strings into one row per tier, quarantining malformed strings."""
    return unpack_range_log(
        DataFolder(spark, data_dir).range_log(), get_scratch_path(spark, "quarantine")
    )


def current_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest cuts per subject, brand and shard, with the change from the previous cuts."""
    table = CurrentRanges(spark, get_scratch_path(spark, "current-ranges"))
    table.merge_log(DataFolder(spark, data_dir).range_log())
    return table.read().drop("previous_id")
