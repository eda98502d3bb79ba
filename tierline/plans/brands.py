"""Assign tiers within each brand, using one model per brand and subject."""

from pyspark.sql import DataFrame

from tierline.functions.scores import member_hash
from tierline.operators.weights import Weights
from tierline.plans.segmentation import segment
from tierline.schemas import RANGES
from tierline.session import partitions_for
from tierline.sources.tables import Table, partition_overwrite_writer


def publish_brand_tiers(
    activity: DataFrame, weights: Weights, members_path: str, ranges_table: Table
) -> DataFrame:
    """Tier each brand independently, publish the result and return the member rows.

    Members are written as Parquet under ``classification=N/brandid=M``, overwriting the partitions of
    the fitted groups. One range row per fitted group, labelled with its brand, is appended to ``ranges_table``.
    """
    segmentation = segment(activity, weights, by=["brandid"])
    members = segmentation.members()
    partition_cols = ("classification", "brandid")
    # Range partitioning on the member hash keeps a small brand in one file and spreads a large one over many tasks.
    num_partitions = partitions_for(
        activity.sparkSession, segmentation.histogram.member_count
    )
    partition_overwrite_writer(
        members.repartitionByRange(num_partitions, *partition_cols, member_hash()),
        *partition_cols
    ).parquet(members_path)
    ranges_table.append(segmentation.ranges().select(RANGES.names))
    return members
