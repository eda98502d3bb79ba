"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tierline.operators.joins import join_null_safe
from tierline.session import TASK_ROWS
from tierline.workspace import materialise


def with_preceding_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    totals: Mapping[str, str],
    max_group_size: int,
) -> DataFrame:
    """Add a column per entry of ``totals``, summing its SQL expression over the group's preceding rows.

    The first row of a group gets 0. ``order_cols`` must be unique within a group, and
    ``max_group_size`` is an upper bound on the rows per group.

    A window processes a whole group in one task, so it is used on its own only for small groups.
    Larger groups are range-partitioned: each partition sums its own rows, and only the
    partition subtotals are combined in a single task.
    """
    if max_group_size <= TASK_ROWS.of(df.sparkSession):
        return _sum_preceding_rows(df, group_cols, order_cols, totals)

    # Range boundaries are sampled, so materialise to ensure both uses see the same partitions.
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_key = [*group_cols, "_slice"]
    offset_cols = {name: f"_offset_{name}" for name in totals}
    subtotals = partitioned.groupBy(partition_key).agg(
        *(
            F.expr(f"sum({expr}) AS {offset_cols[name]}")
            for name, expr in totals.items()
        )
    )
    offsets = _sum_preceding_rows(
        subtotals, group_cols, ["_slice"], {name: name for name in offset_cols.values()}
    )
    local_totals = _sum_preceding_rows(partitioned, partition_key, order_cols, totals)
    return (
        join_null_safe(local_totals, offsets, partition_key)
        .withColumns(
            {
                name: add_preserving_scale(local_totals, name, offset_cols[name])
                for name in totals
            }
        )
        .drop("_slice", *offset_cols.values())
    )


def add_preserving_scale(df: DataFrame, left_col: str, right_col: str) -> Column:
    """Add two columns of the same type. A plain ``+`` would lose a digit of scale on maximum-precision decimals."""
    data_type = df.schema[left_col].dataType
    if isinstance(data_type, DecimalType):
        data_type = DecimalType(37, data_type.scale)
    return F.col(left_col).cast(data_type) + F.col(right_col).cast(data_type)


def _sum_preceding_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    totals: Mapping[str, str],
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.coalesce(F.expr(f"sum({expr})").over(window), F.lit(0))
            for name, expr in totals.items()
        }
    )
