"""Joins that handle null and skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import BROADCAST_ROWS, TASK_ROWS
from tierline.workspace import materialise

# Caps both the number of salted keys and the buckets per key. When a cap is reached, each remaining
# key or capped bucket holds at most 1 / _MAX_SALT_BUCKETS of the rows.
_MAX_SALT_BUCKETS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    key_rows: str | None = None,
) -> DataFrame:
    """Join a lookup table to a large DataFrame while avoiding skew on the join keys.

    ``max_lookup_rows`` is a row count or guaranteed upper bound for ``lookup_df``. Within the
    broadcast threshold ``df`` is not shuffled; above it, hot keys are salted.
    """
    if max_lookup_rows <= BROADCAST_ROWS.of(df.sparkSession):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how, key_rows)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_rows: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys by row count and replicating only their lookup rows.

    If ``lookup_df`` has one row per key and a column holding that key's row count in ``df``,
    pass the column name as ``key_rows`` to skip the counting pass.
    """
    if key_rows:
        key_counts = lookup_df.select(*keys, F.col(key_rows).alias("_rows"))
    else:
        key_counts = df.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    buckets_expr = f"least(ceil(_rows / {TASK_ROWS.of(df.sparkSession)}), {_MAX_SALT_BUCKETS}) AS _parts"
    bucket_counts = key_counts.select(*keys, F.expr(buckets_expr)).filter("_parts > 1")
    hot_keys = F.broadcast(
        materialise(bucket_counts.orderBy(F.desc("_parts")).limit(_MAX_SALT_BUCKETS))
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            join_null_safe(side_df, hot_keys, keys, "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_parts")
        )

    # Derive the salt from a row hash so it is deterministic across task retries.
    salted_df = add_salt(df, "pmod(xxhash64(*), coalesce(_parts, 1))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_parts, 1) - 1))")
    return join_null_safe(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
