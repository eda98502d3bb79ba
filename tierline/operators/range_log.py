"""Parsing and querying the append-only log of published tier ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.ranges import parse_range_string
from tierline.schemas import BIGINT, INT, schema_of
from tierline.subjects import PROGRAMME_BRAND, PROGRAMME_SHARD, SUBJECTS, TIERS

RANGE_KEYS = ("acttype", "brandid", "shardingid")
CURRENT_RANGES = schema_of(
    **dict.fromkeys(RANGE_KEYS, INT),
    **dict.fromkeys(
        [
            "id",
            "low_cut",
            "high_cut",
            "members",
            "low_shift",
            "high_shift",
            "previous_id",
        ],
        BIGINT,
    ),
)


def parse_ranges(log_df: DataFrame) -> DataFrame:
    """Parse each range string into nine ``numbers``, flagging it ``well_formed`` if it has three contiguous segments."""
    # Exploding a one-element array prevents downstream filters from re-parsing the string for each reference.
    parsed = log_df.withColumn(
        "numbers", F.explode(F.array(parse_range_string("rang")))
    )
    return parsed.withColumn(
        "well_formed",
        F.expr("(numbers[1] = numbers[3] AND numbers[4] = numbers[6]) IS TRUE"),
    )


def unpack_ranges(log_df: DataFrame) -> DataFrame:
    """Unpivot each well-formed log row into three rows, one per ``tier``, with ``low``, ``high`` and ``members``."""
    segments = ", ".join(
        f"{tier}, numbers[{3 * index}], numbers[{3 * index + 1}], numbers[{3 * index + 2}]"
        for index, tier in enumerate(TIERS)
    )
    return (
        parse_ranges(log_df)
        .filter("well_formed")
        .selectExpr(
            "id",
            *RANGE_KEYS,
            f"stack({len(TIERS)}, {segments}) AS (tier, low, high, members)",
        )
        .select("id", "tier", *RANGE_KEYS, "low", "high", "members")
    )


def malformed_ranges(log_df: DataFrame) -> DataFrame:
    """Return the log rows whose range string is null or malformed."""
    return parse_ranges(log_df).filter("NOT well_formed").select(log_df.columns)


def get_latest_ranges(
    log_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest well-formed cut points per range key and their change from the previous entry.

    ``existing_df`` is a previous result of this function. It tracks the two latest ids per key, so
    merging log rows into it is idempotent and order-independent.
    """
    entries = (
        parse_ranges(log_df)
        .filter("well_formed")
        .selectExpr(
            *RANGE_KEYS,
            "id",
            "numbers[3] AS low_cut",
            "numbers[4] AS high_cut",
            "numbers[2] + numbers[5] + numbers[8] AS members",
        )
    )
    if existing_df is not None:
        unpivot_expr = """stack(2,
            id, low_cut, high_cut, members,
            previous_id, low_cut - low_shift, high_cut - high_shift, NULL
        ) AS (id, low_cut, high_cut, members)"""
        entries = entries.unionByName(
            existing_df.selectExpr(*RANGE_KEYS, unpivot_expr).filter("id IS NOT NULL")
        )

    # Spark also applies the rank limit before the shuffle, so even a hot key shuffles only two ids per task.
    recency_window = Window.partitionBy(*RANGE_KEYS).orderBy(F.desc("id"))
    return (
        entries.withColumn("age", F.dense_rank().over(recency_window))
        .filter("age <= 2")
        .groupBy(*RANGE_KEYS)
        .agg(
            *(
                F.expr(f"max(if(age = 1, {name}, NULL)) AS {name}")
                for name in ("id", "low_cut", "high_cut", "members")
            ),
            *(
                F.expr(f"max(if(age = 2, {name}, NULL)) AS previous_{name}")
                for name in ("id", "low_cut", "high_cut")
            ),
        )
        .withColumns(
            {
                f"{bound}_shift": F.expr(f"{bound}_cut - previous_{bound}_cut")
                for bound in ("low", "high")
            }
        )
        .select(CURRENT_RANGES.names)
    )


def published_cuts(
    log_df: DataFrame, brand_id: int = PROGRAMME_BRAND, shard_id: int = PROGRAMME_SHARD
) -> DataFrame:
    """Return the latest cut points published for a brand and shard, at most one row per ``classification``."""
    subject_ids = ", ".join(str(subject.id) for subject in SUBJECTS)
    publisher_df = log_df.filter(
        f"brandid = {brand_id:d} AND shardingid = {shard_id:d} AND acttype IN ({subject_ids})"
    )
    return get_latest_ranges(publisher_df).selectExpr(
        "acttype AS classification", "low_cut", "high_cut"
    )
