"""Derive cut points, tiers and run summaries from fitted cluster centres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.ranges import format_range_string
from tierline.functions.scores import score_bounds, tier_member_counts, assign_tier
from tierline.operators.clustering import Models
from tierline.operators.histogram import ScoreHistogram
from tierline.operators.joins import join_lookup
from tierline.schemas import MEMBER, TIERS_WITH_CUTS
from tierline.subjects import (
    CUT_POSITIONS,
    PROGRAMME_BRAND,
    PROGRAMME_SHARD,
    REPORT_ORDER,
    REPORT_SEPARATOR,
    SUBJECTS,
    TIERS,
)

CUTS = ("low_cut", "high_cut")
TIERED_COLUMNS = tuple(TIERS_WITH_CUTS.names)


def cut_points(models: Models) -> DataFrame:
    """Return each model's ``low_cut`` and ``high_cut``, the untruncated scores of two of its cluster centres."""
    sorted_scores = "array_sort(transform(centres, centre -> centre[1]))"
    cut_exprs = [
        f"element_at({sorted_scores}, {position}) AS {cut}"
        for cut, position in zip(CUTS, CUT_POSITIONS)
    ]
    return models.rows.selectExpr(*models.key, *cut_exprs)


def with_tiers(scores: DataFrame, models: Models) -> DataFrame:
    """Add the group's cut points and the tier, ``clu_category``, to each row. Groups without a model are dropped.

    Tiers differ from clusters: cut points are cluster centres, so each one splits a cluster.
    """
    return join_lookup(
        scores, cut_points(models), models.group, models.size
    ).withColumn("clu_category", assign_tier())


def with_tiers_from_cuts(scores: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign tiers from ``cuts`` (at most one row per subject). Subjects without cut points get null tiers."""
    return join_lookup(
        scores, cuts, ["classification"], len(SUBJECTS), "left"
    ).withColumn("clu_category", assign_tier())


def summarise_tiers(histogram: ScoreHistogram, models: Models) -> DataFrame:
    """Return each fitted group's cut points, score bounds and member count per tier (0 for an empty tier)."""
    tiered = with_tiers(histogram.bins(), models)
    return tiered.groupBy(*histogram.group, *CUTS).agg(
        *score_bounds(), *tier_member_counts("members")
    )


def to_range_rows(
    summary: DataFrame,
    brand: int | Column = PROGRAMME_BRAND,
    shard: int = PROGRAMME_SHARD,
) -> DataFrame:
    """Convert a tier summary to the range table schema, appending the bounds as separate columns.

    In the range table, ``acttype`` holds the subject, not an activity code.
    """
    return summary.select(
        F.expr("classification AS acttype"),
        F.lit(brand).alias("brandid"),
        F.lit(shard).alias("shardingid"),
        format_range_string("minimum", *CUTS, "maximum", "n1", "n2", "n3").alias(
            "rang"
        ),
        "maximum",
        "minimum",
        *CUTS,
    )


def format_totals_report(totals: DataFrame) -> DataFrame:
    """Return exactly one row with each subject's scaled total, plus all totals as a delimited string in ``value``.

    A subject without a total gets an empty field.
    """
    total_exprs = [
        F.expr(
            f"max(if(classification = {subject.id}, total, NULL)) * {subject.report_factor} AS {subject.name}"
        )
        for subject in REPORT_ORDER
    ]
    fields = [
        f"if({subject.name} IS NULL, '', format_string('%.4f', {subject.name}))"
        for subject in REPORT_ORDER
    ]
    return totals.agg(*total_exprs).withColumn(
        "value", F.expr(f"concat_ws('{REPORT_SEPARATOR}', {', '.join(fields)})")
    )


def engagement_profiles(tiered: DataFrame) -> DataFrame:
    """Pivot to one row per member with a score and tier per subject, null where the member has no row."""
    pivot_exprs = [
        F.expr(
            f"max(if(classification = {subject.id}, {column}, NULL)) AS {subject.name}_{suffix}"
        )
        for subject in SUBJECTS
        for column, suffix in (("fraction", "score"), ("clu_category", "tier"))
    ]
    return tiered.groupBy(*MEMBER).agg(
        *pivot_exprs,
        F.expr("CAST(count(*) AS int) AS subjects"),
        F.expr(f"CAST(count_if(clu_category = {TIERS[-1]}) AS int) AS high_tiers"),
    )


def tier_mix(tiered: DataFrame) -> DataFrame:
    """Count members per tier at brand, company and subject ``level``.

    The subtotals are rolled up from the brand rows, so each member is aggregated only once.
    """
    brand_stats = tiered.groupBy("classification", "copid", "brandid").agg(
        *tier_member_counts(), F.expr("sum(freq) AS freq"), *score_bounds()
    )
    group_cols = ["classification", "copid", "brandid"]
    sum_cols = ["n1", "n2", "n3", "freq"]
    return (
        brand_stats.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'brand' WHEN 1 THEN 'company' ELSE 'subject' END AS level"
            ),
            *(F.expr(f"sum({column}) AS {column}") for column in sum_cols),
            F.expr("min(minimum) AS minimum"),
            F.expr("max(maximum) AS maximum"),
        )
        .select(
            "classification",
            "level",
            "copid",
            "brandid",
            *sum_cols,
            "minimum",
            "maximum",
        )
    )
