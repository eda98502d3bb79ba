"""Ranks and cumulative shares, computed from per-value counts to avoid sorting member rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.histogram import ScoreHistogram
from tierline.operators.joins import join_lookup
from tierline.operators.ordered import add_preserving_scale, with_preceding_totals
from tierline.operators.scoring import aggregate_member_freq, with_scores
from tierline.operators.weights import Weights
from tierline.schemas import MEMBER, SUBJECT_MEMBER
from tierline.subjects import REVIEW
from tierline.workspace import materialise, materialise_and_count

# The two activity codes of the review subject.
ORDER_REVIEW, REFERRAL = 9, 11


def score_first_members(weighted_df: DataFrame, weights: Weights) -> DataFrame:
    """Score each subject's first member, ordered by member key with nulls last.

    One pass finds those keys and the totals, and a second sums only their rows, avoiding a full shuffle by member.
    """
    sort_key = ", ".join(f"{column} IS NULL, {column}" for column in MEMBER)
    first_keys = weighted_df.groupBy("classification").agg(
        F.expr(f"min(struct({sort_key})) AS first"),
        F.expr("CAST(sum(value) AS double) AS total"),
    )
    first_keys = materialise(
        first_keys.select(
            "classification", *(f"first.{column}" for column in MEMBER), "total"
        )
    )
    member_freq = aggregate_member_freq(
        join_lookup(
            weighted_df, first_keys, SUBJECT_MEMBER, len(weights.subjects), "semi"
        )
    )
    return with_scores(member_freq, first_keys.drop(*MEMBER), weights).select(
        *SUBJECT_MEMBER, "freq", "fraction"
    )


def rank_members(member_freq: DataFrame, histogram: ScoreHistogram) -> DataFrame:
    """Compute each member's ``score_rank`` in the subject and the ``top_share`` of members ranked equal or higher.

    Members are ranked by score, then ``freq``, both descending. Ties share a rank and leave a gap after it.
    """
    order_cols = [F.desc("fraction"), F.desc("freq")]
    bins = with_preceding_totals(
        histogram.bins(),
        histogram.group,
        order_cols,
        {"ahead": "members"},
        histogram.largest_group,
    )
    ranks = bins.selectExpr(
        *histogram.group,
        "freq",
        "fraction",
        "ahead + 1 AS score_rank",
        "(ahead + members) / group_members AS top_share",
    )
    key_cols = list(dict.fromkeys([*histogram.by, *SUBJECT_MEMBER]))
    members = member_freq.selectExpr(*key_cols, "CAST(freq AS double) AS freq")
    return join_lookup(members, ranks, [*histogram.group, "freq"], histogram.bin_count)


def cumulative_scores(histogram: ScoreHistogram) -> DataFrame:
    """Return one row per group and score, with the cumulative shares of members and activity at or below it."""
    scores = (
        histogram.bins()
        .groupBy(*histogram.group, "fraction", "group_members", "total")
        .agg(F.expr("sum(members) AS members"), F.expr("sum(freq_sum) AS freq"))
    )
    totals = {"members_below": "members", "freq_below": "freq"}
    cumulative = with_preceding_totals(
        scores, histogram.group, ["fraction"], totals, histogram.largest_group
    )
    return cumulative.withColumn(
        "freq_so_far", add_preserving_scale(cumulative, "freq", "freq_below")
    ).selectExpr(
        *histogram.group,
        "fraction",
        "members",
        "CAST(freq AS double) AS freq",
        "(members_below + members) / group_members AS member_share",
        "CAST(freq_so_far AS double) / total AS freq_share",
    )


def top_reviewers(weighted_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each brand's ``top_n`` members by positive review ``freq``, including ties at the cutoff."""
    reviewers = materialise(
        weighted_df.filter(f"classification = {REVIEW.id}")
        .groupBy(*MEMBER)
        .agg(
            F.expr("CAST(sum(value) AS double) AS freq"),
            F.expr(f"sum(if(acttype = {ORDER_REVIEW}, `count`, 0)) AS reviews"),
            F.expr(f"sum(if(acttype = {REFERRAL}, `count`, 0)) AS referrals"),
        )
        .filter("freq > 0")
    )
    # Only a brand's top N distinct values can qualify. Spark also applies this limit before the shuffle.
    rank_window = Window.partitionBy("brandid").orderBy(F.desc("freq"))
    ranks, rank_count = materialise_and_count(
        reviewers.groupBy("brandid", "freq")
        .agg(F.expr("count(*) AS tied"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .withColumn("ahead_or_tied", F.sum("tied").over(rank_window))
        .selectExpr("brandid", "freq", "ahead_or_tied - tied + 1 AS brand_rank")
        .filter(f"brand_rank <= {top_n}")
    )
    return join_lookup(reviewers, ranks, ["brandid", "freq"], rank_count)
