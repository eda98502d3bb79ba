"""Compute weighted sums, subject totals and share scores from activity rows.

Every step processes all subjects together. ``by`` lists additional grouping columns, such as the
brand, whose values are scored separately. Sums keep the exact type of :meth:`Weights.row_value`
until they are converted to scores.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.scores import map_activity_to_subject
from tierline.operators.joins import join_lookup
from tierline.operators.weights import Weights
from tierline.schemas import ACTIVITY, SUBJECT_MEMBER, conform_to_schema
from tierline.subjects import NUM_CLUSTERS, SUBJECTS, Subject


def filter_eligible_activity(
    activity: DataFrame, subjects: Sequence[Subject] = SUBJECTS
) -> DataFrame:
    """Return rows that belong to ``subjects`` and have a non-null count, adding their ``classification``.

    The filter references source columns so that it can be pushed down to the scan.
    """
    codes = ", ".join(str(code) for subject in subjects for code in subject.codes)
    predicate = f"acttype IN ({codes}) AND `count` IS NOT NULL" if codes else "false"
    return activity.filter(predicate).withColumn(
        "classification", map_activity_to_subject("acttype", subjects)
    )


def apply_weights(
    activity: DataFrame, weights: Weights, keep_unweighable: bool = False
) -> DataFrame:
    """Return eligible rows with their ``classification`` and weighted ``value``.

    Subjects with an invalid row weight are dropped, or kept with null values if ``keep_unweighable`` is set.
    """
    subjects = weights.subjects if keep_unweighable else weights.weighable
    return filter_eligible_activity(activity, subjects).withColumn(
        "value", weights.row_value()
    )


def aggregate_member_freq(
    weighted: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``freq`` (the sum of ``value``), ``activity_rows`` and ``extra`` aggregates per subject and member.

    Partial aggregation limits the shuffle to one row per group and input task, even for the most active member.
    """
    return weighted.groupBy(*dict.fromkeys([*by, *SUBJECT_MEMBER])).agg(
        F.expr("sum(value) AS freq"), F.expr("count(*) AS activity_rows"), *extra
    )


def subject_totals(
    df: DataFrame, value_col: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value_col`` per subject as ``total``."""
    return df.groupBy(*by, "classification").agg(
        F.expr(f"CAST(sum({value_col}) AS double) AS total")
    )


def with_scores(
    freq: DataFrame,
    totals: DataFrame,
    weights: Weights,
    by: Sequence[str] = (),
    max_groups: int | None = None,
) -> DataFrame:
    """Join ``totals`` to rows with a ``freq`` column and add the score as ``fraction``.

    Groups with a zero total or invalid weights are dropped. If ``by`` is set, ``max_groups`` must
    be an upper bound on the row count of ``totals``.
    """
    if by and max_groups is None:
        raise ValueError(
            "Scoring by further columns needs a bound on the number of groups"
        )
    is_scorable = weights.is_scorable()
    valid_totals = totals.filter(is_scorable).filter("total != 0")
    joined = join_lookup(
        freq.filter(is_scorable),
        valid_totals,
        [*by, "classification"],
        max_groups or len(weights.subjects),
    )
    return joined.withColumns(
        {"freq": F.expr("CAST(freq AS double)"), "fraction": weights.score()}
    )


def score_members(activity: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per subject and member, with ``freq``, ``total`` and ``fraction``."""
    return score_weighted(
        apply_weights(conform_to_schema(activity, ACTIVITY), weights), weights
    )


def score_weighted(weighted: DataFrame, weights: Weights) -> DataFrame:
    """Compute member scores from rows with a per-activity or pre-aggregated ``value``.

    Totals use a separate scan that prunes the member columns. This is much cheaper than
    materialising the member rows or reading their shuffle output twice.
    """
    scores = with_scores(
        aggregate_member_freq(weighted), subject_totals(weighted), weights
    )
    return scores.select(*SUBJECT_MEMBER, "freq", "total", "fraction")


def fill_missing_subjects(
    per_subject: DataFrame, subjects: Iterable[Subject] = SUBJECTS
) -> DataFrame:
    """Add a row of nulls for each missing subject. The input must have at most one row per subject."""
    subject_ids = [str(subject.id) for subject in subjects]
    all_subjects = per_subject.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join(subject_ids)} AS subjects(classification)"
    )
    return join_lookup(
        all_subjects, per_subject, ["classification"], len(subject_ids), "left"
    )


def subject_status(activity: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per subject, with ``status``, ``activity_rows``, ``members`` and ``total``."""
    subject_stats = (
        aggregate_member_freq(apply_weights(activity, weights, keep_unweighable=True))
        .groupBy("classification")
        .agg(
            F.expr("sum(activity_rows) AS activity_rows"),
            F.expr("count(*) AS members"),
            F.expr("CAST(sum(freq) AS double) AS total"),
            F.expr("max(abs(freq)) AS peak"),
        )
    )
    return with_status(fill_missing_subjects(subject_stats, weights.subjects), weights)


def with_status(
    group_stats: DataFrame, weights: Weights, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``status`` to group statistics: ``ok`` if the group can be tiered, otherwise the failure reason."""
    status = (
        F.when(F.expr("activity_rows = 0"), "no_rows")
        .when(~weights.is_scorable(), "bad_weight")
        .when(F.expr("total = 0"), "zero_total")
        .when(F.expr(f"members < {NUM_CLUSTERS}"), "too_few_members")
        .when(weights.score_overflows("peak"), "score_overflow")
        .otherwise("ok")
    )
    count_cols = ["activity_rows", "members"]
    return group_stats.fillna(0, count_cols).select(
        *by, "classification", status.alias("status"), *count_cols, "total"
    )
