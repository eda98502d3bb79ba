"""Expressions for subjects, scores and tiers. Arguments are column names unless typed otherwise."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.schemas import MEMBER
from tierline.subjects import SUBJECTS, TIERS, Subject


def lookup(key_col: str, mapping: Mapping[int, float | None], data_type: str) -> Column:
    """Look up the integer column ``key_col`` in ``mapping``, returning null if it has no value."""
    when_clauses = [
        f"WHEN {code} THEN CAST('{value}' AS {data_type})"
        for code, value in mapping.items()
        if value is not None
    ]
    return F.expr(
        f"CASE {key_col} {' '.join(when_clauses)} END"
        if when_clauses
        else f"CAST(NULL AS {data_type})"
    )


def map_activity_to_subject(
    activity_type: str = "acttype", subjects: Iterable[Subject] = SUBJECTS
) -> Column:
    """Map an activity code to its subject ID, or null if the code is unmapped."""
    return lookup(
        activity_type,
        {code: subject.id for subject in subjects for code in subject.codes},
        "int",
    )


def share_score(freq: str, total: str, scale: Column, score_weight: Column) -> Column:
    """Convert a share of the total to an integer score: divide, scale, weight, then truncate toward zero.

    The order of operations is part of the definition, because each step rounds to a double. For
    example, 41 out of 80 at a scale of one million scores 512499.
    """
    return scaled_share(freq, total, scale, score_weight).cast("bigint")


def scaled_share(freq: str, total: str, scale: Column, score_weight: Column) -> Column:
    """Return the scaled, weighted share of the total before truncation."""
    return (
        F.expr(f"try_divide(CAST({freq} AS double), CAST({total} AS double))")
        * scale
        * score_weight
    )


def assign_tier(
    score: str = "fraction", low_cut: str = "low_cut", high_cut: str = "high_cut"
) -> Column:
    """Assign tier 1 if score <= low_cut, else 3 if score >= high_cut, else 2; null if the cut points are null."""
    return F.expr(
        f"CASE WHEN {score} <= {low_cut} THEN 1 WHEN {score} >= {high_cut} THEN 3"
        f" WHEN {score} < {high_cut} THEN 2 END"
    )


def tier_member_counts(member_count: str = "1") -> list[Column]:
    """Return the per-tier count aggregates ``n1``, ``n2`` and ``n3``, weighting each row by ``member_count``."""
    return [
        F.expr(f"sum(if(clu_category = {tier}, {member_count}, 0)) AS n{tier}")
        for tier in TIERS
    ]


def score_bounds() -> list[Column]:
    """Return aggregates for the ``minimum`` and ``maximum`` score."""
    return [F.expr("min(fraction) AS minimum"), F.expr("max(fraction) AS maximum")]


def member_hash() -> Column:
    """Return a 64-bit hash of the member key.

    Spark's hash skips nulls, so a null indicator is included for each field. Otherwise brand 5 with
    a null company would always collide with company 5 with a null brand.
    """
    return F.expr(
        f"xxhash64({', '.join(f'{column}, isnull({column})' for column in MEMBER)})"
    )


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a wall-clock timestamp to the first day of its month, regardless of the session time zone."""
    return F.expr(f"trunc(CAST({timestamp_col} AS date), 'month')")
