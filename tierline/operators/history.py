"""Run-level and member-level analysis of the member history.

Appending a subject twice creates exact duplicate rows, so every job here deduplicates them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.scores import score_bounds, tier_member_counts
from tierline.operators.joins import join_lookup
from tierline.schemas import MEMBER, MEMBER_TIERS, SUBJECT_MEMBER
from tierline.subjects import SUBJECTS
from tierline.workspace import materialise_and_count

ABSENT_TIER = 0


def audit_runs(history: DataFrame) -> DataFrame:
    """Summarise every subject in each run, with a ``status`` of ``missing``, ``repeated`` or ``ok``."""
    summaries = (
        history.groupBy("run_no", *SUBJECT_MEMBER, "fraction", "clu_category")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("run_no", "classification")
        .agg(
            F.expr("sum(copies) AS stored_rows"),
            F.expr("count(*) AS members"),
            *tier_member_counts(),
            *score_bounds(),
        )
    )
    # Explode each summary across all subjects but count it only for its own, so missing subjects get a row.
    count_cols = ["stored_rows", "members", "n1", "n2", "n3"]
    subject_ids = ", ".join(str(subject.id) for subject in SUBJECTS)
    return (
        summaries.withColumn("subject", F.expr(f"explode(array({subject_ids}))"))
        .groupBy("run_no", "subject")
        .agg(
            *(
                F.expr(f"sum(if(classification = subject, {column}, 0)) AS {column}")
                for column in count_cols
            ),
            F.expr("min(if(classification = subject, minimum, NULL)) AS minimum"),
            F.expr("max(if(classification = subject, maximum, NULL)) AS maximum"),
        )
        .selectExpr(
            "run_no",
            "subject AS classification",
            "CASE WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows > members THEN 'repeated'"
            " ELSE 'ok' END AS status",
            *count_cols,
            "minimum",
            "maximum",
        )
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Return the latest record per subject and member, with its first run, last run and run count."""
    latest_records = history.groupBy(*SUBJECT_MEMBER).agg(
        *(
            F.expr(f"max_by({column}, run_no) AS {column}")
            for column in ("freq", "fraction", "clu_category")
        ),
        F.expr("min(run_no) AS first_run"),
        F.expr("max(run_no) AS last_run"),
        F.expr("count(DISTINCT run_no) AS runs"),
    )
    return _with_latest_run(latest_records, history).selectExpr(
        *MEMBER_TIERS.names,
        "first_run",
        "last_run",
        "runs",
        "last_run = latest_run AS is_current",
    )


def latest_members(history: DataFrame) -> DataFrame:
    """Return the members of each subject's latest run, which may not be the latest run overall."""
    return (
        _with_latest_run(history, history)
        .filter("run_no = latest_run")
        .select(MEMBER_TIERS.names)
        .distinct()
    )


def compute_tier_periods(history: DataFrame) -> DataFrame:
    """Collapse a subject's consecutive runs in which a member's tier is unchanged into one row per period."""
    # A period spans from one tier change to the member's next, so only the changes need sorting.
    change_window = Window.partitionBy(*SUBJECT_MEMBER).orderBy("step")
    return (
        _member_transitions(history)
        .filter("from_tier IS DISTINCT FROM to_tier")
        .withColumn(
            "ending", F.lead(F.struct("step", "from_run", "to_run")).over(change_window)
        )
        .filter("to_tier IS NOT NULL")
        .selectExpr(
            *SUBJECT_MEMBER,
            "to_run AS first_run",
            "ending.from_run AS last_run",
            "to_tier AS clu_category",
            "CAST(ending.step - step AS bigint) AS runs",
            "ending.to_run IS NULL AS is_current",
        )
    )


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count members per tier-to-tier transition between consecutive runs. Tier 0 means absent."""
    from_tier_window = Window.partitionBy("classification", "from_run", "from_tier")
    return (
        _member_transitions(history)
        .filter("from_run IS NOT NULL AND to_run IS NOT NULL")
        .fillna(ABSENT_TIER, ["from_tier", "to_tier"])
        .groupBy("classification", "from_run", "to_run", "from_tier", "to_tier")
        .agg(F.expr("count(*) AS members"))
        .withColumn("share", F.col("members") / F.sum("members").over(from_tier_window))
    )


def _with_latest_run(df: DataFrame, history: DataFrame) -> DataFrame:
    latest, row_count = materialise_and_count(
        history.groupBy("classification").agg(F.expr("max(run_no) AS latest_run"))
    )
    return join_lookup(df, latest, ["classification"], row_count)


def _member_transitions(history: DataFrame) -> DataFrame:
    """Return one row per member and ``step`` between a subject's consecutive runs, with the tier before and after.

    A tier is null where the member is absent, and a run is null before the first and after the last.
    Each record emits its outgoing transition, plus its incoming one unless the previous run emitted it.
    """
    # This window holds one row per run, regardless of the member count.
    run_window = Window.partitionBy("classification").orderBy("run_no")
    run_cols = {
        "place": F.row_number().over(run_window),
        "previous_run": F.lag("run_no").over(run_window),
        "next_run": F.lead("run_no").over(run_window),
    }
    runs, run_count = materialise_and_count(
        history.select("classification", "run_no").distinct().withColumns(run_cols)
    )
    in_prev_run = "earlier IS NOT NULL AND earlier.classification <=> classification AND earlier.run_no <=> previous_run"
    in_next_run = "later.classification <=> classification AND later.run_no = next_run"
    transitions_expr = f"""stack(2,
        place - 1, previous_run, run_no, NULL, clu_category,
        place, run_no, next_run, clu_category, if({in_next_run}, later.clu_category, NULL)
    ) AS (step, from_run, to_run, from_tier, to_tier)"""
    return (
        join_lookup(
            _with_adjacent_appearances(history),
            runs,
            ["classification", "run_no"],
            run_count,
        )
        .withColumn("first_step", F.expr(f"if({in_prev_run}, place, place - 1)"))
        .selectExpr(*SUBJECT_MEMBER, "first_step", transitions_expr)
        .filter("step >= first_step")
        .drop("first_step")
    )


def _with_adjacent_appearances(history: DataFrame) -> DataFrame:
    """Return each member's tier by subject and run, with the adjacent ``earlier`` and ``later`` records in that order.

    This is the only shuffle by member. Duplicates are removed before it, so a member's timeline grows
    only with the number of runs. If duplicates have conflicting tiers, the highest is kept.
    """

    def is_last_in_run(entry: Column, index: Column) -> Column:
        later = F.get("timeline", index + 1)
        same_run = entry.classification.eqNullSafe(
            later.classification
        ) & entry.run_no.eqNullSafe(later.run_no)
        return later.isNull() | ~same_run

    return (
        history.groupBy(*MEMBER)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(classification, run_no, clu_category))) AS timeline"
            )
        )
        .withColumn("timeline", F.filter("timeline", is_last_in_run))
        .selectExpr("*", "posexplode_outer(timeline) AS (pos, entry)")
        .selectExpr(
            *MEMBER,
            "entry.*",
            "get(timeline, pos - 1) AS earlier",
            "get(timeline, pos + 1) AS later",
        )
    )
