"""DuckDB reference SQL for the ``scoring`` queries, written for clarity and independently of the Spark code."""

MEMBER = "name, vipid, brandid, copid"

SUBJECT_OF_CODE = """CASE WHEN acttype IN (9, 11) THEN 1 WHEN acttype = 1 THEN 2
    WHEN acttype IN (7, 8) THEN 3 WHEN acttype IN (0, 2, 3, 4, 5, 6) THEN 4 END"""

ELIGIBLE_ACTIVITY = f"""
SELECT *, {SUBJECT_OF_CODE} AS classification
FROM member_activity WHERE classification IS NOT NULL AND count IS NOT NULL
"""


def member_join_condition(left: str, right: str) -> str:
    """Build a null-safe join condition on the member key."""
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in MEMBER.split(", ")
    )


def exact_sum(column: str, over_clause: str = "") -> str:
    """Build a sum expression that is independent of row order, for values with up to twelve decimal places."""
    return f"(sum({column}::DECIMAL(38, 12)) {over_clause})::VARCHAR::DOUBLE"


def weights_by(agg_func: str) -> str:
    """Build a query for the nine weights, using ``agg_func`` to select one entry per (subject, type) by id."""
    return f"""
    SELECT subject, type,
           CASE WHEN count(id) = 0 THEN 0
                WHEN bool_and(coalesce(isfinite(weight), false)) THEN {agg_func}(weight, id) END AS weight,
           count(id) AS source_rows
    FROM (VALUES (1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (4, 2), (4, 3), (4, 4), (4, 5)) AS needed(subject, type)
    LEFT JOIN weight_config USING (subject, type)
    GROUP BY subject, type
    """


RESOLVED_WEIGHTS = weights_by("arg_max")


def weighted_rows(
    activity: str = "member_activity", weights: str = RESOLVED_WEIGHTS
) -> str:
    """Build a query for the eligible rows of ``activity`` with their subject and weighted value."""
    return f"""
    WITH codes(acttype, subject, type) AS (VALUES
        (9, 1, 1), (11, 1, 2), (1, 2, NULL), (7, 3, NULL), (8, 3, NULL),
        (0, 4, NULL), (2, 4, 5), (3, 4, 4), (4, 4, 1), (5, 4, 2), (6, 4, 3)),
    code_weights AS (
        SELECT acttype, subject, CASE WHEN codes.type IS NULL THEN 1 ELSE weight END AS row_weight
        FROM codes LEFT JOIN ({weights}) USING (subject, type)
        QUALIFY bool_and(row_weight IS NOT NULL) OVER (PARTITION BY subject))
    SELECT activity.*, subject AS classification,
           CASE WHEN subject = 1 THEN round(count * row_weight, 10) ELSE count * row_weight END AS value
    FROM {activity} AS activity JOIN code_weights USING (acttype)
    WHERE count IS NOT NULL
    """


def frequencies(
    activity: str = "member_activity",
    group_by: str = "classification",
    weights=RESOLVED_WEIGHTS,
) -> str:
    """Build a query that sums weighted values by member and the ``group_by`` columns."""
    weighted_sql = weighted_rows(activity, weights)
    return f"SELECT {group_by}, {MEMBER}, {exact_sum('value')} AS freq FROM ({weighted_sql}) GROUP BY ALL"


def scores(
    freq_sql: str, group_by: str = "classification", weights: str = RESOLVED_WEIGHTS
) -> str:
    """Build a query that adds ``total``, ``score_weight`` and ``fraction`` to the rows of ``freq_sql``."""
    return f"""
    SELECT *, trunc(freq / total * (CASE WHEN classification IN (2, 3) THEN 1e6 ELSE 1e7 END) * score_weight)::BIGINT
              AS fraction
    FROM (
        SELECT summed.*, {exact_sum("freq", f"OVER (PARTITION BY {group_by})")} AS total,
               CASE WHEN classification IN (2, 3) THEN weight ELSE 1 END AS score_weight
        FROM ({freq_sql}) AS summed JOIN ({weights}) ON subject = classification AND type = 1)
    WHERE total != 0 AND score_weight IS NOT NULL
    """


WEIGHTED_ACTIVITY = (
    f"SELECT {MEMBER}, acttype, count, classification, value FROM ({weighted_rows()})"
)

MEMBER_FREQ = frequencies()

MEMBER_SCORES = f"SELECT * EXCLUDE (score_weight) FROM ({scores(MEMBER_FREQ)})"

MEMBER_PREVIEW = f"""
SELECT * EXCLUDE (total) FROM ({MEMBER_SCORES})
QUALIFY row_number() OVER (
    PARTITION BY classification ORDER BY name NULLS LAST, vipid NULLS LAST, brandid NULLS LAST, copid NULLS LAST) = 1
"""

RUN_STATUS = f"""
WITH sizes AS (
    SELECT classification, count(*) AS activity_rows, count(DISTINCT ({MEMBER})) AS members
    FROM ({ELIGIBLE_ACTIVITY}) GROUP BY ALL),
totals AS (SELECT classification, sum(freq) AS total FROM ({MEMBER_FREQ}) GROUP BY ALL),
subjects AS (SELECT subject AS classification, bool_or(weight IS NULL) AS bad FROM ({RESOLVED_WEIGHTS}) GROUP BY ALL)
SELECT classification,
       CASE WHEN sizes.activity_rows IS NULL THEN 'no_rows' WHEN bad THEN 'bad_weight' WHEN total = 0 THEN 'zero_total'
            WHEN sizes.members < 5 THEN 'too_few_members' ELSE 'ok' END AS status,
       coalesce(sizes.activity_rows, 0) AS activity_rows, coalesce(sizes.members, 0) AS members, total
FROM subjects LEFT JOIN sizes USING (classification) LEFT JOIN totals USING (classification)
"""

_RECENT_ACTIVITY = """(
    SELECT * FROM member_activity
    WHERE (SELECT max(load_time)::DATE FROM member_activity) - act_time::DATE BETWEEN 0 AND 89)"""

RECENT_SCORES = (
    f"SELECT * EXCLUDE (score_weight) FROM ({scores(frequencies(_RECENT_ACTIVITY))})"
)

_ACTIVITY_BY_MONTH_END = """(
    SELECT load_month, member_activity.*
    FROM (SELECT DISTINCT date_trunc('month', load_time)::DATE AS load_month FROM member_activity)
    JOIN member_activity ON date_trunc('month', load_time) <= load_month)"""

MONTH_END_BACKFILL = f"""
SELECT * EXCLUDE (total, score_weight)
FROM ({scores(frequencies(_ACTIVITY_BY_MONTH_END, "load_month, classification"), "load_month, classification")})
"""

HIGH_RESOLUTION_SCORES = f"""
SELECT * EXCLUDE (total, score_weight), trunc(freq / total * score_scale * score_weight)::BIGINT AS fine_fraction
FROM (SELECT *, 1000 * count(*) OVER (PARTITION BY classification) AS score_scale FROM ({scores(MEMBER_FREQ)}))
"""

_FIRST_WEIGHTS = weights_by("arg_min")

WEIGHT_CHANGE_IMPACT = f"""
WITH old_freq AS ({frequencies(weights=_FIRST_WEIGHTS)}),
old_scores AS ({scores("FROM old_freq", weights=_FIRST_WEIGHTS)})
SELECT now.* EXCLUDE (total), old_freq.freq AS old_freq, old_scores.fraction AS old_fraction,
       now.fraction - old_scores.fraction AS fraction_change
FROM ({MEMBER_SCORES}) AS now
JOIN old_freq ON now.classification = old_freq.classification AND {member_join_condition("now", "old_freq")}
LEFT JOIN old_scores ON now.classification = old_scores.classification AND {member_join_condition("now", "old_scores")}
"""

REPEAT_INFLATION = f"""
WITH once AS ({frequencies("(SELECT DISTINCT * EXCLUDE (load_time) FROM member_activity)")}),
rescored AS ({scores("FROM once")})
SELECT now.* EXCLUDE (total), once.freq AS distinct_freq, rescored.fraction AS distinct_fraction,
       now.fraction - rescored.fraction AS fraction_change
FROM ({MEMBER_SCORES}) AS now
JOIN once ON now.classification = once.classification AND {member_join_condition("now", "once")}
LEFT JOIN rescored ON now.classification = rescored.classification AND {member_join_condition("now", "rescored")}
"""

CARD_SCORES = f"""
WITH cards AS (
    SELECT classification, vipid, count(*) AS member_keys, sum(freq) AS freq
    FROM ({MEMBER_FREQ}) WHERE vipid IS NOT NULL GROUP BY ALL),
card_names AS (
    SELECT vipid, first(name ORDER BY load_time DESC, name) AS name
    FROM member_activity WHERE name IS NOT NULL GROUP BY vipid)
SELECT classification, vipid, name, member_keys, freq, fraction
FROM ({scores("FROM cards")}) LEFT JOIN card_names USING (vipid)
"""

MEMBER_RANKING = f"""
SELECT * EXCLUDE (total), rank() OVER highest_first AS score_rank, cume_dist() OVER highest_first AS top_share
FROM ({MEMBER_SCORES})
WINDOW highest_first AS (PARTITION BY classification ORDER BY fraction DESC, freq DESC)
"""

SCORE_DISTRIBUTION = f"""
SELECT *, sum(members) OVER so_far / sum(members) OVER subject AS member_share,
          sum(freq) OVER so_far / sum(freq) OVER subject AS freq_share
FROM (SELECT classification, fraction, count(*) AS members, sum(freq) AS freq FROM ({MEMBER_SCORES}) GROUP BY ALL)
WINDOW subject AS (PARTITION BY classification), so_far AS (PARTITION BY classification ORDER BY fraction)
"""

OPINION_LEADERS = f"""
SELECT *, rank() OVER (PARTITION BY brandid ORDER BY freq DESC) AS brand_rank
FROM (
    SELECT {MEMBER}, {exact_sum("value")} AS freq,
           coalesce(sum(count) FILTER (acttype = 9), 0)::BIGINT AS reviews,
           coalesce(sum(count) FILTER (acttype = 11), 0)::BIGINT AS referrals
    FROM ({WEIGHTED_ACTIVITY}) WHERE classification = 1 GROUP BY ALL)
WHERE freq > 0
QUALIFY brand_rank <= 10
"""
