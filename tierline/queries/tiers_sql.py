"""DuckDB reference SQL for the ``tiers`` queries that have a unique expected result."""

from tierline.queries.clusters_sql import lloyd
from tierline.queries.range_log_sql import CURRENT_RANGES
from tierline.queries.scoring_sql import MEMBER, MEMBER_SCORES, frequencies, scores

MEMBER_COLUMNS = f"{MEMBER}, freq, fraction, clu_category, classification"

_TIERED_COLUMNS = f"""{MEMBER}, freq, fraction,
    CASE WHEN low_cut IS NULL THEN NULL WHEN fraction <= low_cut THEN 1 WHEN fraction >= high_cut THEN 3
         ELSE 2 END AS clu_category,
    classification, low_cut, high_cut"""


def cuts(scores_sql: str, group_by: str = "classification") -> str:
    """Build a query for the tier cuts of each group in ``scores_sql``, using the repeatable fit."""
    return f"""
    SELECT {group_by}, list_sort(list(centre_fraction))[3] AS low_cut, list_sort(list(centre_fraction))[5] AS high_cut
    FROM ({lloyd(scores_sql, group_by)}) GROUP BY ALL
    """


REPEATABLE_TIERS = f"""
WITH scored AS MATERIALIZED ({MEMBER_SCORES})
SELECT {_TIERED_COLUMNS} FROM scored JOIN ({cuts("FROM scored")}) USING (classification)
"""

_MONTH = "act_month, classification"
_DATED_ACTIVITY = """(
    SELECT *, date_trunc('month', act_time)::DATE AS act_month FROM member_activity WHERE act_time IS NOT NULL)"""

MONTHLY_TIERS = f"""
WITH scored AS MATERIALIZED ({scores(frequencies(_DATED_ACTIVITY, _MONTH), _MONTH)})
SELECT act_month, {_TIERED_COLUMNS} FROM scored JOIN ({cuts("FROM scored", _MONTH)}) USING ({_MONTH})
"""

TIERS_WITHOUT_OUTLIERS = f"""
WITH scored AS MATERIALIZED (SELECT *, freq / total > 0.05::DOUBLE AS is_outlier FROM ({MEMBER_SCORES}))
SELECT {_TIERED_COLUMNS}, is_outlier
FROM scored JOIN ({cuts("FROM scored WHERE NOT is_outlier")}) USING (classification)
"""

TIERS_FROM_PUBLISHED_CUTS = f"""
WITH published AS (
    SELECT acttype AS classification, low_cut, high_cut FROM ({CURRENT_RANGES}) WHERE brandid = 61 AND shardingid = 47)
SELECT {_TIERED_COLUMNS} FROM ({MEMBER_SCORES}) LEFT JOIN published USING (classification)
"""

MEMBER_ENGAGEMENT_PROFILE = f"""
SELECT {MEMBER},
       max(fraction) FILTER (classification = 1) AS review_score,
       max(clu_category) FILTER (classification = 1) AS review_tier,
       max(fraction) FILTER (classification = 2) AS voucher_score,
       max(clu_category) FILTER (classification = 2) AS voucher_tier,
       max(fraction) FILTER (classification = 3) AS profile_score,
       max(clu_category) FILTER (classification = 3) AS profile_tier,
       max(fraction) FILTER (classification = 4) AS game_score,
       max(clu_category) FILTER (classification = 4) AS game_tier,
       count(*)::INT AS subjects, (count(*) FILTER (clu_category = 3))::INT AS high_tiers
FROM ({REPEATABLE_TIERS}) GROUP BY ALL
"""

TIER_COUNTS = """count(*) FILTER (clu_category = 1) AS n1, count(*) FILTER (clu_category = 2) AS n2,
    count(*) FILTER (clu_category = 3) AS n3"""

TIER_SUMMARY = f"""
SELECT classification, low_cut, high_cut, min(fraction) AS minimum, max(fraction) AS maximum, {TIER_COUNTS}
FROM ({REPEATABLE_TIERS}) GROUP BY ALL
"""

TIER_MIX_ROLLUP = f"""
SELECT classification,
       CASE grouping(copid, brandid) WHEN 0 THEN 'brand' WHEN 1 THEN 'company' ELSE 'subject' END AS level,
       copid, brandid, {TIER_COUNTS}, sum(freq) AS freq, min(fraction) AS minimum, max(fraction) AS maximum
FROM ({REPEATABLE_TIERS}) GROUP BY classification, ROLLUP (copid, brandid)
"""
