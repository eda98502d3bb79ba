"""DuckDB reference SQL for the expected contents of the ``streams`` tables after the final batch."""

from tierline.queries.scoring_sql import ELIGIBLE_ACTIVITY, WEIGHTED_ACTIVITY
from tierline.queries.tiers_sql import MEMBER_COLUMNS, TIERS_FROM_PUBLISHED_CUTS

SUBJECT_TOTALS = f"""
SELECT classification, count(value) AS activity_rows, sum(value) AS total
FROM (VALUES (1), (2), (3), (4)) AS subjects(classification) LEFT JOIN ({WEIGHTED_ACTIVITY}) USING (classification)
GROUP BY classification
"""

LIVE_TIERS = f"SELECT {MEMBER_COLUMNS} FROM ({TIERS_FROM_PUBLISHED_CUTS})"

DAILY_ACTIVITY = f"""
SELECT classification, act_time::DATE AS act_day, count(*) AS activity_rows, sum(count)::BIGINT AS count_sum,
       count(*) FILTER (load_time > act_time + INTERVAL 72 HOURS) AS late_rows
FROM ({ELIGIBLE_ACTIVITY}) GROUP BY ALL
"""

DISTINCT_ACTIVITY = "SELECT DISTINCT * EXCLUDE (load_time) FROM member_activity"
