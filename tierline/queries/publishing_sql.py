"""DuckDB reference SQL for the expected contents of the ``publishing`` destinations."""

from tierline.queries.history_sql import LATEST_MEMBERS
from tierline.queries.scoring_sql import MEMBER_FREQ, RUN_STATUS
from tierline.queries.tiers_sql import MEMBER_COLUMNS, REPEATABLE_TIERS, TIER_SUMMARY

RERUN_PUBLICATION = f"""
SELECT classification, if(status = 'ok', members, 0) AS snapshot_rows, 2 * snapshot_rows AS history_rows,
       if(status = 'ok', 2, 0)::BIGINT AS range_rows, 1::BIGINT AS totals_lines
FROM ({RUN_STATUS})
"""

TOTALS_REPORT = f"""
SELECT *, array_to_string([coalesce(printf('%.4f', total), '') FOR total IN [voucher, game, profile, review]], '====')
          AS value
FROM (
    SELECT sum(freq) FILTER (classification = 2) * 100 AS voucher, sum(freq) FILTER (classification = 4) AS game,
           sum(freq) FILTER (classification = 3) * 100 AS profile, sum(freq) FILTER (classification = 1) AS review
    FROM ({MEMBER_FREQ}))
"""

SNAPSHOT_REPLACE = f"""
WITH fresh AS MATERIALIZED (SELECT {MEMBER_COLUMNS} FROM ({REPEATABLE_TIERS}) WHERE classification IN (2, 4))
SELECT * FROM fresh
UNION ALL
SELECT * FROM ({LATEST_MEMBERS}) WHERE classification NOT IN (SELECT classification FROM fresh)
"""

HISTORY_APPEND = f"""
SELECT {MEMBER_COLUMNS} FROM tier_history UNION ALL SELECT {MEMBER_COLUMNS} FROM ({REPEATABLE_TIERS})
"""

RANGE_LOG_APPEND = f"""
SELECT * FROM range_log
UNION ALL
SELECT NULL, classification, 61, 47,
       format('{{}}-{{}},{{}};{{}}-{{}},{{}};{{}}-{{}},{{}}', minimum, low, n1, low, high, n2, high, maximum, n3),
       maximum
FROM (SELECT *, trunc(low_cut)::BIGINT AS low, trunc(high_cut)::BIGINT AS high FROM ({TIER_SUMMARY}))
"""

MEMBER_ERASURE = f"""
FROM (SELECT 'history' AS store, {MEMBER_COLUMNS} FROM tier_history
      UNION ALL
      SELECT 'snapshot', {MEMBER_COLUMNS} FROM ({LATEST_MEMBERS}))
WHERE vipid IS NULL OR vipid IN (SELECT vipid FROM member_activity)
"""
