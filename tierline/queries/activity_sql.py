"""DuckDB reference queries for ``activity``, including exact baselines for its approximate results."""

from tierline.queries.scoring_sql import (
    ELIGIBLE_ACTIVITY,
    MEMBER,
    SUBJECT_OF_CODE,
    WEIGHTED_ACTIVITY,
)

ACTIVITY_SCREENING = f"""
SELECT CASE WHEN acttype IS NULL THEN 'null_type' WHEN {SUBJECT_OF_CODE} IS NULL THEN 'unused_type'
            WHEN count IS NULL THEN 'null_count' ELSE 'counted' END AS verdict,
       acttype, count(*) AS activity_rows,
       count(*) FILTER (name IS NULL OR vipid IS NULL OR brandid IS NULL OR copid IS NULL) AS null_key_rows,
       count(*) FILTER (count < 0) AS negative_rows,
       count(*) - count(DISTINCT ({MEMBER}, acttype, count, act_time)) AS repeated_rows
FROM member_activity GROUP BY ALL
"""


def _parse_integer(field_index: int, data_type: str) -> str:
    return rf"try_cast(regexp_extract(fields[{field_index}], '\A-?[0-9]+\z') AS {data_type})"


_VALIDATED_LINES = rf"""
WITH split AS (SELECT *, [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS fields FROM activity_drops),
typed AS (
    SELECT *, {{
        'name': fields[1], 'vipid': {_parse_integer(2, "BIGINT")}, 'brandid': {_parse_integer(3, "INT")},
        'copid': {_parse_integer(4, "INT")}, 'acttype': {_parse_integer(5, "INT")}, 'count': {_parse_integer(6, "BIGINT")},
        'act_time': try_strptime(fields[7], '%Y-%m-%d %H:%M:%S')}} AS parsed
    FROM split)
SELECT line_id, file_name,
       CASE WHEN len(fields) != 7 THEN 'bad_fields'
            WHEN list_count([parsed.vipid, parsed.brandid, parsed.copid, parsed.acttype, parsed.count])
                 != list_count(fields[2:6]) THEN 'bad_number'
            WHEN fields[7] IS DISTINCT FROM strftime(parsed.act_time, '%Y-%m-%d %H:%M:%S')
                 OR length(fields[7]) != 19 OR year(parsed.act_time) < 1 THEN 'bad_time'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN parsed END AS accepted
FROM typed
"""

ACTIVITY_FILE_LOAD = f"SELECT line_id, status, accepted.* FROM ({_VALIDATED_LINES})"

FILE_LEDGER = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'bad_fields') AS bad_fields,
       count(*) FILTER (status = 'bad_number') AS bad_number, count(*) FILTER (status = 'bad_time') AS bad_time,
       coalesce(sum(accepted.count), 0)::BIGINT AS count_sum
FROM ({_VALIDATED_LINES}) GROUP BY file_name
"""

LOAD_DELAY_PROFILE = f"""
SELECT DISTINCT classification, (load_time::DATE - act_time::DATE)::INT AS delay_days,
       count(*) OVER (PARTITION BY classification, delay_days) AS activity_rows,
       cume_dist() OVER (PARTITION BY classification ORDER BY delay_days) AS loaded_share
FROM ({ELIGIBLE_ACTIVITY}) WHERE act_time IS NOT NULL
"""

SPLIT_MEMBER_KEYS = f"""
SELECT vipid, count(*) AS member_keys, count(DISTINCT [name]) AS name_count, count(DISTINCT [brandid]) AS brand_count,
       count(DISTINCT [copid]) AS company_count, sum(key_rows)::BIGINT AS activity_rows,
       max(key_rows) AS largest_key_rows
FROM (SELECT {MEMBER}, count(*) AS key_rows FROM member_activity WHERE vipid IS NOT NULL GROUP BY ALL)
GROUP BY vipid HAVING count(*) > 1
"""

SUBJECT_OVERLAP = f"""
SELECT review, voucher, profile, game, count(*) AS members, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT {MEMBER}, bool_or(classification = 1) AS review, bool_or(classification = 2) AS voucher,
           bool_or(classification = 3) AS profile, bool_or(classification = 4) AS game
    FROM ({ELIGIBLE_ACTIVITY}) GROUP BY ALL)
GROUP BY review, voucher, profile, game
"""

ACTIVITY_TYPE_CONTRIBUTION = f"""
SELECT *, value_sum / nullif(sum(value_sum) OVER (PARTITION BY classification), 0) AS share
FROM (
    SELECT acttype, classification, count(*) AS activity_rows, count(DISTINCT ({MEMBER})) AS members,
           sum(count)::BIGINT AS count_sum, sum(value) AS value_sum
    FROM ({WEIGHTED_ACTIVITY}) GROUP BY ALL)
"""

HEAVY_MEMBERS = f"""
SELECT *, (sum(activity_rows) OVER (PARTITION BY classification))::BIGINT AS subject_rows
FROM (SELECT classification, {MEMBER}, count(*) AS activity_rows FROM ({ELIGIBLE_ACTIVITY}) GROUP BY ALL)
QUALIFY activity_rows >= 0.005 * subject_rows
"""

EXACT_ACTIVE_MEMBERS = f"""
SELECT classification, if(grouping(brandid) = 0, 'brand', 'subject') AS level, brandid,
       count(*) AS activity_rows, count(DISTINCT ({MEMBER})) AS members
FROM ({ELIGIBLE_ACTIVITY}) GROUP BY classification, ROLLUP (brandid)
"""

EXACT_ROLLING_MEMBERS = f"""
WITH dated AS (SELECT *, act_time::DATE AS day FROM ({ELIGIBLE_ACTIVITY}) WHERE act_time IS NOT NULL)
SELECT classification, act_day, count(*) AS activity_rows, count(DISTINCT ({MEMBER})) AS members
FROM (SELECT DISTINCT classification, day AS act_day FROM dated) JOIN dated USING (classification)
WHERE act_day - day BETWEEN 0 AND 29 GROUP BY ALL
"""
