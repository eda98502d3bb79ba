"""DuckDB reference queries for ``history``."""

from tierline.queries.scoring_sql import MEMBER, member_join_condition, weighted_rows
from tierline.queries.tiers_sql import TIER_COUNTS, MEMBER_COLUMNS, REPEATABLE_TIERS

LATEST_MEMBERS = f"""
SELECT DISTINCT {MEMBER_COLUMNS} FROM tier_history QUALIFY run_no = max(run_no) OVER (PARTITION BY classification)
"""

_HEADER = ",name,vipId,brandId,copId,freq,fraction,clu_category,classification"
_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'


def _parse_integer(field_index: int, data_type: str) -> str:
    return rf"try_cast(regexp_extract(fields[{field_index}], '\A(-?[0-9]+)(\.0)?\z', 1) AS {data_type})"


HISTORY_IMPORT = rf"""
WITH records AS (
    SELECT *, (count(*) FILTER (line = '{_HEADER}') OVER (PARTITION BY file_name ORDER BY line_id))::INT AS run_no
    FROM history_lines QUALIFY line != '{_HEADER}'),
split AS (
    SELECT *, regexp_full_match(line || ',', '({_FIELD},){{9}}') AS well_formed,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '{_FIELD},', 1)] AS fields
    FROM records),
typed AS (
    SELECT *, {{
        'name': nullif(fields[2], ''), 'vipid': {_parse_integer(3, "BIGINT")},
        'brandid': {_parse_integer(4, "INT")}, 'copid': {_parse_integer(5, "INT")},
        'freq': try_cast(regexp_extract(fields[6], '\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z') AS DOUBLE),
        'fraction': {_parse_integer(7, "BIGINT")}, 'clu_category': {_parse_integer(8, "INT")},
        'classification': {_parse_integer(9, "INT")}}} AS parsed
    FROM split),
judged AS (
    SELECT *, coalesce(
        well_formed AND {_parse_integer(1, "BIGINT")} IS NOT NULL
        AND (parsed.vipid IS NOT NULL OR fields[3] = '') AND (parsed.brandid IS NOT NULL OR fields[4] = '')
        AND (parsed.copid IS NOT NULL OR fields[5] = '') AND isfinite(parsed.freq) AND parsed.fraction IS NOT NULL
        AND parsed.clu_category IS NOT NULL AND parsed.classification IS NOT NULL, false) AS valid
    FROM typed)
SELECT line_id, file_name, run_no, valid, unnest(CASE WHEN valid THEN parsed END) FROM judged
"""

HISTORY_RUN_AUDIT = f"""
WITH expected AS (SELECT DISTINCT run_no, unnest([1, 2, 3, 4]) AS classification FROM tier_history),
stored AS (SELECT *, count(*) AS copies FROM tier_history GROUP BY ALL)
SELECT run_no, classification,
       CASE WHEN count(copies) = 0 THEN 'missing' WHEN max(copies) > 1 THEN 'repeated' ELSE 'ok' END AS status,
       coalesce(sum(copies), 0)::BIGINT AS stored_rows, count(copies) AS members, {TIER_COUNTS},
       min(fraction) AS minimum, max(fraction) AS maximum
FROM expected LEFT JOIN stored USING (run_no, classification) GROUP BY run_no, classification
"""

HISTORY_COMPACTION = f"""
SELECT {MEMBER_COLUMNS}, min(run_no) OVER member AS first_run, run_no AS last_run, count(*) OVER member AS runs,
       run_no = max(run_no) OVER (PARTITION BY classification) AS is_current
FROM (SELECT DISTINCT * FROM tier_history)
WINDOW member AS (PARTITION BY classification, {MEMBER})
QUALIFY run_no = max(run_no) OVER member
"""

TIER_SPELLS = f"""
WITH placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY classification ORDER BY run_no) AS place,
           run_no = max(run_no) OVER (PARTITION BY classification) AS is_latest
    FROM (SELECT DISTINCT * FROM tier_history)),
marked AS (
    SELECT *,
           (lag(place) OVER member = place - 1 AND lag(clu_category) OVER member = clu_category) IS NOT TRUE AS begins
    FROM placed WINDOW member AS (PARTITION BY classification, {MEMBER} ORDER BY run_no)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY classification, {MEMBER} ORDER BY run_no) AS spell
    FROM marked)
SELECT classification, {MEMBER}, min(run_no) AS first_run, max(run_no) AS last_run, clu_category,
       count(*) AS runs, bool_or(is_latest) AS is_current
FROM numbered GROUP BY classification, {MEMBER}, clu_category, spell
"""

TIER_TRANSITIONS = f"""
WITH stored AS (SELECT DISTINCT * FROM tier_history),
steps AS (
    SELECT classification, run_no AS from_run, lead(run_no) OVER (PARTITION BY classification ORDER BY run_no) AS to_run
    FROM (SELECT DISTINCT classification, run_no FROM stored) QUALIFY to_run IS NOT NULL),
moves AS (
    SELECT classification, from_run, to_run, {MEMBER},
           coalesce(max(clu_category) FILTER (run_no = from_run), 0) AS from_tier,
           coalesce(max(clu_category) FILTER (run_no = to_run), 0) AS to_tier
    FROM steps JOIN stored USING (classification) WHERE run_no IN (from_run, to_run) GROUP BY ALL)
SELECT *, members / sum(members) OVER (PARTITION BY classification, from_run, from_tier) AS share
FROM (SELECT classification, from_run, to_run, from_tier, to_tier, count(*) AS members FROM moves GROUP BY ALL)
"""

MEMBER_TIER_UPSERT = f"""
WITH stored AS ({LATEST_MEMBERS}), fresh AS MATERIALIZED (SELECT {MEMBER_COLUMNS} FROM ({REPEATABLE_TIERS}))
SELECT fresh.*, stored.clu_category AS previous_tier,
       CASE sign(fresh.clu_category - stored.clu_category) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same'
            ELSE 'new' END AS change
FROM fresh LEFT JOIN stored ON fresh.classification = stored.classification AND {member_join_condition("fresh", "stored")}
UNION ALL
SELECT {MEMBER}, NULL, NULL, NULL, classification, clu_category, 'gone'
FROM stored ANTI JOIN fresh ON fresh.classification = stored.classification AND {member_join_condition("fresh", "stored")}
WHERE classification IN (SELECT classification FROM fresh)
UNION ALL
SELECT *, clu_category, 'kept' FROM stored WHERE classification NOT IN (SELECT classification FROM fresh)
"""

FREQ_INCREMENTAL_MERGE = f"""
SELECT classification, {MEMBER}, sum(value) AS freq, count(DISTINCT date_trunc('month', load_time)) AS batches,
       date_trunc('month', max(load_time))::DATE AS last_month
FROM ({weighted_rows()}) GROUP BY ALL
"""
