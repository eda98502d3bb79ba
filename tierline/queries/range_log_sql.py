"""DuckDB reference SQL for the ``range_log`` queries."""

_SEGMENT = "(-?[0-9]{1,18})-(-?[0-9]{1,18}),([0-9]{1,18})"

RANGE_UNPACK = f"""
WITH segments AS (
    SELECT id, tier::INT AS tier, acttype, brandid, shardingid,
           regexp_extract(split_part(rang, ';', tier), '{_SEGMENT}', 1)::BIGINT AS low,
           regexp_extract(split_part(rang, ';', tier), '{_SEGMENT}', 2)::BIGINT AS high,
           regexp_extract(split_part(rang, ';', tier), '{_SEGMENT}', 3)::BIGINT AS members
    FROM (SELECT *, unnest([1, 2, 3]) AS tier FROM range_log)
    WHERE regexp_full_match(rang, '{_SEGMENT};{_SEGMENT};{_SEGMENT}')),
gaps AS (SELECT id FROM segments QUALIFY low != lag(high) OVER (PARTITION BY id ORDER BY tier))
SELECT * FROM segments ANTI JOIN gaps USING (id)
"""

CURRENT_RANGES = f"""
SELECT *, low_cut - lag(low_cut) OVER in_order AS low_shift, high_cut - lag(high_cut) OVER in_order AS high_shift
FROM (
    SELECT acttype, brandid, shardingid, id, max(low) FILTER (tier = 2) AS low_cut,
           max(high) FILTER (tier = 2) AS high_cut, sum(members)::BIGINT AS members
    FROM ({RANGE_UNPACK}) GROUP BY ALL)
WINDOW in_order AS (PARTITION BY acttype, brandid, shardingid ORDER BY id)
QUALIFY lead(id) OVER in_order IS NULL
"""
