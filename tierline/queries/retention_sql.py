"""DuckDB reference SQL for the ``retention`` queries."""

from tierline.queries.scoring_sql import (
    ELIGIBLE_ACTIVITY,
    MEMBER,
    exact_sum,
    frequencies,
    member_join_condition,
    scores,
)
from tierline.queries.tiers_sql import REPEATABLE_TIERS, cuts

TIER_HEADROOM = f"""
WITH thresholds AS (
    SELECT *, unnest([2, 3]) AS next_tier,
           unnest([floor(low_cut) + 1, greatest(floor(low_cut) + 1, ceil(high_cut))])::BIGINT AS next_score
    FROM ({REPEATABLE_TIERS}))
SELECT classification, {MEMBER}, fraction, clu_category, next_tier, next_score, next_score - fraction AS score_gap
FROM thresholds WHERE next_tier > clu_category
QUALIFY row_number() OVER (PARTITION BY classification, {MEMBER} ORDER BY next_score, next_tier DESC) = 1
"""

POSITIVE_ACTIVITY = f"""
SELECT *, CASE WHEN act_time IS NULL OR act_time > load_time OR act_time < load_time - INTERVAL 5 YEAR THEN load_time
               ELSE act_time END AS happened
FROM ({ELIGIBLE_ACTIVITY}) WHERE count > 0
"""

LAPSED_MEMBERS = f"""
WITH seen AS (
    SELECT classification, {MEMBER}, max(happened)::DATE AS last_active
    FROM ({POSITIVE_ACTIVITY}) GROUP BY ALL)
SELECT seen.* EXCLUDE (last_active), fraction, clu_category, last_active,
       ((SELECT max(load_time)::DATE FROM member_activity) - last_active)::INT AS idle_days
FROM ({REPEATABLE_TIERS}) AS tiered
JOIN seen ON tiered.classification = seen.classification AND {member_join_condition("tiered", "seen")}
WHERE clu_category > 1 AND idle_days >= 60
"""

COHORT_RETENTION = f"""
WITH active AS (
    SELECT *, date_trunc('month', min(happened) OVER (PARTITION BY classification, {MEMBER}))::DATE AS cohort_month
    FROM ({POSITIVE_ACTIVITY})),
months AS (
    SELECT classification, cohort_month, date_diff('month', cohort_month, happened)::INT AS months_later,
           count(DISTINCT ({MEMBER})) AS members
    FROM active GROUP BY ALL)
SELECT *, members / first(members) OVER (PARTITION BY classification, cohort_month ORDER BY months_later) AS share
FROM months
"""

_IS_LATER = "load_time::DATE >= (SELECT max(load_time)::DATE - 89 FROM member_activity)"

TIER_BACKTEST = f"""
WITH scored AS MATERIALIZED ({scores(frequencies(f"(FROM member_activity WHERE NOT {_IS_LATER})"))}),
tiered AS MATERIALIZED (
    SELECT *, CASE WHEN fraction <= low_cut THEN 1 WHEN fraction >= high_cut THEN 3 ELSE 2 END AS tier
    FROM scored JOIN ({cuts("FROM scored")}) USING (classification)),
outcomes AS (
    SELECT coalesce(tiered.classification, later.classification) AS classification, coalesce(tier, 0) AS clu_category,
           later.freq
    FROM tiered FULL JOIN ({frequencies(f"(FROM member_activity WHERE {_IS_LATER})")}) AS later
    ON tiered.classification = later.classification AND {member_join_condition("tiered", "later")}),
usual AS (
    SELECT classification, {exact_sum("freq")} / count(*) AS ratio FROM outcomes WHERE clu_category > 0 GROUP BY ALL)
SELECT classification, clu_category, count(*) AS members, count(freq) AS active_members,
       coalesce({exact_sum("freq")}, 0) AS later_freq,
       CASE WHEN clu_category > 0 AND ratio != 0 THEN later_freq / members / ratio END AS lift
FROM outcomes JOIN usual USING (classification) GROUP BY classification, clu_category, ratio
"""
