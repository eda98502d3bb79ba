"""DuckDB reference queries for the ``clusters`` results that are uniquely determined."""

from tierline.queries.scoring_sql import MEMBER_SCORES, frequencies, scores

_DISTANCE = """(freq - centre_freq) * (freq - centre_freq)
    + (fraction - centre_fraction) * (fraction - centre_fraction)"""


def points(scores_sql: str, group: str = "classification") -> str:
    """Build SQL for the distinct points and their ``members`` counts, in groups with at least five members."""
    return f"""
    SELECT * FROM (SELECT {group}, freq, fraction::DOUBLE AS fraction, count(*) AS members FROM ({scores_sql}) GROUP BY ALL)
    QUALIFY sum(members) OVER (PARTITION BY {group}) >= 5
    """


def assign_nearest_centre(centres_table: str, group: str = "classification") -> str:
    """Build SQL that assigns each row of the ``points`` relation to the cluster with the nearest centre."""
    return f"""
    SELECT {group}, freq, fraction, points.members, first(cluster ORDER BY {_DISTANCE}, cluster) AS cluster
    FROM points JOIN {centres_table} USING ({group}) GROUP BY ALL
    """


def lloyd(
    scores_sql: str, group: str = "classification", start: str | None = None
) -> str:
    """Build SQL for Lloyd's algorithm, returning five centres per group with their member counts.

    Initial centres come from the ``start`` query if given, and are otherwise chosen deterministically.
    """
    default_init = f"""
        SELECT {group}, cluster::INT AS cluster, freq AS centre_freq, fraction AS centre_fraction
        FROM (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY freq, fraction) - 1 AS place,
                     count(*) OVER (PARTITION BY {group}) AS size FROM points)
        JOIN range(5) AS clusters(cluster) ON place = (2 * cluster + 1) * size // 10"""
    return f"""
    WITH RECURSIVE points AS MATERIALIZED ({points(scores_sql, group)}),
    steps AS (
        SELECT {group}, cluster, centre_freq, centre_fraction, 0 AS step, true AS moved FROM ({start or default_init})
        UNION ALL (
            WITH moving AS (FROM steps WHERE step < 300 QUALIFY bool_or(moved) OVER (PARTITION BY {group})),
            means AS (
                SELECT {group}, cluster, sum(freq * members) / sum(members) AS mean_freq,
                       sum(fraction * members) / sum(members) AS mean_fraction
                FROM ({assign_nearest_centre("moving", group)}) GROUP BY ALL)
            SELECT {group}, cluster, coalesce(mean_freq, centre_freq), coalesce(mean_fraction, centre_fraction),
                   step + 1, coalesce(mean_freq != centre_freq OR mean_fraction != centre_fraction, false)
            FROM moving LEFT JOIN means USING ({group}, cluster))),
    centres AS (
        SELECT {group}, cluster, centre_freq, centre_fraction FROM steps
        QUALIFY step = max(step) OVER (PARTITION BY {group}))
    SELECT {group}, cluster, centre_freq, centre_fraction, coalesce(sum(members), 0)::BIGINT AS members
    FROM centres LEFT JOIN ({assign_nearest_centre("centres", group)}) USING ({group}, cluster) GROUP BY ALL
    """


REPEATABLE_CENTRES = lloyd(MEMBER_SCORES)

_EARLIER_ACTIVITY = """(
    SELECT * FROM member_activity
    WHERE load_time < (SELECT date_trunc('month', max(load_time)) FROM member_activity))"""

WARM_START_CENTRES = f"""
WITH earlier AS MATERIALIZED ({lloyd(scores(frequencies(_EARLIER_ACTIVITY)))})
SELECT refitted.*, earlier.centre_freq AS previous_freq, earlier.centre_fraction AS previous_fraction
FROM ({lloyd(MEMBER_SCORES, start="FROM earlier")}) AS refitted JOIN earlier USING (classification, cluster)
"""

# Standard silhouette definition, computed over all pairs of distinct points.
CLUSTER_SILHOUETTE = f"""
WITH fitted AS MATERIALIZED ({REPEATABLE_CENTRES}),
points AS ({points(MEMBER_SCORES)}),
assigned AS MATERIALIZED ({assign_nearest_centre("fitted")}),
to_cluster AS (
    SELECT own.*, other.cluster AS other_cluster, sum(other.members) AS size,
           sum(other.members * (pow(own.freq - other.freq, 2) + pow(own.fraction - other.fraction, 2))) AS distance
    FROM assigned AS own JOIN assigned AS other USING (classification) GROUP BY ALL),
per_point AS (
    SELECT classification, cluster, freq, members,
           min(distance / (size - 1)) FILTER (other_cluster = cluster AND size > 1) AS a,
           min(distance / size) FILTER (other_cluster != cluster) AS b
    FROM to_cluster GROUP BY ALL)
SELECT classification, cluster, sum(members)::BIGINT AS members,
       sum(members * CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
                          ELSE (b - a) / greatest(a, b) END) / sum(members) AS silhouette
FROM per_point GROUP BY classification, cluster
"""
