"""URL filtering with allow and block rules on host and path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.digest_array import DigestArray
from tierline.llm.tables import store_and_aggregate
from tierline.llm.words import ascii_lower

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    local_bytes: int = 1 << 30,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Apply ``rules`` to each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains by path prefix. The longest rule takes precedence, with ties going to
    the longer host. A rule listed with both verdicts blocks. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A null rule
    path is treated as empty, and rules without a valid host or verdict are ignored. Null ids and
    duplicate rows are processed normally. Empty input produces no rows, and other columns are
    ignored.

    An index of up to ``local_bytes`` is memory-mapped on every executor, which avoids shuffling pages.
    For a larger index, lookup keys are shuffled to its shards.
    """
    if default not in ("allow", "block"):
        raise ValueError("The default verdict must be allow or block")
    valid_rules, max_host_depth = store_and_aggregate(
        rules.select(
            ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .filter("host RLIKE '^[^/?#]+$' AND verdict IN ('allow', 'block')")
        .groupBy("host", "path")
        .agg(F.expr("any(verdict = 'block') AS blocks")),
        "max(size(split(host, '[.]')))",
    )
    index = DigestArray.build(
        _build_rule_entries(valid_rules), local_bytes, shard_bytes
    )

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    host_suffixes = f"array_distinct(transform(sequence(1, {max(max_host_depth, 1)}), n -> substring_index(host, '.', -n)))"
    path_prefix_keys = "transform(filter(entry.values, n -> n <= length(path)), n -> concat(entry.key, '#', left(path, n)))"
    rule_priority = "struct(length(entry.key), instr(entry.key, '#'), entry.key AS key, entry.values[0] = 1 AS blocks)"
    host_matches = index.look_up(parsed, F.expr(host_suffixes))
    return (
        index.look_up(
            host_matches,
            F.expr(f"flatten(transform(found, entry -> {path_prefix_keys}))"),
        )
        .withColumn(
            "best", F.expr(f"array_max(transform(found, entry -> {rule_priority}))")
        )
        .selectExpr(
            *parsed.columns,
            "replace(best.key, '#') AS rule",
            f"CASE WHEN best IS NULL THEN '{default}' WHEN best.blocks THEN 'block' ELSE 'allow' END AS verdict",
        )
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Build index entries mapping each host to its rule path lengths, and each ``host#path`` to its block flag."""
    host_entries = rules.groupBy(F.col("host").alias("key")).agg(
        F.expr("collect_set(length(path)) AS values")
    )
    return host_entries.unionByName(
        rules.selectExpr(
            "concat(host, '#', path) AS key", "array(int(blocks)) AS values"
        )
    )
