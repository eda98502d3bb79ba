import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, table
from tierline.llm import judge_urls
from tierline.llm.digest_array import pack_shard, probe_shard

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force(page_id: int | None, url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_digest_collisions_are_resolved_by_key(tmp_path):
    entries = pa.table(
        {
            "digest": [5, -2, 5, 5],
            "key": ["a", "b", "c", "d"],
            "values": [[1], [2], [3], []],
        }
    )
    (tmp_path / "shard").write_bytes(pack_shard(entries))
    with pa.memory_map(str(tmp_path / "shard")) as shard:
        probe_indices, matches = probe_shard(
            shard, np.array([5, 5, -2, 9, -2]), pa.array(["c", "x", "b", "a", "c"])
        )
    assert (probe_indices.tolist(), matches["values"].to_pylist()) == (
        [0, 2],
        [[3], [2]],
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300}, {"shard_bytes": 300, "local_bytes": 0}], ids=str
)
def test_verdicts_match_brute_force(spark, small_tasks, sizes):
    generator = TextGenerator(1)

    def make_host(labels: list[str]) -> str:
        return ".".join(generator.choices(labels, k=generator.randint(1, 3)))

    def make_path() -> str:
        return "".join(
            generator.choices(["/", "/a", "/é", "/A"], k=generator.randint(0, 3))
        )

    rules = [
        (make_host(["a", "b", "ab"]), make_path(), generator.choice(["allow", "block"]))
        for _ in range(80)
    ]
    urls = [
        f"http://{make_host(['a', 'B', 'ab', 'É', ''])}{make_path()}{generator.choice(['', '?/a', '#/a'])}"
        for _ in range(400)
    ]
    urls += [None, "", "a/a", "://", "x://a://b/", "http://a:80/", "http://a/\n"]
    urls += [f"http://{'b.' * 50_000}a/{'a' * 99_999}"]
    rows = [*enumerate(urls), (None, "http://a/"), (0, urls[0])]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/a/a/a", None),
        ("b", "/a/a/a", "maybe"),
    ]
    rules_df = spark.createDataFrame(
        [*rules, *invalid_rules, ("A.B.A", None, "block")], RULES
    )
    result = judge_urls(table(spark, rows, PAGES), rules_df, **sizes)
    assert_same_rows(
        result, [brute_force(*row, [*rules, ("a.b.a", "", "block")]) for row in rows]
    )


def test_empty_rules_use_default_verdict(spark):
    result = judge_urls(
        table(spark, [(1, "http://a/")], PAGES),
        spark.createDataFrame([], RULES),
        default="block",
    )
    assert_same_rows(result, [(1, "a", "/", None, "block")])
