import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TextGenerator,
    brute_force_components,
    check_and_drop_passthrough_columns,
    min_id,
    table,
)
from tierline.llm import (
    MinHash,
    candidates,
    drop_near_duplicates,
    near_duplicate_groups,
)

TRIGRAM_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def shingles(text: str | None, width: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force(rows: list[tuple], width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = brute_force_components(range(len(rows)), edges)
    group_ids = [min_id(rows[j][0] for j in components[i]) for i in range(len(rows))]
    return [
        (doc_id, len(shingle_set), group_id, doc_id == group_id)
        for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    ]


def make_edge_case_corpus() -> list[tuple]:
    generator = TextGenerator(1)
    base = generator.text(200)
    long_text = generator.text(60_000)
    edit_chain = [generator.text(100)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    at_threshold = generator.words(102)
    below_threshold = generator.words(102)
    texts = [
        *(
            base,
            base,
            base.upper(),
            base.replace(" ", "\t\r\n"),
            generator.edited(base, 3),
            generator.edited(base, 30),
        ),
        *(
            long_text,
            generator.edited(long_text, 500),
            long_text[: len(long_text) // 2] + generator.text(30_000),
        ),
        *edit_chain,
        *map(
            " ".join,
            (at_threshold, at_threshold[:87], below_threshold, below_threshold[:86]),
        ),
        *(
            None,
            None,
            "",
            "",
            " \n",
            "one",
            "ONE ",
            "one two",
            "one\u00a0two",
            "É",
            "é",
            "a a a a a a",
            "a a a",
        ),
    ]
    ids = generator.sample(range(-20, 100), len(texts))
    duplicate_text = generator.text(30)
    return [
        *zip(ids, texts),
        (None, base),
        (None, generator.text(9)),
        (200, duplicate_text),
        (200, duplicate_text),
        (200, generator.text(30)),
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_corpus()
    assert_same_rows(
        near_duplicate_groups(table(spark, rows), TRIGRAM_MINHASH),
        brute_force(rows, 3, 85),
    )


def test_splitting_skewed_buckets_across_tasks_preserves_edges(
    spark, no_shortcuts, monkeypatch
):
    monkeypatch.setattr(candidates, "_BLOCK", 16)
    generator = TextGenerator(2)
    base = generator.text(120)
    # Most pairs fall below the similarity threshold, and some texts are connected only through one variant.
    variants = [
        generator.edited(base, generator.choice([1, 3, 5, 6])) for _ in range(120)
    ]
    texts = [
        *variants,
        *(generator.edited(text, 1) for text in variants[:40]),
        *[generator.text(50)] * 60,
    ]
    rows = list(zip(generator.sample(range(1000), len(texts)), texts))
    assert_same_rows(
        near_duplicate_groups(table(spark, rows), TRIGRAM_MINHASH),
        brute_force(rows, 3, 85),
    )


def test_aggregates_members_into_one_row_per_home_and_bucket():
    items = [
        {
            "home": item // 100,
            "id": item,
            "component": 7 if item else 0,
            "sketch": [item],
            "buckets": list(range(40)),
        }
        for item in range(200)
    ]
    aggregated = candidates._aggregate_bucket_members(
        pa.RecordBatch.from_pylist([*items, items[0] | {"home": 2, "buckets": []}])
    )
    assert aggregated.drop_columns("party").to_pylist() == [
        {
            "bucket": bucket,
            "home": home,
            "party_size": 100,
            "major": 7,
            "major_size": 99 + home,
        }
        for home in (0, 1)
        for bucket in range(40)
    ]
    for home, members in zip(
        aggregated["home"].to_pylist(), aggregated["party"].to_pylist()
    ):
        assert [member["sketch"] for member in members] == [
            item["sketch"] for item in items if item["home"] == home
        ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_corpus()
    docs = table(spark, rows)
    expected = {
        row
        for row, (*_, is_representative) in zip(rows, brute_force(rows, 5, 80))
        if is_representative
    }
    assert_same_rows(
        check_and_drop_passthrough_columns(drop_near_duplicates(docs), docs),
        list(expected),
    )


def test_lsh_collision_rate_matches_theory():
    generator = TextGenerator(3)
    paired_texts = [
        " ".join(words[:length])
        for words in (generator.words(102) for _ in range(1000))
        for length in (102, 87)
    ]
    signatures = TRIGRAM_MINHASH.sign(
        pa.record_batch({"pair": np.arange(2000) // 2, "text": paired_texts})
    )
    collections, sketches = (
        np.array(signatures[column].to_pylist()) for column in ("collections", "sketch")
    )
    collisions = collections[::2] == collections[1::2]
    assert collisions.mean() == pytest.approx(0.85**5, abs=0.015)
    assert collisions.sum(axis=1).min() >= 2
    hamming_distances = np.bitwise_count(
        (sketches[::2] ^ sketches[1::2]).view(np.uint64)
    ).sum(axis=1)
    assert hamming_distances.max() <= TRIGRAM_MINHASH.max_distance


def test_default_signature_size_and_threshold_validation():
    assert (MinHash().collections, MinHash().minhashes) == (31, 155)
    with pytest.raises(ValueError):
        MinHash(threshold=0)
