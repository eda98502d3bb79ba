import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, check_and_drop_passthrough_columns, table
from tierline.llm import Tiling, contamination_report, drop_contaminated, find_leaks
from tierline.llm.tiling import greedy_tiles
from tierline.llm.words import random_odd_multipliers

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i: int, j: int) -> int:
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return length

    while True:
        matches = [
            (-get_match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = [object()] * length, [
            object()
        ] * length


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    hashes = random_odd_multipliers(3, 0)
    tiles = greedy_tiles(hashes[item], hashes[doc], np.arange(len(doc)), min_match)
    assert tiles == brute_force_tiles(item, doc, min_match)


@pytest.mark.parametrize("block_bytes", [Tiling().block_bytes, 150])
def test_seed_join_finds_all_matching_pairs(spark, block_bytes):
    gen = TextGenerator(1)
    items, docs = (
        [gen.choices("abc", k=gen.randint(2, max_words)) for _ in range(12)]
        for max_words in (20, 60)
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, doc, 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks = find_leaks(
        table(spark, enumerate(map(" ".join, docs))),
        benchmark,
        Tiling(block_bytes=block_bytes),
    )
    assert 10 < len(expected) < 100
    assert_same_rows(
        [tuple(row) for row in leaks.drop("text_hash").collect()], expected
    )


def test_detects_reordered_and_edited_items_among_edge_case_rows(spark):
    gen = TextGenerator(2)
    words = gen.words(40)
    item = " ".join(words)
    reordered = " and then ".join(
        " ".join(words[start : start + 5]) for start in range(35, -1, -5)
    )
    items = [
        (7, item),
        (7, item),
        (9, item),
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, "漢字の試験問題"),
    ]
    contaminated = [
        ((1, f"{gen.text(100_000)} {item}"), 2, 7, 1.0),
        ((2, reordered), 2, 7, 1.0),
        *[((3, ",\n".join(words).upper()), 2, 7, 1.0)] * 2,
        ((4, item.replace(words[20], "changed")), 2, 7, 0.975),
        ((None, " ".join(words[:20])), 2, 7, 0.5),
        ((5, "これは漢字の試験問題です"), 1, None, 1.0),
    ]
    clean = [
        (3, "too short"),
        (6, " ".join(words[:19] * 5)),
        (7, " ".join(words[::-1])),
        (8, None),
        (None, ""),
    ]
    docs = table(spark, [*(row for row, *_ in contaminated), *clean])
    benchmark = table(spark, items, ITEMS_SCHEMA)
    expected = [(row[0], True, *stats) for row, *stats in contaminated] + [
        (row[0], False, 0, None, 0.0) for row in clean
    ]
    assert_same_rows(contamination_report(docs, benchmark), expected)
    assert_same_rows(
        check_and_drop_passthrough_columns(drop_contaminated(docs, benchmark), docs),
        clean,
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(expected)
