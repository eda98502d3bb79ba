from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, brute_force_components, table
from tierline.llm import dedup_lines, edit_distance, pieces
from tierline.llm.edit_distance import within_distance
from tierline.llm.lines import (
    _keep_first_occurrences,
    _deduplicate_hot_lines,
    normalise,
)
from tierline.llm.recipe import read_table
from tierline.llm.words import normalise_texts, normalise_short_texts


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(gen: TextGenerator, line: str, count: int) -> str:
    for _ in range(count):
        pos = gen.randrange(len(line) + 1)
        line = line[:pos] + gen.choice(["", "x", "y"]) + line[pos + gen.randint(0, 1) :]
    return line


def add_evenly_spaced_edits(line: str, count: int) -> str:
    """Return the line with ``count`` evenly spaced characters replaced by a digit."""
    positions = {len(line) * (2 * edit + 1) // (2 * count) for edit in range(count)}
    return "".join(
        "7" if pos in positions else character for pos, character in enumerate(line)
    )


def get_removed_doc_ids(spark, lines: list[str]) -> set[int]:
    """Deduplicate the lines as single-line documents and return the indices of those removed."""
    return {
        row.doc_id
        for row in dedup_lines(table(spark, enumerate(lines))).collect()
        if row.removed_lines
    }


@settings(max_examples=300, deadline=None)
@given(st.text("ab é", max_size=150), st.integers(0, 25), st.integers())
def test_within_distance_matches_levenshtein(line, typos, seed):
    edited_line = add_typos(TextGenerator(seed), line, typos)
    distance = levenshtein(line, edited_line)
    assert within_distance(line, edited_line, distance)
    assert not within_distance(line, edited_line, distance - 1)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(0, 80)), min_size=1, max_size=5
    ),
    st.integers(),
)
def test_batched_distance_check_matches_levenshtein(lengths_and_typos, seed):
    gen, texts, cases = TextGenerator(seed), [], []
    for length, typos in lengths_and_typos:
        line = "".join(gen.choices(gen.choice(["ab", "ab é\0", "aš字😀"]), k=length))
        pair = sorted([line, add_typos(gen, line, typos)], key=len)
        distance = levenshtein(*pair)
        limits = [
            limit
            for limit in (distance // 2, distance - 1, distance)
            if limit >= len(pair[1]) - len(pair[0])
        ]
        cases += [(len(texts), limit, distance <= limit) for limit in limits]
        texts += pair
    shorter_idx, limits, expected = map(np.array, zip(*cases))
    assert (
        edit_distance.within_distances(
            pa.array(texts), shorter_idx, shorter_idx + 1, limits
        ).tolist()
        == expected.tolist()
    )


def test_normalise_ignores_case_punctuation_and_whitespace():
    lines = pa.array(["  Hello,\tWORLD!\r", "«Été» — 2024…", "***", ""])
    assert normalise(lines).to_pylist() == ["hello world", "été 2024", "", ""]


@given(st.lists(st.text("aÉ字 \t\r.—") | st.text(), max_size=5))
def test_normalise_collapses_whitespace(lines):
    lines = pa.array(["left  out", *lines])[1:]
    assert normalise(lines).to_pylist() == [
        " ".join(line.split()) for line in normalise_texts(lines).to_pylist()
    ]


def test_normalisation_fast_path_matches_general_path():
    code_points = [*range(0xD800), *range(0xE000, 0x20100)]
    lines = pa.array([f"Mostly ASCII, but{chr(code)}Not all" for code in code_points])
    assert normalise_short_texts(lines).equals(normalise_texts(lines))


def test_removes_lines_differing_by_one_letter_or_word(spark):
    gen = TextGenerator(1)
    originals = [gen.text(gen.randint(10, 80)) for _ in range(1000)]
    originals += [gen.text(gen.randint(20, 200)) for _ in range(300)]
    # The edits are synthetic.
    near_duplicates = [f"{line[:30]}x{line[31:]}" for line in originals[:1000]]
    near_duplicates += [gen.edited(line, 1) for line in originals[1000:]]
    assert get_removed_doc_ids(spark, originals + near_duplicates) == set(
        range(1300, 2600)
    )


def test_lines_with_scattered_edits_match_up_to_threshold(spark):
    gen = TextGenerator(4)
    originals = [gen.text(word_count) for word_count in (3, 8, 15, 60, 300) * 40]
    # Synthetic edits, at and just above the edit distance threshold.
    similar = [
        add_evenly_spaced_edits(line, len(line) // 10) for line in originals[:100]
    ]
    different = [
        add_evenly_spaced_edits(line, len(line) // 10 + 1) for line in originals[100:]
    ]
    assert get_removed_doc_ids(spark, originals + similar + different) == set(
        range(200, 300)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc é字", min_size=1, max_size=130), min_size=1, max_size=3),
    st.sampled_from([30, 75, 90, 90, 97, 100]),
    st.sampled_from([1, 7, 1000]),
    st.integers(),
)
def test_segment_search_matches_brute_force(originals, percent, batch_size, seed):
    gen = TextGenerator(seed)
    lines = sorted(
        {add_typos(gen, line, typos) for line in originals for typos in range(14)}
        - {""}
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if within_distance(a, b, max(len(a), len(b)) * (100 - percent) // 100)
    ]
    line_indices = np.arange(len(lines))
    with pytest.MonkeyPatch.context() as patch:
        for setting in ("_CHARACTERS_AT_ONCE", "_HITS_AT_ONCE", "_CROWD"):
            patch.setattr(pieces, setting, batch_size)
        actual = pieces.line_groups(
            pa.array(lines),
            line_indices,
            line_indices,
            pieces.EditSimilarity(percent / 100),
        )
    assert actual.tolist() == [
        min(component)
        for component in brute_force_components(range(len(lines)), edges).values()
    ]


@pytest.mark.parametrize("percent", [40, 75, 90, 97])
def test_finds_matches_at_maximum_segment_shift(percent):
    gen = TextGenerator(10)
    similarity = pieces.EditSimilarity(percent / 100)
    for length in (40, 99, 100, 333):
        max_edits, lines = similarity.edits(length), []
        for spacing, insertions, start in product(
            range(1, 18), (0, max_edits // 4, max_edits // 2), (0, 1)
        ):
            # Synthetic lines with evenly spaced edits starting at either end, with insertions before or after deletions.
            edits = ["7{}"] * insertions + [""] * (max_edits - insertions)
            for ordered_edits, direction in product((edits, edits[::-1]), (1, -1)):
                line = gen.choices("abcdefghijklmnopqrstuvwxyz", k=length)
                edits_by_pos = dict(zip(range(start, length, spacing), ordered_edits))
                edited_line = [
                    edits_by_pos.get(pos, "{}").format(letter)
                    for pos, letter in enumerate(line)
                ]
                lines += sorted(
                    ["".join(line)[::direction], "".join(edited_line)[::direction]],
                    key=len,
                    reverse=True,
                )
        for offset in range(0, len(lines), 48):
            groups = pieces.line_groups(
                pa.array(lines[offset:][:48]),
                np.arange(0, 48, 2),
                np.arange(48),
                similarity,
            )
            assert groups[1::2].tolist() == groups[::2].tolist()


def get_groups_and_vote_count(monkeypatch, lines: list[str]) -> tuple[list[int], int]:
    """Return each line's group id and the total number of candidate votes processed by the search."""
    vote_counts = []
    original_join = pieces._SimilaritySearch._join
    monkeypatch.setattr(
        pieces._SimilaritySearch,
        "_join",
        lambda self, votes: vote_counts.append(len(votes))
        or original_join(self, votes),
    )
    line_indices = np.arange(len(lines))
    return pieces.line_groups(
        pa.array(lines), line_indices, line_indices, pieces.EditSimilarity(0.9)
    ).tolist(), sum(vote_counts)


def test_shared_vocabulary_produces_few_candidates(monkeypatch):
    gen = TextGenerator(5)
    vocabulary = [
        "".join(gen.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(50)
    ]
    lines = [" ".join(gen.choices(vocabulary, k=100)) for _ in range(1000)]
    groups, vote_count = get_groups_and_vote_count(monkeypatch, lines)
    assert groups == list(range(1000))
    assert vote_count < 5 * len(lines)


def test_position_filter_rejects_phrase_shifted_further_than_preceding_segments_allow(
    monkeypatch,
):
    gen = TextGenerator(11)
    # Synthetic lines of random letters that share a phrase near the start.
    phrase, *fillers = (
        "".join(gen.choices("abcdefghijklmnopqrstuvwxyz", k=count))
        for count in (40, *[967] * 4)
    )
    lines = [
        filler[: 15 * i] + phrase + filler[15 * i :] for i, filler in enumerate(fillers)
    ]
    assert get_groups_and_vote_count(monkeypatch, lines) == ([0, 1, 2, 3], 0)


def test_keys_unique_to_one_line_need_no_group_markers():
    gen = TextGenerator(8)
    lines = pa.array([gen.text(40) for _ in range(500)])
    search = pieces._SimilaritySearch(
        lines, np.arange(len(lines)), pieces.EditSimilarity(0.9)
    )
    assert len(search.stretches) < len(search.keys) / 100


@pytest.mark.parametrize("at_once", [1, 50, 1 << 19])
def test_groups_only_similar_lines_at_any_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(pieces, "_CHARACTERS_AT_ONCE", 300)
    for setting in ("_LOOKUPS_AT_ONCE", "_LOOKUPS_PER_SLICE"):
        monkeypatch.setattr(pieces, setting, at_once)
    gen = TextGenerator(9)
    # Synthetic lines. In UTF-8, the letters of the two alphabets have the same trailing bytes.
    originals = ["".join(gen.choices("бвгде", k=100)) for _ in range(20)]
    similar = [add_evenly_spaced_edits(line, 10) for line in originals]
    different = [line.translate(str.maketrans("бвгде", "αβγδε")) for line in originals]
    assert get_groups_and_vote_count(monkeypatch, originals + similar + different)[
        0
    ] == [*range(20), *range(20), *range(40, 60)]


def test_repeated_phrase_does_not_inflate_vote_count(monkeypatch):
    gen = TextGenerator(6)
    lines = [(gen.text(1000)[:2000] + " so on" * 1000) for _ in range(4)]
    groups, vote_count = get_groups_and_vote_count(monkeypatch, lines)
    assert groups == [0, 1, 2, 3]
    assert vote_count < sum(map(len, lines))


def test_lines_just_below_similarity_threshold_avoid_pairwise_distance_calls(
    monkeypatch,
):
    gen = TextGenerator(7)
    compared_pairs = []
    original_distance = edit_distance._distance
    monkeypatch.setattr(
        edit_distance,
        "_distance",
        lambda *pair: compared_pairs.append(pair) or original_distance(*pair),
    )
    base = gen.text(100)[:200]
    # Synthetic variants: each has 16 of its 200 characters replaced, so pairs just exceed the distance threshold.
    variant_edits = [
        dict.fromkeys(gen.sample(range(200), 16), chr(0x430 + i)) for i in range(60)
    ]
    lines = [
        "".join(edits_by_pos.get(pos, base[pos]) for pos in range(200))
        for edits_by_pos in variant_edits
    ]
    assert get_groups_and_vote_count(monkeypatch, lines)[0] == list(range(60))
    assert len(compared_pairs) < len(lines)
    assert get_groups_and_vote_count(monkeypatch, [*lines, base])[0] == [0] * 61


def test_keeps_one_line_per_connected_component(spark, monkeypatch):
    monkeypatch.setattr("tierline.llm.lines._TILE_CHARACTERS", 1500)
    gen = TextGenerator(2)
    common_lines = [gen.text(count) for count in (8, 15, 15, 40)]
    docs = [
        [
            add_typos(
                gen, gen.choice([*common_lines, gen.text(12)]), gen.choice([0, 1, 2, 9])
            )
            for _ in range(5)
        ]
        for _ in range(80)
    ]
    line_keys = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(docs)
        for line_no in range(len(lines))
    ]
    lines = [" ".join(line.split()) for doc in docs for line in doc]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if within_distance(a, b, max(len(a), len(b)) // 10)
    ]
    retained_keys = {
        line_keys[min(component)]
        for component in brute_force_components(range(len(lines)), edges).values()
    }
    assert len(retained_keys) < len(set(lines)) - 80
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(doc)
                if (doc_id, line_no) in retained_keys
            ),
            len(doc),
            [
                line_no
                for line_no in range(len(doc))
                if (doc_id, line_no) not in retained_keys
            ],
        )
        for doc_id, doc in enumerate(docs)
    ]
    assert_same_rows(
        dedup_lines(table(spark, enumerate(map("\n".join, docs)))), expected
    )


def test_texts_are_normalised_in_one_pass(spark, monkeypatch):
    df_class = type(spark.range(0))
    input_columns = []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: input_columns.extend(df.columns) or map_in_arrow(df, *args),
    )
    assert get_removed_doc_ids(
        spark, ["a line of some length", "A line of same length!", "another one"]
    ) == {1}
    assert input_columns.count("text") == 1


def test_duplicates_of_similar_lines_form_one_group_across_tiles(
    spark, monkeypatch, no_shortcuts
):
    monkeypatch.setattr("tierline.llm.lines._TILE_CHARACTERS", 1500)
    monkeypatch.setattr("tierline.llm.lines._MOST_COPIED", 3)
    gen = TextGenerator(12)
    originals = [gen.text(12) for _ in range(6)]
    # The edits are synthetic.
    lines = [
        (group, add_evenly_spaced_edits(line, edits))
        for group, line in enumerate(originals)
        for edits in (0, 1, 2)
    ] * 9
    gen.shuffle(lines)
    docs = [(len(lines) - i, line) for i, (_, line) in enumerate(lines)]
    min_id_by_group = {group: doc_id for (group, _), (doc_id, _) in zip(lines, docs)}
    retained_df = dedup_lines(table(spark, docs)).filter("text != ''").select("doc_id")
    assert_same_rows(retained_df, [(doc_id,) for doc_id in min_id_by_group.values()])


def test_returns_one_row_per_document_when_ids_are_duplicated(spark, no_shortcuts):
    rows = [(1, "first"), *[(None, "first\nsecond")] * 20, *[(None, None)] * 20]
    expected = [
        (1, "first", 1, []),
        *[(None, "second", 2, [0])] * 20,
        *[(None, None, 0, [])] * 20,
    ]
    assert_same_rows(dedup_lines(table(spark, rows)), expected)


def test_hot_lines_with_most_characters_are_deduplicated_before_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr("tierline.llm.lines._MOST_COPIED", 1)
    lines = spark.createDataFrame(enumerate("abaabc"), "row long, digest string")
    duplicate_stats = spark.createDataFrame(
        [("a", 0, 3, 10), ("b", 1, 2, 50)], ["digest", "id", "copies", "length"]
    )
    assert_same_rows(
        _deduplicate_hot_lines(lines, duplicate_stats).select("row"),
        [(0,), (1,), (2,), (3,), (5,)],
    )


def test_tile_memory_is_bounded_with_many_duplicates(monkeypatch):
    monkeypatch.setattr("tierline.llm.lines._TILE_CHARACTERS", 100_000)
    allocated_bytes = []

    def generate_batches():
        for row in reversed(range(500)):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch(
                {
                    "row": [row],
                    "digest": [bytes([row % 2])],
                    "line": ["ab"[row % 2] * 10_000],
                }
            )

    assert sorted(
        pa.concat_batches(_keep_first_occurrences(generate_batches()))[
            "row"
        ].to_pylist()
    ) == [0, 1]
    assert max(allocated_bytes) - allocated_bytes[0] < 500_000


def test_handles_edge_case_rows(spark):
    gen = TextGenerator(3)
    long_line = gen.text(20_000)
    other_line = gen.text(20_000)
    cases = [
        ((1, "Same line.\n\n---\nsame   LINE\r\n"), ("Same line.\n\n---\n", 5, [3])),
        ((2, "---\nsame line"), ("---", 2, [1])),
        ((None, "same line\nnameless"), ("nameless", 2, [0])),
        ((3, None), (None, 0, [])),
        ((4, ""), ("", 1, [])),
        *[((5, "twice\nsame line"), ("twice", 2, [1]))] * 2,
        ((5, "same line"), ("", 1, [0])),
        ((6, long_line), (long_line, 1, [])),
        ((7, f"{gen.edited(long_line, 5)}\n{other_line}"), (other_line, 2, [0])),
        ((8, "\n".join(["again"] * 5000)), ("again", 5000, list(range(1, 5000)))),
    ]
    result = dedup_lines(table(spark, [row for row, _ in cases]))
    assert_same_rows(result, [(row[0], *expected) for row, expected in cases])
