"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, check_and_drop_passthrough_columns, table
from tierline.llm import (
    SkipChainTagger,
    find_personal_data,
    mask_personal_data,
    pii_tokens,
    queries,
    skip_chain,
)
from tierline.llm.pii import default_tagger
from tierline.llm.pii_examples import generate_synthetic_examples
from tierline.llm.pii_patterns import PATTERN_KINDS, may_have_spans, find_pattern_spans
from tierline.llm.pii_tokens import Tokens

FILLER = TextGenerator(1).text(2000)
PIECES = [
    *"a@.+-_ (é0",
    "b.c",
    "1.2",
    "255",
    "256",
    "4111",
    "1111",
    "4111111111111111",
    "+49 30",
    "12345",
]
TOKEN_PIECES = [
    *"xXéÉǅ中𝐀7²_-’@=😀 \n\0\u00a0\u0301",
    ". ",
    ", ",
    "Dr",
    "Quill",
    "SEÑOR",
    "İban",
    "AKIA" + "Z9" * 8,
]


def reference_pattern_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def extract_entities(
    text: str, tagger: SkipChainTagger | None = None
) -> list[tuple[str, str]]:
    (spans,) = (tagger or default_tagger()).tag(
        [text], [list(find_pattern_spans(text))]
    )
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert list(find_pattern_spans(text)) == reference_pattern_spans(text)
    assert may_have_spans(pa.array([text])) == [True] or not reference_pattern_spans(
        text
    )


def test_prefilter_accepts_shortest_spans_and_rejects_ordinary_numbers():
    shortest = ["a@b.c", "0.0.0.0", "0" * 14, "+" + "0" * 10]
    assert [
        span.kind for text in shortest for span in find_pattern_spans(text)
    ] == list(PATTERN_KINDS)
    assert all(may_have_spans(pa.array(shortest)))
    assert not any(
        may_have_spans(pa.array(["", "version 1.2.3 of 2024-05-17, 3 @ 4.50"]))
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TOKEN_PIECES) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=6,
    )
)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    positions, words, gaps = [], [], []
    for text_index, text in enumerate(texts):
        for match in re.finditer(r"([\W_]*)([^\W_]+)", text):
            positions.append((text_index, *match.span(2)))
            gaps.append(match[1])
            words.append(match[2])
    tokens = Tokens.of(texts, [[]] * len(texts))
    assert (
        list(zip(tokens.text, tokens.start, tokens.end)) == positions
        and tokens.word.to_pylist() == words
    )
    assert list(tokens.shape) == list(
        pii_tokens._first_matching_pattern(
            pa.array(words, pa.string()), pii_tokens._SHAPES
        )
    )
    assert list(tokens.gap) == list(
        pii_tokens._first_matching_pattern(
            pa.array(gaps, pa.string()), pii_tokens._GAPS
        )
    )


def test_tokens_with_same_context_share_features():
    single, repeated = (
        Tokens.of([FILLER] * copies, [[]] * copies) for copies in (1, 10)
    )
    assert repeated.features.shape == single.features.shape
    assert np.array_equal(
        repeated.features[:, repeated.context],
        np.tile(single.features[:, single.context], 10),
    )


def test_context_ids_fit_in_int32():
    assert (
        math.prod(pii_tokens._CONTEXT_CARDINALITIES.values()) <= np.iinfo(np.int32).max
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"Dr. Mara Quill came. {FILLER} and Quill left.",
            [("name", "Mara Quill"), ("name", "Quill")],
        ),
        (f"Then Quill wrote. {FILLER} mara.quill7@mail.example", [("name", "Quill")]),
        (
            f"password=k3y9zz81xq {FILLER} try k3y9zz81xq again",
            [("secret", "k3y9zz81xq")] * 2,
        ),
        (
            "SSN: 000-12-3456, phone: 555-0100.",
            [("id_number", "000-12-3456"), ("phone", "555-0100")],
        ),
        (f"Then Quill wrote k3y9zz81xq on 2024-05-17. {FILLER}", []),
        ("Dear customer, your password is required. Hello World", []),
    ],
    ids=["name", "mailbox", "secret", "numbers", "unannounced", "harmless"],
)
def test_evidence_propagates_to_distant_mentions(text, expected):
    assert extract_entities(text) == expected


def test_propagation_requires_skip_edges_and_stays_within_document():
    tagger = default_tagger()
    chain_only = SkipChainTagger(tagger.unary, tagger.pairwise.copy())
    chain_only.pairwise[skip_chain.GAP_KIND_COUNT :] = 0
    assert extract_entities(
        f"Dr. Quill came. {FILLER} and Quill left.", chain_only
    ) == [("name", "Quill")]
    assert tagger.tag(["Dr. Quill, Dr", " Quill", ""], [[], [], []]) == [
        [("name", 4, 9)],
        [],
        [],
    ]


def test_precision_and_recall_on_unseen_examples():
    true_positives = false_negatives = false_positives = 0
    for text, spans in generate_synthetic_examples(300, seed=99):
        pattern_offsets = {
            offset
            for _, start, end in find_pattern_spans(text)
            for offset in range(start, end)
        }
        expected = {
            (kind, text[start:end])
            for kind, start, end in spans
            if start not in pattern_offsets
        }
        predicted = set(extract_entities(text))
        true_positives = true_positives + len(expected & predicted)
        false_negatives = false_negatives + len(expected - predicted)
        false_positives = false_positives + len(predicted - expected)
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and true_positives / (true_positives + false_positives) > 0.9
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(4, 5))
    pairwise = rng.normal(scale=0.5, size=(4, 5, 5))
    graph = skip_chain._Graph(
        np.arange(4), np.array([0, 1, 2, 0]), np.array([1, 2, 3, 3]), np.arange(4)
    )
    exact = np.zeros((4, 5))
    for labels in map(np.array, product(range(5), repeat=4)):
        edge_scores = pairwise[graph.kinds, labels[graph.left], labels[graph.right]]
        exact[graph.nodes, labels] += np.exp(
            scores[graph.nodes, labels].sum() + edge_scores.sum()
        )
    marginals, _ = SkipChainTagger(scores, pairwise)._marginals(scores, graph)
    assert marginals == pytest.approx(exact / exact[0].sum(), abs=0.01)


def test_spans_checksums_and_masks_on_edge_cases(spark, tmp_path):
    long_prefix = "7" * 300_000 + " " + "a" * 300_000 + "@ "
    cases = [
        (
            (1, "😀 a@b.example, Mr Quill"),
            "email:2:13",
            ",name:18:23",
            "😀 [email], Mr [name]",
        ),
        *[((2, "192.0.2.1@x.example"), "email:0:19,ip:0:9", "", "[email]")] * 2,
        (
            (None, "4111-1111-1111-1111 or +1 (202) 555-0100"),
            "card:0:19,phone:23:40",
            "",
            "[card] or [phone]",
        ),
        ((3, "192.0.2.256, 4111111111111112"), "", "", "192.0.2.256, 4111111111111112"),
        (
            (4, f"{long_prefix}192.0.2.1"),
            f"ip:{len(long_prefix)}:{len(long_prefix) + 9}",
            "",
            f"{long_prefix}[ip]",
        ),
        ((5, None), "", "", ""),
        ((6, ""), "", "", ""),
    ]
    docs = table(spark, [row for row, *_ in cases])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            row[0],
            *map(pattern_spans.count, PATTERN_KINDS),
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + tagger_spans,
        )
        for row, pattern_spans, tagger_spans, _ in cases
    ]
    assert_same_rows(queries.personal_data(spark, str(tmp_path)), expected)
    assert_same_rows(
        check_and_drop_passthrough_columns(mask_personal_data(docs), docs),
        [(row[0], masked) for row, *_, masked in cases],
    )


@pytest.mark.parametrize(
    "wordy", [[], [(1, "Dr"), (None, "Quill"), (2, "Dr Quill"), (2, "Dr Quill")]]
)
def test_rows_without_tokens_or_ids_do_not_affect_adjacent_rows(spark, wordy):
    rows = [(None, None), (3, ""), (3, " "), (4, "_ … \0"), *wordy]
    span_counts = find_personal_data(table(spark, rows).coalesce(1)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_same_rows(
        span_counts, [(doc_id, int(text == "Dr Quill")) for doc_id, text in rows]
    )
