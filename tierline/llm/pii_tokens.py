"""Tokenization and feature extraction for the PII tagger: token shapes and preceding cue words."""

import math
import sys
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.batches import (
    group_start_mask,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_numpy,
)
from tierline.llm.pii_patterns import PATTERN_KINDS, Span
from tierline.llm.words import code_points

# Cue words that precede PII, linking words that can separate a cue from its value, and stop words that are never names.
CUES = {
    "title": "mr mrs ms dr prof mme sr sra",
    "address": "herr frau monsieur madame señor señora miss doctor professor",
    "greeting": "dear hi hello hallo bonjour hola",
    "closing": "regards sincerely cheers",
    "role": "name surname author patient applicant signed signature nom nombre",
    "secret": "password passwd passphrase pwd secret token key apikey passwort contraseña",
    "phone": "phone telephone tel mobile fax call telefon téléphone teléfono",
    "id_number": "ssn passport iban account",
    "link": "is by at on no number",
    "common": "the a an and or of to in it this that for with we you all team sir madam customer everyone world"
    " info support admin sales contact office mail noreply required reset der die das le la les el los de",
}
# Patterns that classify a token's shape and the gap before it. The first matching pattern takes precedence.
_SHAPES = (
    r"A[KS]IA[A-Z0-9]{16}",
    r"\p{Ll}+",
    r"\p{Lu}",
    r"\p{Lu}\p{Ll}+(\p{Lu}\p{Ll}+)?",
    r"\p{Lu}+",
    r"\pL+",
    r"\pN{1,2}",
    r"\pN{3,4}",
    r"\pN+",
    r".{1,5}",
    r".{6,15}",
)
# Indices of the most common shapes in _SHAPES, and a sentinel for non-alphanumeric characters.
_LOWER, _INITIAL, _CAPITALISED = 1, 2, 3
_NO_TOKEN = -1
_GAPS = (
    r" ",
    r"[-'’]",
    r"\.",
    r"[_+/]",
    r" ?[()] ?",
    r"\. ",
    r"[\"']? *[:=] *[\"'(]?",
    r",\s+",
    r"@",
    r"(?s).*\n.*",
)
# Gap kinds up to and including this index can occur inside an entity.
LAST_INNER_GAP = _GAPS.index(r"\. ")
GAP_KIND_COUNT = len(_GAPS) + 1
SHAPE_KIND_COUNT = len(_SHAPES) + 1

# A token's ``pattern`` is the kind of regex match it overlaps, or 0 for none. Email local parts get their own id.
_MAILBOX = len(PATTERN_KINDS) + 1
_ATTRIBUTE_CARDINALITIES = {
    "shape": SHAPE_KIND_COUNT,
    "cue": len(CUES) + 1,
    "gap": GAP_KIND_COUNT,
    "pattern": _MAILBOX + 1,
}
# Each feature template combines (attribute, offset) pairs from the current token (offset 0) or its neighbours.
_FEATURES = (
    (("pattern", 0),),
    (("pattern", 0), ("shape", 0)),
    (("pattern", 0), ("cue", 0)),
    (("gap", 0), ("shape", 0)),
    (("gap", 1), ("shape", 0)),
    (("cue", -1), ("gap", 0)),
    (("cue", -1), ("cue", 0)),
    (("cue", -1), ("shape", -1)),
    (("cue", -1), ("gap", 0), ("shape", 0)),
    (("cue", -2), ("cue", -1), ("shape", 0)),
)
# Each attribute has an extra padding value for neighbours outside the text.
_FEATURE_SIZES = [
    math.prod(_ATTRIBUTE_CARDINALITIES[name] + 1 for name, _ in feature)
    for feature in _FEATURES
]
FEATURE_COUNT = sum(_FEATURE_SIZES)
# A token's context consists of all the attributes used by its features.
_CONTEXT_CARDINALITIES = {
    (name, shift): _ATTRIBUTE_CARDINALITIES[name] + 1
    for feature in _FEATURES
    for name, shift in feature
}

_CUE_WORDS = {
    word: cue_id for cue_id, words in enumerate(CUES.values()) for word in words.split()
}


class Tokens(NamedTuple):
    """Alphanumeric tokens for a batch of texts. Every array except ``features`` has one entry per token.

    Attributes:
        text: Index of the text that contains the token.
        context: Column index into ``features``, shared by tokens with identical context attributes.
        features: Feature ids, with one row per feature template and one column per distinct context.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: pa.Array
    shape: np.ndarray
    cue: np.ndarray
    gap: np.ndarray
    pattern: np.ndarray
    context: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> "Tokens":
        """Tokenize ``texts`` and extract features, given the regex matches in each text."""
        # Concatenate the texts, with a space on both sides of each.
        chars = code_points(" ".join(["", *texts, ""]))
        text_offsets = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        start, end, word, shape = _tokenize(chars)
        token_offsets = np.searchsorted(start, text_offsets)
        text_ids = offsets_to_parent_indices(token_offsets)
        cue = _lookup_cue_ids(word)
        text_start = text_offsets[text_ids]
        gap = _classify_gaps(
            chars, np.maximum(text_start, np.append(0, end)[:-1]), start
        )
        start -= text_start
        end -= text_start

        pattern = np.zeros(len(text_ids), np.int16)
        for text_id, spans in enumerate(pattern_spans):
            rows = slice(token_offsets[text_id], token_offsets[text_id + 1])
            for kind, span_start, span_end in spans:
                pattern[rows][
                    find_overlapping_tokens(
                        start[rows], end[rows], span_start, span_end
                    )
                ] = (PATTERN_KINDS.index(kind) + 1)
                if kind == "email":
                    pattern[rows][
                        find_overlapping_tokens(
                            start[rows],
                            end[rows],
                            span_start,
                            texts[text_id].index("@", span_start),
                        )
                    ] = _MAILBOX
        attributes = {"shape": shape, "cue": cue, "gap": gap, "pattern": pattern}
        return cls(
            text_ids,
            start,
            end,
            word,
            shape,
            cue,
            gap,
            pattern,
            *_extract_features(attributes, text_ids),
        )

    def telling(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each given token is eligible for skip edges: at least 3 characters and not a cue word."""
        return (self.end[indices] - self.start[indices] >= 3) & (
            self.cue[indices] == len(CUES)
        )

    def stems(self, indices: np.ndarray) -> np.ndarray:
        """Return a stem id for each given token, ignoring case and numeric suffixes on alphabetic words."""
        return _map_distinct(self.word.take(indices), _encode_stems)


def find_overlapping_tokens(
    starts: np.ndarray, ends: np.ndarray, span_start: int, span_end: int
) -> slice:
    """Return the slice of a single text's tokens that overlap a span."""
    return slice(
        np.searchsorted(ends, span_start, "right"), np.searchsorted(starts, span_end)
    )


@cache
def _character_shapes() -> np.ndarray:
    """Build a lookup table from each code point to its shape as a single-character token."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_alphanumeric = np.strings.isalnum(chars)
    shapes = np.full(len(chars), _NO_TOKEN, np.int8)
    shapes[is_alphanumeric] = _first_matching_pattern(
        pa.array(chars[is_alphanumeric]), _SHAPES
    )
    return shapes


def _code_points_to_text(chars: np.ndarray) -> pa.Array:
    """Decode code points into a single-element Arrow string array."""
    return pa.array([str(chars, "utf-32-le")], pa.string())


def _tokenize(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return the start, end, word and shape of each token. The input must begin and end with a space."""
    char_shapes = _character_shapes()[chars]
    in_token = char_shapes != _NO_TOKEN
    start, end = np.flatnonzero(group_start_mask(in_token))[1:].reshape(-1, 2).T
    words = _words(chars, in_token)

    # Fast path: most words are lowercase after the first letter, which determines their shape. Use regexes for the rest.
    shapes = char_shapes[start]
    needs_regex = (shapes != _LOWER) & (shapes != _INITIAL)
    followed_by_non_lowercase = np.flatnonzero(
        in_token[:-1] & in_token[1:] & (char_shapes[1:] != _LOWER)
    )
    needs_regex[np.searchsorted(end, followed_by_non_lowercase)] = True
    shapes[(shapes == _INITIAL) & (end - start > 1)] = _CAPITALISED
    shapes[needs_regex] = _map_distinct(
        words.filter(needs_regex),
        lambda distinct: _first_matching_pattern(distinct, _SHAPES),
    )
    return start, end, words, shapes


def _words(chars: np.ndarray, in_token: np.ndarray) -> pa.Array:
    """Replace non-token characters with spaces and split on whitespace."""
    masked_chars = chars * in_token
    np.maximum(masked_chars, ord(" "), out=masked_chars)
    return pc.ascii_split_whitespace(_code_points_to_text(masked_chars)).flatten()[1:-1]


def _classify_gaps(chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Classify each gap. Most are a single space, so only the rest are extracted and matched against regexes."""
    kinds = np.full(len(start), _GAPS.index(" "), np.int16)
    unclassified = np.flatnonzero((end - start != 1) | (chars[start] != ord(" ")))
    sizes = end[unclassified] - start[unclassified] + 1
    gap_chars = chars[ranges(start[unclassified], sizes)]
    # Gaps never contain letters, so "x" is a safe delimiter.
    gap_chars[np.cumsum(sizes) - 1] = ord("x")
    gaps = pc.split_pattern(_code_points_to_text(gap_chars), "x").flatten()[:-1]
    kinds[unclassified] = _map_distinct(
        gaps, lambda distinct: _first_matching_pattern(distinct, _GAPS)
    )
    return kinds


def _map_distinct(
    strings: pa.Array, func: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    encoded = strings.dictionary_encode()
    return func(encoded.dictionary)[to_numpy(encoded.indices)]


def _first_matching_pattern(strings: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    kinds = np.full(len(strings), len(patterns), np.int16)
    unmatched = np.arange(len(strings))
    for kind, pattern in enumerate(patterns):
        is_match = to_numpy(
            pc.match_substring_regex(strings.take(unmatched), rf"\A(?:{pattern})\z")
        )
        kinds[unmatched[is_match]], unmatched = kind, unmatched[~is_match]
    return kinds


def _lookup_cue_ids(words: pa.Array) -> np.ndarray:
    indices = pc.index_in(pc.utf8_lower(words), pa.array(_CUE_WORDS)).fill_null(
        len(_CUE_WORDS)
    )
    return np.array([*_CUE_WORDS.values(), len(CUES)], np.int16)[to_numpy(indices)]


def _encode_stems(words: pa.Array) -> np.ndarray:
    lower = pc.utf8_lower(words)
    trimmed = pc.ascii_rtrim(lower, "0123456789")
    return to_numpy(
        pc.if_else(pc.utf8_is_alpha(trimmed), trimmed, lower)
        .dictionary_encode()
        .indices
    )


def _extract_features(
    attributes: dict[str, np.ndarray], text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index into the distinct contexts, and the feature ids for those contexts."""
    padded = np.pad(text_ids, 2, constant_values=-1)
    contexts = np.zeros(len(text_ids), np.int32)
    for (name, shift), cardinality in _CONTEXT_CARDINALITIES.items():
        values = attributes[name]
        if shift:
            values = np.where(
                padded[2 + shift :][: len(text_ids)] == text_ids,
                np.roll(values, -shift),
                _ATTRIBUTE_CARDINALITIES[name],
            )
        contexts *= cardinality
        contexts += values
    encoded = pa.array(contexts).dictionary_encode()
    context_values = dict(
        zip(
            _CONTEXT_CARDINALITIES,
            np.unravel_index(
                to_numpy(encoded.dictionary), list(_CONTEXT_CARDINALITIES.values())
            ),
        )
    )
    features = [
        offset
        + np.ravel_multi_index(
            [context_values[key] for key in feature],
            [_CONTEXT_CARDINALITIES[key] for key in feature],
        )
        for feature, offset in zip(_FEATURES, sizes_to_offsets(_FEATURE_SIZES))
    ]
    return to_numpy(encoded.indices), np.array(features)
