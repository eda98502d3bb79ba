"""Normalise leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each input character has a few candidate decodings: itself, a letter it resembles, or a deletion. The
candidates for a word form a lattice. The channel model scores each candidate, a character language
model scores the resulting spelling, and the Viterbi algorithm finds the lowest-cost path.
All costs are negative natural logarithms of probabilities.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import batches
from tierline.llm.batches import to_numpy
from tierline.llm.words import (
    Words,
    join_with_spaces,
    normalise_texts,
    split_on_whitespace,
)

# Maps each lookalike character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Separators inserted between the letters of a word, and punctuation that usually appears next to a word.
SEPARATORS = " .,-_*~|/+"
PUNCTUATION = ".,;:!?*|\"'()"

# Channel model costs. Long runs and evenly spaced letters are rarely literal, so correcting them is cheap.
_LOOKALIKE_COST = 3.0
_DOUBLED_COST, _STRETCHED_COST = 6.0, 1.0
_SEPARATOR_COST, _SPACING_COST = 6.0, 0.2
# Cost of leaving a lookalike unchanged, inside a word and at its end.
_LITERAL_COST, _TRAILING_COST = 5.0, 2.0

# Language model symbols: 0 is the word boundary, 1-26 are a-z with accents stripped, and other letters share five buckets.
_SYMBOL_COUNT = 32
_CONTEXT_COUNT = _SYMBOL_COUNT**3
_NO_CANDIDATE = -1
_MAX_CANDIDATES = 2 + max(map(len, LOOKALIKES.values()))
# Upper bound on word length. Longer runs without a space are decoded in segments to bound the number of search steps.
_MAX_SEGMENT_LENGTH = 96
_CHARACTERS_AT_ONCE = 32_768


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Character 4-gram language model: the cost of each symbol given the previous three in a word."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit the model on the character 4-grams in ``text``. There are at most 32^4 distinct 4-grams."""
        partial_counts = batches.map_texts(
            docs.select("text"), _count_ngrams, "gram long, seen long"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.expr("sum(seen) AS seen")).toArrow()
        )
        counts = np.zeros(_CONTEXT_COUNT * _SYMBOL_COUNT)
        counts[totals["gram"].to_numpy()] = totals["seen"].to_numpy()
        costs = -np.log(
            _smooth_witten_bell(counts.reshape((_SYMBOL_COUNT,) * 4))
        ).reshape(_CONTEXT_COUNT, _SYMBOL_COUNT)
        costs[0, 0] = 0
        return cls(costs.astype(np.float32))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased and with whitespace collapsed."""
        spans, offsets = _split_spans(pc.utf8_lower(texts))
        encoded = spans.dictionary_encode()
        needs_decoding = pa.array(_may_be_obfuscated(encoded.dictionary))
        restored = pc.replace_with_mask(
            encoded.dictionary,
            needs_decoding,
            self._decode(encoded.dictionary.filter(needs_decoding)),
        )
        return join_with_spaces(restored.take(encoded.indices), offsets)

    def _decode(self, spans: pa.Array) -> pa.Array:
        restored = []
        for chunk in batches.text_runs(spans, _CHARACTERS_AT_ONCE):
            decoded = self._cheapest_reading(
                _Lattice.of(_spans_to_code_points(spans[chunk]))
            )
            restored += (
                decoded[decoded != _NO_CANDIDATE]
                .tobytes()
                .decode("utf-32-le")
                .split("\n")[:-1]
            )
        return pa.array(restored, pa.string())

    def _cheapest_reading(self, lattice: "_Lattice") -> np.ndarray:
        """Run Viterbi decoding, vectorised across segments. A path's state is its last three symbols."""
        starts, ends = lattice.undecided_pieces()
        segment = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        cost = np.zeros(len(starts))
        active, backpointers = segment, []
        while len(active):
            position = starts[segment[active]] + len(backpointers)
            branch, candidate = np.nonzero(np.isfinite(lattice.costs[position]))
            parent = active[branch]
            position = position[branch]
            segment = segment[parent]
            state = state[parent]
            symbol = lattice.symbols[position, candidate]
            # Deletions are only allowed inside a word.
            lm_cost = np.where(
                symbol == _NO_CANDIDATE,
                np.where(state > 0, 0, np.inf),
                self.costs[state, symbol],
            )
            cost = cost[parent] + lattice.costs[position, candidate] + lm_cost
            finished = position + 1 == ends[segment]
            state = np.where(
                symbol == _NO_CANDIDATE,
                state,
                (state * _SYMBOL_COUNT + symbol) % _CONTEXT_COUNT,
            )
            state[finished | (symbol == 0)] = 0
            state_keys = segment * _CONTEXT_COUNT + state
            order = np.lexsort((cost, state_keys))
            best = order[batches.group_start_mask(state_keys[order])]
            segment = segment[best]
            state = state[best]
            cost = cost[best]
            finished = finished[best]
            backpointers.append(
                (
                    parent[best],
                    position[best],
                    candidate[best],
                    np.flatnonzero(finished),
                )
            )
            active = np.flatnonzero(~finished)

        decoded = lattice.points[:, 0].copy()
        for parent, position, candidate, finished in reversed(backpointers):
            selected = np.concatenate([active, finished])
            decoded[position[selected]] = lattice.points[
                position[selected], candidate[selected]
            ]
            active = parent[selected]
        return decoded


class _Lattice(NamedTuple):
    """Decoding lattice with one row per input character and one column per candidate: literal, deletion, then lookalikes."""

    points: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, observed: np.ndarray) -> "_Lattice":
        """Build a lattice from the code points of newline-terminated spans."""
        characters, char_indices = _distinct_characters(observed)

        def map_characters(func: Callable[[str], object], dtype: type) -> np.ndarray:
            return np.array([func(character) for character in characters], dtype).take(
                char_indices, axis=0
            )

        points = map_characters(
            lambda character: _candidate_decodings(character, ord), np.int32
        )
        symbols = map_characters(
            lambda character: _candidate_decodings(character, _encode_symbol), np.int8
        )
        is_letter = symbols[:, 0] > 0
        is_lookalike = points[:, 2] != _NO_CANDIDATE
        is_end = observed == ord("\n")
        is_interior = _next_flagged_index(
            map_characters(str.isalnum, bool)
        ) < _next_flagged_index(is_end | np.roll(is_end, 1))
        prev_char = np.roll(observed, 1)
        next_char = np.roll(observed, -1)
        is_repeat = observed == prev_char
        matches_two_back = (observed == np.roll(prev_char, 1)) & (
            prev_char != ord("\n")
        )
        is_stretched = is_repeat & (matches_two_back | (observed == next_char))
        is_spaced = ~is_repeat & (
            matches_two_back
            | (observed == np.roll(next_char, -1)) & (next_char != ord("\n"))
        )

        costs = np.where(
            points == _NO_CANDIDATE, np.float32(np.inf), np.float32(_LOOKALIKE_COST)
        )
        costs[map_characters(PUNCTUATION.__contains__, bool) & ~is_interior, 2:] = (
            np.inf
        )
        costs[:, 0] = np.where(
            is_lookalike & ~is_repeat,
            np.where(is_interior, _LITERAL_COST, _TRAILING_COST),
            0,
        )
        is_separator = map_characters(SEPARATORS.__contains__, bool) & is_interior
        costs[is_separator, 1] = np.where(is_spaced, _SPACING_COST, _SEPARATOR_COST)[
            is_separator
        ]
        is_doubled = (is_repeat | matches_two_back & np.roll(is_separator, 1)) & (
            is_letter | np.isfinite(costs[:, 2])
        )
        costs[is_doubled, 1] = np.where(is_stretched, _STRETCHED_COST, _DOUBLED_COST)[
            is_doubled
        ]
        # Spans without letters, such as numbers and runs of symbols, are not treated as obfuscated.
        span_ids = np.cumsum(is_end) - is_end
        costs[np.bincount(span_ids, is_letter)[span_ids] == 0, 1:] = np.inf
        return cls(points, symbols, costs)

    def undecided_pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of segments with more than one candidate decoding."""
        span_bounds = np.append(0, np.flatnonzero(self.points[:, 0] == ord("\n")) + 1)
        segment_counts = -(-np.diff(span_bounds) // _MAX_SEGMENT_LENGTH)
        starts = np.repeat(
            span_bounds[:-1], segment_counts
        ) + _MAX_SEGMENT_LENGTH * batches.ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        is_ambiguous = np.logical_or.reduceat(
            np.isfinite(self.costs[:, 1]) | np.isfinite(self.costs[:, 2]), starts
        )
        return (
            starts[is_ambiguous],
            np.append(starts[1:], len(self.points))[is_ambiguous],
        )


def _split_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, keeping three or more consecutive single characters in one span."""
    words, offsets = split_on_whitespace(texts)
    is_single_char = to_numpy(pc.utf8_length(pc.ascii_trim(words, PUNCTUATION))) <= 1
    continues_run = np.zeros(len(words) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    )
    return join_with_spaces(words, starts), np.searchsorted(starts, offsets)


def _may_be_obfuscated(spans: pa.Array) -> np.ndarray:
    """Flag spans with a repeated character, a lookalike or an inner separator. All others have only one decoding."""
    observed = _spans_to_code_points(spans)
    next_char = np.roll(observed, -1)
    is_lookalike, is_separator = (
        np.isin(observed, list(map(ord, charset)), kind="table")
        for charset in (LOOKALIKES, SEPARATORS)
    )
    flagged_positions = np.flatnonzero(
        (observed == next_char) | is_lookalike | is_separator & (next_char != ord("\n"))
    )
    return (
        np.bincount(
            np.searchsorted(np.flatnonzero(observed == ord("\n")), flagged_positions),
            minlength=len(spans),
        )
        > 0
    )


def _spans_to_code_points(spans: pa.Array) -> np.ndarray:
    return _code_points("\n".join([*to_numpy(spans), ""]))


def _candidate_decodings(character: str, encode: Callable[[str], int]) -> list[int]:
    candidates = [
        encode(character),
        _NO_CANDIDATE,
        *map(encode, LOOKALIKES.get(character, "")),
    ]
    return candidates + [_NO_CANDIDATE] * (_MAX_CANDIDATES - len(candidates))


def _encode_symbol(character: str) -> int:
    if not character.isalpha():
        return 0
    base = unicodedata.normalize("NFKD", character)[0].lower()[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else 27 + ord(base) % 5


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _distinct_characters(points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the distinct characters and, for each input position, its index into them."""
    is_present = np.bincount(points) > 0
    return (
        list(map(chr, np.flatnonzero(is_present))),
        (np.cumsum(is_present) - 1)[points],
    )


def _next_flagged_index(flags: np.ndarray) -> np.ndarray:
    """Return the index of the next set flag after each position, or ``len(flags)`` if there is none."""
    next_indices = np.append(
        np.where(flags, np.arange(len(flags)), len(flags))[1:], len(flags)
    )
    return np.minimum.accumulate(next_indices[::-1])[::-1]


def _count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(normalise_texts(batch["text"]))
    characters, char_indices = _distinct_characters(
        _code_points("   ".join(["", *to_numpy(words.vocabulary), ""]))
    )
    symbols = np.array(list(map(_encode_symbol, characters)))[char_indices]
    ngrams = (
        (symbols[:-3] * _SYMBOL_COUNT + symbols[1:-2]) * _SYMBOL_COUNT + symbols[2:-1]
    ) * _SYMBOL_COUNT + symbols[3:]
    weights = np.repeat(
        np.bincount(words.codes), to_numpy(pc.utf8_length(words.vocabulary)) + 3
    )
    # Skip n-grams that end in two boundary symbols, which only come from the padding between words.
    counts = np.bincount(ngrams, weights * (ngrams % _SYMBOL_COUNT**2 > 0)).astype(
        np.int64
    )
    observed_ngrams = np.flatnonzero(counts)
    return pa.record_batch({"gram": observed_ngrams, "seen": counts[observed_ngrams]})


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell probabilities of the last axis given the others, backing off by dropping the first."""
    backoff_probs = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _SYMBOL_COUNT
    )
    distinct_counts = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + distinct_counts * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + distinct_counts
    )
