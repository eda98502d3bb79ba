"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from tierline.llm.words import HASH_BASE

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class Tile(NamedTuple):
    """A match of ``length`` consecutive words between a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


class _Unmarked:
    """The tokens of a text not yet covered by a tile, with prefix sums for hashing any window."""

    def __init__(self, tokens: np.ndarray, positions: np.ndarray):
        self.tokens, self.places = tokens, positions
        weighted = tokens[positions] * np.full(len(positions), HASH_BASE).cumprod()
        self._sums = np.concatenate([np.zeros(1, np.uint64), weighted.cumsum()])
        self._scales = np.full(len(positions), _INVERSE_BASE).cumprod()

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and hashes of all windows of ``length`` consecutive unmarked tokens."""
        last_positions = self.places[length - 1 :]
        contiguous = np.flatnonzero(
            last_positions - self.places[: len(last_positions)] == length - 1
        )
        hashes = (
            self._sums[contiguous + length] - self._sums[contiguous]
        ) * self._scales[contiguous]
        return self.places[contiguous].tolist(), hashes.tolist()

    def without(self, marked: set[int]) -> "_Unmarked":
        return _Unmarked(self.tokens, self.places[~np.isin(self.places, list(marked))])


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, doc_positions: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two token hash arrays by repeatedly marking their longest common substring, down to ``min_match``.

    Tiles never overlap. Ties in length are broken by position in the item, then in the document.
    ``doc_positions`` lists the positions in ``doc`` that are eligible to match, in ascending order.
    """
    left = _Unmarked(item, np.arange(len(item)))
    right = _Unmarked(doc, doc_positions)
    tiles, length = [], len(item) + 1
    while length := _longest_match(
        left, right, min_match, min(length - 1, len(left.places), len(right.places))
    ):
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(*right.windows(length)):
            starts_by_hash[window_hash].append(start)
        left_marked, right_marked = set(), set()
        for start, window_hash in zip(*left.windows(length)):
            candidates = starts_by_hash.get(window_hash, ())
            # Any overlap between equal-length tiles includes an endpoint, so only endpoints need checking.
            while candidates and not right_marked.isdisjoint(
                (candidates[0], candidates[0] + length - 1)
            ):
                candidates.popleft()
            if not left_marked.isdisjoint((start, start + length - 1)):
                continue
            window = item[start : start + length]
            doc_start = next(
                (
                    pos
                    for pos in candidates
                    if _is_unmarked_match(window, doc, pos, right_marked)
                ),
                None,
            )
            if doc_start is not None:
                tiles.append(Tile(start, doc_start, length))
                left_marked.update(range(start, start + length))
                right_marked.update(range(doc_start, doc_start + length))
        left = left.without(left_marked)
        right = right.without(right_marked)
    return tiles


def _is_unmarked_match(
    window: np.ndarray, doc: np.ndarray, start: int, marked: set[int]
) -> bool:
    return marked.isdisjoint((start, start + len(window) - 1)) and np.array_equal(
        window, doc[start : start + len(window)]
    )


def _longest_match(
    left: _Unmarked, right: _Unmarked, min_length: int, max_length: int
) -> int:
    """Return the largest length in the inclusive range at which both sides share a window hash, or 0 if none."""

    def has_match(length: int) -> bool:
        return not set(left.windows(length)[1]).isdisjoint(right.windows(length)[1])

    lengths = range(max_length, min_length - 1, -1)
    index = (
        0
        if not lengths or has_match(max_length)
        else bisect_left(lengths, True, 1, key=has_match)
    )
    return lengths[index] if index < len(lengths) else 0
