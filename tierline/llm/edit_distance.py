"""Exact Levenshtein distance threshold checks for single string pairs and batches of pairs."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierline.llm.batches import runs
from tierline.llm.words import code_points

_ANCHOR_LENGTH = 8
# Substrings up to this length are compared exactly rather than split further.
_SHORT_LENGTH = 24
# Longer substrings without an anchor are assumed to differ at every position.
_MAX_EXACT_SIZE = 256
# Characters per batch of pairs, and columns processed before pruning pairs that exceed their limit.
_CHARACTERS_AT_ONCE = 1 << 18
_COLUMNS_AT_ONCE = 64


def within_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``."""
    if abs(len(a) - len(b)) > limit:
        return False
    return _upper_bound(a, b, limit) <= limit or _distance(a, b, limit) <= limit


def within_distances(
    texts: pa.Array, shorter: np.ndarray, longer: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Apply ``within_distance`` to pairs of indices into ``texts``. A pair's length difference must not exceed its limit."""
    positions, (shorter, longer) = np.unique(
        np.stack([shorter, longer]), return_inverse=True
    )
    texts = texts.take(positions).to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    within_limit = np.zeros(len(limits), bool)
    for chunk in runs(lengths[longer], _CHARACTERS_AT_ONCE):
        a, b = longer[chunk], shorter[chunk]
        if len(a) == 1:
            within_limit[chunk] = within_distance(
                texts[a.item()], texts[b.item()], limits[chunk].item()
            )
        else:
            within_limit[chunk] = _within_banded_distance(
                texts[a], texts[b], lengths[a] - lengths[b], limits[chunk]
            )
    return within_limit


def _within_banded_distance(
    longer: np.ndarray,
    shorter: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Check each pair with banded edit distance, using one bit per diagonal reachable within its limit (Hyyrö, 2003)."""
    lane_width = (int(limits.max()) + 9) // 8 * 8
    column_count = max(1, *map(len, shorter))
    # Each band starts this many diagonals above the main one. Equal padding at the ends does not affect the distance.
    top_scores = (limits - length_diffs) // 2
    row_chars = _to_char_matrix(
        ["\0" * padding + text for padding, text in zip(top_scores.tolist(), longer)],
        column_count + lane_width,
    )
    column_chars = _to_char_matrix(shorter, column_count)
    bits = np.arange(lane_width)
    vert_neg, score_mask = _pack_bits(bits < top_scores[:, None]), _pack_bits(
        bits < (top_scores + length_diffs)[:, None]
    )
    vert_pos, active = vert_neg ^ _pack_bits(bits < lane_width - 1), np.arange(
        len(limits)
    )
    for start in range(0, column_count, _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, column_count)
        windows = sliding_window_view(
            row_chars[active, start : end + lane_width - 1], lane_width, axis=1
        ).transpose(1, 0, 2)
        matches = np.equal(
            windows, column_chars[active, start:end].T[:, :, None], order="C"
        )
        vert_pos, vert_neg, zero_counts = _advance_bands(
            _pack_bits(matches.reshape(end - start, -1)), vert_pos, vert_neg
        )
        top_scores = top_scores + (end - start) - zero_counts[:, 0]
        # Values never decrease along a diagonal, so the final cell's diagonal gives a lower bound on the distance.
        pos_counts, neg_counts = (
            np.bitwise_count(deltas & score_mask).sum(axis=1, dtype=np.int64)
            for deltas in (vert_pos, vert_neg)
        )
        within_limit = top_scores + pos_counts - neg_counts <= limits[active]
        active, top_scores, vert_pos, vert_neg, score_mask = (
            array[within_limit]
            for array in (active, top_scores, vert_pos, vert_neg, score_mask)
        )
        if not len(active):
            break
    return np.bincount(active, minlength=len(limits)) > 0


def _advance_bands(
    match_masks: np.ndarray, vert_pos: np.ndarray, vert_neg: np.ndarray
) -> list[np.ndarray]:
    """Advance the bands one column per row of ``match_masks``, counting zero deltas on their top diagonals.

    All bands are packed into one integer. Each ends in a guard bit that stops carry propagation.
    """
    shape, size = vert_pos.shape, vert_pos.size
    low_bits = int.from_bytes((1).to_bytes(shape[1], "little") * shape[0], "little")
    band_mask, zero_counts = (low_bits << 8 * shape[1] - 1) - low_bits, 0
    vert_pos, vert_neg = (
        int.from_bytes(deltas.tobytes(), "little") for deltas in (vert_pos, vert_neg)
    )
    for row in match_masks:
        matches = int.from_bytes(row.tobytes(), "little")
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ((diag_zero | vert_pos) ^ band_mask)
        diag_shifted = (diag_zero >> 1) & band_mask
        vert_pos, vert_neg = (diag_zero & vert_pos) | (
            (diag_shifted | horiz_pos) ^ band_mask
        ), diag_shifted & horiz_pos
        zero_counts += diag_zero & low_bits
    return [
        np.frombuffer(n.to_bytes(size, "little"), np.uint8).reshape(shape)
        for n in (vert_pos, vert_neg, zero_counts)
    ]


def _to_char_matrix(texts: Iterable[str], width: int) -> np.ndarray:
    """Return one zero-padded row of code points per text, using the smallest dtype that fits."""
    characters = code_points("".join([text.ljust(width, "\0") for text in texts]))
    return characters.astype(np.min_scalar_type(characters.max(initial=0))).reshape(
        -1, width
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little")


def _upper_bound(a: str, b: str, limit: int) -> int:
    """Return the cost of an alignment found by splitting on shared substrings, or a value above ``limit``."""
    if a == b:
        return 0
    if min(len(a), len(b)) > _SHORT_LENGTH:
        search_radius = abs(len(a) - len(b)) + _ANCHOR_LENGTH + len(a) // 32
        for sixteenths in (8, 6, 10, 4, 12, 7, 9):
            anchor_a = (len(a) - _ANCHOR_LENGTH) * sixteenths // 16
            anchor_b = b.find(
                a[anchor_a : anchor_a + _ANCHOR_LENGTH],
                max(anchor_a - search_radius, 0),
                anchor_a + search_radius + _ANCHOR_LENGTH,
            )
            if anchor_b >= 0:
                cost = _upper_bound(a[:anchor_a], b[:anchor_b], limit)
                if cost > limit:
                    return cost
                return cost + _upper_bound(
                    a[anchor_a + _ANCHOR_LENGTH :],
                    b[anchor_b + _ANCHOR_LENGTH :],
                    limit - cost,
                )
    max_length = max(len(a), len(b))
    return _distance(a, b, limit) if max_length <= _MAX_EXACT_SIZE else max_length


def _distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance, or a value above ``limit``, using the bit-vector algorithm (Myers, 1999)."""
    if len(a) < len(b):
        a, b = b, a
    match_masks: dict[str, int] = {}
    for position, character in enumerate(a):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = column_mask, 0
    distance = length_diff = len(a) - len(b)
    for column, character in enumerate(b, 1):
        matches = match_masks.get(character, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = (
            (vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)
        ) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
        if column % 32 == 0 or column == len(b):
            # Values never decrease along a diagonal, so the final cell's diagonal gives a lower bound on the distance.
            score_mask = (1 << (column + length_diff)) - 1
            distance = (
                column
                + (vert_pos & score_mask).bit_count()
                - (vert_neg & score_mask).bit_count()
            )
            if distance > limit:
                break
    return distance
