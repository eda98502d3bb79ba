"""Edit similarity join over the lines of one task, using shared substrings to generate candidate pairs.

A line that allows k edits is split into more than k pieces (Li, Deng, Wang and Feng, 2011). Unrelated
lines often share a single piece, so a *key* combines a piece with one half of the next piece.
Both keys of an unchanged piece fail to match only if the next piece has two edits, so k edits invalidate
the keys of at most k pieces (the pigeonring principle; Qin and Xiao, 2018). Every other piece has a key
that occurs in any similar line of equal or shorter length, with its second part shifted by at most one
character. Of m pieces, at least m - k have such a key and also, on either side, no more edits than
pieces, which bounds how far they can shift. Only pairs that provably miss the threshold are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tierline.llm.batches import (
    distinct,
    group_start_mask,
    group_bounds,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    runs,
    to_numpy,
)
from tierline.llm.edit_distance import within_distances
from tierline.llm.words import filter_bytes, utf8_bytes

# These sizes affect run time and memory use, but not the result.
_CHARACTERS_AT_ONCE = 1 << 16
_CHUNKS_PER_BLOCK = 64
_CHUNKS_PER_STEP = 32
_HITS_AT_ONCE = 1 << 16
_LOOKUPS_AT_ONCE = 1 << 19
_LOOKUPS_PER_SLICE = 1 << 9
_PAIR_BATCH_SIZE = 1 << 13
_MAX_PIECE_WIDTH = 16
_FEWEST_PIECES_PER_CELL, _PIECES_PER_STRIP = 4, 16
_MOST_WORD_BITS, _MOST_SLOT_BITS = 21, 24
_ZONE_COUNT = 16
# A lookup with more hits than this may have matched a cluster of near-duplicates.
_CROWD = 32

_MULTIPLIER, _FRONT_MULTIPLIER, _BACK_MULTIPLIER = np.uint32(
    [0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35]
)
_KEY_MULTIPLIER, *_RUN_MULTIPLIERS = np.uint32(
    [0x27D4EB2F, 0x165667B1, 0xCC9E2D51, 0x1B873593]
)


@dataclass(frozen=True)
class EditSimilarity:
    """Two lines match if 1 - edit distance / length of the longer line is at least ``threshold``."""

    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be in (0, 1]")

    @cached_property
    def _edit_rate(self) -> Fraction:
        return 1 - Fraction(str(self.threshold))

    def edits(self, length: int) -> int:
        """Return the maximum edit distance between a line of this length and a match of equal or shorter length."""
        return int(length * self._edit_rate)


def line_groups(
    lines: pa.Array,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    similarity: EditSimilarity,
) -> np.ndarray:
    """Return the lowest line index in each line's connected component.

    ``build_ids`` and ``probe_ids`` are ascending indices into ``lines`` for the two sides of the join. Each build
    line is connected to every similar probe line of equal or shorter length.
    """
    if not (len(build_ids) and len(probe_ids)):
        return np.arange(len(lines))
    search = _SimilaritySearch(lines, build_ids, similarity)
    probe_ids = probe_ids[search.lengths[probe_ids] <= search.longest]
    for lookups in search.lookups(probe_ids):
        search.receive(*lookups)
    return search.roots(np.arange(len(lines)))


class _CharacterWindow(NamedTuple):
    """Characters of padded lines over a range of positions, one row per line, plus the lookahead that keys need."""

    lines: np.ndarray
    places: slice
    characters: np.ndarray


class _BloomFilters:
    """One blocked Bloom filter per cell. A hash selects a word, and inserting an entry clears a two-bit mask in it."""

    def __init__(self, entry_counts: list[int]):
        self.slot_bits = [
            min(count.bit_length(), _MOST_WORD_BITS) for count in entry_counts
        ]
        offsets = sizes_to_offsets([1 << bits for bits in self.slot_bits])
        # A single large allocation gets huge pages, which speed up random reads.
        self.words = np.split(np.full(offsets[-1], ~np.uint32(0)), offsets[1:-1])

    def add(self, cell: int, hashes: np.ndarray, masks: np.ndarray) -> None:
        words = self.words[cell]
        slots = self._slots(cell, hashes)
        words[slots] = words.take(slots, mode="wrap") & ~masks
        # Only the last write to a repeated slot takes effect, so reapply the lost updates.
        lost_updates = np.flatnonzero(words.take(slots, mode="wrap") & masks != 0)
        np.bitwise_and.at(words, slots[lost_updates], ~masks[lost_updates])

    def absent(self, cell: int, hashes: np.ndarray) -> np.ndarray:
        """Return the filter word for each hash. Its set bits are those that no entry uses."""
        return self.words[cell].take(self._slots(cell, hashes), mode="wrap")

    def _slots(self, cell: int, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32 - self.slot_bits[cell]).astype(np.intp)


class _SimilaritySearch:
    """An index of build-side keys, sorted by hash and piece number, and a union-find of the components found so far.

    Character positions are divided into *cells*, each with a Bloom filter of the keys that can shift
    into it. Batches of lines are scanned one cell at a time to keep that filter in the CPU cache.
    """

    def __init__(
        self, lines: pa.Array, build_ids: np.ndarray, similarity: EditSimilarity
    ):
        self.lines = lines
        self.parents = np.arange(len(lines))
        self.lengths = to_numpy(pc.utf8_length(lines)).astype(np.int64)
        build_ids = build_ids[_fast_argsort(self.lengths[build_ids])]
        lengths, inverse = np.unique(self.lengths, return_inverse=True)
        self.limits = np.array(
            [similarity.edits(length) for length in lengths.tolist()]
        )[inverse]
        # Two extra pieces filter out most lines that share a key by chance.
        self.width = int(
            np.clip(
                (self.lengths // (self.limits + 2))[build_ids].min(),
                1,
                _MAX_PIECE_WIDTH,
            )
        )
        self.half = self.width // 2
        self.needed = self.lengths // self.width - self.limits
        self.shortest, self.longest = int(self.lengths[build_ids].min()), int(
            self.lengths[build_ids].max()
        )
        self.most_pieces = self.longest // self.width
        self.line_bits, self.piece_bits = (
            len(lines).bit_length(),
            self.most_pieces.bit_length(),
        )
        self.source_bits = self.line_bits + 1
        self.candidates, self.merges = [], 0
        self._make_cells(len(build_ids), int(self.limits[build_ids].max()))
        self.keys = np.empty(
            2 * (self.lengths[build_ids] // self.width).sum(), np.uint64
        )
        offset = 0
        for block in self._blocks(build_ids):
            for keys in map(self._enter, self._strips(block, 2 * _CHARACTERS_AT_ONCE)):
                self.keys[offset : offset + len(keys)] = keys
                offset += len(keys)
        self.keys.sort()
        self._mark_zones(build_ids)
        self._mark_shared_keys()
        self._mark_lonely_keys(build_ids)
        self._mark_stretches()

    def roots(self, line_ids: np.ndarray) -> np.ndarray:
        """Find the root of each line's component, which is its lowest line index, with path compression."""
        roots = self.parents[line_ids]
        while not np.array_equal(ancestors := self.parents[roots], roots):
            self.parents[roots] = self.parents[ancestors]
            self.parents[line_ids] = roots = self.parents[ancestors]
        return roots

    def lookups(
        self, probe_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Look up the keys of complete probe lines, in batches large enough for good locality in the index."""
        for block in self._blocks(probe_ids):
            hit_ranges, pending, pending_count = [], [], 0
            for keys in map(
                self._likely_keys, self._strips(block, _CHARACTERS_AT_ONCE)
            ):
                pending.append(keys)
                pending_count += len(keys[0])
                if pending_count >= _LOOKUPS_AT_ONCE:
                    hit_ranges.append(
                        self._look_up(*map(np.concatenate, zip(*pending)))
                    )
                    pending, pending_count = [], 0
            if pending:
                hit_ranges.append(self._look_up(*map(np.concatenate, zip(*pending))))
            if hit_ranges:
                starts, ends = (
                    _merge_intervals(*map(np.concatenate, zip(*hit_ranges)))
                    if len(hit_ranges) > 1
                    else hit_ranges[0]
                )
                yield starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF

    def receive(
        self, probe_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Connect each probe line to all similar build lines in its hit ranges. ``probe_ids`` must be ascending."""
        # Once a probe line matches one member of a near-duplicate cluster, it can skip the other members.
        hot_lookups = np.flatnonzero(ends - starts > _CROWD)
        previous_merges = self.merges
        self._join(
            self._as_votes(
                np.tile(probe_ids[hot_lookups], 2),
                np.append(starts[hot_lookups], ends[hot_lookups] - 1),
            )
        )
        self._link_candidates()
        if self.merges > previous_merges:
            self.idle_hits += (ends[hot_lookups] - starts[hot_lookups]).sum()
        pending_votes = np.empty(0, np.int64)
        for batch in runs(ends - starts, _CHUNKS_PER_STEP * _HITS_AT_ONCE):
            if 2 * self.idle_hits > len(self.shared):
                self._mark_stretches()
            for votes in self._votes(probe_ids[batch], starts[batch], ends[batch]):
                pending_votes = self._join(np.concatenate([pending_votes, votes]))
            self._link_candidates()

    def _make_cells(self, build_count: int, max_edits: int) -> None:
        """Compute which pieces can shift to each position, and size the cells so that no piece spans more than two."""
        piece_ids = np.arange(self.most_pieces)
        min_starts = piece_ids * self.width - np.minimum(piece_ids, max_edits)
        # A probe line is never longer than its build line, so each insertion also requires a deletion.
        max_starts = piece_ids * self.width + np.minimum(
            np.minimum(piece_ids, piece_ids[::-1]), max_edits // 2
        )
        self.first_at = max_starts.searchsorted(np.arange(self.longest)).astype(
            np.int32
        )
        self.end_at = min_starts.searchsorted(np.arange(self.longest), "right").astype(
            np.int32
        )
        self.cell = self.width * max(
            int((max_starts - min_starts).max()) // self.width + 1,
            _FEWEST_PIECES_PER_CELL,
        )
        cell_starts = np.arange(0, self.longest, self.cell)
        first = self.first_at[cell_starts]
        end = np.maximum.reduceat(self.end_at, cell_starts)
        self.cell_pieces = np.column_stack([first, end])
        # A single filter word rejects all four keys at most positions. The zone bitmaps help with frequent pieces.
        self.by_piece = _BloomFilters((2 * build_count * (end - first)).tolist())

    def _blocks(self, line_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield line indices sorted by line length, in blocks of bounded size."""
        line_ids = line_ids[_fast_argsort(self.lengths[line_ids])]
        return (
            line_ids[batch]
            for batch in runs(
                self.lengths[line_ids], _CHUNKS_PER_BLOCK * _CHARACTERS_AT_ONCE
            )
        )

    def _strips(
        self, block: np.ndarray, target_chars: int
    ) -> Iterator[_CharacterWindow]:
        """Yield windows of about ``target_chars`` characters, cell by cell. A row may overrun into the next line."""
        # Identical padding on every line preserves edit distances and gives the last piece a successor.
        empty, padding = (
            pa.scalar("\0" * size, self.lines.type) for size in (0, self.width + 1)
        )
        symbols = _encode_symbols(
            pc.binary_join_element_wise(self.lines.take(block), empty, padding)
        )
        lengths = self.lengths[block]
        offsets = sizes_to_offsets(lengths + self.width + 1)[:-1]
        end = lengths.item(-1) - self.width + 1
        window_size = self.width * max(
            target_chars // (self.width * len(block)), _PIECES_PER_STRIP
        )
        for start, stop in pairwise([*_split_points(end, self.cell, window_size), end]):
            windows = sliding_window_view(symbols, stop - start + 2 * self.width)
            step = -(-target_chars // (stop - start))
            for first in range(
                lengths.searchsorted(start + self.width), len(block), step
            ):
                batch = slice(first, first + step)
                yield _CharacterWindow(
                    block[batch], slice(start, stop), windows[offsets[batch] + start]
                )

    def _hashes(
        self, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash the piece, front half and back half starting at each character. The results are transposed."""
        characters = characters.T.astype(np.uint32, order="C")
        front_hashes = back_hashes = _rolling_hashes(characters, self.half)
        if self.width % 2:
            back_hashes = (
                front_hashes[: len(characters) - self.half] + characters[self.half :]
            )
            back_hashes *= _BACK_MULTIPLIER
        piece_hashes = front_hashes[: len(back_hashes) - self.half] * _FRONT_MULTIPLIER
        piece_hashes += back_hashes[self.half :]
        return piece_hashes, front_hashes, back_hashes

    def _keys(
        self, hashes: np.ndarray, piece_ids: np.ndarray, sources: np.ndarray | int
    ) -> np.ndarray:
        """Pack hash, piece number and source into one sortable integer. A source encodes a line index and a half."""
        low_bits = max(self.piece_bits + self.source_bits, 32)
        keys = (hashes >> low_bits - 32).astype(np.uint64) << low_bits
        keys |= (piece_ids.astype(np.int64) << self.source_bits | sources).view(
            np.uint64
        )
        return keys

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) >> self.source_bits & (1 << self.piece_bits) - 1

    def _hosts(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) >> 1 & (1 << self.line_bits) - 1

    def _as_votes(self, probe_ids: np.ndarray, key_indices: np.ndarray) -> np.ndarray:
        """Encode each hit as a *vote*: its probe line, build line and piece number packed into one integer."""
        keys = self.keys.take(key_indices, mode="wrap")
        return (
            probe_ids << self.line_bits | self._hosts(keys)
        ) << self.piece_bits | self._numbers(keys)

    def _own_numbers(self, window: _CharacterWindow) -> np.ndarray:
        """Return the numbers of the pieces that start in a window, which must begin on a piece boundary."""
        return (
            np.arange(window.places.start, window.places.stop, self.width) // self.width
        )

    def _enter(self, window: _CharacterWindow) -> np.ndarray:
        """Insert the keys that start in a window of build lines into the Bloom filters, and return them."""
        piece_ids = self._own_numbers(window)
        characters = window.characters[:, : (len(piece_ids) + 1) * self.width].reshape(
            len(window.lines), -1, self.width
        )
        piece_hashes, front_hashes, back_hashes = self._hashes(characters)
        piece_hashes = piece_hashes[0, :-1]
        half_hashes = np.stack([front_hashes[0, 1:], back_hashes[self.half, 1:]])
        masks = np.bitwise_or(*_bloom_bit_masks(half_hashes))
        for cell, (first, end) in enumerate(
            piece_ids.searchsorted(self.cell_pieces).tolist()
        ):
            if first < end:
                self.by_piece.add(
                    cell, piece_hashes[first:end].ravel(), masks[first:end].ravel()
                )
        keys = self._keys(
            _key_hashes(piece_hashes, half_hashes),
            piece_ids[:, None],
            2 * window.lines + np.arange(2)[:, None, None],
        )
        is_complete = piece_ids[:, None] < self.lengths[window.lines] // self.width
        return (
            keys.ravel()
            if is_complete.all()
            else keys[np.stack([is_complete, is_complete])]
        )

    def _mark_zones(self, build_ids: np.ndarray) -> None:
        """Build a bitmap per hash slot that summarizes its keys' piece numbers and line lengths.

        Piece numbers and lengths are each bucketed into *zones*, with one bit per zone.
        """
        self.slot_shift = 32 - min(len(self.keys).bit_length(), _MOST_SLOT_BITS)
        self.zones = np.zeros(1 << 32 - self.slot_shift, np.uint32)
        piece_zones = _zone_bits(np.arange(self.most_pieces))
        self.zones_at = _zones_between(piece_zones, self.first_at, self.end_at)
        lengths = self.lengths[build_ids]
        length_zones = np.zeros(len(self.lines), np.uint32)
        length_zones[build_ids] = _zone_bits(lengths - self.shortest) << _ZONE_COUNT
        first = lengths.searchsorted(self.lengths)
        end = (lengths - self.limits[build_ids]).searchsorted(self.lengths + 1)
        self.zones_for = _zones_between(length_zones[build_ids], first, end)
        for chunk in _chunk_slices(len(self.keys)):
            keys = self.keys[chunk]
            bits = piece_zones.take(
                self._numbers(keys), mode="wrap"
            ) | length_zones.take(self._hosts(keys), mode="wrap")
            np.bitwise_or.at(
                self.zones, (keys >> 32 + self.slot_shift).view(np.int64), bits
            )

    def _mark_shared_keys(self) -> None:
        """Record the keys that can share a lookup range with another key, along with their build lines."""
        is_shared = np.zeros(len(self.keys), bool)
        max_span = int((self.end_at - self.first_at).max())
        for chunk in _chunk_slices(len(self.keys) - 1):
            within_span = (
                np.diff(self.keys[chunk.start : chunk.stop + 1] >> self.source_bits)
                < max_span
            )
            is_shared[chunk] |= within_span
            is_shared[1:][chunk] |= within_span
        self.shared = np.flatnonzero(is_shared).astype(np.uint32)
        self.sharers = np.empty(len(self.shared), np.int32)
        for chunk in _chunk_slices(len(self.shared)):
            self.sharers[chunk] = self._hosts(self.keys.take(self.shared[chunk]))

    def _mark_lonely_keys(self, build_ids: np.ndarray) -> None:
        """Flag the keys that only match themselves at their own position, indexed by half, piece and build line."""
        # Build lines are ranked from 1 in scan order, so the flags for a window are close together in memory.
        self.ranks = np.zeros(len(self.lines), np.int64)
        self.ranks[build_ids] = np.arange(1, len(build_ids) + 1)
        self.lonely = np.ones((2, self.most_pieces, len(build_ids) + 1), bool)
        self.lonely[:, :, 0] = False
        piece_ids = np.arange(self.most_pieces)
        first = self.first_at[piece_ids * self.width]
        end = self.end_at[piece_ids * self.width]
        search_radii = np.maximum(piece_ids - first, end - 1 - piece_ids).view(
            np.uint64
        )
        for chunk in _chunk_slices(len(self.shared) - 1):
            keys = self.keys.take(self.shared[chunk.start : chunk.stop + 1])
            gaps = np.diff(keys >> self.source_bits)
            max_gaps = search_radii.take(self._numbers(keys))
            keys = keys.compress(
                np.append(gaps <= max_gaps[:-1], False)
                | np.append(False, gaps <= max_gaps[1:])
            )
            self.lonely[
                keys.view(np.int64) & 1,
                self._numbers(keys),
                self.ranks.take(self._hosts(keys)),
            ] = False

    def _likely_keys(
        self, window: _CharacterWindow
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe line, hash and position of each key that passes the Bloom filter and the zone bitmaps."""
        window_start = window.places.start
        count = window.places.stop - window.places.start
        piece_hashes, front_hashes, back_hashes = self._hashes(window.characters)
        absent_bits = self.by_piece.absent(
            window_start // self.cell, piece_hashes[:count]
        )
        flag_indices = self._own_numbers(window)[:, None] * self.lonely.shape[
            2
        ] + self.ranks.take(window.lines)
        bloom_results = []
        for half_hashes, half_offset, shifts, self_match_only in zip(
            (front_hashes, back_hashes), (0, self.half), ([0], [-1, 0, 1]), self.lonely
        ):
            half_hashes = half_hashes[self.width + half_offset + shifts[0] :][
                : count + len(shifts) - 1
            ]
            masks = _bloom_bit_masks(half_hashes)
            for offset, shift in enumerate(shifts):
                present = absent_bits & masks[offset : offset + count] == 0
                if not shift:
                    # Skip keys that would only match themselves.
                    present[:: self.width] &= ~self_match_only.take(flag_indices)
                bloom_results.append((present.ravel(), half_hashes[offset:].ravel()))
        # One combined scan for all four keys is faster than four sparse scans.
        bloom_hits = reduce(or_, (present for present, _ in bloom_results)).nonzero()[0]
        starts = []
        suffix_hashes = []
        for present, half_hashes in bloom_results:
            starts.append(
                bloom_hits.take(
                    present.take(bloom_hits, mode="wrap").nonzero()[0], mode="wrap"
                )
            )
            suffix_hashes.append(half_hashes.take(starts[-1], mode="wrap"))
        starts = np.concatenate(starts)
        hashes = _key_hashes(
            piece_hashes.take(starts, mode="wrap"), np.concatenate(suffix_hashes)
        )
        rows = starts // len(window.lines)
        zones = self.zones.take(
            (hashes >> self.slot_shift).astype(np.intp), mode="wrap"
        )
        candidates = (
            zones & self.zones_at[window.places].take(rows, mode="wrap") != 0
        ).nonzero()[0]
        columns = (starts - rows * len(window.lines)).take(candidates, mode="wrap")
        length_matches = (
            zones.take(candidates)
            & self.zones_for[window.lines].take(columns, mode="wrap")
            != 0
        ).nonzero()[0]
        candidates = candidates.take(length_matches)
        return (
            window.lines.take(columns.take(length_matches)),
            hashes.take(candidates),
            rows.take(candidates) + window_start,
        )

    def _look_up(
        self, probe_ids: np.ndarray, hashes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the index ranges hit by probe keys, with the probe line in the high 32 bits."""
        first = self.first_at.take(positions, mode="wrap")
        end = self.end_at.take(positions, mode="wrap")
        # The number of remaining pieces bounds the edits available to equalize the two lines' suffix lengths.
        suffix_lengths = (self.lengths.take(probe_ids, mode="wrap") - positions).astype(
            np.int32
        )
        end = np.minimum(
            end,
            (self.longest + self.most_pieces + self.width - suffix_lengths)
            // (self.width + 1),
        )
        if self.width > 1:
            first = np.maximum(
                first,
                (self.shortest - self.shortest // self.width - suffix_lengths)
                // (self.width - 1)
                + 1,
            )
        candidates = np.flatnonzero((first < end) & (suffix_lengths >= self.width))
        packed = np.sort(
            hashes.take(candidates, mode="wrap").astype(np.uint64) << 32
            | candidates.view(np.uint64)
        )
        hashes = packed >> 32
        order = packed.view(np.int64) & 0xFFFFFFFF
        lower_bounds = self._keys(hashes, first.take(order, mode="wrap"), 0)
        upper_bounds = (
            lower_bounds
            + (
                (end - first).take(order, mode="wrap").astype(np.uint64)
                << self.source_bits
            )
            - 1
        )
        matched, starts, ends = _search_ranges(self.keys, lower_bounds, upper_bounds)
        probe_ids = probe_ids.take(order.take(matched, mode="wrap"), mode="wrap") << 32
        return _merge_intervals(probe_ids | starts, probe_ids | ends)

    def _mark_stretches(self) -> None:
        """Record the runs of shared keys that belong to one component. Components only grow, so runs stay valid."""
        components = self.roots(np.arange(len(self.lines))).astype(np.int32)
        starts = [
            self.shared[chunk][group_start_mask(components.take(self.sharers[chunk]))]
            for chunk in _chunk_slices(len(self.shared))
        ]
        self.stretches, self.idle_hits = (
            np.concatenate([*starts, np.uint32([len(self.keys)])]),
            0,
        )

    def _votes(
        self, probe_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the votes for all hits in bounded chunks, ordered by probe line.

        Lookups with many hits and long runs skip the runs that are already in the probe line's component.
        """
        hot_lookups = np.flatnonzero(ends - starts > _CROWD)
        first_runs = np.zeros_like(starts)
        counts = np.ones_like(starts)
        can_skip = np.zeros(len(starts), bool)
        first_runs[hot_lookups] = (
            np.searchsorted(
                self.stretches, starts[hot_lookups].astype(np.uint32), "right"
            )
            - 1
        )
        run_counts = (
            np.searchsorted(self.stretches, ends[hot_lookups].astype(np.uint32))
            - first_runs[hot_lookups]
        )
        can_skip[hot_lookups] = (
            2 * run_counts <= ends[hot_lookups] - starts[hot_lookups]
        )
        counts[can_skip] = run_counts[can_skip[hot_lookups]]
        for batch in runs(counts, _HITS_AT_ONCE):
            batch_probe_ids = probe_ids[batch]
            hit_starts = starts[batch]
            hit_ends = ends[batch]
            if can_skip[batch].any():
                lookups = offsets_to_parent_indices(sizes_to_offsets(counts[batch]))
                batch_probe_ids = batch_probe_ids.take(lookups)
                hit_starts = hit_starts.take(lookups)
                hit_ends = hit_ends.take(lookups)
                to_clip = np.flatnonzero(can_skip[batch].take(lookups))
                run_ids = ranges(
                    first_runs[batch][can_skip[batch]], counts[batch][can_skip[batch]]
                )
                connected = self.roots(batch_probe_ids[to_clip]) == self.roots(
                    self._hosts(self.keys.take(self.stretches[run_ids]))
                )
                # Consecutive skipped runs indicate stale run boundaries, as a refresh would merge them.
                self.idle_hits += max(
                    2 * connected.sum() - len(connected) - can_skip[batch].sum(), 0
                )
                hit_starts[to_clip] = np.maximum(
                    hit_starts[to_clip], self.stretches[run_ids]
                )
                hit_ends[to_clip] = np.where(
                    connected,
                    hit_starts[to_clip],
                    np.minimum(hit_ends[to_clip], self.stretches[run_ids + 1]),
                )
            sizes = hit_ends - hit_starts
            for chunk in runs(sizes, _HITS_AT_ONCE):
                if sizes[chunk].any():
                    yield self._as_votes(
                        np.repeat(batch_probe_ids[chunk], sizes[chunk]),
                        ranges(hit_starts[chunk], sizes[chunk]),
                    )

    def _join(self, votes: np.ndarray) -> np.ndarray:
        """Queue pairs with enough votes as candidates, and return the last probe line's other votes to carry over."""
        votes = distinct(votes)
        pairs = votes >> self.piece_bits
        line_mask = (1 << self.line_bits) - 1
        bounds = group_bounds(pairs)
        pairs = pairs.take(bounds[:-1])
        counts = np.diff(bounds)
        has_min_votes = counts >= self.needed.take(pairs & line_mask)
        probe_ids = pairs[has_min_votes] >> self.line_bits
        build_ids = pairs[has_min_votes] & line_mask
        vote_counts = counts[has_min_votes]
        disconnected = self.roots(probe_ids) != self.roots(build_ids)
        length_diffs = self.lengths[build_ids] - self.lengths[probe_ids]
        self.idle_hits += vote_counts[~disconnected & (probe_ids != build_ids)].sum()
        is_candidate = (
            disconnected
            & (length_diffs >= 0)
            & (length_diffs <= self.limits[build_ids])
        )
        self.candidates.append(
            np.column_stack([probe_ids, build_ids, vote_counts])[is_candidate]
        )
        if sum(map(len, self.candidates)) >= _PAIR_BATCH_SIZE:
            self._link_candidates()
        last_probe_start = (
            pairs.searchsorted(pairs[-1] & ~line_mask) if len(pairs) else 0
        )
        return votes[bounds[last_probe_start] :][
            np.repeat(~has_min_votes[last_probe_start:], counts[last_probe_start:])
        ]

    def _link_candidates(self) -> None:
        """Verify the queued candidate pairs by edit distance, which is faster to compute in batches."""
        if self.candidates:
            candidates, self.candidates = np.concatenate(self.candidates), []
            probe_ids, build_ids, _ = candidates[np.argsort(-candidates[:, 2])].T
            self._link(probe_ids, build_ids)

    def _link(self, probe_ids: np.ndarray, build_ids: np.ndarray) -> None:
        """Merge the components of the pairs that are similar. Expects the most likely pairs first."""
        within_bound = (
            self._missing_characters(probe_ids, build_ids) <= self.limits[build_ids]
        )
        probe_ids = probe_ids[within_bound]
        build_ids = build_ids[within_bound]
        pairs_per_component = 1
        while len(probe_ids):
            # A component usually merges on its first pair, making the rest redundant. If not, try a larger batch.
            in_batch = (
                _occurrence_ranks(
                    np.maximum(self.roots(probe_ids), self.roots(build_ids))
                )
                < pairs_per_component
            )
            is_similar = within_distances(
                self.lines,
                probe_ids[in_batch],
                build_ids[in_batch],
                self.limits[build_ids[in_batch]],
            )
            for probe_id, build_id in zip(
                probe_ids[in_batch][is_similar].tolist(),
                build_ids[in_batch][is_similar].tolist(),
            ):
                min_root, max_root = sorted(
                    (self._root(probe_id), self._root(build_id))
                )
                self.parents[max_root] = min_root
            self.merges += is_similar.sum()
            pending = ~in_batch & (self.roots(probe_ids) != self.roots(build_ids))
            probe_ids = probe_ids[pending]
            build_ids = build_ids[pending]
            pairs_per_component = 8 * pairs_per_component

    def _missing_characters(
        self, probe_ids: np.ndarray, build_ids: np.ndarray
    ) -> np.ndarray:
        """Count each build line's characters that its probe line lacks, using 32-bin histograms.

        Each missing character costs an edit, so the count is a lower bound on the edit distance.
        """
        line_ids, (probe_ids, build_ids) = np.unique(
            np.stack([probe_ids, build_ids]), return_inverse=True
        )
        histograms = np.empty((len(line_ids), 32), np.int32)
        for batch in runs(self.lengths[line_ids], _CHARACTERS_AT_ONCE):
            bins = 32 * offsets_to_parent_indices(
                sizes_to_offsets(self.lengths[line_ids[batch]])
            ) + (_encode_symbols(self.lines.take(line_ids[batch])) & 31)
            histograms[batch] = np.bincount(
                bins, minlength=histograms[batch].size
            ).reshape(-1, 32)
        return np.maximum(histograms[build_ids] - histograms[probe_ids], 0).sum(axis=1)

    def _root(self, line: int) -> int:
        while (parent := self.parents.item(line)) != line:
            self.parents[line], line = self.parents[parent], parent
        return line


def _chunk_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, min(start + _HITS_AT_ONCE, count))
        for start in range(0, count, _HITS_AT_ONCE)
    )


def _split_points(end: int, cell_size: int, step: int) -> Iterator[int]:
    """Yield the start of each cell and every ``step``-th position within it, stopping before ``end``."""
    return (
        position
        for start in range(0, end, cell_size)
        for position in range(start, min(start + cell_size, end), step)
    )


def _rolling_hashes(characters: np.ndarray, count: int) -> np.ndarray:
    """Hash every window of ``count`` consecutive rows by combining windows that double in length."""
    if not count:
        return np.zeros_like(characters)
    hashes, size = characters, 1
    for multiplier in _RUN_MULTIPLIERS[: (count - 1).bit_length()]:
        step = min(size, count - size)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes, size = combined, size + step
    return hashes * _MULTIPLIER


def _key_hashes(piece_hashes: np.ndarray, half_hashes: np.ndarray) -> np.ndarray:
    return piece_hashes * _KEY_MULTIPLIER + half_hashes


def _zone_bits(values: np.ndarray) -> np.ndarray:
    """Return the zone bit for each value. ``values`` must be ascending and start at 0."""
    return (1 << values * _ZONE_COUNT // (values[-1] + 1)).astype(np.uint32)


def _zones_between(
    bits: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask for each range of the ascending ``bits``, covering its first bit through its last."""
    first = bits.take(starts, mode="clip")
    last = bits.take(ends - 1, mode="clip")
    return (last - first | last) * (starts < ends)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping intervals, which occur when a probe line repeats a phrase."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] >= ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _encode_symbols(lines: pa.Array) -> np.ndarray:
    """Encode each character as its last UTF-8 byte. Collisions can reduce edit distances but never increase them."""
    data, _ = utf8_bytes(lines)
    is_last_byte = np.ones(len(data), bool)
    # As signed integers, UTF-8 continuation bytes are those below -64.
    np.greater_equal(data[1:].view(np.int8), -64, out=is_last_byte[:-1])
    return filter_bytes(data, is_last_byte)


def _search_ranges(
    keys: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return which inclusive ranges contain any of the sorted keys, and the start and end offsets of those keys."""
    starts = _chunked_searchsorted(keys, lower_bounds, "left")
    matched = np.flatnonzero(
        (keys.take(starts, mode="clip") <= upper_bounds) & (starts < len(keys))
    )
    starts = starts.take(matched)
    upper_bounds = upper_bounds.take(matched)
    ends = starts + 1
    multi_hit = np.flatnonzero(keys.take(ends, mode="clip") <= upper_bounds)
    ends[multi_hit] = _chunked_searchsorted(keys, upper_bounds.take(multi_hit), "right")
    return matched, starts, ends


def _chunked_searchsorted(
    keys: np.ndarray, values: np.ndarray, side: str
) -> np.ndarray:
    """Run ``np.searchsorted`` on nearly sorted values in chunks, so each chunk searches only a slice of the keys."""
    positions = np.empty(len(values), np.int64)
    chunk_starts = np.arange(0, len(values), _LOOKUPS_PER_SLICE)
    key_starts = np.searchsorted(keys, np.minimum.reduceat(values, chunk_starts))
    key_ends = np.searchsorted(keys, np.maximum.reduceat(values, chunk_starts), "right")
    for chunk_start, key_start, key_end in zip(
        chunk_starts.tolist(), key_starts.tolist(), key_ends.tolist()
    ):
        chunk = slice(chunk_start, chunk_start + _LOOKUPS_PER_SLICE)
        positions[chunk] = key_start + keys[key_start:key_end].searchsorted(
            values[chunk], side
        )
    return positions


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    first, second = hashes >> 27, hashes >> 22
    second &= 31
    return np.bitwise_or(
        np.left_shift(1, first, out=first),
        np.left_shift(1, second, out=second),
        out=first,
    )


def _fast_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort 32-bit integers. Several times faster than ``np.argsort``."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    return np.sort(packed).view(np.int64) & 0xFFFFFFFF


def _occurrence_ranks(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each 32-bit value."""
    order = _fast_argsort(values)
    ranks = np.empty(len(values), np.int64)
    bounds = group_bounds(values[order])
    ranks[order] = np.arange(len(values)) - bounds[offsets_to_parent_indices(bounds)]
    return ranks
