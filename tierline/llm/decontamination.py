"""Detect benchmark items in documents, even if their passages were reordered or lightly edited.

Documents and items are joined on short word n-grams (seeds). When the shared seeds could cover
enough of an item, greedy string tiling measures the actual coverage.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import batches
from tierline.llm.tables import (
    DOCUMENT_KEY,
    with_document_key,
    store,
    store_and_aggregate,
    without,
)
from tierline.llm.tiling import Tile, greedy_tiles
from tierline.llm.words import Words, normalise_texts, window_hashes
from tierline.operators.joins import join_lookup, union_all
from tierline.operators.ordered import with_preceding_totals

_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))
_TILES_DDL = "array<struct<item_start: int, doc_start: int, length: int>>"
# A lookup table on this many leading hash bits filters out most n-grams before the binary search.
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class Tiling:
    """Settings for matching benchmark items in documents. Matching ignores case and punctuation.

    Attributes:
        min_match: Minimum number of consecutive words in a match. Shorter items never match.
        threshold: Minimum fraction of an item's words that tiles must cover.
        block_bytes: Maximum bytes of item text indexed and sent to the executors at once. A larger
            benchmark takes one document scan per block; documents are never shuffled.
    """

    min_match: int = 4
    threshold: float = 0.5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.min_match > 0 and self.block_bytes > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1]; min_match and block_bytes must be positive"
            )


class _SeedIndex:
    """Inverted index from sorted seed hashes to token positions, for one block of benchmark items."""

    def __init__(self, items: pa.Table, tiling: Tiling):
        self.width = tiling.min_match
        self.threshold = tiling.threshold
        self.item_ids = items["item_id"].combine_chunks()
        words = Words.split(normalise_texts(items["text"].combine_chunks()))
        self.tokens = words.hashes()
        self.offsets = words.offsets
        positions = batches.ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - self.width + 1, 0)
        )
        seeds = window_hashes(self.tokens, self.width)[positions]
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.places = positions[order]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[seeds >> (64 - _PREFILTER_BITS)] = True

    def match(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per document and matching benchmark item, dropping the ``text`` column."""
        words = Words.split(normalise_texts(batch["text"]))
        tokens = words.hashes()
        ngram_hashes = window_hashes(tokens, self.width)
        hits = np.flatnonzero(self.sieve[ngram_hashes >> (64 - _PREFILTER_BITS)])
        hits = hits[self._postings(ngram_hashes[hits])[1] > 0]
        hit_docs = np.searchsorted(words.offsets, hits, "right") - 1
        doc_indices, item_indices, tilings = [], [], []
        for hit_start, hit_end in pairwise(batches.group_bounds(hit_docs)):
            doc_start, doc_end = words.offsets[
                hit_docs[hit_start] : hit_docs[hit_start] + 2
            ]
            doc_hits = hits[hit_start:hit_end][
                hits[hit_start:hit_end] + self.width <= doc_end
            ]
            for item_index in self._within_reach(ngram_hashes[doc_hits]):
                item_tokens = self.tokens[
                    self.offsets[item_index] : self.offsets[item_index + 1]
                ]
                match_starts = (
                    doc_hits[
                        np.isin(
                            ngram_hashes[doc_hits],
                            window_hashes(item_tokens, self.width),
                        )
                    ]
                    - doc_start
                )
                positions = batches.distinct(
                    (match_starts[:, None] + np.arange(self.width)).ravel()
                )
                doc_indices.append(hit_docs[hit_start])
                item_indices.append(item_index)
                tilings.append(
                    greedy_tiles(
                        item_tokens, tokens[doc_start:doc_end], positions, self.width
                    )
                )
        covered_words = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        coverage = covered_words / np.diff(self.offsets)[item_indices]
        return (
            batch.drop_columns("text")
            .take(pa.array(doc_indices, pa.int64()))
            .append_column(
                "item_id", self.item_ids.take(pa.array(item_indices, pa.int64()))
            )
            .append_column("coverage", pa.array(coverage))
            .append_column("tiles", pa.array(tilings, _TILES_TYPE))
            .filter(coverage >= self.threshold)
        )

    def _postings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each seed's posting list."""
        starts = np.searchsorted(self.seeds, seeds)
        return starts, np.searchsorted(self.seeds, seeds, "right") - starts

    def _within_reach(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        positions = np.sort(
            self.places[batches.ranges(*self._postings(batches.distinct(seeds)))]
        )
        item_indices, inverse = np.unique(
            np.searchsorted(self.offsets, positions, "right") - 1, return_inverse=True
        )
        covered_words = np.bincount(
            inverse, np.minimum(np.diff(positions, append=len(self.tokens)), self.width)
        )
        return item_indices[
            covered_words
            / (self.offsets[item_indices + 1] - self.offsets[item_indices])
            >= self.threshold
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return one row per row of ``docs`` and matching ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and ``tiles``, which uses
    zero-based word offsets. Texts are searched in full, regardless of length. Null and empty texts never
    match on either side, null IDs are preserved, and benchmark items are deduplicated. The result is
    empty if either input is empty. Other columns are ignored.
    """
    items, item_count = store_and_aggregate(
        benchmark.select("item_id", batches.sanitize_text().alias("text")).distinct()
    )
    items_with_offsets = with_preceding_totals(
        items,
        [],
        ["item_id", "text"],
        {"before": "octet_length(text) + 16"},
        item_count,
    )
    items = store(
        items_with_offsets.withColumn(
            "block", F.expr(f"before div {tiling.block_bytes}")
        )
    )
    texts = with_document_key(docs).drop("document")
    key_schema = f"{batches.columns_to_ddl(texts, *DOCUMENT_KEY)}, {batches.columns_to_ddl(items, 'item_id')}"

    def match_block(block_id: int) -> DataFrame:
        index = _SeedIndex(items.filter(F.col("block") == block_id).toArrow(), tiling)
        return store(
            batches.map_texts(
                texts, index.match, f"{key_schema}, coverage double, tiles {_TILES_DDL}"
            )
        )

    return union_all(
        map(match_block, items.agg(F.collect_set("block")).first()[0] or [0])
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row of ``docs``.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    smallest ID. Uncontaminated documents get null and 0. See ``find_leaks`` for edge cases.
    """
    leak_stats, row_count = store_and_aggregate(
        find_leaks(docs, benchmark, tiling)
        .drop("tiles")
        .distinct()
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("min(struct(-coverage, item_id)).item_id AS item_id"),
            F.expr("max(coverage) AS coverage"),
        )
    )
    return join_lookup(
        with_document_key(docs), leak_stats, DOCUMENT_KEY, row_count, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(coverage, 0d) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, leaving all columns unchanged."""
    return without(docs, find_leaks(docs, benchmark, tiling))
