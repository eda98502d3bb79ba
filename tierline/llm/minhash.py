"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets m small
*collections* of minhashes (half-bands), and every pair of collections forms the key of one table
(Andoni and Indyk, 2006). This yields m(m - 1)/2 tables from m collections: at a similarity of 0.8,
465 tables of ten minhashes each need only 155 minhashes instead of 4,650.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import (
    columns_to_ddl,
    distinct,
    map_texts,
    sizes_to_offsets,
    ranges,
    matrix_to_list_array,
    to_numpy,
    sanitize_text,
)
from tierline.llm.candidates import Candidates, text_shard_load
from tierline.llm.components import find_duplicate_groups
from tierline.llm.tables import (
    DOCUMENT_KEY,
    with_document_key,
    store,
    store_and_aggregate,
    without,
)
from tierline.llm.words import (
    HASH_BASE,
    Words,
    digest_strings,
    random_odd_multipliers,
    window_hashes,
)
from tierline.operators.joins import join_lookup, salted_join

# Hash shingles in batches of this size so that the hash matrix fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection.

    Each text is ASCII-lowercased, split on ASCII whitespace and represented as its set of shingles
    of ``shingle_words`` words. A shorter text has a single shingle, and a text with no words has none.

    Attributes:
        threshold: Minimum Jaccard similarity for linking two texts, checked with integer arithmetic.
        collection_size: Minhashes per collection. Larger values produce fewer false-positive candidates.
        miss_rate: Probability that a pair exactly at the threshold collides in no table. It determines
            the number of collections, and drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    collection_size: int = 5
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
        if min(self.shingle_words, self.collection_size) < 1:
            raise ValueError("shingle_words and collection_size must be positive")

    @cached_property
    def collections(self) -> int:
        """Minimum number of collections for at least two to match with probability ``1 - miss_rate``."""
        match_prob = self.threshold**self.collection_size
        return next(
            m
            for m in count(2)
            if (1 - match_prob) ** (m - 1) * (1 + (m - 1) * match_prob)
            <= self.miss_rate
        )

    @property
    def minhashes(self) -> int:
        return self.collections * self.collection_size

    @property
    def max_distance(self) -> int:
        """Maximum sketch Hamming distance, exceeded by at most ``miss_rate / 100`` of pairs at the threshold."""
        mismatch_prob = 1 - self.threshold
        per_minhash_pmf = [
            self.threshold + mismatch_prob / 4,
            mismatch_prob / 2,
            mismatch_prob / 4,
        ]
        distance_pmf = reduce(np.convolve, [per_minhash_pmf] * self.minhashes)
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self.miss_rate / 100))

    def sign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace each ``text`` with its digest, shingle count, collection hashes and a sketch of two bits per minhash."""
        words = Words.split(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        multipliers = random_odd_multipliers(self.minhashes, self.seed)
        permutations = multipliers.astype(np.uint32)[:, None]
        shingle_counts = np.zeros(len(batch), np.int64)
        signatures = np.full(
            (len(batch), self.minhashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            shingles = distinct(
                window_hashes(hashes[start:end], min(self.shingle_words, end - start))
            )
            shingle_counts[row] = len(shingles)
            shingles_u32 = (shingles >> 32).astype(np.uint32)
            for offset in range(0, len(shingles_u32), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signatures[row],
                    (
                        permutations
                        * shingles_u32[offset : offset + _SHINGLE_BATCH_SIZE]
                    ).min(axis=1),
                    out=signatures[row],
                )
        mixed = (signatures ^ multipliers) * HASH_BASE
        mixed = (mixed ^ (mixed >> 32)) * multipliers
        collections = mixed.reshape(len(batch), self.collections, -1).sum(axis=2)
        bits = np.packbits(
            np.hstack([mixed >> 63, (mixed >> 62) & 1]).astype(bool), axis=1
        )
        sketches = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
        return (
            batch.drop_columns("text")
            .append_column("digest", digest_strings(batch["text"]))
            .append_column("n_shingles", pa.array(shingle_counts))
            .append_column(
                "collections", matrix_to_list_array(collections.view(np.int64))
            )
            .append_column("sketch", matrix_to_list_array(sketches.view(np.int64)))
        )

    def matcher(self, texts: Sequence[str]) -> Callable[[int, int], bool]:
        """Return an exact Jaccard threshold check for two indices into ``texts``. Every text must contain a word."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        shingle_ids, offsets = _assign_shingle_ids(
            Words.split(pc.ascii_lower(pa.array(texts))), self.shingle_words
        )
        shingle_sets = [
            distinct(shingle_ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        in_left = np.zeros(len(shingle_ids), bool)

        def is_match(left: int, right: int) -> bool:
            in_left[shingle_sets[left]] = True
            intersection_size = int(np.count_nonzero(in_left[shingle_sets[right]]))
            in_left[shingle_sets[left]] = False
            return denominator * intersection_size >= numerator * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
            )

        return is_match


def _assign_shingle_ids(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode shingles, returning their collision-free ids and the offsets of each text."""
    counts = np.maximum(np.diff(words.offsets) - shingle_size + 1, 1)
    starts = ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    shingle_ids = words.codes[starts].astype(np.int64)
    for shift in range(1, shingle_size):
        next_codes = np.where(
            starts + shift < ends, words.codes.take(starts + shift, mode="clip") + 1, 0
        )
        shingle_ids = to_numpy(
            pa.array(shingle_ids << 32 | next_codes).dictionary_encode().indices
        ).astype(np.int64)
    return shingle_ids, sizes_to_offsets(counts)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true when it
    equals the row's own id. Every link is verified on the full shingle sets, without truncation.

    Null texts and texts with no words are never linked. Duplicate rows each produce an output row, as
    do different texts that share an id. A null id is only used as ``component_id`` if the group has no
    other id. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, minhash).selectExpr(
        "doc_id",
        "n_shingles",
        "group_first.doc_id AS component_id",
        "doc_id <=> group_first.doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, keeping only the row with the smallest ``doc_id`` in each near-duplicate group.

    A hash of the text breaks ties between equal ids, and one copy of a repeated row is kept. Null texts
    and texts with no words are always kept. All columns are returned unchanged, regardless of their names.
    """
    is_first = " AND ".join(
        f"{column} <=> group_first.{column}" for column in DOCUMENT_KEY
    )
    duplicate_keys, num_repeated_keys = store_and_aggregate(
        _assign_duplicate_groups(docs, minhash)
        .filter("copies IS NOT NULL")
        .groupBy(*DOCUMENT_KEY, F.expr(f"{is_first} AS is_first"))
        .agg(F.expr("count(*) AS repeats"))
        .filter("NOT is_first OR repeats > 1"),
        "count_if(is_first)",
    )
    retained_docs = without(docs, duplicate_keys)
    if not num_repeated_keys:
        return retained_docs
    repeated_docs = join_lookup(
        with_document_key(docs),
        duplicate_keys.filter("is_first"),
        DOCUMENT_KEY,
        num_repeated_keys,
        "semi",
    )
    return retained_docs.union(
        repeated_docs.dropDuplicates(list(DOCUMENT_KEY)).select("document.*")
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's document key, ``n_shingles`` and its group's first key. ``copies`` is null for ungrouped rows."""
    texts = with_document_key(docs).drop("document")
    schema = f"{columns_to_ddl(texts, *DOCUMENT_KEY)}, digest binary, n_shingles long, collections array<long>, sketch array<long>"
    signatures = store(
        map_texts(texts, minhash.sign, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    distinct_signatures = store(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            *map(F.expr, ["min(row) AS id", "count(*) AS copies"]),
            *(F.first(column).alias(column) for column in ("collections", "sketch")),
        )
    )

    def fetch_texts(requested_ids: DataFrame, num_rows: int) -> DataFrame:
        requested_keys = join_lookup(
            distinct_signatures.select("id", "sketch", "first.*"),
            requested_ids,
            ["id"],
            num_rows,
        )
        matched_texts = join_lookup(
            texts, requested_keys, DOCUMENT_KEY, num_rows
        ).dropDuplicates(["id"])
        return matched_texts.select(
            *requested_ids.columns,
            "sketch",
            sanitize_text().alias("payload"),
            text_shard_load("text").alias("load"),
        )

    components = Candidates.find(
        _build_lsh_buckets(distinct_signatures), fetch_texts, minhash.max_distance
    ).components(minhash.matcher)
    groups, num_rows = find_duplicate_groups(
        distinct_signatures, components, F.col("first")
    )
    grouped = join_lookup(signatures, groups, ["digest"], num_rows, "left", "copies")
    return grouped.withColumn("group_first", F.coalesce("group_first", sort_key))


def _build_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return one LSH ``bucket`` per text and pair of collections.

    A collection unique to one text cannot be part of a shared bucket key, so it is filtered out
    before pairs are generated. Most texts then produce no buckets at all.
    """
    half_bands = signatures.selectExpr("id", "explode(collections) AS half")
    shared_half_bands = store(
        half_bands.groupBy("half").agg(F.expr("count(*) AS texts")).filter("texts > 1")
    )
    pair_hashes_sql = "transform(halves, (a, place) -> transform(slice(halves, 1, place), b -> xxhash64(a, b)))"
    return (
        salted_join(half_bands, shared_half_bands, ["half"], "semi", "texts")
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(half)) AS halves"))
        .filter("size(halves) > 1")
        .join(signatures.select("id", "sketch"), "id")
        .selectExpr(f"explode(flatten({pair_hashes_sql})) AS bucket", "id", "sketch")
    )
