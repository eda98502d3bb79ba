"""Corpus-wide removal of exact and near-duplicate lines.

Similar lines have similar lengths, so the distinct normalised lines are partitioned into length bands.
Each band's lines (the build side, or *hosts*) are compared with all lines that are no longer than the
band's longest but long enough to match (the probe side, or *guests*). This similarity join runs in
partitions of bounded size (*tiles*), where ``pieces`` finds every link. One occurrence is kept per
connected component.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.llm import batches
from tierline.llm.batches import to_numpy
from tierline.llm.components import connected_components, with_component
from tierline.llm.pieces import EditSimilarity, line_groups
from tierline.llm.tables import DOCUMENT_KEY, with_document_key, store
from tierline.llm.words import digest_strings, normalise_short_texts, collapse_spaces
from tierline.operators.joins import join_null_safe, salted_join, union_all
from tierline.session import TASK_ROWS, shrink_executor_heaps
from tierline.sources.tables import small_table

# Approximate limit on build-side characters per tile. The probe side needs no index, so it can be larger.
_TILE_CHARACTERS, _GUESTS_PER_HOST = 64 << 20, 3
# Target tiles per core. Larger tiles replicate fewer lines, but tiles shrink to as little as a quarter to meet this.
_TILES_PER_CORE = 3
# Tiling replicates lines, so shuffle in passes the size of all distinct lines or this many tiles, whichever is larger.
_TILES_PER_PASS = 8
# Number of hot lines to deduplicate up front, as their copies could overload a task. Tiles deduplicate the rest.
_MOST_COPIED = 10_000


class _LengthBand(NamedTuple):
    """Ascending probe-side ``lengths``, the last of which also form the build side, and each side's partition count."""

    lengths: list[int]
    shortest_host: int
    host_parts: int
    guest_parts: int
    characters_sent: int


def normalise(lines: pa.Array) -> pa.Array:
    """Lowercase lines, strip punctuation and collapse whitespace."""
    return collapse_spaces(normalise_short_texts(lines))


def dedup_lines(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines`` per row.

    Lines are compared after lowercasing, stripping punctuation and collapsing whitespace. Two lines are
    linked if and only if 1 - edit distance / length of the longer line is at least ``threshold``.

    Lines are split on ``\\n`` and numbered from 0. In each connected component, within and across
    documents, the line with the smallest ``doc_id`` and line number is kept. Null ids sort last, and a
    hash of the text breaks ties between equal ids. Lines are compared without truncation.

    Lines without a letter or digit are always kept. A null text remains null and has no lines. Rows
    with the same id and text count as one document, but each produces an output row. Empty input
    returns no rows, and other columns are ignored.
    """
    similarity = EditSimilarity(threshold)
    texts = with_document_key(docs).drop("document")
    schema = f"{batches.columns_to_ddl(texts, *DOCUMENT_KEY)}, line_no int, line string, length int, digest binary"
    lines = store(
        batches.map_texts(texts, _explode_normalised_lines, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    aggregations = map(
        F.expr, ["min(row) AS id", "count(*) AS copies", "min(length) AS length"]
    )
    exact_duplicates = store(
        lines.groupBy("digest").agg(*aggregations).filter("copies > 1")
    )
    removals = store(
        _find_lines_to_remove(
            lines,
            _find_duplicate_groups(
                exact_duplicates,
                _find_similarity_links(lines, exact_duplicates, similarity),
            ),
        )
    )
    return _drop_removed_lines(_with_removals(texts, removals))


def _explode_normalised_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode each ``text`` into one row per normalised ``line`` that contains a letter or digit."""
    split = pc.split_pattern(batch["text"], "\n")
    offsets = to_numpy(split.offsets)
    lines = normalise(split.flatten())
    non_empty_indices = np.flatnonzero(to_numpy(pc.binary_length(lines)))
    doc_indices = batches.offsets_to_parent_indices(offsets)[non_empty_indices]
    lines = lines.take(non_empty_indices)
    return (
        batch.drop_columns("text")
        .take(doc_indices)
        .append_column(
            "line_no", pa.array(non_empty_indices - offsets[doc_indices], pa.int32())
        )
        .append_column("line", lines)
        .append_column("length", pc.utf8_length(lines))
        .append_column("digest", digest_strings(lines))
    )


def _find_duplicate_groups(exact_duplicates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies`` and ``component`` for exact and near duplicates. Other lines are never removed."""
    endpoints = edges.selectExpr(
        "stack(2, member, member_digest, partner, partner_digest) AS (id, digest)",
        "1 AS copies",
    )
    nodes = (
        exact_duplicates.drop("length")
        .unionByName(endpoints)
        .groupBy("id", "digest")
        .agg(F.expr("max(copies) AS copies"))
    )
    return store(
        with_component(
            nodes, connected_components(edges.select("member", "partner"))
        ).drop("id")
    )


def _find_lines_to_remove(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``removed_lines`` for each affected document, covering all but the first line of each duplicate group."""
    line_key = [*DOCUMENT_KEY, "line_no"]
    grouped = salted_join(
        lines.select(*line_key, "digest"), groups, ["digest"], key_rows="copies"
    )
    members = store(grouped.select(*line_key, "component"))
    first_occurrences = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), *line_key)).alias("first")
    )
    return (
        members.select(*line_key)
        .unionByName(
            first_occurrences.select("first.*").selectExpr(
                *DOCUMENT_KEY, "line_no AS staying"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(
                "sort_array(array_except(collect_set(line_no), collect_set(staying))) AS removed_lines"
            )
        )
        .filter("array_size(removed_lines) > 0")
    )


def _find_similarity_links(
    lines: DataFrame, exact_duplicates: DataFrame, similarity: EditSimilarity
) -> DataFrame:
    """Return (``member``, ``partner``) edges, with digests, that yield the same components as all similar pairs."""
    count_deltas = lines.selectExpr("length", "1 AS count").unionByName(
        exact_duplicates.selectExpr("length", "1 - copies AS count")
    )
    # Safe to collect: lines totalling n characters have fewer than sqrt(2n) distinct lengths.
    length_counts = sorted(count_deltas.groupBy("length").sum("count").collect())
    lengths = [length for length, _ in length_counts]
    char_counts = [length * count for length, count in length_counts]
    target_tile_size = sum(char_counts) // (
        _TILES_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    )
    tile_size = min(max(target_tile_size, _TILE_CHARACTERS // 4), _TILE_CHARACTERS)
    bands = list(_plan_length_bands(lengths, char_counts, similarity, tile_size))
    find_links = partial(_tile_links, similarity=similarity)
    schema = "member long, member_digest binary, partner long, partner_digest binary"
    if not bands:
        return small_table(lines.sparkSession, [], StructType.fromDDL(schema))
    shuffle_budget = max(sum(char_counts), _TILES_PER_PASS * tile_size)
    passes = batches.runs(
        np.array([band.characters_sent for band in bands]), shuffle_budget
    )
    lines = _deduplicate_hot_lines(lines, exact_duplicates)
    # Memory usage peaks during tile processing, and all of it is off-heap.
    shrink_executor_heaps(lines.sparkSession)
    return union_all(
        store(
            _partition_into_tiles(lines, bands[band_slice]).mapInArrow(
                find_links, schema
            )
        )
        for band_slice in passes
    )


def _deduplicate_hot_lines(lines: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Keep only the first occurrence of the lines whose duplicates account for the most characters."""
    ranked = exact_duplicates.orderBy(F.expr("(1 - copies) * length"), "id")
    hot_lines = F.broadcast(store(ranked.limit(_MOST_COPIED).select("digest", "id")))
    return (
        lines.join(hot_lines, "digest", "left")
        .filter("row = coalesce(id, row)")
        .drop("id")
    )


def _plan_length_bands(
    lengths: list[int],
    char_counts: list[int],
    similarity: EditSimilarity,
    tile_size: int,
) -> Iterator[_LengthBand]:
    """Assign each length that allows at least one edit to the build side of exactly one band.

    ``lengths`` must be ascending, and ``char_counts`` holds the total number of characters per length.
    """
    char_offsets = batches.sizes_to_offsets(char_counts).tolist()
    start = bisect_left(lengths, 1, key=similarity.edits)
    while start < len(lengths):
        min_length = lengths[start]
        max_edits = similarity.edits(lengths[start])
        capacity_end = (
            bisect_left(char_offsets, char_offsets[start] + tile_size + 1) - 1
        )
        end = max(
            min(bisect_left(lengths, min_length + 2 * max_edits), capacity_end),
            start + 1,
        )
        probe_start = bisect_left(lengths, min_length - max_edits)
        build_chars = char_offsets[end] - char_offsets[start]
        probe_chars = char_offsets[end] - char_offsets[probe_start]
        build_partitions = -(-build_chars // tile_size)
        probe_partitions = -(-probe_chars // (_GUESTS_PER_HOST * tile_size))
        # Each build-side line is also on the probe side in one of its tiles, so count that copy once.
        shuffled_chars = (
            build_chars * (probe_partitions - 1) + probe_chars * build_partitions
        )
        yield _LengthBand(
            lengths[probe_start:end],
            min_length,
            build_partitions,
            probe_partitions,
            shuffled_chars,
        )
        start = end


def _partition_into_tiles(lines: DataFrame, bands: list[_LengthBand]) -> DataFrame:
    """Repartition lines into one tile per pair of build-side and probe-side partitions in each band."""
    *tile_offsets, num_tiles = batches.sizes_to_offsets(
        [band.host_parts * band.guest_parts for band in bands]
    ).tolist()
    band_lookup = small_table(
        lines.sparkSession,
        [
            band._asdict() | {"length": length, "first_tile": first_tile}
            for band, first_tile in zip(bands, tile_offsets)
            for length in band.lengths
        ],
        StructType.fromDDL(
            "length int, first_tile long, shortest_host long, host_parts long, guest_parts long"
        ),
    )
    return (
        lines.join(F.broadcast(band_lookup), "length")
        .withColumn("own", F.expr("pmod(xxhash64(digest), host_parts * guest_parts)"))
        .withColumn(
            "part", F.expr("explode(sequence(0, host_parts * guest_parts - 1))")
        )
        .selectExpr(
            "CAST(first_tile + part AS int) AS tile",
            "length >= shortest_host AND own div guest_parts = part div guest_parts AS is_host",
            "own % guest_parts = part % guest_parts AS is_guest",
            "row",
            "digest",
            "line",
        )
        .filter("is_host OR is_guest")
        .repartitionById(num_tiles, F.col("tile"))
    )


def _tile_links(
    parts: Iterator[pa.RecordBatch], similarity: EditSimilarity
) -> Iterator[pa.RecordBatch]:
    """Link each line to the first line of its group within the tile."""
    if tile := _keep_first_occurrences(parts):
        tile = pa.concat_batches(tile)
        batches.release_memory()
        build_indices, probe_indices = (
            np.flatnonzero(to_numpy(tile[flag])) for flag in ("is_host", "is_guest")
        )
        roots = line_groups(tile["line"], build_indices, probe_indices, similarity)
        members = np.flatnonzero(roots != np.arange(len(tile)))
        edge_columns = [
            tile[column].take(rows)
            for rows in (members, roots[members])
            for column in ("row", "digest")
        ]
        yield pa.record_batch(
            edge_columns, ["member", "member_digest", "partner", "partner_digest"]
        )
    del tile
    batches.release_memory()


def _keep_first_occurrences(parts: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Keep each line's smallest ``row``, which is its id. Deduplicate incrementally to limit memory usage."""
    buffered, pending_bytes = [], 0
    for batch in parts:
        buffered.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes > _TILE_CHARACTERS:
            buffered = _deduplicate_batches(buffered)
            pending_bytes = 0
    return _deduplicate_batches(buffered) if pending_bytes else buffered


def _deduplicate_batches(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(parts)
    first_ids = (
        table.select(["digest", "row"])
        .group_by("digest", use_threads=False)
        .aggregate([("row", "min")])
    )
    return table.filter(pc.is_in(table["row"], first_ids["row_min"])).to_batches()


def _with_removals(texts: DataFrame, removals: DataFrame) -> DataFrame:
    """Add ``removed_lines`` with a shuffle join, since most documents have a line to remove."""
    # Check for skew on doc_id: counting document keys reads every text, and a key can only be hot if its id is.
    if (
        texts.groupBy("doc_id")
        .count()
        .filter(f"count > {TASK_ROWS.of(texts.sparkSession)}")
        .isEmpty()
    ):
        return join_null_safe(texts, removals.hint("merge"), DOCUMENT_KEY, "left")
    return salted_join(texts, removals, DOCUMENT_KEY, "left")


def _drop_removed_lines(docs: DataFrame) -> DataFrame:
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line_no -> lines[line_no])"
    return docs.withColumn("lines", F.split("text", "\n")).selectExpr(
        "doc_id",
        f"if(removed_lines IS NULL, text, array_join({retained_lines_sql}, '\\n')) AS text",
        "CAST(coalesce(array_size(lines), 0) AS long) AS n_lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
