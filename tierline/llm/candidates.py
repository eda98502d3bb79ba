"""Match items that share a hash bucket, without materialising pairs or capping bucket size.

Each item has a ``sketch``, a short bit signature with a small Hamming distance between similar items,
and a ``payload`` used to verify a match. Payloads are large, so the algorithm shuffles them as little
as possible:

1. Drop items with no similar sketch in any of their buckets. This removes most of a corpus.
2. Assign each remaining item a leader: the most central item it shares a bucket with. Split each
   leader's group into size-bounded shards (the ``home`` column), and compare each shard with itself
   and its leader in one task. This connects a near-duplicate group of any size in linear time.
3. Split buckets that still contain unconnected items into blocks, and compare sketches for each
   block pair. Then send each item to every other shard where it has a similar, unconnected candidate.

Sharding only determines where the work runs. Any two items that share a bucket and have similar
sketches are either compared or already connected.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.batches import (
    group_start_mask,
    group_bounds,
    make_list_array,
    list_array_to_matrix,
    map_groups,
    to_numpy,
)
from tierline.llm.components import connected_components, with_component
from tierline.llm.tables import store, store_and_aggregate
from tierline.operators.joins import join_lookup, salted_join

# Takes one tile's payloads and returns a predicate that tests whether the payloads at two indices match.
Matcher = Callable[[Sequence], Callable[[int, int], bool]]

# Buckets are compared in blocks of about this many items.
_BLOCK = 256
# Sample one in this many items to detect skewed buckets. This affects the plan, not the result.
_SPOT_CHECK_SIZE = 16
# Target bytes of text per shard.
_SHARD_BYTES = 1 << 20

_BUCKET_MEMBERS_SCHEMA = (
    "bucket long, home long, party array<struct<id: long, component: long, sketch: array<long>>>,"
    " party_size long, major long, major_size long"
)


def text_shard_load(text: str) -> Column:
    """Return the fraction of a shard's capacity that a text uses."""
    return F.greatest(F.octet_length(text) / _SHARD_BYTES, F.lit(1 / _BLOCK))


@dataclass(frozen=True)
class Candidates:
    """Candidate items for near-duplicate matching.

    Attributes:
        items: One row per ``id``, with ``sketch``, ``payload``, ``leader`` and ``home`` (shard ID).
        buckets: One row per ``id``, with its ``buckets``.
        max_distance: Maximum Hamming distance at which two sketches count as similar.
    """

    items: DataFrame
    buckets: DataFrame
    max_distance: int

    @classmethod
    def find(
        cls,
        memberships: DataFrame,
        fetch_payloads: Callable[[DataFrame, int], DataFrame],
        max_distance: int,
    ) -> "Candidates":
        """Find candidates from rows of ``bucket``, ``id`` and ``sketch``.

        ``fetch_payloads`` takes a DataFrame with a unique ``id`` and its row count. It must add
        ``sketch``, ``payload`` and ``load``, the fraction of a shard's capacity that the item uses.
        """
        assignments, row_count = store_and_aggregate(
            _assign_leaders(
                store(_filter_candidate_memberships(memberships, max_distance))
            )
        )
        items = store(fetch_payloads(assignments.drop("buckets"), row_count))
        leader_stats = items.groupBy("leader").agg(
            F.expr("ceil(sum(load)) AS homes"), F.expr("count(*) AS followers")
        )
        large_groups, row_count = store_and_aggregate(leader_stats.filter("homes > 1"))
        shard_id = F.expr(
            "xxhash64(leader, pmod(xxhash64(id), coalesce(homes, 1))) AS home"
        )
        items_with_stats = join_lookup(
            items, large_groups, ["leader"], row_count, "left", "followers"
        )
        return cls(
            items_with_stats.select("id", "sketch", "payload", "leader", shard_id),
            assignments.drop("leader"),
            max_distance,
        )

    def components(self, matcher: Matcher) -> DataFrame:
        """Return the connected components of the match graph, in the format of ``connected_components``."""
        find_batch_edges = partial(
            _spanning_links, matcher=matcher, max_distance=self.max_distance
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            projected = tiles.select("tile", "component", "side", "sketch", "payload")
            return map_groups(
                projected, "tile", find_batch_edges, "id long, component long"
            )

        intra_shard_items = self._homes_with_leaders().selectExpr(
            "*", "id AS component", "id AS side"
        )
        components = connected_components(find_edges(intra_shard_items))
        cross_shard_items = self.visitors(with_component(self.items, components))
        if cross_shard_items is None:
            return components
        cross_shard_edges, edge_count = store_and_aggregate(
            find_edges(cross_shard_items.withColumn("side", F.col("home")))
        )
        return (
            connected_components(components.unionByName(cross_shard_edges))
            if edge_count
            else components
        )

    def _homes_with_leaders(self) -> DataFrame:
        """Assign each item to its shard's ``tile``, and replicate each leader to every tile of its group."""
        remote_tiles = (
            self.items.groupBy("leader", "home")
            .agg(F.expr("any(id = leader) AS lives_here"))
            .filter("NOT lives_here")
            .selectExpr("leader AS id", "home AS tile")
        )
        # Payload size is unbounded, so payloads are never broadcast.
        leaders = salted_join(store(remote_tiles), self.items, ["id"])
        return self.items.withColumn("tile", F.col("home")).unionByName(leaders)

    def visitors(self, labelled_items: DataFrame) -> DataFrame | None:
        """Return the items that need a cross-shard comparison, once per shard pair (``tile``).

        ``labelled_items`` must have a ``component`` column; items in the same component are not
        compared. Returns ``None`` if no comparisons are needed.
        """
        members = labelled_items.join(self.buckets, "id").select(
            "home", "id", "component", "sketch", "buckets"
        )
        bucket_members = store(
            map_groups(
                members, "home", _aggregate_bucket_members, _BUCKET_MEMBERS_SCHEMA
            )
        )
        # Any component is a valid core for a bucket, but the largest avoids the most comparisons.
        core_components, row_count = store_and_aggregate(
            bucket_members.groupBy("bucket", "major")
            .agg(F.expr("sum(major_size) AS part"), F.expr("sum(party_size) AS size"))
            .groupBy("bucket")
            .agg(
                *map(
                    F.expr,
                    [
                        "max_by(major, part) AS core",
                        "max(part) AS part",
                        "sum(size) AS size",
                    ],
                )
            )
            .filter("size > part")
        )
        if not row_count:
            return None
        multi_component_buckets = store(
            join_lookup(
                bucket_members, core_components, ["bucket"], row_count, key_rows="size"
            )
            .groupBy("bucket", "core", "size")
            .agg(
                F.expr(
                    "sum(size(filter(party.component, component -> component = core))) AS core_size"
                )
            )
        )
        blocks = _block_pairs(
            join_lookup(
                bucket_members,
                multi_component_buckets,
                ["bucket"],
                row_count,
                key_rows="size",
            )
        )
        find_candidates = partial(
            _find_cross_shard_candidates, max_distance=self.max_distance
        )
        # A shard pair can share many buckets, so deduplicate its candidate lists before exploding them.
        tile_assignments, row_count = store_and_aggregate(
            map_groups(
                blocks,
                "tile",
                find_candidates,
                "home long, host long, guests array<long>",
            )
            .groupBy(
                F.expr("xxhash64(least(home, host), greatest(home, host)) AS tile")
            )
            .agg(F.expr("array_distinct(flatten(collect_list(guests))) AS guests"))
            .selectExpr("tile", "explode(guests) AS id")
        )
        return (
            salted_join(tile_assignments, labelled_items, ["id"]) if row_count else None
        )


def _filter_candidate_memberships(
    memberships: DataFrame, max_distance: int
) -> DataFrame:
    """Keep memberships with a similar sketch in the same bucket, plus all memberships of skewed buckets."""
    skewed_buckets, row_count = store_and_aggregate(
        memberships.filter(f"pmod(xxhash64(id, 'spot check'), {_SPOT_CHECK_SIZE}) = 0")
        .groupBy("bucket")
        .agg(F.expr(f"count(*) * {_SPOT_CHECK_SIZE} AS crowd"))
        .filter(f"crowd >= {_BLOCK}")
    )
    # Salt skewed buckets with the item ID, so each member is its own group and the load spreads across all tasks.
    salted = join_lookup(
        memberships, skewed_buckets, ["bucket"], row_count, "left", "crowd"
    ).selectExpr(
        "if(crowd IS NULL, bucket, xxhash64(bucket, id)) AS route",
        "if(crowd IS NULL, NULL, bucket) AS crowded_bucket",
        "id",
        "sketch",
    )
    return map_groups(
        salted,
        "route",
        partial(_filter_with_close_neighbours, max_distance=max_distance),
        "bucket long, id long",
    )


def _assign_leaders(memberships: DataFrame) -> DataFrame:
    """Return each item's ``buckets`` and ``leader``, the member of those buckets with the most memberships.

    Buckets with identical members are deduplicated.
    """
    rank = F.shiftleft(F.count("*").over(Window.partitionBy("id")), 32) + F.hash("id")
    dedup_window = Window.partitionBy("hub", "size", "roster")
    bucket_leaders = store(
        memberships.withColumn("rank", rank)
        .groupBy("bucket")
        .agg(
            F.expr("max_by(id, rank) AS hub"),
            F.expr("max(rank) AS hub_rank"),
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(id)) AS roster"),
        )
        .withColumn("is_listed", F.col("bucket") == F.min("bucket").over(dedup_window))
        .drop("roster")
    )
    return (
        salted_join(memberships, bucket_leaders, ["bucket"], key_rows="size")
        .groupBy("id")
        .agg(
            F.expr("max_by(hub, hub_rank) AS leader"),
            F.expr("collect_list(if(is_listed, bucket, NULL)) AS buckets"),
        )
    )


def _aggregate_bucket_members(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per shard and bucket, with its members (``party``) and most common component (``major``).

    Near-duplicates share most of their many buckets, so this yields far fewer rows than one per membership.
    """
    buckets, item_indices = to_numpy(batch["buckets"].flatten()), to_numpy(
        pc.list_parent_indices(batch["buckets"])
    )
    shards, components = (
        to_numpy(batch[name])[item_indices] for name in ("home", "component")
    )
    order = np.lexsort((components, buckets, shards))
    buckets, item_indices, shards, components = (
        buckets[order],
        item_indices[order],
        shards[order],
        components[order],
    )
    is_group_start = group_start_mask(shards) | group_start_mask(buckets)
    group_starts = np.flatnonzero(is_group_start)
    component_starts = np.flatnonzero(is_group_start | group_start_mask(components))
    component_sizes = np.diff(component_starts, append=len(item_indices))
    largest = np.lexsort((-component_sizes, is_group_start[component_starts].cumsum()))[
        is_group_start[component_starts]
    ]
    members = (
        batch.select(["id", "component", "sketch"]).take(item_indices).to_struct_array()
    )
    return pa.record_batch(
        {
            "bucket": buckets[group_starts],
            "home": shards[group_starts],
            "party": make_list_array(
                np.append(group_starts, len(item_indices)), members
            ),
            "party_size": np.diff(group_starts, append=len(item_indices)),
            "major": components[component_starts[largest]],
            "major_size": component_sizes[largest],
        }
    )


def _block_pairs(bucket_members: DataFrame) -> DataFrame:
    """Replicate each shard's members in a bucket (``party``) to one ``tile`` per block pair.

    Members of the bucket's largest component get separate blocks, which are never compared with each other.
    """
    return (
        bucket_members.selectExpr(
            "*",
            f"ceil((size - core_size) / {_BLOCK}) AS loose",
            f"ceil(core_size / {_BLOCK}) AS firm",
        )
        .withColumn(
            "in_core",
            F.expr(
                "explode(array_distinct(transform(party, member -> member.component = core)))"
            ),
        )
        .withColumn(
            "party",
            F.expr("filter(party, member -> (member.component = core) = in_core)"),
        )
        .selectExpr(
            "*",
            "if(in_core, loose + pmod(home, firm), pmod(home, loose)) AS block",
            "explode(sequence(0, if(in_core, loose, loose + firm) - 1)) AS other",
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(bucket, least(block, other), greatest(block, other))"),
        )
        .select("tile", "block", "other", "home", "party")
    )


def _close_pairs(
    groups: np.ndarray,
    sketches: np.ndarray,
    max_distance: int,
    *label_arrays: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of similar sketches in the same group whose labels differ in all ``label_arrays``.

    Each iteration yields at most one pair per left-hand row.
    """
    starts = np.arange(len(groups))
    for offset in count(1):
        starts = starts[: np.searchsorted(starts, len(groups) - offset)]
        left = starts = starts[groups[starts] == groups[starts + offset]]
        if not len(starts):
            return
        for labels in label_arrays:
            left = left[labels[left] != labels[left + offset]]
        differing_bits = np.bitwise_count(
            sketches.take(left, axis=0) ^ sketches.take(left + offset, axis=0)
        )
        left = left[np.einsum("ij->i", differing_bits, dtype=np.int32) <= max_distance]
        yield left, left + offset


def _sketches_to_uint64(sketches: pa.Array) -> np.ndarray:
    return list_array_to_matrix(sketches).view(np.uint64)


def _filter_with_close_neighbours(
    batch: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    keep_mask = to_numpy(batch["crowded_bucket"].is_valid())
    for left, right in _close_pairs(
        to_numpy(batch["route"]), _sketches_to_uint64(batch["sketch"]), max_distance
    ):
        keep_mask[left] = keep_mask[right] = True
    buckets = pc.coalesce(batch["crowded_bucket"], batch["route"])
    return pa.record_batch({"bucket": buckets, "id": batch["id"]}).filter(keep_mask)


def _find_cross_shard_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """List the IDs (``guests``) in each shard (``home``) with a similar, unconnected item in another (``host``)."""
    members = batch["party"].flatten()
    parent_indices = to_numpy(pc.list_parent_indices(batch["party"]))
    tiles, blocks, other_blocks, shards = (
        to_numpy(batch[name])[parent_indices]
        for name in ("tile", "block", "other", "home")
    )
    ids = to_numpy(members.field("id"))
    components = to_numpy(members.field("component"))
    sides = np.where(blocks == other_blocks, ids, blocks)
    sketches = _sketches_to_uint64(members.field("sketch"))
    candidate_indices = []
    target_shards = []
    for start, end in pairwise(group_bounds(tiles)):
        tile_slice = slice(start, end)
        shard_ids, shard_indices = np.unique(shards[tile_slice], return_inverse=True)
        is_candidate = np.zeros((end - start, len(shard_ids)), bool)
        if len(shard_ids) > 1:
            for left, right in _close_pairs(
                tiles[tile_slice],
                sketches[tile_slice],
                max_distance,
                sides[tile_slice],
                components[tile_slice],
                shard_indices,
            ):
                is_candidate[left, shard_indices[right]] = is_candidate[
                    right, shard_indices[left]
                ] = True
        row_indices, target_indices = np.nonzero(is_candidate)
        candidate_indices.append(row_indices + start)
        target_shards.append(shard_ids[target_indices])
    candidate_indices = np.concatenate(candidate_indices)
    candidates = pa.table(
        {
            "home": shards[candidate_indices],
            "host": np.concatenate(target_shards),
            "id": ids[candidate_indices],
        }
    )
    grouped = candidates.group_by(["home", "host"], use_threads=False).aggregate(
        [("id", "distinct")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in grouped.columns],
        ["home", "host", "guests"],
    )


def _spanning_links(
    batch: pa.RecordBatch, matcher: Matcher, max_distance: int
) -> pa.RecordBatch:
    """Merge components within each tile, testing only unconnected pairs. Returns at most one edge per row."""
    tiles, sides, old_components = (
        to_numpy(batch[name]) for name in ("tile", "side", "component")
    )
    sketches = _sketches_to_uint64(batch["sketch"])
    payloads = batch["payload"]
    new_components = old_components.copy()
    for start, end in pairwise(group_bounds(tiles)):
        tile_slice = slice(start, end)
        is_match = matcher(payloads[tile_slice].to_pylist())
        labels = new_components[tile_slice]
        for left_indices, right_indices in _close_pairs(
            tiles[tile_slice],
            sketches[tile_slice],
            max_distance,
            labels,
            sides[tile_slice],
        ):
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                if labels[left] != labels[right] and is_match(left, right):
                    min_label, max_label = sorted((labels[left], labels[right]))
                    labels[labels == max_label] = min_label
    return pa.record_batch({"id": old_components, "component": new_components}).filter(
        old_components != new_components
    )
