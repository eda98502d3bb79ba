"""A read-only map from strings to lists of integers, stored as arrays sorted by 64-bit xxHash.

Each shard is one Arrow file. Memory mapping makes it cheap to open and lets all tasks on a machine
share its pages. Lookups binary-search the digests and then verify the stored key,
so hash collisions never produce a false match.
"""

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm import batches
from tierline.llm.batches import to_numpy
from tierline.llm.tables import optimizer_barrier, store, store_and_aggregate
from tierline.operators.joins import salted_join
from tierline.session import TASK_ROWS
from tierline.sources.files import Folder
from tierline.workspace import get_scratch_path

_ENTRY_SCHEMA = "key string, values array<int>"


def pack_shard(entries: pa.Table) -> bytes:
    """Serialise a shard's ``digest``, ``key`` and ``values`` as an Arrow IPC file sorted by digest."""
    sink = pa.BufferOutputStream()
    entries = (
        entries.select(["digest", "key", "values"]).sort_by("digest").combine_chunks()
    )
    with pa.ipc.new_file(sink, entries.schema) as writer:
        writer.write_table(entries)
    return sink.getvalue().to_pybytes()


def probe_shard(
    shard: pa.NativeFile, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the indices of the ``keys`` found in the shard, and their entries."""
    entries = pa.ipc.open_file(shard).get_batch(0)
    stored_digests = entries["digest"].to_numpy()
    starts = np.searchsorted(stored_digests, digests)
    candidate_counts = np.searchsorted(stored_digests, digests, "right") - starts
    key_indices = np.repeat(np.arange(len(digests)), candidate_counts)
    candidates = entries.take(batches.ranges(starts, candidate_counts))
    is_match = to_numpy(pc.equal(candidates["key"], keys.take(key_indices)))
    return key_indices[is_match], candidates.drop_columns("digest").filter(is_match)


@dataclass(frozen=True)
class DigestArray:
    """A hash-sharded, read-only lookup table.

    Attributes:
        shards: One row per non-empty ``shard``, with its serialised ``content``.
        shard_count: Number of shards. A key's shard is its digest modulo this value.
        files: Executor-local file name for each shard, or ``None`` if the table is too large to replicate.
    """

    shards: DataFrame
    shard_count: int
    files: dict[int, str] | None

    @classmethod
    def build(
        cls, entries: DataFrame, max_local_bytes: int, shard_bytes: int
    ) -> "DigestArray":
        """Build from rows with a unique ``key`` and its ``values``. Tables up to ``max_local_bytes`` are copied to each executor."""
        entries, total_bytes = store_and_aggregate(
            entries, "sum(octet_length(key) + 4 * size(values) + 16)"
        )
        shard_count = max(1, math.ceil(total_bytes / shard_bytes))
        shards = store(
            _with_digest_and_shard(entries, shard_count)
            .groupBy("shard")
            .applyInArrow(_pack_shard_table, "shard long, content binary")
        )
        if total_bytes > max_local_bytes:
            return cls(shards, shard_count, None)
        spark, files = entries.sparkSession, {}
        folder = Folder(spark, get_scratch_path(spark, "digests"))
        for shard, content in shards.toLocalIterator():
            files[shard] = f"digests-{uuid.uuid4().hex}.arrow"
            folder.write_bytes(files[shard], content)
            spark.sparkContext.addFile(folder.uri(files[shard]))
        return cls(shards, shard_count, files)

    def look_up(self, df: DataFrame, keys: Column) -> DataFrame:
        """Set the ``found`` column to the entries matching each row's ``keys``, which should be a short array."""
        if self.files is None:
            return self._look_up_by_shard(df.withColumn("keys", keys).drop("found"))
        if not self.files:
            return df.withColumn(
                "found", F.array().cast(f"array<struct<{_ENTRY_SCHEMA}>>")
            )
        probe_udf = F.arrow_udf(
            _LocalShardReader(self.files, self.shard_count).probe,
            f"array<struct<{_ENTRY_SCHEMA}>>",
        )
        hashed_df = df.withColumn(
            "found",
            optimizer_barrier(
                F.transform(keys, lambda key: F.struct(F.xxhash64(key), key))
            ),
        )
        return hashed_df.withColumn("found", probe_udf("found"))

    def _look_up_by_shard(self, df: DataFrame) -> DataFrame:
        """Look up distinct keys by shuffling them to their shards, salted into task-sized groups."""
        queries = store(df.select("keys").distinct()).withColumn(
            "key", F.explode("keys")
        )
        keys, key_count = store_and_aggregate(
            _with_digest_and_shard(queries.select("key").distinct(), self.shard_count)
        )
        salt_count = max(
            1, math.ceil(key_count / self.shard_count / TASK_ROWS.of(df.sparkSession))
        )
        salted_keys = keys.withColumn(
            "portion", F.expr(f"pmod(hash(key), {salt_count})")
        )
        replicated_shards = self.shards.withColumn(
            "portion", F.expr(f"explode(sequence(0, {salt_count - 1}))")
        )
        cogrouped = salted_keys.groupBy("shard", "portion").cogroup(
            replicated_shards.groupBy("shard", "portion")
        )
        matches = salted_join(
            queries, cogrouped.applyInArrow(_probe_content, _ENTRY_SCHEMA), ["key"]
        )
        results = matches.groupBy("keys").agg(
            F.expr("collect_list(struct(key, values)) AS found")
        )
        joined_df = salted_join(df, results, ["keys"], "left")
        return store(
            joined_df.withColumn("found", F.coalesce("found", F.array())).drop("keys")
        )


def _with_digest_and_shard(df: DataFrame, shard_count: int) -> DataFrame:
    return df.selectExpr(
        "*", "xxhash64(key) AS digest", f"pmod(xxhash64(key), {shard_count}) AS shard"
    )


def _pack_shard_table(entries):
    return pa.table({"shard": entries["shard"][:1], "content": [pack_shard(entries)]})


def _probe_content(asked, shards):
    if not (asked.num_rows and shards.num_rows):
        return pa.table({})
    shard = pa.BufferReader(shards["content"][0].as_py())
    return pa.table(
        probe_shard(shard, asked["digest"].to_numpy(), asked["key"].combine_chunks())[1]
    )


@dataclass(frozen=True)
class _LocalShardReader:
    files: dict[int, str]
    shard_count: int

    def probe(self, queries: pa.Array) -> pa.Array:
        """Return the matching entries for each list of (digest, key) pairs."""
        digests, keys = queries.flatten().flatten()
        digests = to_numpy(digests)
        row_indices = to_numpy(pc.list_parent_indices(queries))
        matched_rows, entries = [], []
        for shard, file_name in self.files.items():
            key_indices = np.flatnonzero(digests % self.shard_count == shard)
            with pa.memory_map(SparkFiles.get(file_name)) as shard_file:
                match_indices, matches = probe_shard(
                    shard_file, digests[key_indices], keys.take(key_indices)
                )
            matched_rows.append(row_indices[key_indices[match_indices]])
            entries.append(matches.to_struct_array())
        matched_rows = np.concatenate(matched_rows)
        offsets = batches.sizes_to_offsets(
            np.bincount(matched_rows, minlength=len(queries))
        )
        return batches.make_list_array(
            offsets,
            pa.concat_arrays(entries).take(np.argsort(matched_rows, kind="stable")),
        )
