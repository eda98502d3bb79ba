"""ORC storage for a tokenised corpus, supporting parallel scans and document lookups by training jobs.

``<path>/tokens`` contains one file per *shard*, a range of document ids. ORC run-length encodes the
integers and stores per-stripe statistics and a row index with a Bloom filter on ``doc_id``, so
scans split on stripe boundaries and lookups read only the relevant row groups. ``<path>/shards`` records
each shard's offset in the global token stream. It is written last, so incomplete output
cannot be read.
"""

import zlib
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import batches
from tierline.llm.batches import to_numpy
from tierline.llm.encoding import Encoder
from tierline.llm.tables import with_document_key, store_and_aggregate
from tierline.operators.joins import join_lookup
from tierline.operators.ordered import with_preceding_totals
from tierline.session import session_settings


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings for token files.

    Attributes:
        stripe_bytes: Stripe size in bytes. Stripes are the unit of read parallelism.
        index_stride: Documents per row index entry and per Bloom filter; at least 1,000.
        false_positives: Bloom filter false positive probability.
    """

    stripe_bytes: int = 32 << 20
    index_stride: int = 1000
    false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.index_stride, 10_000),
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Write each document's untruncated token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` must be new. ``tokenizer_file`` is a ``tokenizers`` JSON file on the
    driver; executors do not need a local copy.

    Null or empty text produces only ``end_id``. Every row is written, including duplicates. Ties on
    ``doc_id`` are broken by text hash, and null ids sort last. Empty input produces files with no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(sorted_batches):
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        tokens_written = 0
        for batch in sorted_batches:
            for chunk in batches.text_runs(batch["text"]):
                ids = _append_end_token(
                    tokenizer_bc.value["encoder"].encode(batch["text"][chunk]), end_id
                )
                offsets = tokens_written + to_numpy(ids.offsets).astype(np.int64)
                tokens_written = offsets[-1]
                columns = {
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "shard": batch["shard"][chunk],
                        **columns,
                    }
                )
                batches.release_memory()

    # Use the input partition id as the final tiebreaker so heavily duplicated rows can be split across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    texts = (
        with_document_key(docs)
        .drop("document")
        .withColumn("origin", F.spark_partition_id())
    )
    tokens = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id",
            F.spark_partition_id().alias("shard"),
            batches.sanitize_text().alias("text"),
        )
        .mapInArrow(
            encode_partition,
            f"{batches.columns_to_ddl(texts, 'doc_id')}, shard int, offset long, n_tokens long, ids array<int>",
        )
    )
    with session_settings(spark, batches.SMALL_BATCH_CONF):
        tokens.write.options(**layout.options()).orc(f"{path}/tokens")
    _write_shard_index(spark, path)


def _append_end_token(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = to_numpy(ids.offsets)
    return batches.make_list_array(
        offsets + np.arange(len(offsets)),
        np.insert(to_numpy(ids.values), offsets[1:], end_id),
    )


def _write_shard_index(spark: SparkSession, path: str) -> None:
    agg_exprs = [
        "min(doc_id) AS first_doc",
        "max(doc_id) AS last_doc",
        "count(*) AS documents",
        "sum(n_tokens) AS tokens",
    ]
    shards, shard_count = store_and_aggregate(
        spark.read.orc(f"{path}/tokens").groupBy("shard").agg(*map(F.expr, agg_exprs))
    )
    with_preceding_totals(
        shards, [], ["shard"], {"shard_start": "tokens"}, shard_count
    ).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC scan, which skips data using statistics and Bloom filters.
    """
    shards = spark.read.orc(f"{path}/shards").select("shard", "shard_start")
    joined = join_lookup(
        spark.read.orc(f"{path}/tokens"), shards, ["shard"], shards.count()
    )
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def ids_checksum(ids_col: str = "ids") -> Column:
    """Compute the CRC-32 of each token id array, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(column: pa.Array) -> pa.Array:
        batches.release_memory()
        values = to_numpy(column.values).astype("<i4", copy=False)
        bounds = pairwise(to_numpy(column.offsets).tolist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(ids_col)
