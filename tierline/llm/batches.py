"""Helpers for running NumPy and Arrow code over a partition in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Process text in chunks of this size, since the derived arrays are many times larger than the input.
CHUNK_BYTES = 2 << 20

# Spark's default batch sizes suit narrow rows. These settings must be active at execution time, not planning time.
SMALL_BATCH_CONF = {
    # Each batch is buffered off-heap in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
    "spark.sql.orc.columnarReaderBatchSize": 128,
    "spark.sql.orc.columnarWriterBatchSize": 128,
}


def runs(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices. Each slice fits within ``budget``, excluding its last item."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds)
        for bounds in pairwise(group_bounds(start_offsets // budget).tolist())
    )


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    return np.append(np.flatnonzero(group_start_mask(keys)), len(keys))


def group_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is much faster here than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[group_start_mask(sorted_values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return make_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return to_numpy(column.flatten()).reshape(len(column), -1)


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Strings become Python objects."""
    return column.to_numpy(zero_copy_only=False)


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def text_runs(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``budget`` bytes. Individual texts are never split."""
    return runs(to_numpy(pc.binary_length(texts)), budget)


def release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused and would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: str | Column = "text"
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    def process_in_chunks(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays([func(texts[chunk]) for chunk in text_runs(texts)])
        release_memory()
        return result

    return F.arrow_udf(process_in_chunks, return_type)(sanitize_text(text))


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded chunks of ``rows``, which must have a ``text`` column."""

    def process_in_chunks(batches):
        yield from (
            func(batch[chunk])
            for batch in batches
            for chunk in text_runs(batch["text"])
        )
        release_memory()

    return rows.withColumn("text", sanitize_text()).mapInArrow(
        process_in_chunks, schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the non-null ``key`` column.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters when most groups have two
    rows. The caller is responsible for bounding the group size.
    """

    def process_complete_groups(batches):
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = group_bounds(to_numpy(batch[key]))[-2]
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)
        release_memory()

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_complete_groups, schema)
    )


def columns_to_ddl(rows: DataFrame, *columns: str) -> str:
    """Return a DDL schema string for ``columns``, for passing them through a task unchanged."""
    return ", ".join(
        f"{name} {rows.schema[name].dataType.simpleString()}" for name in columns
    )
