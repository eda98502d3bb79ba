"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import batches
from tierline.llm.batches import list_array_to_matrix, matrix_to_list_array, to_numpy
from tierline.llm.candidates import Candidates
from tierline.llm.components import connected_components, find_duplicate_groups
from tierline.llm.tables import store
from tierline.operators.joins import join_lookup

# Vectors per block (``home``): enough for fast matrix products, few enough that two blocks' similarities fit in memory.
_HOME_VECTORS = 1024
# Extra hyperplanes whose sign bits filter out false positives before any vectors are shuffled.
_SKETCH_BITS = 128
# Number of vectors projected per batch.
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Hyperplanes:
    """Similarity threshold and LSH parameters for near-duplicate vector search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match, computed in double precision.
        bits: Hyperplanes per hash table. Higher values reduce false positives but require more tables.
        miss_rate: Probability that a pair exactly at the threshold shares no bucket in any table.
    """

    threshold: float = 0.98
    bits: int = 24
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and 0 < self.bits < 64
        ):
            raise ValueError(
                "threshold and miss_rate must be in (0, 1), and bits between 1 and 63"
            )

    @property
    def flip_chance(self) -> float:
        """Probability that a hyperplane separates a pair at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def tables(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((1 - self.flip_chance) ** self.bits))
        )

    @property
    def max_distance(self) -> int:
        """Maximum sketch Hamming distance. A pair at the threshold exceeds it with probability at most ``miss_rate / 100``."""
        p, n = self.flip_chance, _SKETCH_BITS
        probabilities = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(np.searchsorted(np.cumsum(probabilities), 1 - self.miss_rate / 100))

    def sign(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's ``digest``, per-table LSH ``keys`` and ``sketch``, or null for an invalid vector."""
        dimensions = to_numpy(vectors.value_lengths().fill_null(0))
        digests = np.full(len(vectors), None)
        keys = np.zeros((len(vectors), self.tables), np.int64)
        sketches = np.zeros((len(vectors), _SKETCH_BITS // 8), np.uint8)
        for dim in batches.distinct(dimensions[dimensions > 0]):
            planes = np.random.default_rng(self.seed).standard_normal(
                (dim, _SKETCH_BITS + self.tables * self.bits)
            )
            same_dim_rows = np.flatnonzero(dimensions == dim)
            for rows in np.array_split(
                same_dim_rows, -(-len(same_dim_rows) // _VECTOR_BATCH_SIZE)
            ):
                matrix = list_array_to_matrix(vectors.take(rows)).astype(np.float64)
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                rows = rows[is_valid]
                matrix = _rescale_rows(matrix[is_valid])
                signs = matrix @ planes > 0
                digests[rows] = np.fromiter(map(xxhash.xxh3_128_digest, matrix), object)
                sketches[rows] = np.packbits(signs[:, :_SKETCH_BITS], axis=1)
                keys[rows] = signs[:, _SKETCH_BITS:].reshape(
                    -1, self.tables, self.bits
                ) @ (1 << np.arange(self.bits))
        digests = pa.array(digests, pa.binary())
        columns = [
            digests,
            matrix_to_list_array(keys),
            matrix_to_list_array(sketches.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["digest", "keys", "sketch"], mask=digests.is_null()
        )

    def compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each matched vector's count of matching rows and minimum reachable id within its tile."""
        tiles, ids, home_tiles, copy_counts = (
            to_numpy(batch[name]) for name in ("tile", "id", "home", "copies")
        )
        link_counts = np.zeros(len(batch), np.int64)
        component_ids = ids.copy()
        for start, end in pairwise(batches.group_bounds(tiles)):
            tile_rows = slice(start, end)
            matrix = _rescale_rows(
                list_array_to_matrix(batch["embedding"][tile_rows]).astype(np.float64)
            )
            norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
            adjacency = np.triu(
                matrix @ matrix.T / np.outer(norms, norms) >= self.threshold, 1
            )
            if tiles[start] != home_tiles[start]:
                adjacency &= home_tiles[tile_rows, None] != home_tiles[tile_rows]
            adjacency |= adjacency.T
            link_counts[tile_rows] = adjacency @ copy_counts[tile_rows]
            component_ids[tile_rows] = _min_reachable_ids(adjacency, ids[tile_rows])
        return pa.record_batch(
            {"id": ids, "component": component_ids, "links": link_counts}
        ).filter(link_counts > 0)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to prevent overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id reachable from each node, using breadth-first search in ascending id order."""
    component_ids = ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            component_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_ids


def near_duplicate_vectors(
    vectors: DataFrame,
    hyperplanes: Hyperplanes = Hyperplanes(),
    within: str | None = None,
) -> DataFrame:
    """Group rows by near-duplicate ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``n_links`` counts the other rows that match directly, ``component_id`` is the smallest ``vec_id``
    in the connected component, and ``kept`` is true if that is the row's own id. If ``within`` names a
    column, only rows with equal, non-null values in it are compared.

    Vectors that are null, empty or zero, or that contain a null or non-finite number, never match,
    and neither do vectors of different dimensions. Duplicate rows match each other.
    A null id is never used as the component id if the group has a non-null id. Empty input returns no
    rows, and other columns are ignored.
    """
    signature_udf = F.arrow_udf(
        hyperplanes.sign, "digest binary, keys array<long>, sketch array<long>"
    )
    scope = F.concat(
        F.size("embedding"),
        F.lit(":"),
        F.col(within).cast("string") if within else F.lit(""),
    )
    hashed_vectors = store(
        vectors.select(
            "vec_id",
            "embedding",
            scope.alias("scope"),
            signature_udf("embedding").alias("signature"),
        )
        .select(
            "vec_id",
            "embedding",
            "scope",
            "signature.*",
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("digest", F.expr("concat(digest, CAST(scope AS binary))"))
    )
    distinct_vectors = store(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *map(
                F.expr, ["min(vec_id) AS first", "min(row) AS id", "count(*) AS copies"]
            ),
            *(
                F.first(column).alias(column)
                for column in ("scope", "embedding", "keys", "sketch")
            ),
        )
    )
    matches = store(_compare_bucket_vectors(distinct_vectors, hyperplanes))
    groups, row_count = find_duplicate_groups(
        distinct_vectors, connected_components(matches.drop("links")), F.col("first")
    )
    link_counts = (
        matches.groupBy("id")
        .agg(F.expr("sum(links) AS links"))
        .join(distinct_vectors.select("id", "digest"), "id")
    )
    return join_lookup(
        hashed_vectors,
        groups.join(link_counts, "digest", "left"),
        ["digest"],
        row_count,
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(group_first, vec_id) AS component_id",
        "vec_id <=> coalesce(group_first, vec_id) AS kept",
    )


def _compare_bucket_vectors(
    distinct_vectors: DataFrame, hyperplanes: Hyperplanes
) -> DataFrame:
    """Compare the distinct vectors that share a bucket. Each pair is compared in only one tile, so it is counted once."""

    def fetch_payloads(requested: DataFrame, row_count: int) -> DataFrame:
        return join_lookup(distinct_vectors, requested, ["id"], row_count).selectExpr(
            *requested.columns,
            "sketch",
            "struct(embedding, copies) AS payload",
            f"1d / {_HOME_VECTORS} AS load",
        )

    memberships = distinct_vectors.selectExpr(
        "id", "sketch", "scope", "posexplode(keys) AS (table, key)"
    ).selectExpr("xxhash64(scope, table, key) AS bucket", "id", "sketch")
    candidates = Candidates.find(memberships, fetch_payloads, hyperplanes.max_distance)
    tiles = candidates.items.selectExpr("home AS tile", "id", "home", "payload.*")
    cross_block_items = candidates.visitors(
        candidates.items.withColumn("component", F.col("home"))
    )
    if cross_block_items is not None:
        tiles = tiles.unionByName(
            cross_block_items.select("tile", "id", "home", "payload.*")
        )
    return batches.map_groups(
        tiles, "tile", hyperplanes.compare, "id long, component long, links long"
    )
