"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import store, store_and_aggregate
from tierline.operators.joins import join_lookup
from tierline.session import TASK_ROWS


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` to its ``component``, the smallest ID reachable from it.

    ``edges`` is an undirected edge list with two ID columns. The smallest node of each component is
    omitted from the result. Duplicate edges are allowed; self-loops and edges with a null are ignored.

    Each edge is directed from its larger to its smaller endpoint. A node has converged if it has only
    incoming edges, or just one outgoing edge; in duplicate groups nearly all nodes start that way. Each
    iteration assigns the remaining nodes a smaller parent by merging as many of their edges as fit in a
    task, then relabels all endpoints with these parents (connect, shortcut and alter; Liu and Tarjan,
    2019). Even if no task can merge anything, a path of n nodes takes about log n iterations.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("id"),
        F.least(src_col, dst_col).alias("component"),
    )
    edges = store(directed_edges.filter("id > component").distinct())
    while True:
        unconverged, edge_count = store_and_aggregate(
            _find_unconverged_nodes(edges), "sum(outgoing)"
        )
        if not edge_count:
            return edges
        num_partitions = -(-edge_count // TASK_ROWS.of(edges.sparkSession))
        active_edges = join_lookup(
            edges, unconverged, ["id"], edge_count, "semi"
        ).repartition(num_partitions)
        roots = active_edges.mapInArrow(_find_local_roots, "id long, component long")
        parents = store(roots.groupBy("id").agg(F.expr("min(component) AS component")))
        edges = store(
            _relabel_edges(edges.unionByName(parents), parents, 2 * edge_count)
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("stack(2, id, true, component, false) AS (id, goes_out)")
        .groupBy("id")
        .agg(F.expr("count_if(goes_out) AS outgoing"), F.expr("count(*) AS ends"))
        .filter("outgoing > 0 AND ends > 1")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the components within one partition, by hooking roots onto smaller ones and pointer jumping."""
    edges = np.concatenate(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch({"id": nodes, "component": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _relabel_edges(
    edges: DataFrame, parents: DataFrame, max_parent_rows: int
) -> DataFrame:
    for endpoint in ("id", "component"):
        edges = join_lookup(
            edges,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            [endpoint],
            max_parent_rows,
            "left",
        )
    return (
        # Keep the edge from each node to its own parent so the node stays in the graph.
        edges.selectExpr(
            "if(id_parent < component, id_parent, id) AS a",
            "coalesce(component_parent, component) AS b",
        )
        .filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS component")
        .distinct()
    )


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a unique ``id``. An isolated node is its own component."""
    return nodes.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def find_duplicate_groups(
    contents: DataFrame, components: DataFrame, sort_key: Column
) -> tuple[DataFrame, int]:
    """Return the distinct contents that are duplicated or connected to another, along with their row count.

    ``contents`` has one row per ``digest``, with its node ``id`` and its number of ``copies``. The
    result has ``digest``, ``copies`` and ``group_first``, the minimum ``sort_key`` in the component.
    """
    nodes = components.unionByName(
        components.selectExpr("component AS id", "component").distinct()
    )
    members, row_count = store_and_aggregate(
        contents.join(nodes, "id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "digest",
            "copies",
            F.coalesce("component", "id").alias("component"),
            sort_key.alias("first"),
        )
    )
    groups = members.groupBy("component").agg(
        F.expr("min(first) AS group_first"), F.expr("count(*) AS members")
    )
    labelled_members = join_lookup(
        members, groups, ["component"], row_count, key_rows="members"
    )
    return store(labelled_members.select("digest", "copies", "group_first")), row_count
