"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is roughly logarithmic in the longest path, and the edge count never grows.
Each task first contracts bounded chunks of edges into stars locally, so few iterations remain.
Every step is materialised as a table to keep the query planning cost constant.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dueline.operators.ordered import get_max_group_rows
from dueline.operators.rows import broadcast_if_small
from dueline.workspace import store, store_and_measure


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``edge_list`` has two non-null columns of the same type. The smallest node itself has no row.
    """
    # Orient every edge from the larger node to the smaller one.
    edges = edge_list.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    edges, metrics = store_and_measure(edges, rows=F.count("*"))
    chunk_size = get_max_group_rows(edge_list.sparkSession)
    num_chunks = max(1, math.ceil(metrics["rows"] / chunk_size))
    edges = store(_contract_to_local_stars(edges.coalesce(num_chunks), chunk_size))
    while num_chunks > 1 and not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _contract_to_local_stars(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of edges with a star forest that has the same connected components."""

    def build_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(table["node"].chunks + table["other"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in table.columns]
        )
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "other": nodes.take(root[non_roots])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield build_stars(chunk)
                chunk = []
        if chunk:
            yield build_stars(chunk)

    return edges.mapInArrow(contract_partition, ", ".join(map(" ".join, edges.dtypes)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined = edges.join(broadcast_if_small(min_neighbours), "other", "left")
    return joined.selectExpr("node", "coalesce(least, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    # Use an aggregate and a join, which Spark can split; a window would skew on high-degree nodes.
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = edges.join(broadcast_if_small(min_neighbours), "node")
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    violation_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
