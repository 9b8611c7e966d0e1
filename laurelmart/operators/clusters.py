"""Connected components of nodes that share keys, directly or transitively.

Edges are contracted until each component is a star rooted at its minimum node, following Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves the longest
path, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.operators.joins import lookup_join
from laurelmart.scratch import stage

# Edges contracted per chunk, which bounds a task's memory at about 150 MB.
LINKS_AT_ONCE = 2**20


def link_by_shared_key(
    members: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build an edge from each node to the minimum node with the same key: n - 1 edges for n nodes."""
    roots = (
        members.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("high"))
        .filter(F.col("low") < F.col("high"))
        .drop("high")
    )
    edges = lookup_join(members, roots, keys).select(
        F.col(node_col).alias("high"), "low"
    )
    return edges.filter(F.col("low") < F.col("high"))


def label_clusters(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the component's minimum node) and ``cluster_size`` to distinct ``nodes``.

    ``edges`` has the BIGINT columns ``high`` and ``low``. An isolated node forms a cluster of size one.
    """
    star_edges = _contract_edges(edges)
    while not _is_star_forest(star_edges):
        star_edges = _contract_edges(_shortcut_edges(star_edges))

    sizes = star_edges.groupBy("low").agg((F.count("*") + 1).alias("cluster_size"))
    members = lookup_join(star_edges, sizes, ["low"]).unionByName(
        sizes.withColumn("high", F.col("low"))
    )
    return nodes.join(
        members.withColumnsRenamed({"high": node_col, "low": "cluster_id"}),
        node_col,
        "left",
    ).withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", node_col),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, repartition by node, and contract again.

    The first pass leaves one edge per node per chunk, so a high-degree node cannot skew the second.
    """

    def contract_to_stars(edge_arrays: list[np.ndarray]) -> np.ndarray:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays, buffered_count = [], 0
        for batch in batches:
            edge_arrays.append(
                np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
            )
            buffered_count += batch.num_rows
            if buffered_count >= LINKS_AT_ONCE:
                # The last node may have more edges in later batches, so carry its edge over to the next chunk.
                star_edges = contract_to_stars(edge_arrays)
                carry_mask = star_edges[0] == edge_arrays[-1][0, -1]
                yield pa.record_batch(list(star_edges[:, ~carry_mask]), ["high", "low"])
                edge_arrays = [star_edges[:, carry_mask]]
                buffered_count = 0
        if edge_arrays:
            yield pa.record_batch(list(contract_to_stars(edge_arrays)), ["high", "low"])

    edge_schema = "high bigint, low bigint"
    by_node = (
        edges.mapInArrow(contract_partition, edge_schema)
        .repartition("high")
        .sortWithinPartitions("high")
    )
    return stage(by_node.mapInArrow(contract_partition, edge_schema))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbor, if lower (pointer jumping)."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, parents, ["low"], "left").select(
        "high", F.coalesce("lower", "low").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every high endpoint appears in exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("is_high")
    )
    return degrees.filter(F.col("is_high") & (F.col("links") > 1)).isEmpty()
