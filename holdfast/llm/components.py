"""Group near-duplicates by finding the connected components of a graph of integer ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import batches
from holdfast.operators.graphs import connected_components

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with its component's smallest node, given ``src - dst`` edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _contract_edges(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in partition
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        yield {"high": nodes[roots < nodes], "low": roots[roots < nodes]}


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, returned as ``other``.

    The edges are evaluated twice, so they should be cheap to read. They are repartitioned evenly
    and contracted within each partition. Star contraction then merges components across partitions.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-edges.count() // edges_per_task))
    contracted = batches.map_partitions(
        edges.repartition(num_partitions), _contract_edges, "high long, low long"
    )
    return connected_components(contracted).toDF("node", "other")


def with_component_id(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag, true if the key is the component id or is null."""
    joined_df = df.join(roots.toDF(key, "component_id"), key, "left")
    component = F.coalesce("component_id", key)
    return joined_df.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(F.col(key))}
    )
