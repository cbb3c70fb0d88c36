"""Distributed connected components using iterative graph contraction.

In each pass, every task finds the components of its local edges. Each component becomes one node of a smaller
graph, linked to the other components it shares a node with. Edges are partitioned by endpoint and each component is
labelled with its minimum-hash node, so a pass removes a constant fraction of the nodes in expectation, even on a long
chain (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The number of passes is
logarithmic and their cost decreases geometrically.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return one row per `node` in the edges (`a`, `b`), with a representative node as its `component` label."""
    pass_labels, n_remaining = [], None
    while n_remaining != 0:
        # A node has one root per edge chunk it appears in, regardless of its degree.
        roots = _local_roots(
            _partition_by_endpoint(edges), len(pass_labels), chunk_size
        )
        node_roots = roots.groupBy("node").agg(
            sort_array(collect_set("root")).alias("roots")
        )
        pass_labels.append(node_roots.selectExpr("node", "roots[0] AS component"))
        edges = checkpoint(
            node_roots.selectExpr("roots[0] AS a", "explode(roots) AS b")
            .where("a != b")
            .distinct()
        )
        n_remaining = edges.count()

    labels = pass_labels.pop()
    for fine_labels in reversed(pass_labels):
        coarse_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = skew_aware_join(
            fine_labels, coarse_labels, ["component"], row_id=["node"]
        )
        labels = checkpoint(
            joined.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return labels


def _partition_by_endpoint(edges: DataFrame) -> DataFrame:
    """Send each edge to both endpoints' partitions. Rebalancing coalesces small partitions and splits skewed ones."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))").hint(
        "rebalance", "a"
    )


def _local_roots(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Find each node's root within each chunk of edges.

    Chunking depends on row arrival order, so the result is checkpointed before it is used as a shuffle key.
    """
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )

    def contract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_contract_chunk, _chunk_batches(batches, chunk_size))

    node_type = edges.schema["a"].dataType.simpleString()
    return checkpoint(
        hashed.mapInArrow(contract_chunks, f"node {node_type}, root {node_type}")
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["hash_a"].to_numpy(), edges["hash_b"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(min_component_labels(src, dst, len(nodes)))}
    )


def min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-based node id with the smallest id in its component, using union-find with path compression."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root
