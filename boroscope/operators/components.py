"""Connected components of a graph of any size and diameter.

Edges are partitioned into task-sized blocks, and each task computes the local components of its
block. Nodes shared between blocks link those local components, giving a smaller graph with the
same connectivity. Partitioning follows a random ranking of the nodes, as in the local
contraction of Łącki, Mirrokni and Włodarczyk (2018), so even a long chain shrinks by a constant
factor at every level.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, xxhash64

from boroscope.operators.columns import named_struct
from boroscope.workspace import (
    materialize,
    materialize_with_metrics,
    pickle_module_by_value,
)

EDGES_PER_TASK = 1_000_000

pickle_module_by_value(__name__)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges`` (bigint ``a`` and ``b``).

    The component ID is one of the component's node IDs; which one is unspecified.
    """
    return _contract_graph(edges, edges_per_task, level=0)


def _contract_graph(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    endpoints = [
        named_struct(rank=xxhash64(col, lit(level)), node=F.col(col)) for col in "ab"
    ]
    low = least(*endpoints)
    high = greatest(*endpoints)
    ranked, metrics = materialize_with_metrics(
        edges.select(low["rank"], low["node"], high["node"]).toDF(
            "rank", "low", "high"
        ),
        edges=count("*"),
    )
    num_blocks = max(1, math.ceil(metrics["edges"] / edges_per_task))
    partitioned = (
        ranked.repartitionByRange(num_blocks, "high", "low")
        if num_blocks > 1
        else ranked.coalesce(1)
    )
    local_roots = materialize(
        partitioned.mapInArrow(
            partial(_merge_blocks, edges_per_task=edges_per_task),
            "node bigint, root bigint",
        )
    )
    if num_blocks == 1:
        return local_roots.withColumnRenamed("root", "component")

    parents = local_roots.groupBy("node").agg(F.min("root").alias("parent"))
    contracted_edges = (
        local_roots.join(parents, "node")
        .filter(F.col("root") != F.col("parent"))
        .select(F.col("root").alias("a"), F.col("parent").alias("b"))
        .distinct()
    )
    components = _contract_graph(
        contracted_edges, edges_per_task, level + 1
    ).withColumnRenamed("node", "parent")
    return materialize(
        parents.join(components, "parent", "left").select(
            "node", coalesce("component", "parent").alias("component")
        )
    )


def _merge_blocks(
    batches: Iterator[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's local components, splitting an oversized partition into blocks."""
    block, num_edges = [], 0
    for batch in batches:
        block.append(batch)
        num_edges += batch.num_rows
        if num_edges > 2 * edges_per_task:
            yield _merge_block(pa.Table.from_batches(block))
            block, num_edges = [], 0
    if num_edges:
        yield _merge_block(pa.Table.from_batches(block))


def _merge_block(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a block to the lowest-ranked node of its local component."""
    rank_order = np.argsort(edges["rank"].to_numpy())
    endpoints = np.concatenate(
        [edges[col].to_numpy()[rank_order] for col in ("low", "high")]
    )
    encoded = pa.array(endpoints).dictionary_encode()
    nodes = encoded.dictionary.to_numpy()
    left, right = np.split(encoded.indices.to_numpy(), 2)
    roots = union_components(np.arange(len(nodes), dtype=left.dtype), left, right)
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply edges to an in-memory union-find array and return the updated roots.

    ``roots`` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
