"""Connected components by iterative graph contraction.

Each task runs union-find on its edges and emits every node's local root. A node with multiple
roots produces edges between them, which form the much smaller graph for the next iteration.
Root priority is randomized in each iteration, so even a long chain loses a constant fraction of
its nodes each time, and the number of iterations is logarithmic (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from reelstream.sources.files import WorkFolder
from reelstream.sources.tables import replace_table_with_count, replace_table

Batches = Iterator[pa.RecordBatch]

# Nodes whose degree exceeds edges_per_task divided by this value are salted.
_HUBS_PER_TASK = 8


def connected_components(
    edges: DataFrame, *, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)`` as ``(node, component)``.

    ``component`` is an arbitrary node in the component. Isolated nodes need a self-loop. Each task
    buffers at most about ``edges_per_task`` edges at a time. Every iteration is checkpointed to
    the shared folder, so losing an executor recomputes only part of one iteration.
    """
    work_dir = WorkFolder(edges.sparkSession, "components")
    levels: list[DataFrame] = []
    while True:
        depth = len(levels)
        local_roots = edges.mapInArrow(
            _make_local_root_finder(depth, edges_per_task), "node bigint, root bigint"
        )
        roots = replace_table(local_roots, work_dir.path, f"roots-{depth}")
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(min_roots)
        root_edges = (
            roots.join(min_roots, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("a"), col("component").alias("b"))
            .distinct()
        )
        root_edges, num_edges = replace_table_with_count(
            root_edges, work_dir.path, f"ties-{depth}"
        )
        if not num_edges:
            break
        edges = _partition_edges_by_node(root_edges, num_edges, edges_per_task)

    labels = levels.pop()
    for level_labels in reversed(levels):
        parent_labels = labels.toDF("component", "merged")
        labels = level_labels.join(parent_labels, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _partition_edges_by_node(
    edges: DataFrame, num_edges: int, edges_per_task: int
) -> DataFrame:
    """Co-locate each node's edges so its neighbours merge locally, salting high-degree nodes."""
    if num_edges <= edges_per_task:
        return edges.coalesce(1)
    symmetric_edges = edges.union(edges.select("b", "a"))
    hub_degree = max(edges_per_task // _HUBS_PER_TASK, 2)
    hubs = symmetric_edges.groupBy("a").count().filter(col("count") > hub_degree)
    salt = pmod(xxhash64("b"), F.ceil(col("count") / hub_degree))
    return (
        symmetric_edges.join(hubs, "a", "left")
        .repartition(ceil(2 * num_edges / edges_per_task), "a", salt)
        .select("a", "b")
        .sortWithinPartitions("a")
    )


def _make_local_root_finder(
    seed: int, edges_per_task: int
) -> Callable[[Batches], Batches]:
    """Build the per-partition union-find as a closure, so workers don't need this package."""

    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        order = np.random.default_rng(seed).permutation(len(nodes))
        a, b = np.split(np.argsort(order)[node_indices], 2)
        root = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        return pa.record_batch({"node": nodes[order], "root": nodes[order[root]]})

    def find_roots(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_task:
                yield union_find(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield union_find(buffer)

    return find_roots
