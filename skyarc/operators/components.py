"""Connected components for graphs of any size and topology.

The algorithm alternates the large-star step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014)
with partition-local contraction of bounded chunks of edges, which subsumes their small-star step. The number of
iterations is logarithmic in the longest path length, and no task has to buffer all edges of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import task_rows
from skyarc.plans.staging import Staged, stage_step


def connected_components(edges: DataFrame) -> Staged:
    """Label each node with its ``component``, the smallest node connected to it.

    ``edges`` must have two non-null columns of the same orderable type. The result, ``node, component``, omits the
    root node of each component. Converges in one iteration if partitions are small and no component spans partitions.
    """
    src_col, dst_col = edges.columns
    pointers = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS component",
    )
    pointers = pointers.filter("node != component")
    for step in count():
        stars = stage_step(step, _contract_partitions(pointers))
        if _has_converged(stars.frame):
            break
        pointers = (
            _shortcut_pointers(stars.frame)
            .repartition("node")
            .sortWithinPartitions("node")
        )
    return stars


def with_component(df: DataFrame, components: Staged, node_col: str) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``, defaulting to the node itself."""
    labels = components.lookup.withColumnsRenamed(
        {"node": node_col, "component": "_component"}
    )
    return df.join(labels, node_col, "left").selectExpr(
        *df.columns, f"coalesce(_component, {node_col}) AS component"
    )


def _shortcut_pointers(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to the smallest parent of its target (pointer jumping)."""
    min_parents = aggregate_by(
        pointers, ["node"], onward="min(component)"
    ).withColumnRenamed("node", "component")
    # Repartitioning the aggregated side lets adaptive query execution split the skewed partition of a high-degree node.
    redirected = pointers.join(
        min_parents.repartition("onward", "component"), "component", "left"
    )
    return redirected.selectExpr("node", "coalesce(onward, component) AS component")


def _has_converged(pointers: DataFrame) -> bool:
    """Return whether every node has at most one parent and no node is both a parent and a child."""
    endpoints = pointers.selectExpr(
        "inline(array(struct(node, 1 AS points), struct(component AS node, 0 AS points)))"
    )
    node_stats = aggregate_by(
        endpoints, ["node"], roles="count(1)", points="max(points)"
    )
    return node_stats.filter("points = 1 AND roles > 1").isEmpty()


def _contract_partitions(pointers: DataFrame) -> DataFrame:
    """Contract each bounded chunk of a partition's edges into star graphs with the same connectivity."""
    max_rows = task_rows(pointers.sparkSession)

    # These functions are nested so that they are pickled by value and executors do not need this package installed.
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                stars = contract_edges(pa.Table.from_batches(buffer))
                # In sorted input the last node's edges may continue in the next chunk, so carry its pointer over.
                yield stars[:-1]
                buffer = [stars[-1:]]
        if buffer:
            yield contract_edges(pa.Table.from_batches(buffer))

    def contract_edges(table: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in table.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        has_parent = root != np.arange(len(nodes))
        return pa.record_batch(
            [nodes[has_parent], nodes[root[has_parent]]], schema=table.schema
        )

    return pointers.mapInArrow(contract_batches, pointers.schema)
