"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges into partitions of bounded size, and every task computes
components locally. A node that appears in several partitions yields edges between its local
components; these edges form the next, smaller graph. Map feature IDs tend to be spatially clustered,
so the first iteration removes most edges, and the iteration count does not depend on path length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbsight.operators.frames import aggregate, join_summary
from curbsight.session import register_pickle_by_value
from curbsight.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to the minimum node ID in its ``component``."""
    mappings: list[DataFrame] = []
    while True:
        edges, edge_count = materialize_with_count(
            edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").where("a != b")
        )
        num_partitions = max(1, math.ceil(edge_count / edges_per_task))
        # Orient edges by a hash that is reseeded each iteration, so a constant fraction of the nodes has
        # all its edges in one partition. Partitioning on both endpoints splits up high-degree nodes.
        a_hash_is_lower = f"xxhash64(a, {len(mappings)}) < xxhash64(b, {len(mappings)})"
        oriented = edges.selectExpr(
            f"IF({a_hash_is_lower}, a, b) AS a", f"IF({a_hash_is_lower}, b, a) AS b"
        )
        partitioned = (
            oriented.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        roots = materialize(
            partitioned.mapInArrow(
                _find_local_components, "node bigint, component bigint"
            )
        )
        if num_partitions == 1:
            break
        mappings.append(materialize(aggregate(roots, ["node"], a="min(component)")))
        edges = (
            roots.join(mappings[-1], "node")
            .selectExpr("a", "component AS b")
            .distinct()
        )
    for mapping in reversed(mappings):
        joined = mapping.join(roots.withColumnRenamed("node", "a"), "a", "left")
        roots = materialize(
            joined.selectExpr("node", "coalesce(component, a) AS component")
        )
    return roots


def link_by_shared_key(df: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Build edges from each ``gid`` to the minimum ``gid`` with the same ``shared`` key, avoiding all pairs."""
    group_min_ids = aggregate(df, shared, a="min(gid)", highest="max(gid)").where(
        "a < highest"
    )
    return join_summary(df, group_min_ids, shared).selectExpr("a", "gid AS b")


def with_component(
    df: DataFrame, edges: DataFrame, output_col: str, node: str = "gid"
) -> DataFrame:
    """Add ``output_col``, the minimum node ID reachable from each row's ``node``, including itself."""
    components = connected_components(edges).withColumnRenamed("node", node)
    return df.join(components, node, "left").selectExpr(
        *df.columns, f"coalesce(component, {node}) AS {output_col}"
    )


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Update ``roots`` by vectorized union-find over ``endpoints``, which has one edge per column.

    Attaches higher roots to lower ones and compresses paths until both endpoints of every edge share a root.
    """
    while True:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return roots
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
