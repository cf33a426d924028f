"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm.corpus import materialize

LINKS_SCHEMA = "id long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `id` in `edges` (id, other) to its `component`, the smallest reachable id.

    Component roots are omitted from the result. Each iteration runs union-find within every batch,
    leaving a node with one parent per batch regardless of its degree. It then links each node's
    other parents to its smallest parent and applies path halving.
    """
    while True:
        # Sort so that a retried task forms the same batches and emits the same edges.
        sorted_edges = edges.sortWithinPartitions("id", "other")
        edges_by_id = sorted_edges.mapInArrow(
            _union_find_batches, LINKS_SCHEMA
        ).groupBy("id")
        forest = materialize(
            edges_by_id.agg(
                F.min("other").alias("parent"), F.collect_set("other").alias("parents")
            )
        )
        ancestors = forest.select(
            F.col("id").alias("parent"), F.col("parent").alias("grandparent")
        )
        joined = forest.join(ancestors, "parent", "left")
        is_forest = forest.filter(F.size("parents") > 1).isEmpty()
        if is_forest and joined.filter(F.col("grandparent").isNotNull()).isEmpty():
            return forest.select("id", F.col("parent").alias("component"))
        edges = joined.select(
            F.explode(F.array_append("parents", F.col("id"))).alias("id"),
            F.coalesce("grandparent", "parent").alias("other"),
        )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a `connected_components` result with materialized `edges` between its components."""
    if edges.isEmpty():
        return components
    merges = connected_components(edges)
    joined = components.join(merges.toDF("component", "merged"), "component", "left")
    return joined.select(
        "id", F.coalesce("merged", "component").alias("component")
    ).union(merges)


def union_find(ids: np.ndarray, other_ids: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest that links each non-root node to the smallest in its component."""
    nodes, edges = np.unique(np.concatenate((ids, other_ids)), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"id": nodes[is_child], "other": nodes[root[is_child]]})


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield union_find(batch["id"].to_numpy(), batch["other"].to_numpy())
