"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is contracted into its hub, the member of its neighbourhood with the lowest hash. This
shrinks any graph by a constant factor, including long chains, so after a few iterations the
remaining graph fits in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import Lookup
from tillsight.operators.ranking import add_row_numbers
from tillsight.runtime import checkpoint, checkpoint_with_count
from tillsight.session import Limits


def union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every element points to its set's minimum."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent[:] = grandparent


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for an edge list with two integer columns.

    Components are numbered from 0 in order of their smallest node id. Only nodes that appear in an
    edge are returned, so add a self-loop for each isolated node.
    """
    max_rows = Limits.of(edges.sparkSession).group_rows
    edges, num_edges = checkpoint_with_count(edges.toDF("node", "other"))
    hub_mappings = []
    while num_edges > max_rows:
        hubs = Lookup(_choose_hubs(edges, len(hub_mappings)), "node", matches="degree")
        for _ in ("node", "other"):
            edges = hubs.attach(edges, "other").selectExpr(
                "other AS node", "hub AS other"
            )
        contracted = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges, num_edges = checkpoint_with_count(
            contracted.where("node < other").distinct()
        )
        hub_mappings.append(hubs.table.select("node", "hub"))

    labels = edges.coalesce(1).mapInArrow(
        _label_components, "node long, component long"
    )
    if not hub_mappings:
        return labels

    # Nodes whose hub has no remaining edges form a complete component, identified by (step, hub).
    labels = labels.selectExpr(
        "node", f"struct({len(hub_mappings)} AS step, component AS name) AS label"
    )
    for step, mapping in reversed(list(enumerate(hub_mappings))):
        hubs = (
            mapping.groupBy("hub")
            .count()
            .join(labels.withColumnRenamed("node", "hub"), "hub", "left")
        )
        hubs = hubs.withColumn(
            "label", F.expr(f"coalesce(label, struct({step} AS step, hub AS name))")
        )
        labels = (
            Lookup(hubs, "hub", matches="count").attach(mapping, "node").drop("hub")
        )
    labels = checkpoint(labels)
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    component_ids = Lookup(
        add_row_numbers(component_stats, "first", "component"), "label", matches="size"
    )
    return component_ids.attach(labels, "node").select("node", "component")


def forest_components(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, for a forest with one (node, parent) row per node.

    A parent must have a lower id than its children, and a root is its own parent. Each iteration keeps
    only the parent nodes and links each to its grandparent. This halves every path length, and leaves
    only a small fraction of the nodes when the branching factor is high.
    """
    max_rows = Limits.of(edges.sparkSession).group_rows
    edges, num_nodes = checkpoint_with_count(edges.toDF("node", "parent"))
    levels = []
    while num_nodes > max_rows:
        child_counts = edges.groupBy("parent").count()
        parents = Lookup(
            child_counts.join(edges.toDF("parent", "above"), "parent"),
            "parent",
            matches="count",
        )
        # If every node is a parent, only roots remain.
        if parents.rows == num_nodes:
            break
        parent_nodes = parents.table.selectExpr(
            "parent AS node", "above AS parent", "count AS children"
        )
        levels.append((edges, parent_nodes.drop("parent")))
        edges, num_nodes = checkpoint_with_count(
            parents.attach(parent_nodes, "node").selectExpr("node", "above AS parent")
        )

    labels = connected_components(edges)
    for edges, parent_nodes in reversed(levels):
        parent_labels = Lookup(
            parent_nodes.join(labels, "node").withColumnRenamed("node", "parent"),
            "parent",
            matches="children",
        )
        labels = parent_labels.attach(edges, "node").drop("parent")
    return labels


def _choose_hubs(edges: DataFrame, step: int) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    candidate_hub = f"if(xxhash64({step}, other) < xxhash64({step}, node), other, node)"
    return symmetric_edges.groupBy("node").agg(
        F.expr(f"min_by({candidate_hub}, xxhash64({step}, {candidate_hub})) AS hub"),
        F.count("*").alias("degree"),
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        parent = np.arange(len(nodes))
        union_sets(parent, *endpoints)
        yield pa.record_batch(
            {"node": nodes, "component": np.unique(parent, return_inverse=True)[1]}
        )
