"""Tests for the cost of spatial searches within and across cells."""

from __future__ import annotations

import numpy as np
import pytest
from tillsight.functions.batches import Block
from tillsight.spatial import index
from tillsight.spatial.cells import CellPartitioner
from tillsight.spatial.kdtree import KdTree


def make_weighted_block(vectors: np.ndarray, max_weight: int) -> Block:
    weights = np.random.default_rng(0).choice(
        [1, min(3, max_weight), max_weight], len(vectors)
    )
    return Block(id=np.arange(len(vectors)), vector=vectors, weight=weights)


def test_only_skewed_cell_is_replicated_when_cells_outnumber_cores(spark, set_limits):
    set_limits(cell_points=16)
    num_cells = 4 * spark.sparkContext.defaultParallelism
    partitioner = CellPartitioner(
        KdTree(Block(id=np.empty(0), vector=np.empty((0, 1))), depth=0),
        shards=num_cells,
    )
    uniform_df = spark.range(64 * num_cells).selectExpr(
        "id", f"int(id % {num_cells}) AS cell"
    )
    skewed_df = spark.range(1000).selectExpr("-1 - id", "0")
    _, extra_replicas = partitioner.store(
        uniform_df.union(skewed_df).selectExpr("*", "true AS visiting")
    )
    assert extra_replicas[0] >= 10 and not extra_replicas[1:].any()
