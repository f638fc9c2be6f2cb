"""Tests for nearest-neighbour search and its spatial partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.samples import make_clustered_points, make_lattice_points, make_points_df
from tillsight.functions.batches import Block
from tillsight.spatial import cells
from tillsight.spatial.index import PointIndex, euclidean_cost
from tillsight.spatial.regions import MAX_REPLICAS, RegionPartitioner


@settings(max_examples=15, deadline=None)
@given(
    st.integers(0, 1000), st.integers(1, 25), st.sampled_from([0.0, 1e9]), st.booleans()
)
def test_knn_search_within_cell_matches_brute_force(seed, k, offset, with_ties):
    vectors = (
        make_lattice_points(1500, seed=seed)
        if with_ties
        else make_clustered_points(1500, seed=seed)
    ) + offset
    points = Block(
        id=np.arange(len(vectors)), vector=vectors, weight=np.ones(len(vectors))
    )
    distances, neighbors = PointIndex(points).nearest(
        points, k, np.full(len(points), np.inf), euclidean_cost
    )
    expected_neighbors, expected_distances = brute_force.neighbors(vectors, k)
    assert (neighbors == expected_neighbors).all() and (
        distances == expected_distances
    ).all()


def test_cells_are_balanced_when_most_points_are_duplicates(spark, set_limits):
    set_limits(cell_points=500)
    vectors = np.vstack([np.zeros((3000, 4)), make_clustered_points(1000)])
    points_df = cells.as_vectors(make_points_df(spark, vectors), "point_id").selectExpr(
        "*", "1L AS weight"
    )
    sizes = [
        size
        for _, size in cells.CellPartitioner.fit(points_df, len(vectors))
        .place(points_df)
        .groupBy("cell")
        .count()
        .collect()
    ]
    assert len(sizes) >= 8 and max(sizes) < 750


def test_region_partitioner_splits_large_dense_cluster(spark, set_limits):
    set_limits(cell_points=1000)
    vectors = np.random.default_rng(0).normal(size=(60_000, 3))
    vectors[:20_000] *= 1e-3
    points_df = cells.as_vectors(make_points_df(spark, vectors), "point_id").selectExpr(
        "*", "1L AS weight"
    )
    assigned = Block.from_arrow(
        RegionPartitioner.fit(points_df, len(vectors))
        .place(points_df, overlap=0.3)
        .toArrow()
    )
    assert sorted(assigned.id[assigned.at_home]) == list(range(len(vectors)))
    assert (
        np.bincount(assigned.id).max() <= MAX_REPLICAS
        and np.bincount(assigned.cell).max() < 8000
    )
