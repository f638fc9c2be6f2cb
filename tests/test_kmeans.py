"""Tests for k-means fitting, centroid refresh and cluster assignment."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.samples import (
    make_clustered_points,
    collect_column,
    make_lattice_points,
    make_points_df,
)
from tillsight.operators import kmeans
from tillsight.operators.kmeans import (
    Centroids,
    fit_kmeans,
    fit_kmeans_models,
    refresh_kmeans,
)


@pytest.mark.parametrize("count", [4, 200], ids=["generated code", "matrix product"])
def test_assign_breaks_ties_by_lowest_cluster_id(spark, count):
    vectors = make_lattice_points()
    positions = make_lattice_points(count, seed=1)
    centroids = Centroids(("pc1", "pc2", "pc3"), 10 * np.arange(count), positions)
    assigned_df = centroids.assign(make_points_df(spark, vectors), distance="distance")
    distances = brute_force.distance_matrix(vectors, positions)
    assert list(collect_column(assigned_df, "cluster_id")) == list(
        10 * distances.argmin(axis=1)
    )
    assert list(collect_column(assigned_df, "distance")) == list(distances.min(axis=1))


def test_fit_converges_and_is_independent_of_partitioning(spark):
    vectors = make_clustered_points(6000)
    points_df = make_points_df(spark, vectors)
    fits = fit_kmeans_models(points_df, "point_id", [2, 5, 9])
    for num_clusters, fit in fits.items():
        labels = brute_force.distance_matrix(vectors, fit.centroids.positions).argmin(
            axis=1
        )
        assert (
            list(fit.counts) == list(np.bincount(labels))
            and len(fit.counts) == num_clusters
            and fit.counts.all()
        )
        assert brute_force.reassignment_gain(vectors, labels) <= 0.001
        assert brute_force.within_ss(vectors, labels) >= 0.999 * fit.inertia
    repartitioned_fit = fit_kmeans(points_df.repartition(3, "pc2"), "point_id", 5)
    np.testing.assert_allclose(
        repartitioned_fit.centroids.positions, fits[5].centroids.positions, atol=1e-12
    )


@pytest.mark.parametrize("values", [[], [0.1] * 7, [0.1, 0.7, 0.1, 0.3] * 9], ids=len)
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, values):
    fit = fit_kmeans(make_points_df(spark, values), "point_id")
    assert (
        fit.centroids.positions.ravel().tolist() == sorted(set(values))
        and fit.inertia == 0
    )


def test_large_input_of_identical_points_forms_one_cluster(spark):
    points_df = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "id AS point_id", "0.1D AS pc1", "0.7D AS pc2"
    )
    assert list(fit_kmeans(points_df, "point_id").counts) == [300_000]


def test_skewed_input_leaves_no_empty_clusters(spark):
    values = [0.0] * 30_000 + [1e9, 1.0, 2.0, 3.0]
    assert sorted(fit_kmeans(make_points_df(spark, values), "point_id").counts) == [
        1,
        1,
        1,
        1,
        30_000,
    ]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="has not settled"):
        fit_kmeans(make_points_df(spark, make_clustered_points()), "point_id")


def test_refresh_preserves_cluster_ids_and_empty_cluster_centroid(spark):
    vectors = make_clustered_points(300, dimensions=2)
    initial = np.array([[0.0, 0.0], [1.0, 1.0], [900.0, 900.0]])
    fit, iterations = refresh_kmeans(
        make_points_df(spark, vectors),
        Centroids(("pc1", "pc2"), np.array([3, 5, 8]), initial),
    )
    expected_positions, expected_iterations = brute_force.run_lloyd(vectors, initial)
    np.testing.assert_allclose(fit.centroids.positions, expected_positions)
    assert iterations == expected_iterations and list(fit.centroids.ids) == [3, 5, 8]
    assert (fit.counts[2], fit.inertias[2]) == (0, 0)
