"""Test isolation forest training and scoring."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.samples import make_clustered_points, collect_column, make_points_df
from tillsight.operators.forest import fit_forest, average_path_length


def test_average_path_length_matches_expected_values():
    np.testing.assert_allclose(average_path_length([1, 2, 256]), [0, 1, 10.244771])


def test_trees_are_well_formed_and_independent_of_partitioning(spark):
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(3000, 3)))
    forest = fit_forest(points_df, "point_id", trees=20)
    nodes = {
        (node["tree_no"], node["node_no"]): node for node in forest.nodes.to_pylist()
    }
    for (tree, node_no), node in nodes.items():
        assert node["node_depth"] == node_no.bit_length() - 1 and (
            node_no > 1 or node["node_size"] == 256
        )
        assert (node["split_pc"] == 0) == (
            node["node_depth"] == 8 or node["node_size"] == 1
        )
        sizes = [
            nodes[tree, child]["node_size"]
            for child in (2 * node_no, 2 * node_no + 1)
            if (tree, child) in nodes
        ]
        assert (len(sizes), sum(sizes)) == (
            (2, node["node_size"]) if node["split_pc"] else (0, 0)
        )
    refitted_forest = fit_forest(points_df.repartition(5, "pc1"), "point_id", trees=20)
    assert {
        (node["tree_no"], node["node_no"]): node
        for node in refitted_forest.nodes.to_pylist()
    } == nodes
    assert refitted_forest.offset == forest.offset


@pytest.mark.parametrize("dimensions", [1, 4])
def test_scores_match_brute_force_including_at_split_values(spark, dimensions):
    vectors = make_clustered_points(400, dimensions)
    forest = fit_forest(make_points_df(spark, vectors), "point_id", trees=130)
    splits = [
        node["split_value"]
        for node in forest.nodes.to_pylist()
        if node["node_depth"] < 2
    ][: 60 * dimensions]
    queries = np.vstack([vectors[:100], np.reshape(splits, (-1, dimensions))])
    scores = collect_column(
        forest.transform(make_points_df(spark, queries)), "raw_score"
    )
    np.testing.assert_allclose(
        scores, brute_force.forest_scores(forest.nodes.to_pylist(), queries), rtol=1e-12
    )


def test_injected_outliers_are_flagged_in_held_out_data(spark):
    rng = np.random.default_rng(0)
    forest = fit_forest(make_points_df(spark, rng.normal(size=(4000, 5))), "point_id")
    held_out = np.vstack([rng.normal(size=(2000, 5)), rng.choice([-6.0, 6.0], (20, 5))])
    is_anomaly = (
        collect_column(
            forest.transform(make_points_df(spark, held_out)), "anomaly_label"
        )
        == -1
    )
    assert is_anomaly[2000:].all() and 0.002 < is_anomaly[:2000].mean() < 0.025


@pytest.mark.parametrize("count", [0, 1, 40])
def test_identical_points_are_never_flagged(spark, count):
    points_df = make_points_df(spark, np.ones((count, 2)))
    scored_df = fit_forest(points_df, "point_id").transform(points_df)
    assert (
        scored_df.select("anomaly_score", "anomaly_label").collect()
        == [(0.0, 1)] * count
    )
