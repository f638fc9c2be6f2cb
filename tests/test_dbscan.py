"""Test the connected components algorithm used by DBSCAN."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force
from tillsight.operators.components import connected_components
from tillsight.runtime import create_local_dataframe
from tillsight.spatial import index


def test_connected_components_on_graph_too_large_for_one_task(spark, set_limits):
    set_limits(broadcast_bytes=0, group_rows=50)
    node_ids = np.random.default_rng(0).permutation(400).tolist()
    chain = node_ids[:200]
    star = node_ids[200:320]
    pairs = node_ids[320:380]
    isolated = node_ids[380:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *((node, node) for node in isolated),
    ]
    edges += zip(pairs[::2], pairs[1::2], strict=True)
    adjacency = np.zeros((400, 400), dtype=bool)
    adjacency[tuple(np.array(edges).T)] = True
    expected = brute_force.expand_dbscan_clusters(
        adjacency | adjacency.T, np.ones(400, dtype=bool)
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert sorted(components_df.collect()) == list(enumerate(expected))
