"""Test SimHash fingerprints, vantage-point search and near-duplicate groups against brute force."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import sort_rows, edge_case_rows, prose
from tillsight.llm.hamming_join import find_close_pairs, find_spanning_edges
from tillsight.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillsight.llm.vantage_tree import VantageTree, field_width


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels, (left, right) = np.arange(num_nodes), edges
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels


def all_close_pairs(points, max_distance):
    return np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_distance)


def make_clustered_fingerprints(count, seed):
    """Generate distinct fingerprints, with about a third around one centre and the rest chained or isolated."""
    rng, points = Random(seed), [0]
    while len(points) < count:
        base = rng.choice([points[0], points[-1], rng.getrandbits(64)])
        points.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(points, np.uint64))


def expected_groups(docs):
    fingerprints = np.array([simhash(text) for _, text in docs], np.uint64)
    labels = components(len(docs), all_close_pairs(fingerprints, 4))
    groups = [
        [key for (key, _), other in zip(docs, labels, strict=True) if other == label]
        for label in labels
    ]
    min_doc_ids = [
        min((key for key in group if key is not None), default=None) for group in groups
    ]
    return list(
        zip(
            (key for key, _ in docs),
            fingerprints.view(np.int64).tolist(),
            min_doc_ids,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "leaf_size, width, reach",
    [(4, 1, 4), (8, 7, 4), (1, 31, 3), (16, 64, 6), (8, 5, 0)],
)
def test_tree_search_matches_brute_force(leaf_size, width, reach):
    points = make_clustered_fingerprints(1500, width)
    visits = VantageTree(points, leaf_size, width).overlaps(points, reach)
    actual = np.sort(
        np.hstack(list(find_close_pairs(points, points, visits, reach))), axis=0
    )
    expected = np.sort(all_close_pairs(points, reach), axis=0)
    np.testing.assert_array_equal(
        np.unique(actual, axis=1), np.unique(expected, axis=1)
    )


def test_deep_tree_finds_near_duplicates_regardless_of_flipped_bit_positions():
    rng = Random(2)
    originals = [rng.getrandbits(64) for _ in range(20_000)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 4)) for value in originals
    ]
    points = np.array(originals + near_duplicates, np.uint64)
    visits = VantageTree(points, 48, field_width(len(points), 48)).overlaps(points, 4)
    left, right = np.sort(
        np.hstack(list(find_close_pairs(points, points, visits, 4))), axis=0
    )
    assert len(np.unique(left[right - left == len(originals)])) == len(originals)


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64))
    tree = VantageTree(points, 12, field_width(len(points), 12))
    num_visits = sum(
        len(rows) for _, rows, _ in tree.visit(points[::100], 4, np.zeros(300, np.int8))
    )
    assert num_visits < 0.1 * 300 * len(tree.leaves)


def test_spanning_edges_preserve_connected_components_across_shards(table, set_limits):
    set_limits(cell_points=100)
    points = make_clustered_fingerprints(3000, 1)
    fingerprints_df = table(
        [(value,) for value in points.view(np.int64).tolist()], "fingerprint long"
    )
    edges = np.array(
        find_spanning_edges(fingerprints_df, len(points), 4).collect()
    ).view(np.uint64)
    pairs = all_close_pairs(points, 4)
    actual = components(len(points), np.searchsorted(points, edges.T))
    np.testing.assert_array_equal(actual, components(len(points), pairs))
    assert len(edges) < len(pairs[0]) / 4


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0, "group_rows": 25, "cell_points": 10}]
)
def test_groups_match_brute_force_with_many_duplicates(table, set_limits, limits):
    set_limits(**limits)
    rng = Random(4)
    originals = [
        prose(rng, num_words) for num_words in (1, 2, 3, 4, 5, 150, 300, 300, 600)
    ]
    texts = [originals[-1].replace("a", "A")] * 100 + originals
    texts += [
        f"{rng.choice(originals)} {prose(rng, rng.randint(1, 8))}" for _ in range(200)
    ]
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))
    expected = expected_groups(docs)
    assert sort_rows(near_duplicate_groups(table(docs)).collect()) == sort_rows(
        expected
    )
    min_ids = {min_id for _, _, min_id in expected}
    assert sort_rows(drop_near_duplicates(table(docs)).collect()) == sort_rows(
        doc for doc in docs if doc[0] in min_ids
    )


def test_deduplication_handles_edge_case_rows_and_empty_input(table, odd_docs):
    assert sort_rows(near_duplicate_groups(odd_docs).collect()) == sort_rows(
        expected_groups(edge_case_rows())
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()[i] for i in (0, 3, 5, 6, 8, 9)
    )
    assert (
        near_duplicate_groups(table([])).collect()
        == drop_near_duplicates(table([])).collect()
        == []
    )
