"""Brute-force reference implementations using full distance matrices. A point's id is its row index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def distance_matrix(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    right = left if right is None else right
    return np.sqrt(
        sum(np.square(a[:, None] - b) for a, b in zip(left.T, right.T, strict=True))
    )


def neighbors(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    distances = distance_matrix(vectors)
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, kind="stable")[:, : min(k, len(vectors) - 1)]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def local_outlier_factors(vectors: np.ndarray, k: int = 20) -> np.ndarray:
    nearest, distances = neighbors(vectors, k)
    density = 1 / (np.maximum(distances, distances[nearest, -1]).mean(axis=1) + 1e-10)
    return density[nearest].mean(axis=1) / density


def dbscan(
    vectors: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = distance_matrix(vectors) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    return expand_dbscan_clusters(adjacency, is_core), is_core


def expand_dbscan_clusters(adjacency: np.ndarray, is_core: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            labels[start], frontier = labels.max() + 1, [start]
            while frontier:
                reached = np.flatnonzero(adjacency[frontier.pop()] & (labels < 0))
                labels[reached] = labels[start]
                frontier.extend(reached[is_core[reached]])
    return labels


def ward_merges(
    vectors: np.ndarray, groups: np.ndarray | None = None
) -> list[tuple[int, int, int, float]]:
    """Return (source id, target id, merged size, cost) for each Ward merge, merging the lowest-cost pair first."""
    groups = first_occurrence_indices(vectors) if groups is None else groups
    cluster_ids, sizes = np.unique(groups, return_counts=True)
    means = np.array(
        [vectors[groups == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    is_active = np.ones(len(cluster_ids), dtype=bool)
    merges = []

    def compute_merge_costs(row: int) -> np.ndarray:
        costs = (
            sizes[row]
            * sizes
            / (sizes[row] + sizes)
            * sum(np.square(means - means[row]).T)
        )
        return np.where(is_active & (cluster_ids != cluster_ids[row]), costs, np.inf)

    costs = np.array([compute_merge_costs(row) for row in range(len(cluster_ids))])
    for _ in cluster_ids[1:]:
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        merges.append(
            (
                int(cluster_ids[b]),
                int(cluster_ids[a]),
                int(sizes[a] + sizes[b]),
                float(costs[a, b]),
            )
        )
        means[a] = (means[a] * sizes[a] + means[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a], is_active[b] = sizes[a] + sizes[b], False
        costs[b] = costs[:, b] = np.inf
        costs[a] = costs[:, a] = compute_merge_costs(a)
    return merges


def ward_labels(
    vectors: np.ndarray, n_clusters: int, groups: np.ndarray | None = None
) -> np.ndarray:
    cluster_ids = first_occurrence_indices(vectors) if groups is None else groups.copy()
    merges = ward_merges(vectors, cluster_ids)
    for source_id, target_id, _, _ in merges[: max(0, len(merges) + 1 - n_clusters)]:
        cluster_ids[cluster_ids == source_id] = target_id
    return np.unique(cluster_ids, return_inverse=True)[1]


def first_occurrence_indices(vectors: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def cluster_means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_ss(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        vectors[labels == label].var(axis=0).sum() * np.sum(labels == label)
        for label in np.unique(labels)
    )


def reassignment_gain(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Return the relative drop in within-cluster sum of squares from reassigning points to their nearest centroid."""
    reassigned_ss = np.square(
        distance_matrix(vectors, cluster_means(vectors, labels)).min(axis=1)
    ).sum()
    return 1 - reassigned_ss / within_ss(vectors, labels)


def run_lloyd(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    for n_iter in range(1, 301):
        labels = distance_matrix(vectors, centroids).argmin(axis=1)
        prev_centroids = centroids
        centroids = centroids.copy()
        centroids[np.unique(labels)] = cluster_means(vectors, labels)
        if (
            np.square(centroids - prev_centroids).sum()
            <= 1e-4 * vectors.var(axis=0).mean()
        ):
            break
    return centroids, n_iter


def silhouette_scores(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    sums = distance_matrix(vectors) @ membership
    sizes = membership.sum(axis=0)
    cluster_size = membership @ sizes
    intra = sums[membership] / np.maximum(cluster_size - 1, 1)
    inter = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        cluster_size > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0,
    )


def davies_bouldin(vectors: np.ndarray, labels: np.ndarray) -> float:
    means = cluster_means(vectors, labels)
    membership = labels[:, None] == np.unique(labels)
    scatter = (distance_matrix(vectors, means) * membership).sum(
        axis=0
    ) / membership.sum(axis=0)
    separation = distance_matrix(means)
    return (
        ((scatter[:, None] + scatter) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )


def calinski_harabasz(vectors: np.ndarray, labels: np.ndarray) -> float:
    n_points = len(vectors)
    n_clusters = len(np.unique(labels))
    wcss = within_ss(vectors, labels)
    return (
        (vectors.var(axis=0).sum() * n_points - wcss)
        / (n_clusters - 1)
        / (wcss / (n_points - n_clusters))
    )


def standardise(matrix: np.ndarray) -> np.ndarray:
    matrix = np.where(np.isfinite(matrix), matrix, np.nan)
    imputed = np.where(np.isnan(matrix), np.nanmedian(matrix, axis=0), matrix)
    return (imputed - imputed.mean(axis=0)) / np.where(
        np.ptp(imputed, axis=0) > 0, imputed.std(axis=0), np.inf
    )


def principal_axes(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run PCA via SVD; return all explained variance ratios and, as columns, the axes explaining 95% of variance."""
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    ratios = np.square(singular_values) / np.square(singular_values).sum()
    top_axes = axes[: np.searchsorted(np.cumsum(ratios), 0.95) + 1]
    return (
        ratios,
        np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in top_axes]).T,
    )


def forest_scores(nodes: list[dict], vectors: np.ndarray) -> np.ndarray:
    """Compute raw isolation forest scores by traversing every tree."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    roots = [node for node in nodes if node["node_no"] == 1]

    def average_path_length(size: int) -> float:
        return (
            size - 1
            if size <= 2
            else 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size
        )

    def path_length(node: dict, vector: np.ndarray) -> float:
        while node["split_pc"]:
            goes_right = vector[node["split_pc"] - 1] > node["split_value"]
            node = nodes_by_key[node["tree_no"], 2 * node["node_no"] + int(goes_right)]
        return node["node_depth"] + average_path_length(node["node_size"])

    path_lengths = np.array(
        [np.mean([path_length(root, vector) for root in roots]) for vector in vectors]
    )
    return -(2 ** (-path_lengths / average_path_length(roots[0]["node_size"])))


def segment_names(line_items: pd.DataFrame, labels: np.ndarray) -> dict[int, str]:
    medians = (
        line_items[["total_price", "purchase_frequency", "weekend_purchase_ratio"]]
        .groupby(labels)
        .median()
        .round(2)
    )
    high = medians.quantile(0.8)
    low = medians.quantile(0.2)
    tags = pd.DataFrame(
        {
            "High Spend": medians.total_price > high.total_price,
            "Low Spend": medians.total_price < low.total_price,
            "Frequent": medians.purchase_frequency > high.purchase_frequency,
            "Occasional": medians.purchase_frequency < low.purchase_frequency,
            "Weekend": medians.weekend_purchase_ratio > 0.5,
        }
    )
    return {
        label: f"{' '.join(row.index[row]) or 'Standard / Typical'} Buyers"
        for label, row in tags.iterrows()
    }
