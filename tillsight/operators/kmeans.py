"""K-means segmentation: fitting, warm-start refresh and cluster assignment.

Every pass scans all points and shuffles only per-cluster sums. Initialisation is k-means|| (Bahmani et al.,
2012) with hashes in place of random numbers, so unlike MLlib's it does not depend on the partitioning.
Scans dominate the cost, so models with different numbers of clusters are fitted in the same passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.batches import sum_over_batches, to_matrix
from tillsight.functions.columns import with_costly_columns
from tillsight.functions.sql_text import double, quoted, squared_distance
from tillsight.operators.sampling import sample_exact, uniform_hash
from tillsight.runtime import create_local_dataframe
from tillsight.schema import SEED, get_embedding_columns, require_columns
from tillsight.spatial.index import distance_tile, squared_distances, sparse_nonzero
from tillsight.spatial.kdtree import TOLERANCE

NUM_CLUSTERS = 5
MAX_PASSES = 300
# A fit has converged once another pass would lower its inertia by less than this fraction.
INERTIA_TOLERANCE = 5e-4
# A refresh stops once the total squared centroid shift is below this fraction of the mean coordinate variance.
MOVE_TOLERANCE = 1e-4

# Each seeding round samples one candidate per cluster, but at least this many in total.
CANDIDATES_PER_ROUND = 64
SEEDING_ROUNDS = 3
# Above this many centroid coordinates, a matrix product is faster than generated code.
MAX_INLINE_TERMS = 128


def find_nearest_centroid(
    vectors: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and squared distance. Ties go to the lowest index."""
    lower_bounds = distance_tile(vectors, positions, TOLERANCE)
    nearest = lower_bounds.argmin(axis=1)
    min_sq_dist = squared_distances(vectors, positions[nearest])
    rows, candidates = sparse_nonzero(lower_bounds <= min_sq_dist[:, None])
    for candidate in np.unique(candidates[candidates != nearest[rows]]):
        row_idx = rows[candidates == candidate]
        sq_dist = squared_distances(vectors[row_idx], positions[candidate])
        is_better = (sq_dist < min_sq_dist[row_idx]) | (
            (sq_dist == min_sq_dist[row_idx]) & (candidate < nearest[row_idx])
        )
        nearest[row_idx[is_better]], min_sq_dist[row_idx[is_better]] = (
            candidate,
            sq_dist[is_better],
        )
    return nearest, min_sq_dist


@dataclass(frozen=True)
class Centroids:
    """Cluster ids in ascending order, with their centroid positions in the feature space of ``columns``."""

    columns: tuple[str, ...]
    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def numbered(cls, columns: Sequence[str], positions: np.ndarray) -> Centroids:
        """Sort the positions lexicographically and assign cluster ids starting from 0."""
        return cls(
            tuple(columns),
            np.arange(len(positions)),
            positions[np.lexsort(positions.T[::-1])],
        )

    def moved_to(self, positions: np.ndarray) -> Centroids:
        return Centroids(self.columns, self.ids, positions)

    def assign(
        self, points: DataFrame, label: str = "cluster_id", distance: str | None = None
    ) -> DataFrame:
        """Add the id of the nearest centroid and, optionally, the distance to it. Ties go to the lowest id."""
        require_columns(points.columns, self.columns, "the points")
        if len(self.ids) > 1 and self.positions.size <= MAX_INLINE_TERMS:
            candidates_sql = ", ".join(
                f"({squared_distance(map(quoted, self.columns), map(double, position))} AS squared, {cluster_id}L AS id)"
                for cluster_id, position in zip(self.ids, self.positions, strict=True)
            )
            with_nearest = with_costly_columns(
                points, {"_nearest": f"least({candidates_sql})"}
            )
        else:
            with_nearest = points.withColumn(
                "_nearest", self._nearest_by_matrix_product()
            )
        new_columns = {label: F.expr("_nearest.id")} | (
            {distance: F.expr("sqrt(_nearest.squared)")} if distance else {}
        )
        return with_nearest.withColumns(new_columns).drop("_nearest")

    def _nearest_by_matrix_product(self) -> Column:
        def find_nearest(*columns: pa.Array) -> pa.Array:
            indices, sq_dist = find_nearest_centroid(to_matrix(columns), self.positions)
            return pa.StructArray.from_arrays(
                [sq_dist, self.ids[indices]], ["squared", "id"]
            )

        # Marked non-deterministic only to stop Spark from evaluating it twice when the result is filtered or joined on.
        nearest_udf = F.arrow_udf(
            find_nearest, "squared double, id long"
        ).asNondeterministic()
        return nearest_udf(*(F.col(name).cast("double") for name in self.columns))


def assign_clusters_per_model(
    points: DataFrame, models: Sequence[Centroids]
) -> DataFrame:
    """Return one row per point and model, with the model's ``cluster_count`` and the assigned ``cluster_id``."""

    def predict_labels(*columns: pa.Array) -> pa.Array:
        vectors = to_matrix(columns)
        labels = np.column_stack(
            [
                model.ids[find_nearest_centroid(vectors, model.positions)[0]]
                for model in models
            ]
        )
        return pa.FixedSizeListArray.from_arrays(labels.ravel(), len(models)).cast(
            pa.list_(pa.int64())
        )

    labels = F.arrow_udf(predict_labels, "array<long>")(
        *(F.col(name).cast("double") for name in models[0].columns)
    )
    cluster_counts = F.lit([len(model.ids) for model in models])
    exploded = points.select(
        "*", F.posexplode(labels).alias("cluster_count", "cluster_id")
    )
    return exploded.withColumn("cluster_count", F.get(cluster_counts, "cluster_count"))


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster point counts, inertias and means from one Lloyd pass."""

    centroids: Centroids
    counts: np.ndarray
    inertias: np.ndarray
    means: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            self.centroids.ids,
            self.centroids.positions.tolist(),
            self.counts,
            self.inertias,
            strict=True,
        )
        return create_local_dataframe(
            spark,
            rows,
            "cluster_id long, centroid array<double>, point_count long, inertia double",
        )


def _cluster_sums(
    vectors: np.ndarray, positions: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return the total weight, inertia and summed offsets of the vectors assigned to each centroid."""
    nearest, sq_dist = find_nearest_centroid(vectors, positions)
    terms = (np.ones(len(vectors)), sq_dist, *(vectors - positions[nearest]).T)
    return np.column_stack(
        [np.bincount(nearest, term * weights, len(positions)) for term in terms]
    )


def _update_centroids(positions: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return updated centroid positions from the cluster sums. Empty clusters keep their position."""
    return positions + sums[:, 2:] / np.where(sums[:, :1] > 0, sums[:, :1], 1)


def compute_cluster_stats(
    points: DataFrame, models: Sequence[Centroids]
) -> list[ClusterStats]:
    """Run one Lloyd pass over all points for any number of models that share a feature space."""
    columns = models[0].columns
    cluster_counts = [len(model.ids) for model in models]
    totals = sum_over_batches(
        points,
        columns,
        lambda vectors: np.vstack(
            [_cluster_sums(vectors, model.positions) for model in models]
        ),
        (sum(cluster_counts), 2 + len(columns)),
    )
    return [
        ClusterStats(
            model,
            sums[:, 0].astype(np.int64),
            sums[:, 1],
            _update_centroids(model.positions, sums),
        )
        for model, sums in zip(
            models, np.split(totals, np.cumsum(cluster_counts)[:-1]), strict=True
        )
    ]


def fit_kmeans(
    points: DataFrame,
    key: str,
    clusters: int = NUM_CLUSTERS,
    columns: Sequence[str] | None = None,
    seed: int = SEED,
    tolerance: float = INERTIA_TOLERANCE,
) -> ClusterStats:
    """Fit ``clusters`` non-empty clusters to materialised points, or one per distinct point if there are fewer."""
    return fit_kmeans_models(points, key, [clusters], columns, seed, tolerance)[
        clusters
    ]


def fit_kmeans_models(
    points: DataFrame,
    key: str,
    cluster_counts: Sequence[int],
    columns: Sequence[str] | None = None,
    seed: int = SEED,
    tolerance: float = INERTIA_TOLERANCE,
) -> dict[int, ClusterStats]:
    """Fit a model for each of ``cluster_counts`` in shared passes. Raise ``RuntimeError`` if any fails to converge."""
    columns = list(columns or get_embedding_columns(points))
    means, weights = _seed_candidates(
        points, key, columns, max(CANDIDATES_PER_ROUND, *cluster_counts), seed
    )
    if not len(means):
        empty_stats = ClusterStats(
            Centroids.numbered(columns, means),
            np.zeros(0, dtype=np.int64),
            np.zeros(0),
            means,
        )
        return dict.fromkeys(cluster_counts, empty_stats)

    active_models = {
        k: Centroids.numbered(columns, _init_centroids(means, weights, k, seed))
        for k in cluster_counts
    }
    stats_by_k: dict[int, ClusterStats] = {}
    # For models with no empty clusters: the next pass is kept only if its inertia is below this threshold.
    inertia_thresholds: dict[int, float] = {}
    for _ in range(MAX_PASSES):
        for k, stats in zip(
            list(active_models),
            compute_cluster_stats(points, list(active_models.values())),
            strict=True,
        ):
            if stats.inertia >= inertia_thresholds.pop(k, np.inf):
                del active_models[k]
                continue
            nonempty_means = stats.means[stats.counts > 0]
            new_seeds = _farthest_points(points, stats, k - len(nonempty_means))
            stats_by_k[k], active_models[k] = stats, Centroids.numbered(
                columns, np.vstack([nonempty_means, new_seeds])
            )
            if stats.counts.all() and not len(new_seeds):
                inertia_thresholds[k] = (1 - tolerance) * stats.inertia
        if not active_models:
            return stats_by_k
    raise RuntimeError(
        f"k-means with {min(active_models)} clusters has not settled after {MAX_PASSES} passes"
    )


def refresh_kmeans(points: DataFrame, centroids: Centroids) -> tuple[ClusterStats, int]:
    """Warm-start Lloyd's algorithm from saved centroids, so that cluster ids stay stable.

    Returns the final cluster statistics and the number of iterations.
    """
    (stats,) = compute_cluster_stats(points, [centroids])
    shift_threshold = MOVE_TOLERANCE * _mean_variance(stats)
    for iteration in range(1, MAX_PASSES + 1):
        sq_shift = np.square(stats.means - stats.centroids.positions).sum()
        (stats,) = compute_cluster_stats(points, [centroids.moved_to(stats.means)])
        if sq_shift <= shift_threshold:
            return stats, iteration
    return stats, MAX_PASSES


def _mean_variance(stats: ClusterStats) -> float:
    """Return the mean population variance of the coordinates, as within-cluster plus between-cluster variance."""
    num_points = max(stats.counts.sum(), 1)
    within = stats.inertia - stats.counts @ squared_distances(
        stats.means, stats.centroids.positions
    )
    between = stats.counts @ squared_distances(
        stats.means, stats.counts @ stats.means / num_points
    )
    return (max(within, 0) + between) / (num_points * len(stats.centroids.columns))


def _farthest_points(
    points: DataFrame, stats: ClusterStats, max_points: int
) -> np.ndarray:
    """Return up to ``max_points`` distinct points farthest from their nearest centroid, to reseed empty clusters."""
    columns = stats.centroids.columns
    if max_points == 0 or stats.inertia == 0:
        return np.empty((0, len(columns)))
    candidates = (
        stats.centroids.assign(points.select(*columns), "_cluster", "_distance")
        .where("_distance > 0")
        .distinct()
    )
    return to_matrix(
        candidates.orderBy(F.desc("_distance"), *columns)
        .limit(max_points)
        .select(*columns)
        .toArrow()
        .columns
    )


def _seed_candidates(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    samples_per_round: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centroids with k-means|| and return the means and sizes of their clusters.

    The first round samples uniformly. Later rounds weight each point by its squared distance to
    the nearest existing candidate, so that small, distant clusters are found. A final pass
    assigns every point to its nearest candidate.
    """
    sample = (
        sample_exact(points, key, samples_per_round, seed).select(*columns).toArrow()
    )
    if not len(sample):
        return np.empty((0, len(columns))), np.empty(0)
    candidates = np.unique(to_matrix(sample.columns).astype(float), axis=0)
    for round_no in range(1, SEEDING_ROUNDS):
        with_distance = Centroids.numbered(columns, candidates).assign(
            points.select(key, *columns), "_nearby", "_distance"
        )
        # Taking the smallest exponential sort keys samples without replacement, weighted by squared distance.
        sort_key = F.sqrt(-F.log1p(-uniform_hash(key, seed + round_no))) / F.col(
            "_distance"
        )
        sample = (
            with_distance.where("_distance > 0")
            .orderBy(sort_key, key)
            .limit(samples_per_round)
            .select(*columns)
            .toArrow()
        )
        candidates = np.unique(
            np.vstack([candidates, to_matrix(sample.columns)]), axis=0
        )
    (stats,) = compute_cluster_stats(points, [Centroids.numbered(columns, candidates)])
    return stats.means, stats.counts.astype(float)


def _init_centroids(
    means: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Reduce the weighted candidates to ``k`` using the best of a few k-means++ runs (Arthur and Vassilvitskii, 2007)."""
    rng, runs = np.random.default_rng([seed, k]), []
    for _ in range(max(1, 32 // max(k, 8))):
        selected = []
        sampling_weights = weights
        min_sq_dist = np.inf
        while len(selected) < k and sampling_weights.any():
            selected.append(
                means[
                    rng.choice(len(means), p=sampling_weights / sampling_weights.sum())
                ]
            )
            min_sq_dist = np.minimum(
                min_sq_dist, squared_distances(means, selected[-1])
            )
            sampling_weights = weights * min_sq_dist
        positions, inertia = np.array(selected), np.inf
        while (sums := _cluster_sums(means, positions, weights))[
            :, 1
        ].sum() < inertia * (1 - INERTIA_TOLERANCE / 10):
            positions = _update_centroids(positions, sums)
            inertia = sums[:, 1].sum()
        runs.append((inertia, positions))
    return min(runs, key=lambda run: run[0])[1]
