"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalies."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.functions.batches import Block, to_matrix
from tillsight.functions.display import anomaly_label
from tillsight.functions.sql_text import double
from tillsight.operators.sampling import sample_with_rank
from tillsight.operators.thresholds import CONTAMINATION, compute_exact_threshold
from tillsight.runtime import cached
from tillsight.schema import (
    DOUBLE,
    INT,
    LONG,
    SEED,
    component_names,
    require_columns,
    struct,
)
from tillsight.spatial.cells import as_vectors
from tillsight.spatial.kdtree import group_rows

NUM_TREES = 100
POINTS_PER_TREE = 256

# The root is node 1 and node k has children 2k and 2k + 1. Leaves have ``split_pc`` set to 0.
NODES_SCHEMA = struct(
    tree_no=LONG,
    node_no=LONG,
    node_depth=INT,
    node_size=INT,
    split_pc=INT,
    split_value=DOUBLE,
)

_TREES_PER_TABLE = 128
_SCORING_ROWS = 512


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the mean path length of a random tree on ``size`` points, used to estimate the depth below a leaf."""
    size = np.asarray(size, dtype=float)
    estimate = (
        2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size
    )
    return np.where(size > 2, estimate, size - 1)


@dataclass(frozen=True)
class Forest:
    """Fitted isolation forest: the nodes of all trees and the raw score threshold below which a point is an anomaly."""

    nodes: pa.Table
    offset: float = 0.0

    def transform(self, points: DataFrame) -> DataFrame:
        """Add ``mean_path``, ``raw_score``, ``anomaly_score`` (negative for anomalies) and ``anomaly_label``.

        Scoring is a narrow transformation: only the coordinates are sent to Python, and there is no shuffle.
        """
        nodes = Block.from_arrow(
            self.nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        )
        columns = component_names(nodes.split_pc.max(initial=1))
        require_columns(points.columns, columns, "the points")

        def compute_mean_paths(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            trees, tree_rank = np.unique(nodes.tree_no, return_inverse=True)
            tables = [
                _LeafTable(nodes[rows], len(columns))
                for _, rows in group_rows(tree_rank // _TREES_PER_TABLE)
            ]
            for batch in batches:
                vectors = to_matrix(batch if len(columns) > 1 else [batch])
                yield pa.array(
                    sum(table.total_paths(vectors) for table in tables) / len(trees)
                )

        # Marked non-deterministic only to stop Spark from evaluating the UDF twice when filtering on the score.
        mean_path_udf = F.arrow_udf(compute_mean_paths, DOUBLE).asNondeterministic()
        expected_path_length = float(
            average_path_length(nodes.node_size.max(initial=1))
        )
        raw_score = (
            f"-pow(2D, -mean_path / {double(expected_path_length)})"
            if expected_path_length
            else "-0.5D"
        )
        with_mean_path = points.withColumn(
            "mean_path", mean_path_udf(*(F.expr(f"double({name})") for name in columns))
        )
        return self.judge(with_mean_path.withColumn("raw_score", F.expr(raw_score)))

    def judge(self, scored: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``anomaly_label`` based on the existing ``raw_score`` column."""
        with_anomaly_score = scored.withColumn(
            "anomaly_score", F.expr(f"raw_score - {double(self.offset)}")
        )
        return with_anomaly_score.withColumn(
            "anomaly_label", anomaly_label(F.expr("anomaly_score < 0"))
        )


class _LeafTable:
    """Bitmask index that finds a point's leaf in many trees without traversal (based on Lucchese et al., 2015).

    Each leaf is an axis-aligned box and is assigned one bit. For each dimension, a lookup table maps a value's
    interval to a bitmask of the boxes containing it. ANDing the masks across dimensions leaves one bit per tree.
    """

    def __init__(self, nodes: Block, dimensions: int) -> None:
        keys = (nodes.tree_no << 32) + nodes.node_no
        parents = np.searchsorted(keys, keys - nodes.node_no + nodes.node_no // 2)
        high = np.full((len(nodes), dimensions), np.inf)
        low = -high
        for _, rows in list(group_rows(nodes.node_depth))[1:]:
            parent_nodes = nodes[parents[rows]]
            is_left = nodes.node_no[rows] % 2 == 0
            low[rows], high[rows] = low[parents[rows]], high[parents[rows]]
            np.minimum.at(
                high,
                (rows[is_left], parent_nodes.split_pc[is_left] - 1),
                parent_nodes.split_value[is_left],
            )
            np.maximum.at(
                low,
                (rows[~is_left], parent_nodes.split_pc[~is_left] - 1),
                parent_nodes.split_value[~is_left],
            )

        leaves = nodes.with_columns(low=low, high=high)[nodes.split_pc == 0]
        bit = (
            np.arange(len(leaves)) - np.searchsorted(leaves.tree_no, leaves.tree_no)
        ) % 64
        word = np.cumsum(bit == 0) - 1
        # Each 64-bit word belongs to one tree, so at most one bit remains set; column 64 handles the all-zero case.
        self.paths = np.zeros((word[-1] + 1, 65))
        self.paths[word, bit] = leaves.node_depth + average_path_length(
            leaves.node_size
        )

        self.cuts, self.admitted = [], []
        for axis in range(dimensions):
            split_values = np.unique(nodes.split_value[nodes.split_pc == axis + 1])
            start = np.searchsorted(split_values, leaves.low[:, axis], side="right")
            stop = np.maximum(
                start, np.searchsorted(split_values, leaves.high[:, axis]) + 1
            )
            toggles = np.zeros(
                (len(split_values) + 2, len(self.paths)), dtype=np.uint64
            )
            for interval in (start, stop):
                np.bitwise_xor.at(
                    toggles, (interval, word), np.uint64(1) << bit.astype(np.uint64)
                )
            self.cuts.append(split_values)
            self.admitted.append(np.bitwise_xor.accumulate(toggles))

    def total_paths(self, vectors: np.ndarray) -> np.ndarray:
        totals = np.empty(len(vectors))
        word_starts = 65 * np.arange(len(self.paths))
        intervals = [
            np.searchsorted(split_values, values)
            for split_values, values in zip(self.cuts, vectors.T, strict=True)
        ]
        for start in range(0, len(vectors), _SCORING_ROWS):
            rows = slice(start, start + _SCORING_ROWS)
            words = self.admitted[0].take(intervals[0][rows], axis=0)
            for leaf_masks, interval in zip(
                self.admitted[1:], intervals[1:], strict=True
            ):
                words &= leaf_masks.take(interval[rows], axis=0)
            totals[rows] = self.paths.take(
                word_starts + np.bitwise_count(words - np.uint64(1))
            ).sum(axis=1)
        return totals


def fit_forest(
    points: DataFrame,
    key: str,
    trees: int = NUM_TREES,
    points_per_tree: int = POINTS_PER_TREE,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> Forest:
    """Fit the forest on materialised points and set the offset to flag a ``contamination`` fraction of them."""
    forest = grow_forest(points, key, trees, points_per_tree, seed)
    with cached(forest.transform(points).select("raw_score")) as scores:
        return replace(
            forest, offset=compute_exact_threshold(scores, "raw_score", contamination)
        )


def grow_forest(
    points: DataFrame,
    key: str,
    trees: int = NUM_TREES,
    points_per_tree: int = POINTS_PER_TREE,
    seed: int = SEED,
) -> Forest:
    """Build the trees on materialised points. Callers that persist the raw scores can derive the offset from them.

    Each tree samples its own row indices from the full dataset. The distinct indices are then mapped to
    the rows of one uniform sample, so all trees share a single scan while their subsamples stay independent.
    """
    spark = points.sparkSession
    vectors = as_vectors(points, key)
    num_points = vectors.count()
    rng = np.random.default_rng(seed)
    subsample_size = min(points_per_tree, num_points)
    sampled_indices, sample_ranks = np.unique(
        [rng.choice(num_points, subsample_size, replace=False) for _ in range(trees)],
        return_inverse=True,
    )
    assignments = spark.createDataFrame(
        pa.table(
            {
                "tree_no": np.arange(trees).repeat(subsample_size),
                "place": sample_ranks.ravel() + 1,
            }
        )
    )
    sample = sample_with_rank(vectors, "id", len(sampled_indices), seed, num_points)
    arrow_schema = to_arrow_schema(NODES_SCHEMA)

    def fit_tree(group: pa.Table) -> pa.Table:
        tree_no = group["tree_no"][0].as_py()
        subsample = Block.from_arrow(group).vector
        nodes = _grow_tree(
            subsample,
            math.ceil(math.log2(subsample_size)),
            np.random.default_rng([seed, tree_no + 1]),
        )
        return pa.table(
            list(zip(*((tree_no, *node) for node in nodes), strict=True)),
            schema=arrow_schema,
        )

    num_partitions = min(trees, spark.sparkContext.defaultParallelism)
    subsamples = (
        sample.join(F.broadcast(assignments), "place")
        .select("tree_no", "vector")
        .repartition(num_partitions, "tree_no")
    )
    return Forest(
        subsamples.groupBy("tree_no").applyInArrow(fit_tree, NODES_SCHEMA).toArrow()
    )


def _grow_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator, node_no: int = 1
) -> Iterator[tuple]:
    depth = node_no.bit_length() - 1
    low, high = points.min(axis=0), points.max(axis=0)
    varying_axes = np.flatnonzero(low < high)
    if depth == max_depth or not varying_axes.size:
        yield node_no, depth, len(points), 0, 0.0
        return
    axis = varying_axes[rng.integers(varying_axes.size)]
    split_value = min(
        rng.uniform(low[axis], high[axis]), np.nextafter(high[axis], low[axis])
    )
    yield node_no, depth, len(points), int(axis) + 1, float(split_value)
    left_mask = points[:, axis] <= split_value
    yield from _grow_tree(points[left_mask], max_depth, rng, 2 * node_no)
    yield from _grow_tree(points[~left_mask], max_depth, rng, 2 * node_no + 1)
