"""A median-split k-d tree, used to partition a table into cells and a cell into cache-sized leaves."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tillsight.functions.batches import Block

# Maps query rows, a node and the rows' squared distances to its bounding box to a mask of rows that must visit it.
TraversalPredicate = Callable[[np.ndarray, int, np.ndarray], np.ndarray]

# Relative margin on bounds, far above any floating-point error, so that pruning never drops a valid pair.
TOLERANCE = 1e-11


def group_rows(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with its row indices, in ascending order of value."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]), strict=False)


class KdTree:
    """A complete binary tree of bounding boxes, in which node k has children 2k and 2k + 1.

    Each node is split at the median of a sample, with ties broken by ``id``. Leaves therefore stay
    balanced even if many points share a coordinate value.
    """

    def __init__(self, sample: Block, depth: int) -> None:
        self.depth, self.leaves = depth, 2**depth
        self.axis = np.zeros(self.leaves, dtype=np.int64)
        self.cut, self.cut_id = np.zeros(self.leaves), np.zeros(
            self.leaves, dtype=np.int64
        )
        self.high = np.full((2 * self.leaves, sample.vector.shape[1]), np.inf)
        self.low = -self.high
        rows_by_node = {1: np.arange(len(sample))}
        for node in range(1, self.leaves):
            rows = rows_by_node.pop(node)
            vectors = sample.vector[rows]
            axis = np.abs(vectors - vectors.mean(axis=0)).sum(axis=0).argmax()
            rows = rows[np.lexsort((sample.id[rows], vectors[:, axis]))]
            left, right = 2 * node, 2 * node + 1
            rows_by_node[left], rows_by_node[right] = (
                rows[: len(rows) // 2],
                rows[len(rows) // 2 :],
            )
            median = rows_by_node[left][-1]
            self.axis[node], self.cut[node], self.cut_id[node] = (
                axis,
                sample.vector[median, axis],
                sample.id[median],
            )
            self.low[left : right + 1], self.high[left : right + 1] = (
                self.low[node],
                self.high[node],
            )
            self.high[left, axis] = self.low[right, axis] = self.cut[node]

    def locate(self, points: Block) -> np.ndarray:
        """Return the leaf node of each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            value = points.vector[rows, self.axis[nodes]]
            threshold = self.cut[nodes]
            nodes = 2 * nodes + (
                (value > threshold)
                | ((value == threshold) & (points.id > self.cut_id[nodes]))
            )
        return nodes

    def per_node(self, leaf_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate per-leaf values bottom-up into a value for every node."""
        values = np.concatenate([leaf_values, leaf_values])
        for level_start in (2**level for level in reversed(range(self.depth))):
            children = values[2 * level_start : 4 * level_start]
            values[level_start : 2 * level_start] = combine(
                children[::2], children[1::2]
            )
        return values

    def visit(
        self, queries: Block, should_visit: TraversalPredicate
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaf nodes with the query rows that visit them; each (leaf, row) pair occurs at most once.

        A query visits its own leaf first and then moves outward. Traversal is lazy, so a caller
        that tightens ``should_visit`` as it finds neighbours prunes the more distant leaves.
        """
        query_leaves = self.locate(queries)
        columns = np.ascontiguousarray(queries.vector.T)
        for start_nodes in (
            query_leaves,
            *((query_leaves >> height) ^ 1 for height in range(self.depth)),
        ):
            stack = list(group_rows(start_nodes))
            while stack:
                node, rows = stack.pop()
                offsets = columns.take(rows, axis=1)
                offsets -= np.minimum(
                    np.maximum(offsets, self.low[node, :, None]),
                    self.high[node, :, None],
                )
                rows = rows[
                    should_visit(
                        rows,
                        node,
                        np.einsum("ij,ij->j", offsets, offsets) * (1 - TOLERANCE),
                    )
                ]
                if rows.size and node >= self.leaves:
                    yield node, rows
                elif rows.size:
                    stack += [(2 * node, rows), (2 * node + 1, rows)]
