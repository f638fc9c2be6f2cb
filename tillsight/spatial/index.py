"""Exact neighbour searches over the points of one cell, run within a single task.

A matrix product prunes most pairs; the remaining distances are computed directly. Results are
therefore independent of how the points were partitioned, even for ties and at the boundary of a radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

from tillsight.functions.batches import Block
from tillsight.spatial.kdtree import TOLERANCE, TraversalPredicate, KdTree, group_rows

# Maps a squared distance and two weights to the squared cost to minimise; non-decreasing in every argument.
# It must have the form squared / (scale(left_weight) + scale(right_weight)).
CostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

LEAF_POINTS = 512
SAMPLE_PER_LEAF = 32
TILE_ROWS = 1024
# Pairs per prefilter batch and per matrix product; the products are small enough to fit in the CPU cache.
SCREEN_ENTRIES, PRODUCT_ENTRIES = 2**19, 2**16
# Below this many queries per leaf, traversing the tree costs more than it saves.
QUERIES_PER_LEAF = 32
# Computing this many exact distances costs about as much as tightening the bound first.
EXTRA_MATCHES = 40
# A search prunes superseded candidates once it has buffered more than this many per result slot.
CANDIDATES_PER_SLOT = 3


def euclidean_cost(
    squared: np.ndarray, left_weight: np.ndarray, right_weight: np.ndarray
) -> np.ndarray:
    """Return the squared distance unchanged, for an unweighted nearest-neighbour search."""
    return squared


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared distances, summed in coordinate order: symmetric, 0 for equal points, and identical to SQL's."""
    offsets = left - right
    return sum(np.square(offsets, out=offsets).T).T


def distance_tile(
    left: np.ndarray, right: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    """All squared distances between two sets of points as one matrix product; lower bounds with ``slack``."""
    return np.matmul(*distance_factors(left, right, tolerance))


def distance_factors(
    left: np.ndarray, right: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two matrices whose product is :func:`distance_tile`."""
    left, right = left - right[0], right - right[0]
    left_norms, right_norms = (
        (1 - tolerance) * np.einsum("ij,ij->i", side, side) for side in (left, right)
    )
    left = np.column_stack([left, left_norms, np.ones(len(left))])
    return left, np.column_stack([-2 * right, np.ones(len(right)), right_norms]).T


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to ``np.nonzero`` for a matrix, but several times faster on a sparse mask."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


class _LeafPrefilter:
    """Checks the cost of every query-member pair in a leaf against a bound, using one float32 matrix product.

    A cost is within the bound if the squared distance is at most the bound times the sum of the two scales.
    The test is linear in both scales, so a low-weight member does not loosen it for other members.
    """

    def __init__(self, vectors: np.ndarray, scales: np.ndarray) -> None:
        sample = np.sort(vectors[:: 1 + len(vectors) // SAMPLE_PER_LEAF], axis=0)
        self.vectors = vectors
        self.centre = sample[len(sample) // 2]
        offsets = vectors - self.centre
        norms = np.einsum("ij,ij->i", offsets, offsets)
        self.extent = norms.max() or 1.0
        # Twice the worst-case rounding error of the terms and their sum.
        self.slack = (vectors.shape[1] + 8) * 2.0**-22
        self.terms = np.ones((vectors.shape[1] + 3, len(vectors)), np.float32)
        self.terms[:-3] = offsets.T * (-2 / math.sqrt(self.extent))
        self.terms[-2], self.terms[-1] = norms / self.extent * (1 - self.slack), scales

    def matches(
        self, vectors: np.ndarray, scales: np.ndarray, bound: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, member) indices of every pair that may be within the query's ``bound``."""
        terms, normaliser = self._query_terms(vectors)
        threshold = np.minimum(bound / normaliser * (1 + self.slack), 1e25)
        terms[:, -3], terms[:, -1] = (
            terms[:, -3] * (1 - self.slack) - threshold * scales - 1e-30,
            -threshold,
        )
        # Matches are sparse, so scan the flags eight at a time as 64-bit words.
        leaf_size = self.terms.shape[1]
        flags = np.empty(len(terms) * leaf_size // 8 + 1, np.uint64)
        flags[-1] = 0
        is_candidate = flags.view(bool)[: len(terms) * leaf_size].reshape(
            len(terms), leaf_size
        )
        for rows in _iter_row_slices(len(terms), leaf_size):
            np.less_equal(terms[rows] @ self.terms, 0, out=is_candidate[rows])
        word_idx = np.flatnonzero(flags != 0)
        byte_idx = np.flatnonzero(flags[word_idx].view(bool))
        flat_idx = (word_idx[byte_idx >> 3] << 3) | (byte_idx & 7)
        query_idx = flat_idx // leaf_size
        return query_idx, flat_idx - query_idx * leaf_size

    def ceiling(self, vectors: np.ndarray, scales: np.ndarray, rank: int) -> np.ndarray:
        """Return, for each query, an upper bound on the cost of its ``rank + 1`` nearest members."""
        member_terms = np.ascontiguousarray(
            self.terms[:, :: max(1, self.terms.shape[1] // (2 * LEAF_POINTS))]
        )
        kth_cost = np.full(len(vectors), np.inf)
        if member_terms.shape[1] <= rank:
            return kth_cost
        terms, normaliser = self._query_terms(vectors)
        terms[:, -3:-1] *= 1 + 2 * self.slack
        terms[:, -3] += 1e-30
        has_uniform_scale = member_terms[-1].min() == member_terms[-1].max()
        for rows in _iter_row_slices(len(terms), member_terms.shape[1]):
            approx_costs = terms[rows] @ member_terms
            if not has_uniform_scale:
                approx_costs /= scales[rows, None].astype(np.float32) + member_terms[-1]
            approx_costs.partition(rank)
            kth_cost[rows] = approx_costs[:, rank]
        return (
            kth_cost
            * normaliser
            * (1 + self.slack)
            / (scales + member_terms[-1, 0] if has_uniform_scale else 1)
        )

    def _query_terms(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return rows whose products with the leaf's terms are normalised squared distances, and their normalisers."""
        offsets = vectors - self.centre
        norms = np.einsum("ij,ij->i", offsets, offsets)
        # Normalise each row separately to keep its terms within float32 range at any magnitude.
        normaliser = norms + self.extent
        terms = np.zeros((len(vectors), len(self.terms)), np.float32)
        offsets *= (math.sqrt(self.extent) / normaliser)[:, None]
        terms[:, :-3], terms[:, -3], terms[:, -2] = (
            offsets,
            norms / normaliser,
            self.extent / normaliser,
        )
        return terms, normaliser


def _iter_row_slices(row_count: int, column_count: int) -> Iterator[slice]:
    chunk_size = max(8, PRODUCT_ENTRIES // column_count)
    return (
        slice(start, start + chunk_size) for start in range(0, row_count, chunk_size)
    )


class KnnSearch:
    """Tracks each query's ``k`` smallest distances so far, and the cost ``bound`` that new candidates must meet.

    The top-k lists change often, so only the distances are kept sorted. The candidate points are
    buffered in ``offers`` and assigned to their result slots at the end.
    """

    def __init__(
        self,
        points: Block,
        queries: Block,
        k: int,
        max_distance: np.ndarray,
        cost_fn: CostFn,
    ) -> None:
        self.points = points
        self.queries = queries
        self.k = k
        self.cost = cost_fn
        self.distances = np.full((len(queries), k), np.inf)
        self.reach = np.array(max_distance, dtype=float)
        self.bound, self.ease = np.square(max_distance), self.ease_of(queries.weight)
        self.offers = [
            Block(row=np.empty(0, int), member=np.empty(0, int), apart=np.empty(0))
        ]
        self.offer_count = 0

    def ease_of(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 / self.cost(np.ones(len(weights)), weights, weights)

    def meet(
        self, rows: np.ndarray, members: np.ndarray, prefilter: _LeafPrefilter
    ) -> None:
        """Search the ``members`` of a leaf for neighbours of the queries in ``rows``."""
        vectors = self.queries.vector.take(rows, axis=0)
        scales = self.ease[rows]
        bound = self.bound[rows]

        def tighten_bound(indices: np.ndarray) -> None:
            """Bound the search by the farthest of k + 1 members, since at most one of them is the query itself."""
            bound[indices] = np.minimum(
                bound[indices],
                prefilter.ceiling(vectors[indices], scales[indices], self.k),
            )

        if (unbounded := np.flatnonzero(np.isinf(bound))).size:
            tighten_bound(unbounded)
        query_idx, member_idx = prefilter.matches(vectors, scales, bound)
        has_loose_bound = np.bincount(query_idx) > self.k + EXTRA_MATCHES
        if (loose := np.flatnonzero(has_loose_bound)).size:
            tighten_bound(loose)
            new_queries, new_members = prefilter.matches(
                vectors[loose], scales[loose], bound[loose]
            )
            keep = ~has_loose_bound[query_idx]
            query_idx = np.append(query_idx[keep], loose[new_queries])
            member_idx = np.append(member_idx[keep], new_members)
        if query_idx.size:
            squared = squared_distances(
                vectors.take(query_idx, axis=0),
                prefilter.vectors.take(member_idx, axis=0),
            )
            self.admit(rows[query_idx], members[member_idx], squared)

    def found(self) -> np.ndarray:
        """Return the neighbour's row index for each entry of ``distances``."""
        candidates, slots = self._placed_offers()
        neighbours = np.zeros(self.distances.shape, dtype=np.int64)
        neighbours.ravel()[slots] = candidates.member
        return neighbours

    def admit(self, rows: np.ndarray, members: np.ndarray, squared: np.ndarray) -> None:
        """Merge candidate pairs into the top-k lists. Pairs of the same query must be contiguous."""
        k = self.k
        queries = self.queries
        points = self.points
        pair_distances = np.sqrt(
            self.cost(squared, queries.weight[rows], points.weight[members])
        )
        accepted = np.flatnonzero(
            (pair_distances <= self.reach[rows])
            & (queries.id[rows] != points.id[members])
        )
        if not accepted.size:
            return
        candidates = Block(
            row=rows[accepted], member=members[accepted], apart=pair_distances[accepted]
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], candidates.row[1:] != candidates.row[:-1], [True]])
        )
        starts = boundaries[:-1]
        counts = boundaries[1:] - boundaries[:-1]
        rows = candidates.row[starts]
        width = k + counts.max()
        distances = np.full((len(rows), width), np.inf)
        distances[:, :k] = self.distances.take(rows, axis=0)
        offsets = np.arange(k, distances.size, width) - starts
        distances.ravel()[
            np.arange(len(accepted)) + offsets.repeat(counts)
        ] = candidates.apart
        distances.sort()
        radius = np.minimum(self.reach[rows], distances[:, k - 1])
        self.distances[rows], self.reach[rows], self.bound[rows] = (
            distances[:, :k],
            radius,
            np.square(radius),
        )

        self.offers.append(candidates)
        self.offer_count += len(accepted)
        if self.offer_count > CANDIDATES_PER_SLOT * self.distances.size:
            self.offers, self.offer_count = [self._placed_offers()[0]], 0

    def _placed_offers(self) -> tuple[Block, np.ndarray]:
        """Return the candidates still in the top k, and the index of each in the flattened ``distances``."""
        radius = np.minimum(self.reach, np.finfo(float).max)
        candidates = Block.concat(
            [
                block[np.flatnonzero(block.apart <= radius[block.row])]
                for block in self.offers
            ]
        )
        # Binary search for each candidate in its query's sorted distances.
        slots, span = candidates.row * self.k, self.k
        while half := span // 2:
            slots += half * (self.distances.take(slots + (half - 1)) < candidates.apart)
            span -= half
        # Equidistant candidates map to the same slot; assign them consecutive slots in id order.
        tied = np.flatnonzero((np.bincount(slots) > 1)[slots])
        tied = tied[np.lexsort((self.points.id[candidates.member[tied]], slots[tied]))]
        slots[tied] += np.arange(len(tied)) - np.searchsorted(slots[tied], slots[tied])
        in_top_k = slots < (candidates.row + 1) * self.k
        return candidates[in_top_k], slots[in_top_k]


class PointIndex:
    """A k-d tree index over points with ``id``, ``vector`` and ``weight``; a query scans only nearby leaves.

    An index built for a small ``query_count`` uses fewer, larger leaves.
    """

    def __init__(self, points: Block, query_count: float = math.inf) -> None:
        depth = math.ceil(
            math.log2(
                max(1, min(len(points) / LEAF_POINTS, query_count / QUERIES_PER_LEAF))
            )
        )
        self.points = points
        self.tree = KdTree(
            points[:: max(1, len(points) // (SAMPLE_PER_LEAF << depth))], depth
        )
        self.members = dict(group_rows(self.tree.locate(points)))
        self.tree.low = self.per_node(points.vector, np.minimum)
        self.tree.high = self.per_node(points.vector, np.maximum)
        self._screens: dict[CostFn, dict[int, _LeafPrefilter]] = {}

    def per_node(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate per-point values into per-node values."""
        columns = (
            np.ascontiguousarray(values.take(rows, axis=0).T)
            for rows in self.members.values()
        )
        return self.tree.per_node(
            np.array([combine.reduce(leaf, axis=-1) for leaf in columns]), combine
        )

    def tiles(
        self, queries: Block, should_visit: TraversalPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query rows, the members of a leaf they visit, and lower bounds on their squared distances."""
        for leaf, query_rows in self.tree.visit(queries, should_visit):
            members = self.members[leaf]
            for start in range(0, len(query_rows), TILE_ROWS):
                rows = query_rows[start : start + TILE_ROWS]
                yield rows, members, distance_tile(
                    queries.vector[rows], self.points.vector[members], TOLERANCE
                )

    def are_within(
        self, queries: Block, rows: np.ndarray, members: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the (query row, member) pairs that are at most ``radius`` apart."""
        return (
            np.sqrt(
                squared_distances(queries.vector[rows], self.points.vector[members])
            )
            <= radius
        )

    def nearest(
        self,
        queries: Block,
        k: int,
        max_distance: np.ndarray,
        cost_fn: CostFn,
        approx_factor: float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within ``max_distance``, excluding itself; lower ids win ties.

        Returns their distances (the square root of ``cost_fn``) and row indices. Empty slots have infinite distance.
        An ``approx_factor`` above 1 prunes leaves that cannot improve the k-th distance by that factor.
        """
        search = KnnSearch(self.points, queries, k, max_distance, cost_fn)
        prefilters = self._screens.setdefault(cost_fn, {})
        min_weights = self.per_node(self.points.weight, np.minimum)

        def should_visit(
            rows: np.ndarray, node: int, box_dist_sq: np.ndarray
        ) -> np.ndarray:
            return (
                cost_fn(
                    box_dist_sq * approx_factor**2,
                    queries.weight[rows],
                    min_weights[node],
                )
                <= search.bound[rows]
            )

        for leaf, query_rows in self.tree.visit(queries, should_visit):
            members = self.members[leaf]
            if leaf not in prefilters:
                vectors = self.points.vector.take(members, axis=0)
                weights = self.points.weight[members]
                prefilters[leaf] = _LeafPrefilter(vectors, search.ease_of(weights))
            chunk_size = max(
                QUERIES_PER_LEAF, SCREEN_ENTRIES // max(len(members), LEAF_POINTS)
            )
            for start in range(0, len(query_rows), chunk_size):
                search.meet(
                    query_rows[start : start + chunk_size], members, prefilters[leaf]
                )
        return search.distances, search.found()
