"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints.

Each node splits its fingerprints at their median Hamming distance from a vantage point. By the
triangle inequality, a query at distance ``g`` from that boundary differs from every point on the
other side in at least ``g`` bits.

Most fingerprints are about 32 bits apart, so a single bound prunes little. Each node on a path
therefore measures distance on a bit field that its ancestors have not used. Lower bounds on disjoint
fields are additive, so a search with radius 4 crosses at most four boundaries at any tree depth.
The number of leaves visited is polynomial in the depth of the tree rather than in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BITS = 64
# Per node: the number of fingerprints sampled to choose split bits, and of candidate vantage points.
PROBES = 64
VANTAGE_TRIALS = 3


@dataclass(frozen=True)
class Leaf:
    """Leaf node holding the points at ``rows``; ``used`` is a mask of the bits compared along its path."""

    number: int
    rows: np.ndarray
    used: int


@dataclass(frozen=True)
class Split:
    """Internal node; ``inner`` holds the points within ``radius`` of ``vantage`` on the bits in ``field``.

    If ``restarts`` is set, the node reuses its ancestors' bits, so their bounds cannot be added to its own.
    """

    vantage: np.uint64
    field: np.uint64
    radius: int
    restarts: bool
    inner: Split | Leaf
    outer: Split | Leaf


def field_width(num_points: int, leaf_size: int) -> int:
    """Return the largest field width that leaves bits for every level; odd, so that the median splits evenly."""
    depth = max(1, (num_points // leaf_size).bit_length())
    return max(1, (BITS // depth - 1) | 1)


class VantageTree:
    """Vantage-point tree over distinct unsigned ``points``. A subtree skips its ancestors' ``used_mask`` bits."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, width: int, used_mask: int = 0
    ) -> None:
        self.leaf_size = leaf_size
        self.width = width
        self.leaves = []
        self.root = self._grow(points, np.arange(len(points)), used_mask)

    def visit(
        self, queries: np.ndarray, max_distance: int, lower_bounds: np.ndarray
    ) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
        """Yield (leaf, query rows, lower bounds) for each leaf that may hold a match within ``max_distance`` bits.

        ``lower_bounds`` holds, for each query, a lower bound on its distance to any point over the used bits.
        """
        stack = [
            (self.root, np.arange(len(queries), dtype=np.int32), queries, lower_bounds)
        ]
        while stack:
            node, rows, values, lower_bounds = stack.pop()
            if isinstance(node, Leaf):
                yield node, rows, lower_bounds
                continue
            margins = (
                np.bitwise_count((values ^ node.vantage) & node.field).view(np.int8)
                - node.radius
            )
            for child, gap in ((node.inner, margins), (node.outer, 1 - margins)):
                child_bounds = np.maximum(gap, 0) + (
                    0 if node.restarts else lower_bounds
                )
                if len(candidates := np.flatnonzero(child_bounds <= max_distance)):
                    stack.append(
                        (
                            child,
                            rows.take(candidates),
                            values.take(candidates),
                            child_bounds.take(candidates),
                        )
                    )

    def overlaps(
        self, points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray, np.ndarray]]:
        """Like :meth:`visit`, but for a self-join; also yield a mask of the rows that belong to the leaf.

        Two nearby points would each visit the other's leaf, so each leaf pair is visited in one direction only.
        """
        zero_bounds = np.zeros(len(points), np.int8)
        leaf_ids = np.empty(len(points), np.int32)
        for leaf, rows, _ in self.visit(points, 0, zero_bounds):
            leaf_ids[rows] = leaf.number
        for leaf, rows, lower_bounds in self.visit(points, max_distance, zero_bounds):
            leaf_offsets = leaf_ids.take(rows) - leaf.number
            selected = np.flatnonzero((leaf_offsets > 0) == (leaf_offsets & 1 == 1))
            yield leaf, rows.take(selected), lower_bounds.take(
                selected
            ), leaf_offsets.take(selected) == 0

    def _grow(
        self, points: np.ndarray, rows: np.ndarray, used_mask: int
    ) -> Split | Leaf:
        if len(points) <= self.leaf_size:
            self.leaves.append(Leaf(len(self.leaves), rows, used_mask))
            return self.leaves[-1]
        varying_mask = int(np.bitwise_or.reduce(points ^ points[0]))
        reuses_bits = not varying_mask & ~used_mask
        used_mask = 0 if reuses_bits else used_mask
        sample = points[:: max(1, len(points) // PROBES)]
        field = self._choose_field(sample, varying_mask & ~used_mask)
        candidate_splits = [
            _median_split(points, vantage, field)
            for vantage in sample[:: len(sample) // VANTAGE_TRIALS + 1]
        ]
        _, vantage, radius = min(candidate_splits)
        in_radius = np.bitwise_count((points ^ vantage) & field) <= radius
        inner, outer = (
            self._grow(points[side], rows[side], used_mask | int(field))
            for side in (in_radius, ~in_radius)
        )
        return Split(vantage, field, radius, reuses_bits, inner, outer)

    def _choose_field(self, sample: np.ndarray, available_mask: int) -> np.uint64:
        """Return a mask of the available bits that split the sample most evenly."""
        bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
        bits = bits[bits & np.uint64(available_mask) != 0]
        imbalance = np.abs((sample[:, None] & bits != 0).mean(0) - 0.5)
        return bits[np.argsort(imbalance, kind="stable")[: self.width]].sum()


def _median_split(
    points: np.ndarray, vantage: np.uint64, field: np.uint64
) -> tuple[int, np.uint64, int]:
    """Return (imbalance, vantage point, radius) for the most balanced split around ``vantage``."""
    cumulative_counts = np.cumsum(
        np.bincount(np.bitwise_count((points ^ vantage) & field))
    )[:-1]
    imbalance = np.abs(2 * cumulative_counts - len(points))
    return int(imbalance.min()), vantage, int(imbalance.argmin())
