"""Exact Hamming-distance self-join of fingerprints using vantage-point trees.

The top of the tree is built from a small sample and broadcast; its leaves define the shards. Each
fingerprint is indexed in one home shard and replicated as a query to the other shards that its search
radius overlaps. A task builds the rest of the tree from its shard's local points and streams the
queries through it, so it holds only the local points and one batch in memory. The tree splits at
medians, so dense clusters of near-duplicates are partitioned like any other region.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import GOLDEN_RATIO, get_byte_buffers, chunk_slices
from tillsight.llm.vantage_tree import BITS, VantageTree, field_width
from tillsight.operators.components import union_sets
from tillsight.runtime import share
from tillsight.session import Limits

LEAF_POINTS = 192
SAMPLE_PER_SHARD = 32
# Caps the sample at about a million fingerprints. Beyond the cap, shards get larger; a million local points take 8 MB.
MAX_SHARDS = 2**15
# Number of queries compared with a leaf at once, and number of edges buffered before merging.
BLOCK_QUERIES = 512
BLOCK_LINKS = 2**18
# Masks for all bits, then for even and odd bits. Pigeonhole principle: n - 1 differing bits leave one of n parts equal.
PREFILTER_MASKS = ((2**BITS - 1,), (0x5555555555555555, 0xAAAAAAAAAAAAAAAA))
PREFILTER_BITS = 15


def find_spanning_edges(
    fingerprints_df: DataFrame, row_count: int, max_distance: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must be materialized and hold ``row_count`` distinct ``fingerprint`` values. Every
    pair is found, but each task returns only a spanning forest to avoid emitting all pairs of a dense cluster.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1} bits")
    spark = fingerprints_df.sparkSession
    fingerprints_df = fingerprints_df.select("fingerprint")
    target_shards = max(
        spark.sparkContext.defaultParallelism, row_count / Limits.of(spark).cell_points
    )
    sample_size = SAMPLE_PER_SHARD * min(
        MAX_SHARDS, 2 ** math.ceil(math.log2(target_shards))
    )
    sampled_df = fingerprints_df.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(max(row_count, 1))) < sample_size
    )
    sample = np.sort(
        sampled_df.limit(2 * sample_size).toArrow()["fingerprint"].to_numpy()
    ).view(np.uint64)
    width = field_width(row_count, LEAF_POINTS)
    routing_tree = VantageTree(sample, SAMPLE_PER_SHARD * 3 // 2, width)
    tree_bc = share(spark, routing_tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            packed_rows = [
                (
                    leaf.number,
                    is_query,
                    points[rows[mask]].tobytes(),
                    lower_bounds[mask].tobytes(),
                )
                for leaf, rows, lower_bounds, is_local in tree_bc.value.overlaps(
                    points, max_distance
                )
                for is_query, mask in ((False, is_local), (True, ~is_local))
                if mask.any()
            ]
            yield pa.record_batch(
                list(zip(*packed_rows, strict=True)),
                ["shard", "visiting", "points", "spent"],
            )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used_bits, shard = (
            tree_bc.value.leaves[TaskContext.get().partitionId()].used,
            None,
        )
        for is_query, chunks in groupby(
            _unpack_batches(batches), lambda chunk: chunk[0]
        ):
            if not is_query:
                shard = _Shard(
                    np.sort(np.concatenate([points for _, points, _ in chunks])),
                    width,
                    used_bits,
                    max_distance,
                )
            elif shard is not None:
                yield from (
                    shard.receive(points, lower_bounds)
                    for _, points, lower_bounds in chunks
                )
        if shard is not None:
            yield shard.resident_links()

    routed_df = fingerprints_df.mapInArrow(
        route_to_shards, "shard long, visiting boolean, points binary, spent binary"
    )
    partitioned_df = routed_df.repartitionById(
        len(routing_tree.leaves), F.col("shard").cast("int")
    ).sortWithinPartitions("visiting")
    return partitioned_df.mapInArrow(search_shard, "fingerprint long, other long")


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    for batch in batches:
        num_local_rows = batch["visiting"].false_count
        for is_query, packed_rows in (
            (False, batch[:num_local_rows]),
            (True, batch[num_local_rows:]),
        ):
            for row_slice in chunk_slices(get_byte_buffers(packed_rows["points"])[1]):
                points, lower_bounds = (
                    get_byte_buffers(packed_rows[name][row_slice])[0]
                    for name in ("points", "spent")
                )
                yield is_query, points.view(np.uint64), lower_bounds.view(np.int8)


class _Shard:
    """A shard's local points, their tree, and a union-find array mapping each to the first point in its component."""

    def __init__(
        self, points: np.ndarray, width: int, used_bits: int, max_distance: int
    ) -> None:
        self.points, self.reach = points, max_distance
        self.tree = VantageTree(points, LEAF_POINTS, width, used_bits)
        self.parent = np.arange(len(points))
        for query_rows, local_rows in find_close_pairs(
            points, points, self.tree.overlaps(points, max_distance), max_distance
        ):
            union_sets(self.parent, query_rows, local_rows)

    def receive(self, queries: np.ndarray, lower_bounds: np.ndarray) -> pa.RecordBatch:
        """Return one edge per query that matches a local point, and merge the local components it connects."""
        num_local = len(self.points)
        leaf_visits = self.tree.visit(queries, self.reach, lower_bounds)
        parent = np.concatenate([self.parent, num_local + np.arange(len(queries))])
        for query_rows, local_rows in find_close_pairs(
            queries, self.points, leaf_visits, self.reach
        ):
            union_sets(parent, num_local + query_rows, local_rows)
        self.parent, is_linked = parent[:num_local], parent[num_local:] < num_local
        return self._links(queries[is_linked], parent[num_local:][is_linked])

    def resident_links(self) -> pa.RecordBatch:
        is_linked = self.parent != np.arange(len(self.points))
        return self._links(self.points[is_linked], self.parent[is_linked])

    def _links(self, points: np.ndarray, local_rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "fingerprint": points.view(np.int64),
                "other": self.points[local_rows].view(np.int64),
            }
        )


def find_close_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    leaf_visits: Iterable[tuple],
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Scan the visited leaves and yield blocks of (query rows, point rows) within ``max_distance`` bits."""
    pair_buffer, num_buffered = [], 0
    for leaf, query_rows, lower_bounds, *_ in leaf_visits:
        leaf_points = points.take(leaf.rows)
        query_rows = _prefilter_candidates(
            queries, query_rows, max_distance - lower_bounds, leaf_points, leaf.used
        )
        for start in range(0, len(query_rows), BLOCK_QUERIES):
            block = query_rows[start : start + BLOCK_QUERIES]
            hits = np.flatnonzero(
                np.bitwise_count(leaf_points[:, None] ^ queries.take(block))
                <= max_distance
            )
            if len(hits):
                pair_buffer.append(
                    np.stack([block[hits % len(block)], leaf.rows[hits // len(block)]])
                )
                num_buffered += len(hits)
            if num_buffered >= BLOCK_LINKS:
                yield np.hstack(pair_buffer)
                pair_buffer, num_buffered = [], 0
    if pair_buffer:
        yield np.hstack(pair_buffer)


def _prefilter_candidates(
    queries: np.ndarray,
    query_rows: np.ndarray,
    distance_budget: np.ndarray,
    leaf_points: np.ndarray,
    used_bits: int,
) -> np.ndarray:
    """Return the ``query_rows`` that may be within ``distance_budget`` bits of a leaf point, ignoring ``used_bits``.

    In a deep tree, the triangle inequality bounds leave most queries a budget of one bit or zero. To match,
    such a query must equal a leaf point on half or all of the unused bits, which a small hash table can rule out.
    """

    def hash_to_slots(values: np.ndarray, mask: int) -> np.ndarray:
        return (
            (values & np.uint64(mask & ~used_bits)) * GOLDEN_RATIO
            >> BITS - PREFILTER_BITS
        ).view(np.int64)

    candidates = [query_rows.compress(distance_budget >= len(PREFILTER_MASKS))]
    for budget, masks in enumerate(PREFILTER_MASKS):
        selected_rows = query_rows.compress(distance_budget == budget)
        values, is_candidate = queries.take(selected_rows), np.zeros(
            len(selected_rows), bool
        )
        for mask in masks:
            is_occupied = np.zeros(2**PREFILTER_BITS, bool)
            is_occupied[hash_to_slots(leaf_points, mask)] = True
            is_candidate |= is_occupied.take(hash_to_slots(values, mask))
        candidates.append(selected_rows.compress(is_candidate))
    return np.concatenate(candidates)
