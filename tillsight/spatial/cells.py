"""Spatial partitioning of points into similarly sized cells, one Spark partition each.

A task holds its cell's *local points* in memory. Points from other cells that may have a neighbour
there are replicated to it as *query points* (flagged ``visiting``) and streamed in batches, so memory
stays bounded regardless of their number. Skewed cells are salted across several tasks.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.functions.batches import Block, map_blocks
from tillsight.functions.sql_text import double_array, quoted
from tillsight.operators.joins import Lookup
from tillsight.operators.sampling import sample_exact
from tillsight.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_dataframe,
)
from tillsight.schema import DOUBLES, FLAG, INT, LONG, get_embedding_columns, struct
from tillsight.session import Limits
from tillsight.spatial.kdtree import TraversalPredicate, KdTree
from tillsight.spatial.packed import QUERIES_PER_BLOCK, CellFn, PackedRows

POINT_SCHEMA = struct(id=LONG, vector=DOUBLES, weight=LONG)
CELL_POINT_SCHEMA = struct(POINT_SCHEMA, cell=INT, visiting=FLAG)

# Bounds on the k-d tree and the sample it is built from, regardless of table size.
MAX_DEPTH = 16
MAX_SAMPLE = 2**21
SAMPLE_PER_CELL = 64
MIN_CELL_POINTS = 200
# Skew is estimated during checkpointing, by sampling this many query points per task's worth.
SAMPLES_PER_SALT = 16
# Each salt bucket replicates the local points, so one takes up to this many tasks' worth while all cores stay busy.
MAX_SALT_WIDTH = 6

# Per-cell operations return rows in the same representation as their input.
Rows = DataFrame | PackedRows


def as_vectors(
    points: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert points to ``id`` and ``vector`` columns. Requires a unique integer key and finite coordinates."""
    vector_expr = double_array(columns or get_embedding_columns(points))
    return points.selectExpr(f"bigint({quoted(key)}) AS id", f"{vector_expr} AS vector")


def deduplicate_positions(vectors_df: DataFrame) -> DataFrame:
    """Return one row per position, with its minimum ``id`` and row count as ``weight``. Duplicates combine map-side."""
    return (
        vectors_df.groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        .select(*POINT_SCHEMA.names)
    )


def expand_to_duplicates(distinct_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Undo :func:`deduplicate_positions`: return every point's ``id`` with the columns added to its position.

    A position without duplicates already has its point's id, so only duplicated positions are joined.
    """
    distinct_df = checkpoint(
        distinct_df.withColumn("vector", F.expr("if(weight > 1, vector, null)"))
    )
    duplicates = Lookup(
        distinct_df.where("weight > 1").drop("id"), "vector", matches="weight"
    )
    return (
        duplicates.attach(vectors_df, "id")
        .unionByName(distinct_df.where("weight = 1").drop("weight"))
        .drop("vector")
    )


def position_window() -> WindowSpec:
    """Return a window partitioned by ``vector``. The leading hash avoids most array comparisons in the sort."""
    return Window.partitionBy(F.xxhash64("vector"), "vector")


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions points by the leaves of a k-d tree fitted to a sample, much like Spark's range partitioner.

    If leaves would still hold too many points at maximum depth, each leaf is hash-partitioned by id into
    ``shards`` and query points are replicated to all of them. Searches then cost more, but stay exact.
    """

    tree: KdTree
    shards: int = 1

    @classmethod
    def fit(
        cls, points: DataFrame, count: int, min_points: int = MIN_CELL_POINTS
    ) -> CellPartitioner:
        """Fit enough cells to keep each within ``Limits.cell_points``, and one per core if each gets ``min_points``."""
        spark = points.sparkSession
        min_cells = max(1, math.ceil(count / Limits.of(spark).cell_points))
        target_cells = max(
            min_cells, min(spark.sparkContext.defaultParallelism, count // min_points)
        )
        if target_cells == 1:
            return cls(KdTree(Block(id=np.empty(0), vector=np.empty((0, 1))), depth=0))
        depth = min(
            math.ceil(math.log2(target_cells)), int(math.log2(count)), MAX_DEPTH
        )
        sample_size = min(SAMPLE_PER_CELL << depth, MAX_SAMPLE)
        sample_df = sample_exact(
            points.select("id", "vector"), "id", sample_size, row_count=count
        )
        tree = KdTree(Block.from_arrow(sample_df.toArrow()), depth)
        return cls(tree, math.ceil(min_cells / tree.leaves))

    @property
    def count(self) -> int:
        return self.tree.leaves * self.shards

    def place(self, points: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Assign every point to its cell as a local point, keeping ``passthrough_cols`` too."""

        def assign_cells(block: Block) -> Iterator[Block]:
            leaf = self.tree.locate(block) - self.tree.leaves
            yield block.with_columns(
                cell=leaf * self.shards + block.shard, visiting=False
            )

        sharded_df = points.selectExpr(
            *POINT_SCHEMA.names,
            *passthrough_cols,
            f"pmod(xxhash64(id), {self.shards}) AS shard",
        )
        return map_blocks(
            sharded_df,
            assign_cells,
            struct(CELL_POINT_SCHEMA, points.select(*passthrough_cols).schema),
        )

    def place_packed(self, points: Rows) -> PackedRows:
        """Like :meth:`place`, but keep all columns and pack the rows, for points that are shuffled repeatedly."""
        if isinstance(points, PackedRows):
            return points.readdress(self.address)
        # Cap the batch size so that a packed batch represents at most one skew sample.
        batch_size = max(
            1, Limits.of(points.sparkSession).cell_points // SAMPLES_PER_SALT
        )
        return PackedRows.pack(
            points,
            self.address,
            struct(points.schema, cell=INT, visiting=FLAG),
            batch_size,
        )

    def address(self, points: Block) -> Block:
        """Assign every point to its cell as a local point. Runs on executors."""
        leaf = self.tree.locate(points) - self.tree.leaves
        id_hash = (
            points.id.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ).astype(np.int64)
        return points.with_columns(
            cell=leaf * self.shards + id_hash % self.shards, visiting=False
        )

    def least(self, assigned: DataFrame, column: str) -> np.ndarray:
        """Return the minimum of an integer column under each tree node, or the int64 maximum for empty nodes."""
        leaf_minima = (
            assigned.groupBy(F.expr(f"cell DIV {self.shards}"))
            .agg(F.min(column))
            .toArrow()
        )
        values = np.full(self.tree.leaves, np.iinfo(np.int64).max)
        values[leaf_minima[0].to_numpy()] = leaf_minima[1].to_numpy()
        return self.tree.per_node(values, np.minimum)

    def visits(
        self,
        points: Block,
        predicate: TraversalPredicate,
        include_own_cell: bool = False,
    ) -> Iterator[Block]:
        """Replicate assigned ``points`` as query points to the cells that match ``predicate``. Runs on executors."""
        for node, rows in self.tree.visit(points, predicate):
            first_cell = (node - self.tree.leaves) * self.shards
            for cell in range(first_cell, first_cell + self.shards):
                query_rows = (
                    rows if include_own_cell else rows[points.cell[rows] != cell]
                )
                if query_rows.size:
                    yield points[query_rows].with_columns(cell=cell, visiting=True)

    def apply(self, assigned: Rows, cell_fn: CellFn, schema: StructType) -> Rows:
        """Run ``cell_fn`` with one task per cell."""
        return apply_in_cells(assigned, self.count, cell_fn, schema)

    def receive(self, assigned: Rows, cell_fn: CellFn, schema: StructType) -> Rows:
        """Like :meth:`apply`, but salt skewed cells to spread their query points across several tasks.

        Each salt bucket gets a copy of the local points and is identified by the zero-based ``lane`` column.
        """
        return self.apply_in_lanes(*self.store(assigned), cell_fn, schema)

    def store(self, assigned: Rows) -> tuple[Rows, np.ndarray]:
        """Checkpoint local and query points, and return them with the number of extra salt buckets each cell needs."""
        if isinstance(assigned, PackedRows):
            packed_df, extra_salts = self._store(assigned.parcels, size="size")
            return assigned.with_parcels(packed_df), extra_salts
        return self._store(assigned, size="1")

    def apply_in_lanes(
        self,
        assigned: Rows,
        extra_salts: np.ndarray,
        cell_fn: CellFn,
        schema: StructType,
    ) -> Rows:
        """Run the salt-and-apply step of :meth:`receive`, for callers that shuffle only some checkpointed columns."""
        if isinstance(assigned, PackedRows):
            salted = assigned.with_parcels(
                self._to_lanes(assigned.parcels, extra_salts)
            )
        else:
            salted = self._to_lanes(assigned, extra_salts)
        return apply_in_cells(
            salted, self.count + int(extra_salts.sum()), cell_fn, schema
        )

    def _store(self, assigned: DataFrame, size: str) -> tuple[DataFrame, np.ndarray]:
        spark = assigned.sparkSession
        sample_hash = f"pmod(hash(id, cell), {Limits.of(spark).cell_points})"
        is_sampled = f"visiting AND {sample_hash} < {SAMPLES_PER_SALT} * {size}"
        assigned, metrics = checkpoint_with_metrics(
            assigned, cells=F.expr(f"collect_list(if({is_sampled}, cell, null))")
        )
        sample_counts = np.bincount(
            np.array(metrics["cells"], int), minlength=self.count
        )
        samples_per_core = sample_counts.sum() // spark.sparkContext.defaultParallelism
        return assigned, sample_counts // np.clip(
            samples_per_core, SAMPLES_PER_SALT, MAX_SALT_WIDTH * SAMPLES_PER_SALT
        )

    def _to_lanes(self, assigned: DataFrame, extra_salts: np.ndarray) -> DataFrame:
        spark = assigned.sparkSession
        skewed_cells = np.flatnonzero(extra_salts)
        salt_ranges = zip(
            skewed_cells,
            extra_salts[skewed_cells],
            self.count + (np.cumsum(extra_salts) - extra_salts)[skewed_cells],
            strict=True,
        )
        joined_df = assigned.join(
            F.broadcast(
                create_local_dataframe(
                    spark, salt_ranges, "cell int, extra int, first int"
                )
            ),
            "cell",
            "left",
        )
        salt = F.expr(
            "explode(if(visiting, array(int(pmod(hash(id), extra + 1))), sequence(0, extra)))"
        )
        salted_df = joined_df.fillna(0, "extra").withColumn("lane", salt)
        return salted_df.withColumn(
            "cell", F.expr("if(lane = 0, cell, first + lane - 1)")
        ).drop("extra", "first")


@dataclass(frozen=True)
class IterativeCellPartitioner(CellPartitioner):
    """A partitioner for points that query each other repeatedly, with similar skew in every iteration.

    Only the first iteration's query points are checkpointed and counted. Later iterations reuse its salt buckets.
    """

    lanes: list[np.ndarray] = field(default_factory=list)

    def store(self, assigned: Rows) -> tuple[Rows, np.ndarray]:
        if not self.lanes:
            assigned, extra_salts = super().store(assigned)
            self.lanes.append(extra_salts)
        return assigned, self.lanes[0]


def apply_in_cells(
    rows: Rows, cell_count: int, cell_fn: CellFn, schema: StructType
) -> Rows:
    """Shuffle rows to their ``cell`` and run ``cell_fn(local_points, queries)`` in each cell that has local points.

    Local points are sorted by ``id``, so a retried task sees them in the same order as the failed attempt.
    """
    if isinstance(rows, PackedRows):
        return rows.apply(cell_count, cell_fn, schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_batches, query_batches = [], []
        for batch in batches:
            local_count = batch["visiting"].false_count
            local_batches.append(batch.slice(0, local_count))
            if local_count < len(batch):
                query_batches = chain([batch.slice(local_count)], batches)
                break
        if any(map(len, local_batches)):
            local_points = Block.from_arrow(pa.concat_batches(local_batches))
            for result in cell_fn(
                local_points[np.argsort(local_points.id)],
                _coalesce_batches(query_batches),
            ):
                yield result.to_arrow(arrow_schema)
        deque(query_batches, maxlen=0)

    return (
        rows.repartitionById(cell_count, "cell")
        .sortWithinPartitions("visiting")
        .mapInArrow(process_partition, schema)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Combine Arrow batches into larger blocks, since each block requires a traversal of the cell's leaves."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= QUERIES_PER_BLOCK:
            yield Block.from_arrow(pa.concat_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield Block.from_arrow(pa.concat_batches(buffer))
