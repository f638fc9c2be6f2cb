"""Rows that stay packed in NumPy blocks while they are shuffled between cells.

Converting, sorting and storing points row by row costs more than the neighbour search itself. A job
that moves its points many times has Spark shuffle and checkpoint serialised chunks of them instead.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillsight.functions.batches import Block
from tillsight.spatial.kdtree import group_rows

CellFn = Callable[[Block, Iterator[Block]], Iterable[Block]]
RoutingFn = Callable[[Block], Block]

# Every block requires a traversal of the cell's leaves, so small blocks are coalesced up to this size.
QUERIES_PER_BLOCK = 50_000

_PACKED_SCHEMA = "cell int, visiting boolean, id long, size long, content binary"


@dataclass(frozen=True)
class PackedRows:
    """A table of chunks (``parcels``), each with at most ``parcel_rows`` rows that share ``cell`` and ``visiting``.

    A chunk exposes those two keys, the ``id`` of its first row and its ``size``. It stores only the
    columns of ``schema`` that its consumer needs; the others read as null.
    """

    parcels: DataFrame
    schema: StructType
    parcel_rows: int

    @classmethod
    def pack(
        cls, df: DataFrame, route: RoutingFn, schema: StructType, chunk_size: int
    ) -> PackedRows:
        """Assign ``cell`` and ``visiting`` with ``route``, then pack ``df`` into chunks without a shuffle."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _pack_blocks(
                map(
                    route, _coalesce_blocks(map(Block.from_arrow, filter(len, batches)))
                ),
                chunk_size,
            )

        return cls(df.mapInArrow(pack_partition, _PACKED_SCHEMA), schema, chunk_size)

    def with_parcels(self, chunks: DataFrame) -> PackedRows:
        return replace(self, parcels=chunks)

    def where(self, condition: str) -> PackedRows:
        """Filter rows by a condition on ``cell`` and ``visiting``."""
        return self.with_parcels(self.parcels.where(condition))

    def readdress(self, route: RoutingFn) -> PackedRows:
        """Repack the rows by the cells that ``route`` assigns, without a shuffle."""
        chunk_size = self.parcel_rows

        def repack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _pack_blocks(
                map(route, _coalesce_blocks(_unpack_blocks(batches))), chunk_size
            )

        return self.with_parcels(
            self.parcels.mapInArrow(repack_partition, _PACKED_SCHEMA)
        )

    def apply(self, cell_count: int, cell_fn: CellFn, schema: StructType) -> PackedRows:
        """Repartition chunks by ``cell`` and run ``cell_fn(points, queries)`` in each cell that has points.

        Rows flagged ``visiting`` are the queries. The cell's own points are sorted by ``id``, so a
        retried task sees them in the same order.
        """
        chunk_size = self.parcel_rows

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _unpack_blocks(batches)
            point_blocks = []
            queries = []
            for block in blocks:
                if block.visiting[0]:
                    queries = chain([block], blocks)
                    break
                point_blocks.append(block)
            if point_blocks:
                points = Block.concat(point_blocks)
                yield from _pack_blocks(
                    cell_fn(points[np.argsort(points.id)], _coalesce_blocks(queries)),
                    chunk_size,
                )
            deque(batches, maxlen=0)

        partitioned = self.parcels.repartitionById(
            cell_count, "cell"
        ).sortWithinPartitions("visiting")
        return PackedRows(
            partitioned.mapInArrow(process_partition, _PACKED_SCHEMA),
            schema,
            chunk_size,
        )

    def selectExpr(self, *expressions: str) -> DataFrame:
        """Unpack the rows into a regular DataFrame and select ``expressions`` from it."""
        schema = StructType(
            [StructField(field.name, field.dataType) for field in self.schema]
        )
        arrow_schema = to_arrow_schema(schema)

        def unpack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches):
                batch = block.to_arrow(
                    pa.schema(
                        field for field in arrow_schema if field.name in vars(block)
                    )
                )
                nulls = {
                    field.name: pa.nulls(len(block), field.type)
                    for field in arrow_schema
                }
                yield pa.record_batch(
                    nulls | dict(zip(batch.schema.names, batch.columns, strict=True)),
                    schema=arrow_schema,
                )

        return self.parcels.mapInArrow(unpack_partition, schema).selectExpr(
            *expressions
        )


def _pack_blocks(blocks: Iterable[Block], chunk_size: int) -> Iterator[pa.RecordBatch]:
    for block in filter(len, blocks):
        columns = {
            name: column
            for name, column in vars(block).items()
            if name not in ("cell", "visiting", "lane")
        }
        groups = (rows for _, rows in group_rows(2 * block.cell + block.visiting))
        chunks = [
            rows[start : start + chunk_size]
            for rows in groups
            for start in range(0, len(rows), chunk_size)
        ]
        payloads = [
            pickle.dumps(
                {name: col.take(rows, axis=0) for name, col in columns.items()}
            )
            for rows in chunks
        ]
        first_rows = block[np.array([rows[0] for rows in chunks])]
        metadata = {
            "cell": first_rows.cell.astype(np.int32),
            "visiting": first_rows.visiting,
            "id": first_rows.id,
        }
        yield pa.record_batch(
            metadata | {"size": list(map(len, chunks)), "content": payloads}
        )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise each chunk into a block, adding its routing keys as columns."""
    for batch in batches:
        routing_keys = batch.drop_columns(["id", "size", "content"]).to_pylist()
        for keys, payload in zip(routing_keys, batch["content"], strict=True):
            yield Block(**pickle.loads(payload.as_buffer())).with_columns(**keys)


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    buffer, row_count = [], 0
    for block in blocks:
        buffer.append(block)
        row_count += len(block)
        if row_count >= QUERIES_PER_BLOCK:
            yield Block.concat(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield Block.concat(buffer)
