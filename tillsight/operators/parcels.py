"""Shuffle many small, repetitive rows as compressed Arrow tables.

An invoice line takes several times more space in a row-based shuffle than in a columnar file, and
the downstream sort or hash table spills it again. Instead, each task serialises its rows for a target
partition into one binary payload (the ``parcel`` column), and Spark shuffles the payloads. The caller
must size partitions to fit in a task's memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillsight.spatial.kdtree import group_rows

PARTITION_COLUMN = "_part"
# Each task packs this many bytes at a time. Above MAX_PARTITIONS, payloads would be too small to compress well.
PACK_BUFFER_BYTES = 32 * 2**20
MAX_PARTITIONS = 4096
_BATCH_ROWS = 10_000


def pack(
    rows: DataFrame, combine: Callable[[pa.Table], pa.Table] | None = None
) -> DataFrame:
    """Serialise ``rows`` into payloads by ``PARTITION_COLUMN``, first applying ``combine`` to each batch if given."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            pa.Table.from_batches([batch]).rename_columns(column_names)
            for batch in batches
            if len(batch)
        )
        for table in _coalesce_tables(
            tables if combine is None else map(combine, tables)
        ):
            data = table.drop_columns(PARTITION_COLUMN)
            payloads = {
                partition_id: _compress_table(data.take(indices))
                for partition_id, indices in group_rows(
                    table[PARTITION_COLUMN].to_numpy()
                )
            }
            yield pa.record_batch(
                {
                    PARTITION_COLUMN: pa.array(list(payloads), pa.int32()),
                    "parcel": list(payloads.values()),
                }
            )
            del table, data, payloads
            pa.default_memory_pool().release_unused()

    column_names = rows.columns
    return rows.toDF(*(f"_{i}" for i in range(len(column_names)))).mapInArrow(
        pack_batches, f"{PARTITION_COLUMN} int, parcel binary"
    )


def apply_to_partitions(
    num_partitions: int,
    func: Callable[..., pa.Table],
    schema: StructType,
    *packed_dfs: DataFrame,
) -> DataFrame:
    """Run ``func`` in one task per partition, with one Arrow table per input. Skip partitions where any input is empty."""
    schema = StructType([StructField(field.name, field.dataType) for field in schema])
    arrow_schema = to_arrow_schema(schema)
    num_inputs = len(packed_dfs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(list)
        for batch in batches:
            for side, payload in zip(
                batch["side"].to_pylist(), batch["parcel"], strict=True
            ):
                tables[side].append(
                    pa.ipc.open_stream(
                        pa.input_stream(payload.as_buffer(), "zstd")
                    ).read_all()
                )
        if len(tables) == num_inputs:
            result = func(
                *(
                    pa.concat_tables(tables.pop(side)).combine_chunks()
                    for side in range(num_inputs)
                )
            )
            yield from result.select(arrow_schema.names).cast(arrow_schema).to_batches(
                _BATCH_ROWS
            )

    payloads = reduce(
        DataFrame.union,
        (df.withColumn("side", F.lit(side)) for side, df in enumerate(packed_dfs)),
    )
    return payloads.repartitionById(num_partitions, PARTITION_COLUMN).mapInArrow(
        process_partition, schema
    )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= PACK_BUFFER_BYTES:
            table = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _compress_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.Codec("zstd", compression_level=5).compress(sink.getvalue(), asbytes=True)
