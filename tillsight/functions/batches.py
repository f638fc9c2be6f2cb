"""Conversions between Arrow batches and NumPy, for logic that Spark's built-in functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.functions.sql_text import quoted


class Block:
    """A columnar batch with one NumPy array attribute per column. Vector columns are 2-D arrays."""

    def __init__(self, **columns: np.ndarray) -> None:
        vars(self).update(columns)

    def __len__(self) -> int:
        return len(next(iter(vars(self).values())))

    def __getitem__(self, rows: np.ndarray | slice) -> Block:
        return Block(**{name: column[rows] for name, column in vars(self).items()})

    def with_columns(self, **columns: np.ndarray | float | bool) -> Block:
        """Return a copy with columns added or replaced. Scalars are repeated for every row."""
        arrays = {
            name: np.full(len(self), value) if np.isscalar(value) else value
            for name, value in columns.items()
        }
        return Block(**vars(self) | arrays)

    @staticmethod
    def concat(blocks: Sequence[Block]) -> Block:
        return Block(
            **{
                name: np.concatenate([vars(block)[name] for block in blocks])
                for name in vars(blocks[0])
            }
        )

    @staticmethod
    def from_arrow(rows: pa.RecordBatch | pa.Table) -> Block:
        """Convert Arrow data to a block. Requires non-null values and equal-length lists within each column."""
        return Block(**{name: _to_numpy(rows[name]) for name in rows.schema.names})

    def to_arrow(self, schema: pa.Schema) -> pa.RecordBatch:
        return pa.record_batch(
            [_to_arrow(vars(self)[field.name], field.type) for field in schema],
            schema=schema,
        )


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(column: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if column.ndim == 1:
        return pa.array(column, arrow_type)
    offsets = np.arange(len(column) + 1, dtype=np.int32) * column.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(column.ravel(), arrow_type.value_type), arrow_type
    )


def map_blocks(
    df: DataFrame, func: Callable[[Block], Iterable[Block]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch of ``df``, without a shuffle."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for result in func(Block.from_arrow(batch)):
                yield result.to_arrow(arrow_schema)

    return df.mapInArrow(map_partition, schema)


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack columns of doubles into a matrix. Raises if any value is null."""
    return np.column_stack([column.to_numpy() for column in columns])


def sum_over_batches(
    df: DataFrame,
    columns: Sequence[str],
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute an array-valued ``statistic`` for each batch of ``df`` and sum the results.

    Each partition is reduced to one array of ``shape`` and Spark sums those element-wise, so
    neither the shuffle nor the result grows with the number of rows.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += statistic(to_matrix(batch.columns))
        yield pa.record_batch({"slot": np.arange(total.size), "value": total.ravel()})

    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    partial_sums_df = numeric_df.mapInArrow(reduce_partition, "slot long, value double")
    sums = partial_sums_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return result
