"""Vectorized word splitting and helpers for applying Arrow batch functions to text columns."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.functions.sql_text import quoted
from tillsight.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    get_byte_buffers,
    chunk_slices,
    array_from_bytes,
    expand_ranges,
)

Columns = Mapping[str, np.ndarray | pa.Array]

# Byte translation tables for split_words. The second also maps non-alphanumeric ASCII to spaces.
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``length`` words within a text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.bounds[1:] - length + 1, self.bounds[:-1])
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, translation_table: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace, after applying the optional ``translation_table`` to their bytes."""
    if translation_table is not None:
        data, offsets = get_byte_buffers(texts)
        texts = array_from_bytes(
            data.tobytes().translate(translation_table), offsets, pa.string()
        )
    word_lists = pc.ascii_split_whitespace(texts)
    values = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    return Words(values.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets])


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_column(name).cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` as columns, replacing existing columns with the same names.

    The struct is exploded from a single-element array, so a downstream filter on one of its fields
    cannot cause Spark to evaluate it twice.
    """
    temp_col = f"record_{uuid.uuid4().hex}"
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def apply_text_udf(
    func: Callable[..., Columns],
    schema: str,
    text_col: Column,
    *extra_cols: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the columns in chunks of about ``size`` bytes of text and return a struct column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_batches(
            [
                _to_record_batch(func(*chunk), arrow_schema)
                for chunk in _iter_column_chunks(columns, size)
            ]
        ).to_struct_array()

    return F.arrow_udf(process_batch, spark_schema)(text_col, *extra_cols)


def map_texts(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Like :func:`apply_text_udf` on all columns of ``df`` (text first), but ``func`` may return any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_column_chunks(batch.columns, CHUNK_BYTES):
                yield _to_record_batch(func(*chunk), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, values) chunks of about ``size`` bytes, without splitting any string or binary value."""
    data, offsets = get_byte_buffers(texts)
    arrow_type = (
        pa.binary() if texts.type in (pa.binary(), pa.large_binary()) else pa.string()
    )
    for row_slice in chunk_slices(offsets, size):
        chunk_offsets = offsets[row_slice.start : row_slice.stop + 1]
        yield row_slice, array_from_bytes(
            data[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
            arrow_type,
        )


def _iter_column_chunks(
    columns: Sequence[pa.Array], size: int
) -> Iterator[tuple[pa.Array, ...]]:
    texts, *extra_cols = columns
    for row_slice, chunk in text_chunks(texts, size):
        yield chunk, *(column[row_slice] for column in extra_cols)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name]).cast(field.type) for field in schema],
        schema=schema,
    )
