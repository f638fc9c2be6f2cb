"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector, projected to a few dimensions and mapped to
a Hilbert key. Documents are concatenated in key order and split into full sequences, so only the
last sequence of the whole corpus needs padding.

Texts are tokenised once and materialised as a table. Only keys and lengths are range-sorted; token
ids are then joined to their positions on a unique row id, so duplicates cannot skew the join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    expand_ranges,
    splitmix64,
)
from tillsight.llm.hilbert import hilbert_keys
from tillsight.llm.text import quoted_column, map_texts, sanitize_text
from tillsight.llm.tokens import Encoder, widen_ids
from tillsight.operators.ranking import add_running_total
from tillsight.runtime import new_scratch_path, share

SEQUENCE_LENGTH = 4096


@dataclass(frozen=True)
class HilbertCurveConfig:
    """Hilbert key settings: hash ``buckets``, projected ``dimensions`` and quantisation ``bits`` per dimension."""

    buckets: int = 256
    dimensions: int = 6
    bits: int = 10
    seed: int = 42

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's Hilbert key. Document ``i`` is ``token_ids[offsets[i]:offsets[i + 1]]``."""
        num_docs = len(offsets) - 1
        token_buckets = (
            splitmix64(np.arange(int(token_ids.max()) + 1), self.seed) % self.buckets
        ).astype(np.int32)
        flat_indices = np.repeat(
            np.arange(num_docs) * self.buckets, np.diff(offsets)
        ) + token_buckets.take(token_ids)
        vectors = np.bincount(flat_indices, minlength=num_docs * self.buckets).reshape(
            num_docs, self.buckets
        )
        signs = np.where(
            splitmix64(np.arange(self.buckets * self.dimensions), self.seed + 1) & 1,
            1,
            -1,
        )
        # Integer products are exact, so keys do not depend on how documents are batched.
        points = (
            vectors
            @ signs.reshape(self.buckets, -1)
            / np.sqrt((vectors * vectors).sum(1, keepdims=True))
        )
        # The coordinates are roughly standard normal, and this logistic function approximates their CDF.
        grid_coords = (2**self.bits - 1) / (1 + np.exp(-1.702 * points))
        return hilbert_keys(np.rint(grid_coords), self.bits)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = SEQUENCE_LENGTH,
    curve: HilbertCurveConfig = HilbertCurveConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack ``docs`` into sequences, returning one row per document piece. Every token is in exactly one piece.

    ``doc_id``, ``start`` and ``length`` locate the piece in its document of ``doc_tokens`` tokens,
    ``sequence_id`` and ``offset`` locate it in its sequence, ``curve_key`` is the document's Hilbert
    key, and ``ids`` holds the token ids as little-endian unsigned 32-bit integers.

    A null or empty text encodes to just the end token. Ties on the Hilbert key are ordered by
    ``doc_id``, nulls first. Every row is packed, including duplicates. Other columns of ``docs``
    are ignored.
    """
    spark = docs.sparkSession
    id_bytes = encoder.id_bytes
    broadcast_encoder = share(spark, encoder)

    def encode_batch(texts: pa.Array, doc_ids: pa.Array) -> dict:
        ids = broadcast_encoder.value.encode(texts)
        payload, offsets = get_byte_buffers(ids)
        curve_keys = curve.keys(payload.view(f"<u{id_bytes}"), offsets // id_bytes)
        return {
            "ids": ids,
            "doc_id": doc_ids,
            "curve_key": curve_keys,
            "doc_tokens": np.diff(offsets) // id_bytes,
        }

    def split_into_pieces(
        ids: pa.Array, doc_ids: pa.Array, curve_keys: pa.Array, positions: pa.Array
    ) -> dict:
        payload, offsets = get_byte_buffers(ids)
        doc_starts = positions.to_numpy()
        doc_lengths = np.diff(offsets) // id_bytes
        rows, sequence_ids = expand_ranges(
            doc_starts // sequence_length,
            (doc_starts + doc_lengths - 1) // sequence_length + 1,
        )
        piece_starts = np.maximum(doc_starts[rows], sequence_ids * sequence_length)
        piece_lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[rows], (sequence_ids + 1) * sequence_length
            )
            - piece_starts
        )
        return {
            "doc_id": doc_ids.take(rows),
            "start": piece_starts - doc_starts[rows],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[rows],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": curve_keys.take(rows),
            "ids": widen_ids(payload, lengths_to_offsets(piece_lengths), id_bytes),
        }

    texts_df = docs.select(
        sanitize_text(text).alias("text"),
        quoted_column(key).cast("long").alias("doc_id"),
    )
    encoded_df = map_texts(
        texts_df,
        encode_batch,
        "ids binary, doc_id long, curve_key long, doc_tokens long",
    )
    encoded_df = encoded_df.withColumns(
        {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    # Write Parquet instead of checkpointing so that column pruning lets the sort read only the small columns.
    scratch_path = new_scratch_path(spark, "encoded")
    encoded_df.write.parquet(scratch_path, compression="zstd")
    encoded_df = spark.read.schema(encoded_df.schema).parquet(scratch_path)

    sort_cols = ["curve_key", "doc_id", "digest", "row"]
    positions_df = add_running_total(
        encoded_df.drop("ids"), sort_cols, F.col("doc_tokens"), "position"
    )
    joined_df = encoded_df.select("row", "ids").join(
        positions_df.hint("shuffle_hash"), "row"
    )
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long"
    return map_texts(
        joined_df.select("ids", "doc_id", "curve_key", "position"),
        split_into_pieces,
        f"{schema}, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with its ``ids``, unpadded token count ``n_tokens`` and ``piece_lengths``.

    A short sequence is right-padded with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
    )
