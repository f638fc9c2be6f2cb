"""Store token ids in raw binary shards, with a minimal perfect hash index for lookup by document key.

Directory layout::

    shards/NNNNNN.ids   raw little-endian token ids; shards are range-partitioned by key
    index/NNNNNN.idx    one hash partition of the keys: its pilots, then one INDEX_RECORD_DTYPE record per key
    catalog/            a Parquet table for listing the documents
    manifest.json       the token id width and index partition sizes; written last

A lookup takes three reads regardless of store size: the pilot, the index record and the token ids.
Tasks write the files through PyArrow, so the directory may be on a shared mount, HDFS or an object
store. Files are renamed to their final path only when complete, and task retries are idempotent.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    CHUNK_BYTES,
    HASH_SEED,
    lengths_to_offsets,
    get_byte_buffers,
    chunk_slices,
    splitmix64,
)
from tillsight.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from tillsight.llm.text import quoted_column, text_chunks, sanitize_text
from tillsight.llm.tokens import Encoder, widen_ids
from tillsight.operators.joins import Lookup
from tillsight.operators.ranking import add_running_total
from tillsight.runtime import checkpoint_with_count, share
from tillsight.session import Limits
from tillsight.sources import files

# A document's location: ``offset`` is its token offset within the shard, ``start`` within the whole store.
LOCATION_COLUMNS = ("shard", "offset", "start", "n_tokens")
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("offset", "<u8"),
        ("start", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
# Fingerprints are a bijective hash of the key, so lookups have no false positives.
FINGERPRINT_SEED = 1


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encoder: Encoder,
    shards: int | None = None,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenize ``docs_df`` into a new store at ``path``, in ascending order of the integer ``key_col``.

    ``shards`` defaults to the number of partitions that Spark chooses for the sort.

    Every row is stored. Null or empty text is encoded as just the end token. Rows with a null key sort
    first and cannot be looked up. Rows with duplicate keys are ordered by text hash, and a lookup returns
    the first. Other columns are ignored. Raises ``FileExistsError`` if ``path`` already exists.
    """
    spark = docs_df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    storage = _Storage(files.qualify_path(spark, path))
    broadcast_encoder = share(spark, encoder)
    id_bytes = encoder.id_bytes

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        with storage.create(_shard_name(shard_id)) as output:
            for batch in batches:
                for row_slice, texts in text_chunks(batch["text"]):
                    payload, byte_offsets = get_byte_buffers(
                        broadcast_encoder.value.encode(texts)
                    )
                    offsets = (output.tell() + byte_offsets) // id_bytes
                    output.write(payload)
                    locations = {
                        "shard": np.full(len(texts), shard_id),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][row_slice]} | locations
                    )

    def write_index(entries: pa.Table) -> pa.Table:
        keys = entries["doc_id"].to_numpy()
        partition_id = entries["part"][0].as_py()
        pilots = find_pilots(keys)
        slots = compute_slots(keys, pilots[compute_buckets(keys, len(keys))], len(keys))
        records = np.empty(len(keys), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = splitmix64(keys, FINGERPRINT_SEED)
        for name in LOCATION_COLUMNS:
            records[name][slots] = entries[name].to_numpy()
        with storage.create(_index_name(partition_id)) as output:
            output.write(pilots.tobytes() + records.tobytes())
        return pa.table({"part": [partition_id], "size": [len(keys)]})

    texts_df = docs_df.select(
        quoted_column(key_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    texts_df = texts_df.withColumn("digest", F.xxhash64("text"))
    sort_cols = ["doc_id", "digest"]
    partitioned_df = (
        texts_df.repartitionByRange(shards, *sort_cols)
        if shards
        else texts_df.repartitionByRange(*sort_cols)
    )
    locations_df = partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )
    locations_df, num_docs = checkpoint_with_count(locations_df)
    shard_sizes_df = locations_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    shard_starts_df = add_running_total(
        shard_sizes_df, ["shard"], F.col("tokens"), "start"
    ).drop("tokens")
    catalog_df = Lookup(shard_starts_df, "shard", matches="rows").attach(
        locations_df, "offset"
    )
    catalog_df.withColumn("start", F.expr("start + offset")).select(
        "doc_id", *LOCATION_COLUMNS
    ).write.parquet(f"{path}/catalog")

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_docs / Limits.of(spark).group_rows),
    )
    keyed_df = _read_catalog(spark, path).where("doc_id IS NOT NULL")
    deduplicated_df = keyed_df.groupBy("doc_id").agg(
        *(F.min_by(name, "start").alias(name) for name in LOCATION_COLUMNS)
    )
    index_df = deduplicated_df.withColumn(
        "part", _index_partition_id("doc_id", num_partitions)
    ).repartitionById(num_partitions, "part")
    partition_sizes = dict(
        index_df.groupBy("part")
        .applyInArrow(write_index, "part long, size long")
        .collect()
    )
    manifest = {
        "id_bytes": id_bytes,
        "part_sizes": [partition_sizes.get(i, 0) for i in range(num_partitions)],
    }
    files.write_text_file(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenStore(spark, path)


class TokenStore:
    """A fully written token store. Reads return ``doc_id``, ``start``, ``n_tokens`` and binary ``ids`` columns.

    ``ids`` are little-endian unsigned 32-bit integers, regardless of the width used in the shards.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        manifest = files.read_text_file(spark, f"{path}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"there is no finished token store at {path}")
        self.spark, self.folder = spark, path
        self.reader = StoreReader(
            _Storage(files.qualify_path(spark, path)), **json.loads(manifest)
        )

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored row."""
        return _read_catalog(self.spark, self.folder).select("doc_id")

    def scan(self) -> DataFrame:
        """Read all stored rows, including those with null or duplicate keys."""
        return self._read(_read_catalog(self.spark, self.folder))

    def fetch(self, keys_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
        """Return one row per distinct key found in the index, skipping null and unmatched keys."""
        reader = self.reader
        num_partitions = len(self.reader.part_sizes)

        def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return reader.locate(
                TaskContext.get().partitionId(),
                (batch["doc_id"].to_numpy() for batch in batches),
            )

        distinct_keys_df = (
            keys_df.select(quoted_column(key_col).cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        partitioned_df = distinct_keys_df.repartitionById(
            num_partitions, _index_partition_id("doc_id", num_partitions)
        )
        return self._read(partitioned_df.mapInArrow(locate_keys, _CATALOG_SCHEMA))

    def _read(self, locations_df: DataFrame) -> DataFrame:
        # Set the partition count explicitly: these small rows reference far more data than Spark estimates.
        num_partitions = len(self.reader.part_sizes)
        sorted_df = locations_df.repartition(
            num_partitions, F.floor(F.col("start") / CHUNK_BYTES)
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(
            self.reader.read, "doc_id long, start long, n_tokens long, ids binary"
        )


@dataclass(frozen=True)
class StoreReader:
    """Reads a store's files without Spark, in a task or in a training loop."""

    storage: _Storage
    id_bytes: int
    part_sizes: list[int]

    def get(self, key: int) -> np.ndarray | None:
        """Return the token ids of one document, or ``None`` if the key is not found."""
        keys = np.array([key], "<i8")
        partition_id = (xxhash.xxh64_intdigest(keys.tobytes(), HASH_SEED) >> 1) % len(
            self.part_sizes
        )
        if not (num_records := self.part_sizes[partition_id]):
            return None
        with self.storage.open(_index_name(partition_id)) as index_file:
            pilot = _read_array(
                index_file, PILOT_DTYPE, compute_buckets(keys, num_records)[0], 1
            )
            slot = compute_slots(keys, pilot, num_records)[0]
            (record,) = _read_array(
                index_file,
                INDEX_RECORD_DTYPE,
                slot,
                1,
                skip=bucket_count(num_records) * PILOT_DTYPE.itemsize,
            )
        if record["fingerprint"] != splitmix64(keys, FINGERPRINT_SEED)[0]:
            return None
        with self.storage.open(_shard_name(record["shard"])) as shard_file:
            return _read_array(
                shard_file,
                np.dtype(f"<u{self.id_bytes}"),
                record["offset"],
                record["n_tokens"],
            )

    def locate(
        self, partition_id: int, key_batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Look up keys in one index partition and yield the locations of the matching documents."""
        if not (num_records := self.part_sizes[partition_id]):
            return
        with self.storage.open(_index_name(partition_id)) as index_file:
            pilots = _read_array(index_file, PILOT_DTYPE, 0, bucket_count(num_records))
            records = _read_array(
                index_file, INDEX_RECORD_DTYPE, 0, num_records, skip=pilots.nbytes
            )
        for keys in key_batches:
            candidates = records[
                compute_slots(
                    keys, pilots[compute_buckets(keys, num_records)], num_records
                )
            ]
            is_match = candidates["fingerprint"] == splitmix64(keys, FINGERPRINT_SEED)
            locations = {
                name: candidates[name][is_match].astype(np.int64)
                for name in LOCATION_COLUMNS
            }
            yield pa.record_batch({"doc_id": keys[is_match]} | locations)

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read token ids for locations sorted by ``start``, coalescing adjacent documents into one request."""
        for batch in batches:
            for row_slice in chunk_slices(
                lengths_to_offsets(batch["n_tokens"].to_numpy())
            ):
                shard_ids, offsets, _, token_counts = (
                    batch[name][row_slice].to_numpy() for name in LOCATION_COLUMNS
                )
                output_offsets = lengths_to_offsets(token_counts)
                payload = bytearray()
                is_run_boundary = (np.diff(shard_ids) != 0) | (
                    np.diff(offsets) != token_counts[:-1]
                )
                run_boundaries = np.flatnonzero(
                    np.concatenate([[True], is_run_boundary, [True]])
                )
                run_starts = run_boundaries[:-1]
                run_lengths = np.diff(output_offsets[run_boundaries])
                for shard_id in np.unique(shard_ids):
                    in_shard = shard_ids[run_starts] == shard_id
                    with self.storage.open(_shard_name(shard_id)) as shard_file:
                        for offset, length in zip(
                            offsets[run_starts[in_shard]],
                            run_lengths[in_shard],
                            strict=True,
                        ):
                            payload += _read_array(
                                shard_file,
                                np.dtype(f"<u{self.id_bytes}"),
                                offset,
                                length,
                            ).data
                ids = widen_ids(
                    np.frombuffer(payload, np.uint8), output_offsets, self.id_bytes
                )
                yield batch[row_slice].select(
                    ["doc_id", "start", "n_tokens"]
                ).append_column("ids", ids)


@dataclass(frozen=True)
class _Storage:
    uri: str

    def open(self, name: str) -> pa.NativeFile:
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        fs, root = FileSystem.from_uri(self.uri)
        parent_dir = f"{root}/{name}".rpartition("/")[0]
        fs.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as output:
            yield output
        fs.move(temp_path, f"{root}/{name}")


_CATALOG_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *LOCATION_COLUMNS))


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CATALOG_SCHEMA).parquet(f"{path}/catalog")


def _shard_name(shard_id: int) -> str:
    return f"shards/{shard_id:06d}.ids"


def _index_name(partition_id: int) -> str:
    return f"index/{partition_id:06d}.idx"


def _index_partition_id(key_col: str, num_partitions: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(key_col), 1) % num_partitions).cast("int")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read a slice of the array stored at byte offset ``skip``. Raises if the file is truncated."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize),
        dtype,
        int(count),
    )
