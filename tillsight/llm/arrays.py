"""NumPy and Arrow helpers for hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

# The seed of Spark's xxhash64, so that a string has the same hash in Python and in SQL.
HASH_SEED = 42
# Bytes of text processed per chunk. Keeps a task's temporary arrays within tens of megabytes.
CHUNK_BYTES = 2**21
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each seed gives a different bijection."""
    values = (
        values.astype(np.uint64)
        + (np.atleast_1d(seed).astype(np.uint64) + 1) * GOLDEN_RATIO
    )
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(strings)
    )


def hash_windows(
    values: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``window_size`` integers beginning at each index in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        hashes = splitmix64(hashes ^ values[starts + offset].astype(np.uint64))
    return hashes


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode rows as integers, with one code per distinct row. Requires two or more columns of integers below 2^31."""
    columns = iter(columns)
    codes = next(columns)
    for column in columns:
        codes = (
            pa.array((codes.astype(np.int64) << 32) | column)
            .dictionary_encode()
            .indices.to_numpy()
        )
    return codes


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array of unique keys, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into ``(range_ids, positions)``, with one entry per position in each range."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_ids],
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def chunk_slices(offsets: np.ndarray, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_size``. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the element offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by ``data``, split at the given byte ``offsets``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def group_into_lists(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Collect ``values`` into ``num_groups`` lists. Values must be sorted by ascending group ID."""
    return pa.ListArray.from_arrays(
        pa.array(
            lengths_to_offsets(np.bincount(group_ids, minlength=num_groups)), pa.int32()
        ),
        values,
    )
