"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets of two on average. Each bucket stores a pilot: a seed that hashes its
keys to free slots or, for a single-key bucket, that key's slot encoded as a negative number.
"""

from __future__ import annotations

import numpy as np

from tillsight.llm.arrays import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot table."""
    return (splitmix64(keys) % bucket_count(num_keys)).astype(np.int64)


def compute_slots(
    keys: np.ndarray, pilots: np.ndarray | int, num_keys: int
) -> np.ndarray:
    """Return each key's slot, given its pilot. Keys outside the original key set get an arbitrary slot."""
    return np.where(
        pilots < 0,
        -1 - pilots,
        (splitmix64(splitmix64(keys), np.abs(pilots)) % num_keys).astype(np.int64),
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map the distinct integer ``keys`` one-to-one onto ``range(len(keys))``."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, num_keys)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    loads = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for load in np.unique(loads[loads > 1])[::-1]:
        pending_keys = keys[loads == load].reshape(-1, load)
        pending_buckets = buckets[loads == load][::load]
        pilot = 0
        while len(pending_buckets):
            slots = compute_slots(pending_keys, pilot, num_keys)
            assigned = ~occupied[slots].any(1)
            _, inverse, slot_counts = np.unique(
                slots[assigned].ravel(), return_inverse=True, return_counts=True
            )
            assigned[assigned] = (slot_counts[inverse] == 1).reshape(-1, load).all(1)
            occupied[slots[assigned]] = True
            pilots[pending_buckets[assigned]] = pilot
            pending_keys = pending_keys[~assigned]
            pending_buckets = pending_buckets[~assigned]
            pilot = pilot + 1
    pilots[buckets[loads == 1]] = -1 - np.flatnonzero(~occupied)
    return pilots
