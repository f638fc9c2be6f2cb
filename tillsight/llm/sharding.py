"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference list over the slots of a prime-sized lookup table, derived only from its
name. Shards are assigned their next free slot in round-robin order, so slot counts differ by at most
one, and adding or removing a shard moves few documents between other shards. A document's slot is a
hash of its key; the table is broadcast, so assignment is a narrow transformation in the JVM.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import quoted

TABLE_SLOTS = 65_537
# Caps the size of the broadcast lookup table. Allows 100 slots per shard for 10,000 shards.
MAX_TABLE_SLOTS = 2**20


def shard_names(shards: int) -> list[str]:
    """Return names for the given number of shards. Existing names are stable when shards are added."""
    return [f"shard-{index:05d}" for index in range(shards)]


def build_slot_table(names: Sequence[str], num_slots: int = TABLE_SLOTS) -> list[int]:
    """Map each slot to the index of its shard in ``names``. Slots are assigned round-robin in shard name order."""
    if not 2 <= num_slots <= MAX_TABLE_SLOTS or any(
        num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_TABLE_SLOTS:,}, not {num_slots}"
        )
    if not 0 < len(names) <= num_slots or len(set(names)) < len(names):
        raise ValueError(
            f"there must be between 1 and {num_slots} shards, with distinct names"
        )
    shard_preferences = [
        (shard, _preferences(name, num_slots))
        for name, shard in sorted(zip(names, count()))
    ]
    slot_to_shard = {}
    for shard, preferences in islice(cycle(shard_preferences), num_slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(num_slots)]


def assign_shards(
    docs: DataFrame,
    names: Sequence[str],
    num_slots: int = TABLE_SLOTS,
    key: str = "doc_id",
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to, and that slot's ``shard``, to ``docs``.

    Assignment depends only on the key, which may have any type that Spark can hash. Rows with equal
    keys go to the same shard, as do all rows with a null key.
    """
    slot_to_shard = F.from_json(
        F.lit(json.dumps(build_slot_table(names, num_slots))), "array<int>"
    )
    shard_name = F.get(
        F.from_json(F.lit(json.dumps(list(names))), "array<string>"), "owner"
    )
    slots_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "owner")
    )
    hashed_df = docs.withColumn(
        "slot", F.pmod(F.xxhash64(quoted(key)), F.lit(num_slots)).cast("int")
    ).drop("shard")
    lookup_df = F.broadcast(slots_df.select("slot", shard_name.alias("shard"))).alias(
        "owned"
    )
    return (
        hashed_df.alias("placed")
        .join(lookup_df, F.expr("placed.slot = owned.slot"))
        .select("placed.*", "owned.shard")
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``output_dir`` as Parquet, partitioned by shard.

    Spark splits a shard that is too large for one task, such as that of a hot key, into several files.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )


def _preferences(shard_name: str, num_slots: int) -> Iterator[int]:
    """Generate a shard's slot preference order from a hashed start and stride.

    Since ``num_slots`` is prime, any stride visits every slot exactly once per cycle.
    """
    start = xxhash.xxh64_intdigest(shard_name.encode(), 0) % num_slots
    stride = xxhash.xxh64_intdigest(shard_name.encode(), 1) % (num_slots - 1) + 1
    return (position % num_slots for position in count(start, stride))
