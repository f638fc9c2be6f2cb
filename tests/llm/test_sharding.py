"""Test slot table balance and stability, and the assignment of documents to shards."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import sort_rows, edge_case_rows
from tillsight.llm import sharding
from tillsight.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_slot_table,
    shard_names,
    write_shards,
)


def test_slots_are_assigned_round_robin_by_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda name, slots: iter(preferences[name])
    )
    assert build_slot_table("abc", 7) == [1, 0, 1, 0, 2, 2, 0]
    assert build_slot_table("ca", 7) == [1, 1, 1, 1, 0, 0, 0]


def test_slot_table_is_balanced_and_stable_when_adding_a_shard():
    before = build_slot_table(shard_names(20))
    after = build_slot_table(shard_names(21))
    assert set(Counter(before).values()) == {TABLE_SLOTS // 20, TABLE_SLOTS // 20 + 1}
    assert (
        sum(old != new != 20 for old, new in zip(before, after, strict=True))
        < 0.01 * TABLE_SLOTS
    )


@pytest.mark.parametrize(
    "names, slots", [("ab", 100), ("", 7), ("aa", 7), ("abc", 2), ("ab", 2**31 - 1)]
)
def test_build_slot_table_rejects_invalid_arguments(names, slots):
    with pytest.raises(ValueError):
        build_slot_table(names, slots)


def test_assignment_matches_slot_table_without_shuffle_or_python_udf(spark):
    names = shard_names(5)
    slot_table = build_slot_table(names, 101)
    sharded_df = assign_shards(spark.range(-500, 500), names, 101, key="id")
    rows = sharded_df.collect()
    assert len(rows) == 1000
    for key, slot, shard in rows:
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(struct.pack("<q", key), 42), signed=True
        )
        assert (slot, shard) == (key_hash % 101, names[slot_table[slot]])
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not any(
        term in plan for term in ("hashpartitioning", "Python", "Arrow")
    )


def test_write_shards_preserves_edge_case_rows_and_colocates_equal_keys(
    spark, odd_docs, tmp_path
):
    write_shards(assign_shards(odd_docs, shard_names(3), 101), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored_df.columns) == sorted(odd_docs.columns)
    assert sort_rows(stored_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert stored_df.select("doc_id", "shard").distinct().count() == len(
        dict(edge_case_rows())
    )
    assert assign_shards(odd_docs.limit(0), shard_names(3), 101).collect() == []
