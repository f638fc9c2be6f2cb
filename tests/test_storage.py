"""Tests for the on-disk size of stored tables."""

from __future__ import annotations

from tillsight.sources.tables import write_table
from tillsight.sources.versioned import VersionedTable


def test_sequential_keys_compress_well(spark, tmp_path):
    keys_df = spark.range(0, 200_000, 1, 1)
    versioned_table = VersionedTable(spark, f"{tmp_path}/versioned")
    versioned_table.replace(keys_df)
    for stored_df in (
        write_table(keys_df, f"{tmp_path}/plain"),
        versioned_table.read(),
    ):
        assert stored_df.toArrow()["id"].to_pylist() == list(range(200_000))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 40_000
