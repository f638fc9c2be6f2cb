"""Tests for versioned table upserts, overwrites and compaction."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tillsight.runtime import create_local_dataframe
from tillsight.sources import files, versioned
from tillsight.sources.tables import read_table
from tillsight.sources.versioned import VersionedTable


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "stock"), ["item"])


def stock(spark, **quantities):
    return create_local_dataframe(spark, quantities.items(), "item string, pieces long")


def test_reads_return_latest_row_per_key(spark, table):
    table.add(stock(spark, mug=1, rug=1))
    table.add(stock(spark, mug=2, vase=2))
    table.add(stock(spark, vase=3))
    assert dict(read_table(spark, table.path).collect()) == {
        "mug": 2,
        "rug": 1,
        "vase": 3,
    }
    assert sorted(table.read(before=2).collect()) == [
        ("mug", 2),
        ("rug", 1),
        ("vase", 2),
    ]
    table.replace(stock(spark, lamp=9))
    assert table.read().collect() == [("lamp", 9)]


def test_add_ignores_replayed_last_version_and_rejects_out_of_order_versions(
    spark, tmp_path
):
    append_only_table = VersionedTable(spark, str(tmp_path))
    for version, quantity in ((0, 1), (1, 2), (1, 5)):
        append_only_table.add(stock(spark, mug=quantity), version)
    for version in (0, 3):
        with pytest.raises(ValueError, match="is at version 1"):
            append_only_table.add(stock(spark, mug=5), version)
    assert sorted(append_only_table.read().collect()) == [("mug", 1), ("mug", 2)]


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(stock(spark, mug=1))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(8).selectExpr(
                "'rug' AS item", "if(id < 7, id, raise_error('lost')) AS pieces"
            )
        )
    assert table.read().collect() == [("mug", 1)]
    table.add(stock(spark, rug=2))
    assert sorted(table.read().collect()) == [("mug", 1), ("rug", 2)]


def test_versions_are_compacted_in_tiers(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "TIER", 2)
    for version in range(7):
        table.add(stock(spark, mug=version, **{f"item{version}": version}))
    assert [run[:2] for run in table.live_runs()] == [(0, 3), (4, 5), (6, 6)]
    assert len(table.superseded()) == 7 and not {
        run.path for run in table.live_runs()
    } & set(table.superseded())
    assert dict(table.read().collect()) == {"mug": 6} | {
        f"item{version}": version for version in range(7)
    }
    assert (
        dict(table.read(before=3).collect())["mug"] == 2
        and len(table.added_by(5).collect()) == 2
    )


@pytest.mark.parametrize("note", ["", "0", "7"])
def test_last_version_tolerates_empty_or_stale_version_hint(spark, table, note):
    for version in range(3):
        table.add(stock(spark, mug=version))
    files.write_text_file(spark, f"{table.path}/_LAST", note)
    assert table.last_version() == 2
