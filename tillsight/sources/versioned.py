"""A versioned Parquet table that supports reads during writes and tolerates interrupted writes.

Every write goes to a new version folder and becomes visible only once Spark has committed it. No data is
overwritten or deleted, so the previous version stays readable if a write fails, and a replayed
micro-batch is detected by its version number. Only one writer at a time is supported.

Changes use tiered compaction: every ``TIER`` writes are merged into one folder, every ``TIER`` of those
into another, and so on. Both the number of folders a reader opens and the number of times a row is
rewritten therefore grow logarithmically with the number of writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.runtime import create_local_dataframe
from tillsight.sources import files

TIER = 8
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_SINCE = "since"
_VERSION_DIGITS = 10


class VersionRange(NamedTuple):
    """A folder that covers versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class VersionedTable:
    """A merge-on-read table made up of the latest snapshot and the changes written since.

    Args:
        key: primary key columns used to upsert changes. Without a key, changes are
            appended. The key is stored with the table, so readers need not supply it.
        sorted_by: columns that compacted folders are sorted on, so that a filter on them skips most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.sorted_by = list(sorted_by)

    def last_version(self) -> int:
        """Return the latest committed version, or -1. The ``_LAST`` hint file avoids listing the whole table."""
        version_hint = files.read_text_file(self.spark, f"{self.path}/_LAST") or ""
        if not version_hint.isdigit() or not self._runs_ending_at(int(version_hint)):
            return max(
                (run.last for run in self._list("[0-9]" * _VERSION_DIGITS)), default=-1
            )
        return next(
            version
            for version in count(int(version_hint))
            if not self._runs_ending_at(version + 1)
        )

    def exists(self) -> bool:
        return self.last_version() >= 0

    def live_runs(self, before: int | None = None) -> list[VersionRange]:
        """Return the minimal set of version ranges that covers the table, oldest first."""
        version = (
            self.last_version()
            if before is None
            else min(self.last_version(), before - 1)
        )
        runs = []
        while version >= 0:
            runs.append(min(self._runs_ending_at(version)))
            version = runs[-1].first - 1
        return runs[::-1]

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows. A table that was never written reads as empty if its schema is declared.

        Args:
            before: exclude this version and later ones.
            prefilter: a filter on columns that never change for a key. It is applied before the
                versions are merged, so that only matching rows are shuffled.
        """
        if runs := self.live_runs(before):
            return self._combine(runs, prefilter)
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def added_by(self, version: int) -> DataFrame:
        """Return the rows that :meth:`add` wrote in ``version``."""
        return self._scan([max(self._runs_ending_at(version))])

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as a new snapshot that replaces the table's contents."""
        self._write(rows, _SNAPSHOT, version)

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` by key, or append them if there is no key. A replay of the latest ``version`` is skipped."""
        latest, span = self._write(rows, _CHANGES, version), 1
        while (latest + 1) % (span * TIER) == 0:
            span *= TIER
        if (
            span > 1
            and len(
                recent_runs := [
                    run for run in self.live_runs() if run.last > latest - span
                ]
            )
            > 1
        ):
            compacted_df = self._combine(recent_runs)
            if self.sorted_by:
                compacted_df = compacted_df.repartitionByRange(
                    *self.sorted_by
                ).sortWithinPartitions(*self.sorted_by)
            self._commit(compacted_df, latest, f"{_SINCE}{recent_runs[0].first}")

    def superseded(self) -> list[str]:
        """List folders that neither readers nor a replay of the last write need, for a retention job to delete."""
        latest = self.last_version()
        required_runs = self.live_runs(before=latest)
        return [
            run.path
            for run in self._list("[0-9]" * _VERSION_DIGITS)
            if run.last < latest and run not in required_runs
        ]

    def _runs_ending_at(self, version: int) -> list[VersionRange]:
        return self._list(f"{version:0{_VERSION_DIGITS}d}")

    def _list(self, version_glob: str) -> list[VersionRange]:
        runs = []
        for name in files.list_committed_folders(
            self.spark,
            self.path,
            f"{version_glob}/{{{_CHANGES},{_SNAPSHOT},{_SINCE}}}*",
        ):
            version, kind, _ = name.replace("/", "-").split("-")
            first = {_SNAPSHOT: 0, _CHANGES: version}.get(
                kind, kind.removeprefix(_SINCE)
            )
            runs.append(VersionRange(int(first), int(version), f"{self.path}/{name}"))
        return runs

    def _scan(self, runs: list[VersionRange]) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(run.path for run in runs))

    def _combine(
        self,
        runs: list[VersionRange],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        def load(selected_runs: list[VersionRange], *extra_exprs: str) -> DataFrame:
            rows = self._scan(selected_runs).selectExpr("*", *extra_exprs)
            return rows if prefilter is None else prefilter(rows)

        key = (
            self.key
            or (
                files.read_text_file(self.spark, f"{self.path}/_KEY") or ""
            ).splitlines()
        )
        if not key or len(runs) == 1:
            return load(runs)
        base_df = load(runs[:1])
        changes_df = load(runs[1:], "_metadata.file_path AS _file")
        latest_first_window = Window.partitionBy(*key).orderBy(F.desc("_file"))
        latest_df = changes_df.withColumn(
            "_age", F.row_number().over(latest_first_window)
        ).where("_age = 1")
        unchanged_df = base_df.join(changes_df.select(*key), key, "left_anti")
        return unchanged_df.select(*base_df.columns).union(
            latest_df.select(*base_df.columns)
        )

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> int:
        latest = self.last_version()
        target_version = latest + 1 if version is None else version
        if target_version not in (latest, latest + 1):
            raise ValueError(
                f"{self.path} is at version {latest}, which version {target_version} neither repeats nor follows"
            )
        if self.key and latest < 0:
            files.write_text_file(self.spark, f"{self.path}/_KEY", "\n".join(self.key))
        if target_version > latest:
            self._commit(rows, target_version, kind)
            files.write_text_file(self.spark, f"{self.path}/_LAST", str(target_version))
        return target_version

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        folder = (
            f"{self.path}/{version:0{_VERSION_DIGITS}d}/{kind}-{uuid.uuid4().hex[:8]}"
        )
        writer.options(**files.PARQUET_OPTIONS).parquet(folder)
