"""The layout of a job's output folder. Jobs that share a folder can read each other's output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.runtime import run_concurrently
from tillsight.sources.tables import (
    CsvTable,
    read_csv,
    write_csv,
    write_report,
    write_table,
)
from tillsight.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """An output folder: Parquet or CSV in ``tables/``, small CSV files in ``reports/`` and artifacts in ``model/``."""

    spark: SparkSession
    root: str
    csv: bool = False

    @property
    def model_path(self) -> str:
        return f"{self.root}/model"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def versioned(
        self, name: str, key: Sequence[str] = (), schema: StructType | None = None
    ) -> VersionedTable:
        """Return a versioned table that later jobs or batches can update."""
        return VersionedTable(self.spark, self.table_path(name), key, schema)

    def replaceable(self, name: str) -> VersionedTable | CsvTable:
        """Return a table that a later job can fully overwrite."""
        return (
            CsvTable(self.spark, self.table_path(name))
            if self.csv
            else self.versioned(name)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored table."""
        if not self.csv:
            return write_table(df, self.table_path(name))
        write_csv(df, self.table_path(name))
        return read_csv(self.spark, self.table_path(name), df.schema)

    def report(self, **reports: Callable[[], DataFrame]) -> None:
        """Compute and write the named reports concurrently."""

        def write(name: str) -> None:
            write_report(reports[name](), self.report_path(name))

        run_concurrently(self.spark, *(partial(write, name) for name in reports))

    def store_and_report(
        self, name: str, df: DataFrame, **reports: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run :meth:`store` and :meth:`report` concurrently. The reports must not read the stored table."""
        return run_concurrently(
            self.spark, lambda: self.store(name, df), lambda: self.report(**reports)
        )[0]
