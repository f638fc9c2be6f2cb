"""Incremental loading of processed invoice lines.

The lines table is append-only. Customer features are stored in a separate table, one row per
customer, and joined to the lines at read time. A batch therefore updates the features for all
existing lines of a large account by writing a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import (
    add_line_features,
    features_from_facts,
    join_features,
)
from tillsight.plans.preparation import read_lines
from tillsight.schema import CUSTOMERS, INVOICE_LINES, LONG, struct
from tillsight.sources.customer_history import CustomerHistory
from tillsight.sources.tables import Source
from tillsight.sources.versioned import VersionedTable
from tillsight.sources.workspace import Workspace


class VersionedLineStore:
    """Line, fact and feature tables with shared version numbers. A batch is committed once its features are written."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        base_path = Workspace(spark, output).table_path("current_lines")
        self.lines = VersionedTable(
            spark, f"{base_path}/lines", schema=INVOICE_LINES, sorted_by=["txn_id"]
        )
        self.history = CustomerHistory(spark, f"{base_path}/history")
        self.customers = VersionedTable(
            spark,
            f"{base_path}/customers",
            ["customer_id"],
            struct(CUSTOMERS, lines=LONG),
        )

    def read(self) -> DataFrame:
        """Return all committed lines with their line features and the latest customer features."""
        next_version = self.customers.last_version() + 1
        return join_features(
            self.lines.read(before=next_version),
            self.customers.read(before=next_version),
        )

    def insert(self, batch: DataFrame) -> None:
        """Complete any interrupted batch, then append the cleaned lines whose ``txn_id`` is not already stored."""
        self._update_customers()
        min_id, max_id = batch.agg(F.min("txn_id"), F.max("txn_id")).first()
        existing_ids = (
            self.lines.read()
            .where(F.col("txn_id").between(min_id, max_id))
            .select("txn_id")
        )
        # Skip the anti join, and its shuffle, when no stored line falls in the batch's key range.
        self.lines.add(
            batch
            if existing_ids.isEmpty()
            else batch.join(existing_ids, "txn_id", "left_anti")
        )
        self._update_customers()

    def _update_customers(self) -> None:
        if (version := self.lines.last_version()) > self.customers.last_version():
            new_facts, existing_facts = self.history.extend(
                add_line_features(self.lines.added_by(version)), version
            )
            self.customers.add(
                features_from_facts(existing_facts.union(new_facts)), version
            )


def run_load(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Upsert a batch of invoice lines into ``current_lines`` and refresh the affected customers' features.

    Returns the updated customers; use :meth:`VersionedLineStore.read` for the full table. Loads are
    idempotent and can be replayed in any order, provided that a ``txn_id`` always identifies the same line.
    """
    store = VersionedLineStore(spark, output)
    store.insert(clean_lines(read_lines(spark, source)))
    return store.customers.added_by(store.customers.last_version())
