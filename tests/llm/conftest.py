"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows
from tillsight.runtime import checkpoint, create_local_dataframe


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a checkpointed, three-partition DataFrame from rows."""
    return lambda rows, schema=DOCUMENTS_SCHEMA: checkpoint(
        create_local_dataframe(spark, rows, schema).repartition(3)
    )


@pytest.fixture(scope="session")
def odd_docs(table):
    """Return edge-case documents with extra columns that collide with the operators' output and internal columns."""
    columns = (
        "score",
        "evidence",
        "row",
        "rank",
        "salt",
        "spans",
        "n_words",
        "shard",
        "slot",
        "ids",
        "kept",
        "a.b",
    )
    return table(edge_case_rows()).selectExpr(
        "*", "string(null) AS lang", *(f"'extra' AS `{name}`" for name in columns)
    )


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
