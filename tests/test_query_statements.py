"""Tests that every query with a reference SQL statement matches the DuckDB result."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from tests.comparison import assert_same_rows, run_sql
from tillsight import queries


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, statement in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
