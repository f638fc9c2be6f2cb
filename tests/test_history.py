"""Test facts and running features for incremental loads that span many tasks."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tests.samples import make_lines_df, make_dirty_lines
from tillsight.operators import history
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import add_line_features
from tillsight.runtime import checkpoint, create_local_dataframe


@pytest.fixture(scope="module")
def load(spark):
    """Return the second load's lines, the new facts they add, and the existing facts from the first load."""
    rows = make_dirty_lines(500)
    first, second = (
        add_line_features(clean_lines(make_lines_df(spark, batch)))
        for batch in (rows[:200], rows[200:])
    )
    existing_facts = checkpoint(
        history.new_facts(
            first, create_local_dataframe(spark, [], history.FACTS_SCHEMA)
        )
    )
    return second, checkpoint(history.new_facts(second, existing_facts)), existing_facts


def test_only_high_volume_customers_are_range_partitioned(
    load, set_limits, monkeypatch
):
    expected_df = history.add_running_features(*load)
    range_slices = history.range_slices
    sliced_customer_ids = set()

    def spy_range_slices(lines, column):
        sliced_customer_ids.update(line.customer_id for line in lines.collect())
        return range_slices(lines, column)

    monkeypatch.setattr(history, "range_slices", spy_range_slices)
    set_limits(group_rows=60)
    assert_same_rows(history.add_running_features(*load), expected_df)
    assert sliced_customer_ids == {1}


def test_new_facts_avoids_hash_aggregate_that_could_spill_on_large_load(
    load, set_limits, capsys
):
    lines, expected_df, existing_facts = load
    set_limits(group_rows=60)
    actual_df = history.new_facts(lines, existing_facts)
    actual_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert_same_rows(actual_df, expected_df)
