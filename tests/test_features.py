"""Test cleaning, feature engineering and sales reports on synthetic invoice lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.samples import HAND_CHECKED_LINES, at, make_lines_df, make_dirty_lines
from tillsight.operators.cleaning import clean_lines, cleaning_funnel
from tillsight.operators.features import (
    add_features,
    add_order_features,
    customer_features,
)
from tillsight.operators.sales import SalesReports, estimate_entity_counts
from tillsight.queries.features import BUILD_FEATURES_SQL, EXPLORE_ORDER_FEATURES_SQL
from tillsight.schema import CUSTOMER_FEATURES, PROCESSED_LINES
from tillsight.sources.tables import write_table


@pytest.fixture(scope="module")
def lines(spark):
    return clean_lines(make_lines_df(spark, HAND_CHECKED_LINES))


def test_cleaning_keeps_duplicates_and_counts_rejects_by_first_failed_rule(
    spark, lines
):
    assert sorted(row.txn_id for row in lines.collect()) == [1, 2, 3, 4, 5, 6, 7]
    funnel = cleaning_funnel(make_lines_df(spark, HAND_CHECKED_LINES)).collect()
    assert [row[2:] for row in funnel] == [
        (13, 1, 12),
        (12, 1, 11),
        (11, 2, 9),
        (9, 2, 7),
    ]
    assert [row[2:] for row in cleaning_funnel(make_lines_df(spark, [])).collect()] == [
        (0, 0, 0)
    ] * 4


def test_customer_features_match_expected_values(lines):
    assert sorted(customer_features(lines).collect()) == [
        (1, 25.0, 3, 3, 1.5, 0.25, 0.5, 2),
        (2, 15.0, 1, 1, None, 1.0, 1.0, 1),
        (3, 20.0, 1, 1, None, 0.0, 1.0, 1),
    ]


def test_order_features_match_expected_values(lines):
    assert sorted(
        set(
            add_order_features(lines)
            .select("customer_id", *CUSTOMER_FEATURES)
            .collect()
        )
    ) == [
        (1, 100 / 3, 3, 3, 1, 0.25, 1.0, 2),
        (2, 30.0, 1, 1, 0, 1.0, 1.0, 1),
        (3, 20.0, 1, 1, None, 0.0, 1.0, 1),
    ]


@pytest.mark.parametrize(
    ("first", "second", "days"),
    [
        ("2024-01-01 23:00", "2024-01-02 01:00", 0),
        ("2024-01-01 10:00:00.000001", "2024-01-03 10:00", 1),
        ("2024-03-10 02:30", "2024-03-11 02:30", 1),
        ("1969-12-30 12:00", "1970-01-02 12:00", 3),
    ],
)
def test_purchase_interval_counts_whole_wall_clock_days(spark, first, second, days):
    rows = [
        (txn_id, "A", "S", "mug", 1, at(ts), 1.0, 1, "UK")
        for txn_id, ts in enumerate((second, first))
    ]
    assert (
        customer_features(make_lines_df(spark, rows)).first().avg_time_between_purchases
        == days
    )


@pytest.mark.parametrize(
    ("add", "statement"),
    [
        (add_features, BUILD_FEATURES_SQL),
        (add_order_features, EXPLORE_ORDER_FEATURES_SQL),
    ],
    ids=["model", "analyst"],
)
def test_salted_join_on_dirty_lines_matches_reference_sql(
    spark, set_limits, tmp_path, add, statement
):
    set_limits(broadcast_bytes=0, group_rows=10)
    stored_df = write_table(
        make_lines_df(spark, make_dirty_lines()), f"{tmp_path}/invoice_lines.parquet"
    )
    assert_same_rows(add(clean_lines(stored_df)), run_sql(statement, str(tmp_path)))


def test_processed_lines_match_declared_schema(spark):
    assert (
        add_features(make_lines_df(spark, [])).schema.simpleString()
        == PROCESSED_LINES.simpleString()
    )


@pytest.mark.parametrize(
    "shared",
    [[], ["stock_code", "description", "customer_id", "country", "invoice_month"]],
    ids=["alone", "one scan"],
)
def test_sales_reports_match_expected_values(lines, shared):
    sales = SalesReports(lines, shared)
    assert sales.entity_counts().collect() == [(3, 3, 3)]
    assert sales.monthly_revenue().collect() == [(1, 150.0)]
    assert sales.monthly_revenue(by_year=True).collect() == [
        (2024, 1, 130.0),
        (2025, 1, 20.0),
    ]
    assert sales.top_products().collect() == [
        ("mug", 14, 1),
        ("lamp", 2, 2),
        ("rug", 1, 3),
    ]
    assert sales.top_countries_by_revenue(k=2).collect() == [
        ("UK", 80.0, 1),
        ("FR", 40.0, 2),
    ]


def test_tied_products_are_ranked_by_code_point(spark):
    rows = [
        (txn_id, "A", "S", name, 1, None, 1.0, 1, None)
        for txn_id, name in enumerate(["é", "b", "", "Z"])
    ]
    sales = SalesReports(make_lines_df(spark, rows))
    assert [row.description for row in sales.top_products().collect()] == [
        "",
        "Z",
        "b",
        "é",
    ]
    assert sales.top_countries_by_lines().count() == 0
    assert estimate_entity_counts(make_lines_df(spark, rows)).collect() == [
        (4, 1, 1, 0)
    ]


def test_large_customer_join_bounds_partition_size_without_sorting(
    spark, set_limits, capsys
):
    lines = clean_lines(make_lines_df(spark, make_dirty_lines(1000))).withColumn(
        "till_no", F.array("txn_id")
    )
    expected = sorted(add_features(lines).collect())
    set_limits(broadcast_bytes=0, group_rows=60)
    processed_df = add_features(lines)
    processed_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert (
        max(
            size
            for _, size in processed_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 3 * 60
    )
    for actual, line in zip(sorted(processed_df.collect()), expected, strict=True):
        assert actual.asDict() == line.asDict() | {
            "avg_purchase_value": pytest.approx(line.avg_purchase_value, 1e-12)
        }


def test_features_for_subset_use_full_customer_history(spark, set_limits):
    lines = clean_lines(make_lines_df(spark, make_dirty_lines()))
    full_df = add_features(lines)
    set_limits(broadcast_bytes=0, group_rows=40)
    subset_df = lines.where("txn_id % 5 = 0").select(
        "txn_id", "customer_id", "quantity", "unit_price", "invoice_date"
    )
    actual_df = add_features(subset_df, history=lines)
    assert_same_rows(
        actual_df, full_df.where("txn_id % 5 = 0").select(*actual_df.columns)
    )
