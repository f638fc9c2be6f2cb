"""Queries that derive behavioural features from invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import features
from tillsight.plans.preparation import run_exploration, run_features
from tillsight.queries.inputs import (
    CUSTOMER_CTES,
    LINE_CTES,
    invoice_lines,
    load_clean_lines,
    statement,
)
from tillsight.runtime import new_scratch_path


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total price, date parts and weekend and night flags to each clean line, without a shuffle."""
    return features.add_line_features(load_clean_lines(spark, data_dir))


LINE_FEATURES_SQL = statement(LINE_CTES, "SELECT * FROM lines")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven purchase behaviour features for each customer."""
    return features.customer_features(load_clean_lines(spark, data_dir))


CUSTOMER_FEATURES_SQL = statement(CUSTOMER_CTES, "SELECT * FROM customers")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return each clean line with its line and customer features."""
    return run_features(
        spark, invoice_lines(spark, data_dir), new_scratch_path(spark, "features")
    )


BUILD_FEATURES_SQL = statement(CUSTOMER_CTES, "SELECT * FROM processed")


def explore_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the lines with exploratory features.

    These use average spend per invoice, a wider night window and purchase intervals computed over all lines.
    """
    return run_exploration(
        spark, invoice_lines(spark, data_dir), new_scratch_path(spark, "exploration")
    )


EXPLORE_ORDER_FEATURES_SQL = statement(
    LINE_CTES,
    """
flagged AS (
    SELECT * REPLACE (is_weekend = 1 AS is_weekend, coalesce(invoice_hour NOT BETWEEN 7 AND 20, false) AS is_night),
           epoch_us(invoice_date) - lag(epoch_us(invoice_date)) OVER (PARTITION BY customer_id ORDER BY invoice_date)
               AS gap
    FROM lines),
customers AS (
    SELECT customer_id, sum(total_price) / nullif(count(DISTINCT invoice_no), 0) AS avg_purchase_value,
           count(DISTINCT invoice_no) AS purchase_frequency, count(DISTINCT stock_code) AS unique_products_bought,
           (sum(gap) // count(gap) // 86400000000)::BIGINT AS avg_time_between_purchases,
           avg(is_weekend::INT) AS weekend_purchase_ratio, avg(is_night::INT) AS night_purchase_ratio,
           count(DISTINCT country) AS country_diversity
    FROM flagged GROUP BY customer_id)""",
    "SELECT * EXCLUDE (gap) FROM flagged JOIN customers USING (customer_id)",
)
