"""Sales reports over the clean invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.sales import SalesReports, estimate_entity_counts
from tillsight.queries.inputs import CLEAN_CTE, LINE_CTES, load_clean_lines, statement


def _build_totals_sql(key: str, agg_expr: str) -> str:
    return statement(
        LINE_CTES,
        f"SELECT {key}, {agg_expr} FROM lines WHERE {key} IS NOT NULL GROUP BY {key}",
    )


def _build_top_ten_sql(key: str, agg_expr: str, alias: str) -> str:
    rank_expr = f"(row_number() OVER (ORDER BY {agg_expr} DESC, {key}))::INT AS place"
    return (
        _build_totals_sql(key, f"{agg_expr} AS {alias}, {rank_expr}")
        + " QUALIFY place <= 10"
    )


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of products, customers and countries."""
    return SalesReports(load_clean_lines(spark, data_dir)).entity_counts()


ENTITY_COUNTS_SQL = statement(
    CLEAN_CTE,
    """SELECT count(DISTINCT stock_code) AS product_count, count(DISTINCT customer_id) AS customer_count,
              count(DISTINCT country) AS country_count FROM clean""",
)


def entity_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and estimate distinct products, customers and countries to within a few percent."""
    return estimate_entity_counts(load_clean_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month of the year to show seasonality."""
    return SalesReports(load_clean_lines(spark, data_dir)).monthly_revenue()


MONTHLY_REVENUE_SQL = _build_totals_sql("invoice_month", "sum(total_price) AS revenue")


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of the day."""
    return SalesReports(load_clean_lines(spark, data_dir)).hourly_revenue()


HOURLY_REVENUE_SQL = _build_totals_sql("invoice_hour", "sum(total_price) AS revenue")


def hourly_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines by hour of the day."""
    return SalesReports(load_clean_lines(spark, data_dir)).hourly_line_count()


HOURLY_LINE_COUNT_SQL = _build_totals_sql(
    "invoice_hour", "count(invoice_no) AS line_count"
)


def top_countries_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by line count."""
    return SalesReports(load_clean_lines(spark, data_dir)).top_countries_by_lines()


TOP_COUNTRIES_BY_LINES_SQL = _build_top_ten_sql("country", "count(*)", "line_count")


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return SalesReports(load_clean_lines(spark, data_dir)).top_countries_by_revenue()


TOP_COUNTRIES_BY_REVENUE_SQL = _build_top_ten_sql(
    "country", "sum(total_price)", "revenue"
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold."""
    return SalesReports(load_clean_lines(spark, data_dir)).top_products()


TOP_PRODUCTS_SQL = _build_top_ten_sql(
    "description", "sum(quantity)::BIGINT", "quantity_sold"
)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return SalesReports(load_clean_lines(spark, data_dir)).top_customers()


TOP_CUSTOMERS_SQL = _build_top_ten_sql("customer_id", "sum(total_price)", "revenue")
