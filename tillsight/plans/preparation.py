"""Data preparation jobs that clean raw exports and build the processed table of invoice lines and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import profiling
from tillsight.operators.cleaning import clean_lines, cleaning_funnel
from tillsight.operators.features import add_features, add_order_features
from tillsight.operators.sales import SalesReports
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.schema import INVOICE_FIELDS, INVOICE_LINES
from tillsight.sources import exports
from tillsight.sources.tables import Source, read_table
from tillsight.sources.workspace import Workspace


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read invoice lines and cast them to the declared schema. Raises if a column is missing."""
    return read_table(spark, source, INVOICE_LINES.names, INVOICE_LINES).to(
        INVOICE_LINES
    )


def run_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    date_format: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Read a directory of CSV exports, quarantine malformed lines, and write the valid sales lines.

    Each file is parsed using its own header. The exports are parsed once and materialised as the ``parsed``
    table. This also makes each line's ``txn_id`` stable, so downstream stages use it instead of row position.
    """
    workspace = Workspace(spark, output, csv)
    text = exports.with_layouts(exports.read_export_text(spark.read, source))
    parsed = exports.parse_export_lines(text, date_format).withColumns(
        {
            "txn_id": F.monotonically_increasing_id(),
            "line_text": F.when(F.isnotnull("reason"), F.col("line_text")),
        }
    )
    parsed = Workspace(spark, output).store("parsed", parsed)
    raw_lines = exports.select_valid_lines(parsed, "txn_id", "file_name")
    lines = clean_lines(raw_lines)
    workspace.store("quarantine", exports.select_rejected_lines(parsed))
    return workspace.store_and_report(
        "cleaned",
        lines,
        missing_values=lambda: profiling.count_missing_values(
            raw_lines, INVOICE_FIELDS.names
        ),
        cleaning_funnel=lambda: cleaning_funnel(raw_lines),
        quantity_price_histograms=lambda: profiling.compute_line_histograms(lines),
        top_countries_by_lines=SalesReports(lines).top_countries_by_lines,
    )


def run_features(
    spark: SparkSession, source: Source, output: str, csv: bool = False
) -> DataFrame:
    """Write the cleaned lines with their line and customer features, and generate the sales reports."""
    workspace = Workspace(spark, output, csv)
    lines = clean_lines(read_lines(spark, source))

    def write_reports() -> None:
        sales = SalesReports(
            lines, shared=["description", "country", "invoice_month", "invoice_hour"]
        )
        workspace.report(
            top_products=sales.top_products,
            top_countries_by_revenue=sales.top_countries_by_revenue,
            monthly_revenue=sales.monthly_revenue,
            hourly_revenue=sales.hourly_revenue,
        )

    processed, _ = run_concurrently(
        spark, lambda: workspace.store("processed", add_features(lines)), write_reports
    )
    return processed


def run_exploration(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write the cleaned lines with order-level features for analysts, and generate the exploratory reports.

    Three features are defined differently here than in the model, so all output goes under ``exploration/``.
    """
    workspace = Workspace(spark, f"{output}/exploration")
    raw_lines = read_lines(spark, source)
    lines = clean_lines(raw_lines)

    def write_reports() -> None:
        group_cols = [
            "stock_code",
            "description",
            "customer_id",
            "country",
            "invoice_month",
            "invoice_hour",
        ]
        sales = SalesReports(lines, shared=group_cols)
        workspace.report(
            missing_values=lambda: profiling.count_missing_values(
                raw_lines, INVOICE_FIELDS.names
            ),
            entity_counts=sales.entity_counts,
            top_countries_by_lines=sales.top_countries_by_lines,
            top_countries_by_revenue=sales.top_countries_by_revenue,
            top_products=sales.top_products,
            top_customers=sales.top_customers,
            monthly_revenue=sales.monthly_revenue,
            hourly_line_count=sales.hourly_line_count,
        )

    return run_concurrently(
        spark,
        lambda: workspace.store("processed", add_order_features(lines)),
        write_reports,
        lambda: run_price_report(spark, raw_lines, output),
    )[0]


def run_price_report(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write the exploratory price and amount reports, and return the box plot statistics for unit price."""
    lines = clean_lines(read_lines(spark, source))
    box_stats = checkpoint(profiling.compute_box_summary(lines, "unit_price"))
    Workspace(spark, f"{output}/exploration").report(
        price_box_stats=lambda: box_stats,
        quantity_price_histograms=lambda: profiling.compute_line_histograms(lines),
        line_correlations=lambda: profiling.line_correlations(lines),
    )
    return box_stats
