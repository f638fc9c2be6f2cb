"""Sales reports over cleaned invoice lines. Lines with a null grouping key are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import TOP_K, get_top_k_rows
from tillsight.runtime import checkpoint

MEASURES = {
    "line_count": "count(*)",
    "invoiced_lines": "count(invoice_no)",
    "quantity_sold": "sum(quantity)",
    "revenue": "sum(quantity * unit_price)",
}
ENTITY_COUNT_COLUMNS = {
    "product_count": "stock_code",
    "customer_count": "customer_id",
    "country_count": "country",
}

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


class SalesReports:
    """Sales trends, rankings and entity counts.

    By default, each report scans the columns it needs. Jobs that write many reports can pass the
    grouping columns as ``shared`` to pre-aggregate them with grouping sets in a single scan.
    """

    def __init__(self, lines: DataFrame, shared: Sequence[str] = ()) -> None:
        date_parts = (
            f"{part}(invoice_date) AS invoice_{part}"
            for part in ("year", "month", "hour")
        )
        self._lines = lines.selectExpr("*", *date_parts)
        self._shared = set(shared)
        if shared:
            grouped = self._lines.groupingSets([[name] for name in shared], *shared)
            self._totals = checkpoint(grouped.agg(*map(_measure_expr, MEASURES)))

    def entity_counts(self) -> DataFrame:
        """Return exact distinct counts of products, customers and countries."""
        if self._shared.issuperset(ENTITY_COUNT_COLUMNS.values()):
            return self._totals.agg(
                *(
                    F.count(column).alias(name)
                    for name, column in ENTITY_COUNT_COLUMNS.items()
                )
            )
        return self._lines.agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in ENTITY_COUNT_COLUMNS.items()
            )
        )

    def monthly_revenue(self, by_year: bool = False) -> DataFrame:
        """Return revenue by month, combining all years to show seasonality unless ``by_year`` is set."""
        return self._trend(
            "revenue",
            ["invoice_year", "invoice_month"] if by_year else ["invoice_month"],
        )

    def hourly_revenue(self) -> DataFrame:
        """Return revenue by hour of day."""
        return self._trend("revenue", ["invoice_hour"])

    def hourly_line_count(self) -> DataFrame:
        """Count lines with a non-null invoice number by hour of day."""
        return self._trend("invoiced_lines", ["invoice_hour"]).withColumnRenamed(
            "invoiced_lines", "line_count"
        )

    def top_countries_by_lines(self, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` countries by line count."""
        return self._largest("line_count", "country", k)

    def top_countries_by_revenue(self, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` countries by revenue."""
        return self._largest("revenue", "country", k)

    def top_products(self, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` products by quantity sold, grouped by description."""
        return self._largest("quantity_sold", "description", k)

    def top_customers(self, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` customers by revenue."""
        return self._largest("revenue", "customer_id", k)

    def _total(self, measure: str, keys: list[str]) -> DataFrame:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        if len(keys) == 1 and keys[0] in self._shared:
            return self._totals.where(keys_not_null).select(*keys, measure)
        return (
            self._lines.where(keys_not_null).groupBy(*keys).agg(_measure_expr(measure))
        )

    def _trend(self, measure: str, keys: list[str]) -> DataFrame:
        """Aggregate by calendar keys. Their low cardinality allows a single-partition sort, which avoids range sampling."""
        totals_df = self._total(measure, keys)
        # Shared totals also contain high-cardinality groupings; repartition so a single task does not scan them all.
        return (
            totals_df.repartition(1) if self._shared else totals_df.coalesce(1)
        ).sortWithinPartitions(*keys)

    def _largest(self, measure: str, key: str, k: int) -> DataFrame:
        return get_top_k_rows(self._total(measure, [key]), [-F.col(measure), key], k)


def estimate_distinct(name: str) -> Column:
    """Estimate the distinct count of non-null values. Values are hashed because the sketch ignores empty strings."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_BITS)
    )


def estimate_entity_counts(lines: DataFrame) -> DataFrame:
    """Return the line count and approximate entity counts; only one row per partition is shuffled."""
    estimates = (
        estimate_distinct(column).alias(name)
        for name, column in ENTITY_COUNT_COLUMNS.items()
    )
    return lines.agg(_measure_expr("line_count"), *estimates)


def _measure_expr(name: str) -> Column:
    return F.expr(MEASURES[name]).alias(name)
