"""Distribution queries: histograms, density estimates, box plot statistics and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import profiling
from tillsight.operators.scaling import fit_scaler, fit_scaler_with_moments
from tillsight.plans.preparation import run_price_report
from tillsight.queries.inputs import (
    CLEAN_CTE,
    LINE_CTES,
    SCALED_CTES,
    feature_records,
    load_clean_lines,
    statement,
)
from tillsight.runtime import new_scratch_path
from tillsight.schema import FEATURES

# Expects a ``charted`` CTE with columns (name, bins, value); produces every bin with its edges and count.
_HISTOGRAM_CTES = """
spans AS (
    SELECT name, bins, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi
    FROM charted GROUP BY name, bins),
counts AS (
    SELECT name, least(floor(bins * (value - lo) / (hi - lo)), bins - 1) AS bin_no, count(*) AS n
    FROM charted JOIN spans USING (name, bins) GROUP BY ALL),
histogram AS (
    SELECT name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / bins AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM spans) LEFT JOIN counts USING (name, bin_no))"""


def quantity_price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of quantity and unit price for the cleaned lines."""
    return profiling.compute_line_histograms(load_clean_lines(spark, data_dir))


QUANTITY_PRICE_HISTOGRAMS_SQL = statement(
    CLEAN_CTE,
    """
charted AS (
    SELECT unnest(['quantity', 'unit_price']) AS name, unnest([2, 5]) AS bins, unnest([quantity, unit_price]) AS value
    FROM clean)""",
    _HISTOGRAM_CTES,
    "SELECT name AS column_name, bin_no, bin_low, bin_high, n AS line_count FROM histogram",
)


def scaled_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of each standardised feature."""
    records = feature_records(spark, data_dir)
    return profiling.compute_scaled_histograms(records, fit_scaler(records))


SCALED_FEATURE_HISTOGRAMS_SQL = statement(
    SCALED_CTES,
    "\ncharted AS (SELECT feature_name AS name, 40 AS bins, value FROM filled)",
    _HISTOGRAM_CTES,
    """SELECT feature_name, bin_no, (bin_low - mean_value) / scale_value AS bin_low,
              (bin_high - mean_value) / scale_value AS bin_high, n AS record_count
       FROM histogram JOIN scaler ON name = feature_name""",
)


def scaled_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each non-constant standardised feature, scaled to its histogram counts."""
    records = feature_records(spark, data_dir)
    return profiling.compute_scaled_density(records, fit_scaler(records))


SCALED_FEATURE_DENSITY_SQL = statement(
    SCALED_CTES,
    """
grid AS (
    SELECT *, lo + grid_no * (hi - lo) / 199 AS grid_x
    FROM (SELECT feature_name, min(z) AS lo, max(z) AS hi, stddev_samp(z) * pow(count(*), -0.2) AS h
          FROM scaled WHERE low < high GROUP BY ALL), range(200) steps(grid_no))""",
    """SELECT feature_name, grid_no::INT AS grid_no, grid_x,
              sum(exp(-0.5 * pow((z - grid_x) / h, 2)) * (hi - lo) / (40 * h * sqrt(2 * pi()))) AS curve_height
       FROM grid JOIN scaled USING (feature_name) GROUP BY ALL""",
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's quartiles, whiskers and outlier count, before and after scaling."""
    records = feature_records(spark, data_dir)
    return profiling.compute_box_stats(records, fit_scaler(records))


BOX_STATS_SQL = statement(
    SCALED_CTES,
    """
quartiles AS (SELECT feature_name, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM filled GROUP BY ALL),
boxes AS (
    SELECT feature_name, q || [min(value) FILTER (inside), max(value) FILTER (inside)] AS figures,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM (SELECT *, greatest(q[1] - value, value - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
          FROM filled JOIN quartiles USING (feature_name))
    GROUP BY feature_name, q),
stages AS (
    SELECT 'before' AS stage, feature_name, figures AS f, outlier_count FROM boxes
    UNION ALL
    SELECT 'after', feature_name, [(x - mean_value) / scale_value FOR x IN figures], outlier_count
    FROM boxes JOIN scaler USING (feature_name))""",
    """SELECT stage, feature_name, f[1] AS q1, f[2] AS q2, f[3] AS q3, f[4] AS whisker_low, f[5] AS whisker_high,
              outlier_count FROM stages""",
)


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles in a single pass, with a rank error of at most 0.1%."""
    return profiling.estimate_quartiles(feature_records(spark, data_dir), FEATURES)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines whose unit price falls outside the 1.5 * IQR fences."""
    prices = load_clean_lines(spark, data_dir).select(
        "txn_id", "stock_code", "unit_price"
    )
    return profiling.find_iqr_outliers(prices, "unit_price")


PRICE_OUTLIERS_SQL = statement(
    CLEAN_CTE,
    """
fences AS (
    SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM clean)""",
    """SELECT txn_id, stock_code, unit_price, if(unit_price < low, 'low', 'high') AS side,
              if(unit_price < low, low, high) AS fence
       FROM clean, fences WHERE unit_price NOT BETWEEN low - 1e-9 AND high + 1e-9""",
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the imputed features, to identify redundant ones."""
    scaler, moments = fit_scaler_with_moments(feature_records(spark, data_dir))
    return profiling.compute_feature_correlations(spark, scaler.features, moments)


CORRELATION_MATRIX_SQL = statement(
    SCALED_CTES,
    """SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
              avg(a.z * b.z) FILTER (a.low < a.high AND b.low < b.high) AS correlation
       FROM scaled a JOIN scaled b ON a.id = b.id AND a.feature_no > b.feature_no GROUP BY ALL""",
)


def explore_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory price reports and return the quartiles, whiskers and outlier counts for unit price."""
    return run_price_report(
        spark, load_clean_lines(spark, data_dir), new_scratch_path(spark, "prices")
    )


EXPLORE_PRICE_REPORT_SQL = statement(
    CLEAN_CTE,
    f"\nsides AS (SELECT clean.unit_price, side FROM clean LEFT JOIN ({PRICE_OUTLIERS_SQL}) USING (txn_id))",
    """SELECT count(*) AS line_count, quantile_cont(unit_price, 0.25) AS q1, median(unit_price) AS q2,
              quantile_cont(unit_price, 0.75) AS q3,
              min(unit_price) FILTER (side IS NULL) AS whisker_low,
              max(unit_price) FILTER (side IS NULL) AS whisker_high,
              count(*) FILTER (side = 'low') AS low_outliers, count(*) FILTER (side = 'high') AS high_outliers
       FROM sides""",
)


def line_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between quantity, unit price and line total for the cleaned lines."""
    return profiling.line_correlations(load_clean_lines(spark, data_dir))


LINE_CORRELATIONS_SQL = statement(
    LINE_CTES,
    " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, nullif(corr({a}, {b}), 'NaN') AS correlation FROM lines"
        for a in profiling.LINE_AMOUNT_COLUMNS
        for b in profiling.LINE_AMOUNT_COLUMNS
    ),
)
