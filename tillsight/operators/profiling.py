"""Summary statistics for the data-quality and distribution charts.

Spark aggregates each column to a few statistics, which are then used to build fixed-size chart data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillsight.functions.batches import sum_over_batches
from tillsight.functions.sql_text import (
    double,
    double_array,
    finite_or_null,
    quoted,
    string,
)
from tillsight.operators.quantiles import compute_exact_quantiles
from tillsight.operators.scaling import Moments, Scaler
from tillsight.runtime import create_local_dataframe

# Chart resolution: bins per raw column, bins per scaled feature, and grid points per KDE curve.
LINE_AMOUNT_COLUMNS = ("quantity", "unit_price", "total_price")
LINE_BINS = {"quantity": 2, "unit_price": 5}
FEATURE_BINS = 40
KDE_GRID_POINTS = 200

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_COLUMN_TYPE_NAMES = {
    IntegralType: "integer",
    FractionalType: "float",
    StringType: "text",
    TimestampNTZType: "timestamp",
    TimestampType: "timestamp",
}


class ColumnStats(NamedTuple):
    """Count, minimum, maximum and sample standard deviation of a non-empty column."""

    count: int
    low: float
    high: float
    deviation: float | None

    @property
    def span(self) -> tuple[float, float]:
        """The chart's value range; a constant column is given a width of 1."""
        return (
            (self.low, self.high)
            if self.low < self.high
            else (self.low - 0.5, self.high + 0.5)
        )

    def edges(self, num_bins: int) -> np.ndarray:
        return np.linspace(*self.span, num_bins + 1)


def _aggregate_per_column(df: DataFrame, row_exprs: Sequence[str]) -> DataFrame:
    """Run a single aggregation over ``df``, returning one row per list of aliased SQL aggregates."""
    return df.selectExpr(
        "inline(array("
        + ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
        + "))"
    )


def _not_missing_sql(field: StructField) -> str:
    name = quoted(field.name)
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if is_float
        else f"({name} IS NOT NULL)"
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of null or NaN values per column."""
    format_row = (
        "{} AS column_name, count_if(NOT {}) AS missing_count, count(*) AS total".format
    )
    counts_df = _aggregate_per_column(
        df,
        [
            format_row(string(name), _not_missing_sql(df.schema[name]))
            for name in columns
        ],
    )
    return counts_df.selectExpr(
        "column_name",
        "missing_count",
        "try_divide(100 * missing_count, total) AS missing_pct",
    )


def summarize_table(df: DataFrame, stage_filters: Mapping[str, str]) -> DataFrame:
    """Compute row counts, column types and completeness in one scan for each stage, defined by a SQL predicate."""

    def get_type_name(field: StructField) -> str:
        matches = (
            name
            for base_type, name in _COLUMN_TYPE_NAMES.items()
            if isinstance(field.dataType, base_type)
        )
        return next(matches, field.dataType.typeName())

    return _aggregate_per_column(
        df,
        [
            f"""{string(stage)} AS stage, {string(field.name)} AS column_name, {column_no} AS column_no,
                '{get_type_name(field)}' AS column_kind, count_if({condition}) AS row_count,
                count_if(({condition}) AND {_not_missing_sql(field)}) AS filled_count"""
            for stage, condition in stage_filters.items()
            for column_no, field in enumerate(df.schema, start=1)
        ],
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"posexplode({double_array(columns)}) AS (column_no, value)")


def _column_lookup_sql(values: Sequence[float]) -> str:
    """Build SQL that indexes ``values`` by the ``column_no`` produced by :func:`_unpivot_columns`."""
    return f"array({', '.join(map(double, values))})[column_no]"


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute statistics for columns with no missing values; an empty DataFrame yields an empty dict."""
    agg_exprs = (
        F.count("value"),
        F.min("value"),
        F.max("value"),
        F.stddev_samp("value"),
    )
    rows = _unpivot_columns(df, columns).groupBy("column_no").agg(*agg_exprs).collect()
    return {
        columns[column_no]: ColumnStats(*stats) for column_no, *stats in sorted(rows)
    }


def compute_bin_counts(
    df: DataFrame, column_stats: Mapping[str, ColumnStats], bins: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Count values in equal-width bins over each column's span; the last bin includes its upper edge."""
    columns = list(column_stats)
    counts = {name: np.zeros(bins[name], dtype=np.int64) for name in columns}
    if columns:
        low, high = (
            _column_lookup_sql(bounds)
            for bounds in zip(
                *(stats.span for stats in column_stats.values()), strict=True
            )
        )
        num_bins = _column_lookup_sql([bins[name] for name in columns])
        bin_expr = F.expr(
            f"int(least(floor(try_divide({num_bins} * (value - {low}), {high} - {low})), {num_bins} - 1))"
        )
        for column_no, bin_no, count in (
            _unpivot_columns(df, columns)
            .groupBy("column_no", bin_expr)
            .count()
            .collect()
        ):
            counts[columns[column_no]][bin_no] = count
    return counts


def compute_kde_curves(
    df: DataFrame, column_stats: Mapping[str, ColumnStats], num_bins: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the Gaussian KDE grid and heights of each non-constant column, scaled to a ``num_bins`` histogram.

    Every value contributes to every grid point; the bandwidth follows Scott's rule.
    """
    non_constant = {
        name: stats for name, stats in column_stats.items() if stats.low < stats.high
    }
    if not non_constant:
        return {}
    grids = [
        np.linspace(stats.low, stats.high, KDE_GRID_POINTS)
        for stats in non_constant.values()
    ]
    bandwidths = [
        stats.deviation * stats.count**-0.2 for stats in non_constant.values()
    ]

    def compute_kernel_sums(batch: np.ndarray) -> np.ndarray:
        sums = []
        for column, grid, bandwidth in zip(batch.T, grids, bandwidths, strict=True):
            values, counts = np.unique(column, return_counts=True)
            sums.append(
                counts @ np.exp(-0.5 * np.square((values[:, None] - grid) / bandwidth))
            )
        return np.array(sums)

    totals = sum_over_batches(
        df,
        list(non_constant),
        compute_kernel_sums,
        (len(non_constant), KDE_GRID_POINTS),
    )
    return {
        name: (
            grid,
            total * np.ptp(grid) / (num_bins * bandwidth * math.sqrt(2 * math.pi)),
        )
        for name, grid, bandwidth, total in zip(
            non_constant, grids, bandwidths, totals, strict=True
        )
    }


def compute_line_histograms(
    lines: DataFrame, bins: Mapping[str, int] = LINE_BINS
) -> DataFrame:
    """Compute column histograms for cleaned invoice lines, including empty bins."""
    column_stats = compute_column_stats(lines, list(bins))
    rows = []
    for name, counts in compute_bin_counts(lines, column_stats, bins).items():
        edges = column_stats[name].edges(len(counts))
        rows += [
            (name, i, edges[i], edges[i + 1], count) for i, count in enumerate(counts)
        ]
    schema = "column_name string, bin_no int, bin_low double, bin_high double, line_count long"
    return create_local_dataframe(lines.sparkSession, rows, schema)


def compute_scaled_histograms(
    df: DataFrame, scaler: Scaler, num_bins: int = FEATURE_BINS
) -> DataFrame:
    """Compute histograms of the standardised features.

    Values are binned before scaling so that rounding error cannot move an integer on a bin edge into the lower bin.
    """
    imputed_df = scaler.fill_gaps(df)
    column_stats = compute_column_stats(imputed_df, scaler.features)
    rows = []
    for name, counts in compute_bin_counts(
        imputed_df, column_stats, dict.fromkeys(column_stats, num_bins)
    ).items():
        edges = scaler.standardise(name, column_stats[name].edges(num_bins))
        rows += [
            (name, i, edges[i], edges[i + 1], count) for i, count in enumerate(counts)
        ]
    schema = "feature_name string, bin_no int, bin_low double, bin_high double, record_count long"
    return create_local_dataframe(df.sparkSession, rows, schema)


def compute_scaled_density(
    df: DataFrame, scaler: Scaler, num_bins: int = FEATURE_BINS
) -> DataFrame:
    """Compute KDE curves to overlay on :func:`compute_scaled_histograms`. Scaling affects the grid, not the heights."""
    imputed_df = scaler.fill_gaps(df)
    curves = compute_kde_curves(
        imputed_df, compute_column_stats(imputed_df, scaler.features), num_bins
    )
    rows = [
        (name, i, x, heights[i])
        for name, (grid, heights) in curves.items()
        for i, x in enumerate(scaler.standardise(name, grid))
    ]
    schema = "feature_name string, grid_no int, grid_x double, curve_height double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def compute_score_distribution(
    scores_df: DataFrame, column: str, num_bins: int, with_density: bool = True
) -> DataFrame:
    """Compute the ``histogram`` and ``density`` series of a materialized score column."""
    column_stats = compute_column_stats(scores_df, [column])
    rows = []
    for counts in compute_bin_counts(
        scores_df, column_stats, {column: num_bins}
    ).values():
        edges = column_stats[column].edges(num_bins)
        rows += [
            ("histogram", i, edges[i], float(count)) for i, count in enumerate(counts)
        ]
    for grid, heights in compute_kde_curves(
        scores_df, column_stats if with_density else {}, num_bins
    ).values():
        rows += [("density", i, grid[i], height) for i, height in enumerate(heights)]
    return create_local_dataframe(
        scores_df.sparkSession,
        rows,
        "series string, slot_no int, score_x double, height double",
    )


def _compute_iqr_bounds(quartiles: Sequence[float]) -> tuple[float, float]:
    q1, _, q3 = quartiles
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def compute_box_stats(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the imputed features, ``before`` and ``after`` scaling."""
    imputed_df = scaler.fill_gaps(df)
    quartiles = compute_exact_quantiles(imputed_df, scaler.features, QUARTILES)
    rows = []
    if quartiles:
        low, high = np.array(
            [_compute_iqr_bounds(quartiles[name]) for name in scaler.features]
        ).T
        in_bounds = f"value BETWEEN {_column_lookup_sql(low - FENCE_TOLERANCE)} AND {_column_lookup_sql(high + FENCE_TOLERANCE)}"
        values_df = _unpivot_columns(imputed_df, scaler.features).selectExpr(
            "column_no", f"if({in_bounds}, value, null) AS inside"
        )
        box_stats_df = values_df.groupBy("column_no").agg(
            F.min("inside"), F.max("inside"), F.count_if(F.isnull("inside"))
        )
        for column_no, *whiskers, outlier_count in sorted(box_stats_df.collect()):
            name = scaler.features[column_no]
            stats = np.array(quartiles[name] + whiskers)
            rows.append(("before", name, *stats, outlier_count))
            rows.append(
                ("after", name, *scaler.standardise(name, stats), outlier_count)
            )
    schema = """stage string, feature_name string, q1 double, q2 double, q3 double,
                whisker_low double, whisker_high double, outlier_count long"""
    return create_local_dataframe(df.sparkSession, rows, schema)


def compute_box_summary(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, quartiles, whiskers and low/high outlier counts of a column with no missing values."""
    quartiles = compute_exact_quantiles(df, [column], QUARTILES).get(column)
    low, high = _compute_iqr_bounds(quartiles or [0.0] * 3)
    is_low = F.col(column) < low - FENCE_TOLERANCE
    is_high = F.col(column) > high + FENCE_TOLERANCE
    inlier_value = F.when(~is_low & ~is_high, F.col(column))
    return df.agg(
        F.count("*").alias("line_count"),
        *(
            F.lit(value).cast("double").alias(f"q{i}")
            for i, value in enumerate(quartiles or [None] * 3, start=1)
        ),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.count_if(is_low).alias("low_outliers"),
        F.count_if(is_high).alias("high_outliers"),
    )


def find_iqr_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is outside the IQR fences, with the ``side`` and the ``fence`` exceeded."""
    low, high = _compute_iqr_bounds(
        compute_exact_quantiles(df, [column], QUARTILES).get(column, [0.0] * 3)
    )
    is_low = F.col(column) < low - FENCE_TOLERANCE
    is_high = F.col(column) > high + FENCE_TOLERANCE
    return df.where(is_low | is_high).withColumns(
        {
            "side": F.when(is_low, "low").otherwise("high"),
            "fence": F.when(is_low, low).otherwise(high),
        }
    )


def estimate_quartiles(
    df: DataFrame, features: Sequence[str], relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the quartiles of each feature's finite values in one pass, using mergeable sketches."""
    quartiles_df = _aggregate_per_column(
        df,
        [
            f"""{string(name)} AS feature_name, count({finite_or_null(name)}) AS value_count,
                approx_percentile({finite_or_null(name)}, array{QUARTILES}, {math.ceil(1 / relative_error)}) AS quartiles"""
            for name in features
        ],
    )
    return quartiles_df.selectExpr(
        "feature_name",
        "value_count",
        *(f"quartiles[{i}] AS q{i + 1}" for i in range(3)),
    )


def check_scaling(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Report the scaler parameters with the scaled mean and sample standard deviation, which should be near 0 and 1."""
    return _aggregate_per_column(
        scaler.transform(df, prefix="scaled_"),
        [
            f"""{string(name)} AS feature_name, count_if({finite_or_null(name)} IS NULL) AS missing_count,
                {double(fill_value)} AS fill_value, {double(mean)} AS mean_value, {double(scale)} AS scale_value,
                round(avg({quoted("scaled_" + name)}), 6) AS scaled_mean,
                round(stddev_samp({quoted("scaled_" + name)}), 6) AS scaled_sd"""
            for name, fill_value, mean, scale in zip(
                scaler.features, scaler.fill, scaler.mean, scaler.scale, strict=True
            )
        ],
    )


def compute_feature_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure feature drift from the data ``scaler`` was fitted on, to signal when the model needs retraining.

    Without drift, ``mean_shift`` (in training standard deviations) is near 0 and ``spread_ratio`` is near 1.
    """
    return _aggregate_per_column(
        scaler.transform(df, prefix="scaled_"),
        [
            f"""{string(name)} AS feature_name, avg(int({finite_or_null(name)} IS NULL)) AS missing_share,
                avg({quoted("scaled_" + name)}) AS mean_shift, stddev_pop({quoted("scaled_" + name)}) AS spread_ratio"""
            for name in scaler.features
        ],
    )


def compute_feature_correlations(
    spark: SparkSession, features: Sequence[str], moments: Moments
) -> DataFrame:
    """Return the lower triangle of the correlation matrix, with null where a feature is constant."""
    matrix = moments.correlation
    rows = [
        (features[i], features[j], None if np.isnan(matrix[i, j]) else matrix[i, j])
        for i, j in zip(*np.tril_indices(len(features), -1), strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "feature_a string, feature_b string, correlation double"
    )


def line_correlations(lines: DataFrame) -> DataFrame:
    """Compute correlations between quantity, unit price and line total for cleaned invoice lines."""
    return compute_pairwise_correlations(
        lines.withColumn("total_price", F.expr("quantity * unit_price")),
        LINE_AMOUNT_COLUMNS,
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix of a few columns with no missing values.

    The correlation is null where ``corr`` would divide by zero.
    """

    def build_pearson_sql(a: str, b: str) -> str:
        a, b = sorted((quoted(a), quoted(b)))
        corr_sql = (
            "1D"
            if a == b
            else f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        return f"if(min({a}) < max({a}) AND min({b}) < max({b}), {corr_sql}, null)"

    format_row = "{} AS column_a, {} AS column_b, {} AS correlation".format
    return _aggregate_per_column(
        df,
        [
            format_row(string(a), string(b), build_pearson_sql(a, b))
            for a in columns
            for b in columns
        ],
    )
