"""Missing-value imputation and standardisation.

MLlib's ``Imputer`` does not interpolate its median and its ``StandardScaler`` divides by the sample
standard deviation. The model requires the exact median and the population standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.batches import sum_over_batches
from tillsight.functions.sql_text import double, finite_or_null, quoted
from tillsight.operators.quantiles import compute_exact_quantiles
from tillsight.schema import FEATURES, require_columns


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance of a set of columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix; NaN where either column is constant."""
        stddev = np.where(self.deviation > 0, self.deviation, np.nan)
        coefficients = np.clip(self.covariance / np.outer(stddev, stddev), -1, 1)
        np.fill_diagonal(coefficients, stddev / stddev)
        return coefficients


def compute_moments(df: DataFrame, shifts: Mapping[str, float]) -> Moments:
    """Compute moments in one pass for the columns in ``shifts``, which must have no missing values.

    The ``shifts`` are subtracted before summing. A median is always within one standard deviation of the
    mean, so using medians avoids catastrophic cancellation and gives constant columns exactly zero variance.
    """
    shift_vector = np.array(list(shifts.values()), dtype=float)

    def compute_gram_matrix(batch: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack([np.ones(len(batch)), batch - shift_vector])
        return design_matrix.T @ design_matrix

    sums = sum_over_batches(
        df, list(shifts), compute_gram_matrix, (len(shift_vector) + 1,) * 2
    )
    means = sums / max(sums[0, 0], 1)
    offset = means[0, 1:]
    return Moments(
        int(sums[0, 0]), shift_vector + offset, means[1:, 1:] - np.outer(offset, offset)
    )


@dataclass(frozen=True)
class Scaler:
    """The imputation value, mean and scale of each feature, in training order."""

    features: tuple[str, ...]
    fill: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def from_moments(cls, medians: Mapping[str, float], moments: Moments) -> Scaler:
        """Build a scaler from medians and moments. Constant features get a scale of 1, so they standardise to 0."""
        scale = np.where(moments.deviation > 0, moments.deviation, 1.0)
        return cls(
            tuple(medians), np.array(list(medians.values())), moments.mean, scale
        )

    def fill_gaps(self, df: DataFrame) -> DataFrame:
        return fill_gaps(df, dict(zip(self.features, self.fill, strict=True)))

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Impute and standardise the features, replacing the columns or adding new ones with a ``prefix``."""
        require_columns(df.columns, self.features, "the feature table")
        # Imputing after scaling makes the columns non-nullable, which halves the generated code downstream.
        scaled_fills = (self.fill - self.mean) / self.scale
        return df.withColumns(
            {
                prefix
                + name: F.expr(
                    f"coalesce(({finite_or_null(name)} - {double(mean)}) / {double(scale)}, {double(fill)})"
                )
                for name, fill, mean, scale in zip(
                    self.features, scaled_fills, self.mean, self.scale, strict=True
                )
            }
        )

    def inverse(self, scaled_df: DataFrame) -> DataFrame:
        """Convert standardised features back to their original units."""
        return scaled_df.withColumns(
            {
                name: F.expr(f"{quoted(name)} * {double(scale)} + {double(mean)}")
                for name, mean, scale in zip(
                    self.features, self.mean, self.scale, strict=True
                )
            }
        )

    def standardise(self, feature: str, values: np.ndarray) -> np.ndarray:
        """Standardise values of a single feature, such as its quartiles."""
        index = self.features.index(feature)
        return (values - self.mean[index]) / self.scale[index]


def select_features(
    df: DataFrame, key: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the key and the features, cast to double, in training order. Raises if a column is missing."""
    require_columns(df.columns, [key, *features], "the feature table")
    return df.selectExpr(
        quoted(key), *(f"double({quoted(name)}) AS {quoted(name)}" for name in features)
    )


def fit_medians(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, float]:
    """Compute the exact median of each feature's finite values, defaulting to 0 if it has none."""
    require_columns(df.columns, features, "the feature table")
    medians = compute_exact_quantiles(df, features, [0.5])
    return {name: medians.get(name, [0.0])[0] for name in features}


def fill_gaps(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null, NaN and infinite values with each column's fill value."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({finite_or_null(name)}, {double(value)})")
            for name, value in fill_values.items()
        }
    )


def fit_scaler_with_moments(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[Scaler, Moments]:
    """Fit a scaler and also return the moments of the imputed features, which fitting already computes."""
    medians = fit_medians(df, features)
    moments = compute_moments(fill_gaps(df, medians), medians)
    return Scaler.from_moments(medians, moments), moments


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit medians, means and population standard deviations on all records."""
    return fit_scaler_with_moments(df, features)[0]
