"""Principal component analysis (PCA) of standardised features.

Spark computes the covariance matrix in one pass. Its size depends only on the number of features, so it
is decomposed on the driver, and the projection is applied as a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.columns import with_costly_columns
from tillsight.functions.sql_text import weighted_sum
from tillsight.operators.scaling import Scaler, fit_scaler_with_moments, compute_moments
from tillsight.runtime import create_local_dataframe
from tillsight.schema import FEATURES, component_names, require_columns

VARIANCE_THRESHOLD = 0.95


@dataclass(frozen=True)
class Projection:
    """A projection matrix with one row per feature and one column per retained component."""

    features: tuple[str, ...]
    weights: np.ndarray

    @property
    def components(self) -> list[str]:
        return component_names(self.weights.shape[1])

    def transform(self, scaled: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``pc1`` to ``pcN`` from the standardised features, whose names start with ``prefix``."""
        input_columns = [prefix + name for name in self.features]
        axes = zip(self.components, self.weights.T, strict=True)
        return with_costly_columns(
            scaled,
            {component: weighted_sum(input_columns, axis) for component, axis in axes},
        )

    def inverse(self, points: DataFrame) -> DataFrame:
        """Add the standardised features reconstructed from the components, treating dropped components as 0."""
        feature_weights = zip(self.features, self.weights, strict=True)
        return with_costly_columns(
            points,
            {
                name: weighted_sum(self.components, weights)
                for name, weights in feature_weights
            },
        )


@dataclass(frozen=True)
class PrincipalAxes:
    """All principal axes as unit vectors, sorted by descending variance. The first ``kept`` form the embedding."""

    features: tuple[str, ...]
    variances: np.ndarray
    axes: np.ndarray
    kept: int

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        covariance: np.ndarray,
        threshold: float = VARIANCE_THRESHOLD,
        components: int | None = None,
    ) -> PrincipalAxes:
        """Decompose ``covariance``, keeping ``components`` axes or else the fewest that explain ``threshold`` of the variance."""
        if not 0 < threshold <= 1 or (
            components is not None and not 1 <= components <= len(features)
        ):
            raise ValueError(
                f"threshold must be in (0, 1] and components between 1 and {len(features)}"
            )
        variances, axes = np.linalg.eigh(covariance)
        variances = np.maximum(variances[::-1], 0)
        axes = axes[:, ::-1]
        # An eigenvector's sign is arbitrary; make the largest-magnitude weight positive for deterministic output.
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(features))]
        )
        cum_variance = np.cumsum(variances)
        return cls(
            tuple(features),
            variances,
            axes,
            components
            or int(np.argmax(cum_variance >= threshold * cum_variance[-1])) + 1,
        )

    @property
    def projection(self) -> Projection:
        return Projection(self.features, self.axes[:, : self.kept])

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio, or no rows if the total variance is zero."""
        cum_variance = np.cumsum(self.variances)
        rows = [
            (
                i + 1,
                self.variances[i] / cum_variance[-1],
                cum_variance[i] / cum_variance[-1],
                i < self.kept,
            )
            for i in range(len(cum_variance) if self.variances.any() else 0)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "component_no int, variance_ratio double, cumulative_ratio double, is_kept boolean",
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return each feature's loading on each retained component, or no rows if the total variance is zero."""
        rows = [
            (name, i + 1, weight)
            for i in range(self.kept if self.variances.any() else 0)
            for name, weight in zip(self.features, self.axes[:, i], strict=True)
        ]
        return create_local_dataframe(
            spark, rows, "feature_name string, component_no int, loading double"
        )


def fit_pca(
    scaled: DataFrame,
    features: Sequence[str] = FEATURES,
    threshold: float = VARIANCE_THRESHOLD,
    components: int | None = None,
) -> PrincipalAxes:
    """Fit PCA on features that are already standardised."""
    require_columns(scaled.columns, features, "the scaled table")
    moments = compute_moments(scaled, dict.fromkeys(features, 0.0))
    return PrincipalAxes.of(features, moments.covariance, threshold, components)


def fit_scaler_and_pca(
    records: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[Scaler, PrincipalAxes]:
    """Fit the scaler and PCA on unscaled records. PCA needs no extra pass, as scaled covariance equals raw correlation."""
    scaler, moments = fit_scaler_with_moments(records, features)
    return scaler, PrincipalAxes.of(features, np.nan_to_num(moments.correlation))
