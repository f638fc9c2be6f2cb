"""Scoring model that maps 15 features to a segment, an anomaly score and a persona."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.sql_text import quoted, string
from tillsight.operators.forest import Forest, fit_forest
from tillsight.operators.kmeans import NUM_CLUSTERS, Centroids, fit_kmeans
from tillsight.operators.pca import Projection, fit_scaler_and_pca
from tillsight.operators.scaling import Scaler
from tillsight.operators.thresholds import CONTAMINATION
from tillsight.runtime import cached, run_concurrently, create_local_dataframe
from tillsight.schema import DOUBLE, require_columns, struct

UNKNOWN_PERSONA = "Unknown Profile"

_SCALED_PREFIX = "_scaled_"


@dataclass(frozen=True)
class Model:
    """Fitted pipeline stages, all optional. Their size is independent of the training set size."""

    scaler: Scaler | None = None
    projection: Projection | None = None
    centroids: Centroids | None = None
    forest: Forest | None = None
    personas: Mapping[int, str] | None = None

    def __post_init__(self) -> None:
        if self.projection is None:
            return
        if self.scaler is not None and set(self.scaler.features) != set(
            self.projection.features
        ):
            raise ValueError(
                "the scaler and the projection were fitted on different features"
            )
        if (
            self.centroids is not None
            and list(self.centroids.columns) != self.projection.components
        ):
            raise ValueError(
                "the centroids were fitted on another embedding than the projection gives"
            )

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the available stages without a shuffle, leaving the input feature columns unscaled.

        The scaler and projection add ``pc1`` to ``pcN``, the centroids add ``cluster_id``, the forest adds
        its scores and label, and the personas add ``profile_meaning``.
        """
        if self.projection is not None:
            scaled = self.scaler.transform(df, _SCALED_PREFIX)
            df = self.projection.transform(scaled, _SCALED_PREFIX).drop(
                *(_SCALED_PREFIX + name for name in self.scaler.features)
            )
        if self.centroids is not None:
            df = self.centroids.assign(df)
        if self.forest is not None:
            df = self.forest.transform(df)
        if self.personas is not None:
            df = df.withColumn("profile_meaning", self.persona("cluster_id"))
        return df

    def predict(self, records: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Score ``records`` and return ``passthrough_columns`` with the scoring service's response columns."""
        persona_columns = [] if self.personas is None else ["profile_meaning"]
        prediction_columns = [
            F.expr("cluster_id AS assigned_cluster"),
            F.expr("anomaly_score < 0 AS is_anomaly"),
            "anomaly_score",
        ]
        return self.transform(records).select(
            *passthrough_columns, *prediction_columns, *persona_columns
        )

    def predict_record(
        self, spark: SparkSession, features: Mapping[str, float | None]
    ) -> dict[str, Any]:
        """Score a single record for ad hoc testing. Extra keys are ignored; a missing feature raises an error."""
        names = self.scaler.features
        require_columns(features, names, "the record")
        record = create_local_dataframe(
            spark,
            [[features[name] for name in names]],
            struct(**dict.fromkeys(names, DOUBLE)),
        )
        return self.predict(record).first().asDict()

    def in_business_units(self, points: DataFrame) -> DataFrame:
        """Add the unscaled features by inverse-transforming the coordinates of ``points``. Values are not clipped."""
        return self.scaler.inverse(self.projection.inverse(points))

    def persona(self, cluster_column: str) -> Column:
        """Map the cluster id in ``cluster_column`` to its persona name."""
        cases = (
            f"if({quoted(cluster_column)} = {cluster_id}, {string(name)}, null)"
            for cluster_id, name in self.personas.items()
        )
        return F.expr(f"coalesce({', '.join([*cases, string(UNKNOWN_PERSONA)])})")

    def fit_on_embedding(
        self,
        points: DataFrame,
        key: str,
        clusters: int = NUM_CLUSTERS,
        contamination: float = CONTAMINATION,
    ) -> Model:
        """Return a copy of this model with centroids and a forest fitted concurrently on materialised points."""
        kmeans, forest = run_concurrently(
            points.sparkSession,
            lambda: fit_kmeans(points, key, clusters),
            lambda: fit_forest(points, key, contamination=contamination),
        )
        return replace(self, centroids=kmeans.centroids, forest=forest)


def fit_model(
    records: DataFrame,
    key: str,
    clusters: int = NUM_CLUSTERS,
    contamination: float = CONTAMINATION,
) -> Model:
    """Fit all stages except the personas on precomputed features, without writing intermediate tables."""
    scaler, pca = fit_scaler_and_pca(records)
    embedding_model = Model(scaler, pca.projection)
    with cached(
        embedding_model.transform(records).select(key, *pca.projection.components)
    ) as points:
        return embedding_model.fit_on_embedding(points, key, clusters, contamination)
