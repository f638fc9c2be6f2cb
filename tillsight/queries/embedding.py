"""Imputation, scaling and PCA embedding queries over the feature records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import profiling
from tillsight.operators.pca import fit_scaler_and_pca
from tillsight.operators.scaling import (
    fill_gaps,
    fit_medians,
    fit_scaler,
    select_features,
)
from tillsight.plans.embedding import run_embedding, run_scaling
from tillsight.queries.inputs import (
    POINT_CTE,
    SCALED_CTES,
    VECTOR_EXPR,
    behavior_points,
    pivot_features_sql,
    feature_records,
    build_feature_values_cte,
    statement,
)
from tillsight.runtime import new_scratch_path
from tillsight.schema import FEATURES, get_embedding_columns
from tillsight.sources.model_store import EMBEDDING_ARTIFACTS, load_model


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null, NaN and infinite feature values with exact column medians."""
    records = select_features(feature_records(spark, data_dir), "record_id")
    return fill_gaps(records, fit_medians(records))


IMPUTE_MEDIAN_SQL = statement(
    SCALED_CTES,
    f"SELECT id AS record_id, {pivot_features_sql('value')} FROM filled GROUP BY id",
)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scaling job and return the imputed, standardised features."""
    return run_scaling(
        spark,
        feature_records(spark, data_dir),
        new_scratch_path(spark, "scaling"),
        "record_id",
    )


SCALE_FEATURES_SQL = statement(
    SCALED_CTES,
    f"SELECT id AS record_id, {pivot_features_sql('z')} FROM scaled GROUP BY id",
)


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted scaler parameters with each scaled feature's observed mean and standard deviation."""
    records = feature_records(spark, data_dir)
    return profiling.check_scaling(records, fit_scaler(records))


SCALING_CHECK_SQL = statement(
    SCALED_CTES,
    """SELECT feature_name, count(*) - count(x) AS missing_count, fill_value, mean_value, scale_value,
              round(avg(z), 6) AS scaled_mean, round(stddev_samp(z), 6) AS scaled_sd FROM scaled GROUP BY ALL""",
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each feature's mean and standard deviation since the saved model was trained."""
    return profiling.compute_feature_drift(
        feature_records(spark, data_dir), load_model(spark, data_dir, ["scaler"]).scaler
    )


FEATURE_DRIFT_SQL = statement(
    build_feature_values_cte("feature_records", "record_id"),
    """SELECT feature_name, 1 - count(x) / count(*) AS missing_share,
              (avg(coalesce(x, fill_value)) - mean_value) / scale_value AS mean_shift,
              stddev_pop(coalesce(x, fill_value)) / scale_value AS spread_ratio
       FROM feature_values JOIN saved_scaler USING (feature_name) GROUP BY feature_name, mean_value, scale_value""",
)


def embed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the records, run the embedding job and return PCA embeddings that retain 95% of the variance."""
    records = feature_records(spark, data_dir)
    scaled = fit_scaler(records).transform(records)
    points = run_embedding(
        spark, scaled, new_scratch_path(spark, "embedding"), "record_id"
    )
    return points.select(
        "record_id", F.array(*get_embedding_columns(points)).alias("embedding")
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance and whether it is needed to reach 95%."""
    _, pca = fit_scaler_and_pca(feature_records(spark, data_dir))
    return pca.explained_variance(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of each retained principal component."""
    _, pca = fit_scaler_and_pca(feature_records(spark, data_dir))
    return pca.loadings(spark)


def unscale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert line embeddings back to original feature units by inverting the saved projection and scaling."""
    model = load_model(spark, data_dir, EMBEDDING_ARTIFACTS)
    return model.in_business_units(behavior_points(spark, data_dir)).select(
        "point_id", *FEATURES
    )


_INVERSE_TRANSFORM_SQL = f"""{pivot_features_sql(f"list_dot_product(v, {VECTOR_EXPR}) * scale_value + mean_value")}
    FROM points, saved_loadings JOIN saved_scaler USING (feature_name) GROUP BY id"""
UNSCALE_POINTS_SQL = statement(
    POINT_CTE, f"SELECT id AS point_id, {_INVERSE_TRANSFORM_SQL}"
)
