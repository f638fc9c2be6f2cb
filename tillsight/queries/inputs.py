"""DataFrame loaders for the tables in a data directory, and CTEs shared by the SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import add_features
from tillsight.runtime import run_concurrently
from tillsight.schema import FEATURES, INVOICE_LINES, SCORE_REQUESTS, component_names
from tillsight.sources.model_store import EMBEDDING_ARTIFACTS, load_model
from tillsight.sources.tables import read_table


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines, typed but not cleaned."""
    return read_table(spark, f"{data_dir}/invoice_lines.parquet", INVOICE_LINES.names)


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines and apply the cleaning rules."""
    return clean_lines(invoice_lines(spark, data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV exports, one row per text line."""
    return read_table(
        spark, f"{data_dir}/export_lines.parquet", ["line_id", "file_name", "line_text"]
    )


def feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the precomputed, unscaled feature records."""
    return read_table(
        spark,
        f"{data_dir}/feature_records.parquet",
        ["record_id", "customer_id", *FEATURES],
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request messages delivered by the scoring service's queue."""
    return read_table(spark, f"{data_dir}/score_requests.parquet", SCORE_REQUESTS.names)


def behavior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice line embeddings in the saved model's PCA space."""
    return read_table(spark, f"{data_dir}/behavior_points.parquet", ["point_id", "pc1"])


def load_modelled_points(
    spark: SparkSession, data_dir: str, *artifacts: str
) -> DataFrame:
    """Load the line embeddings and apply the given artifacts of the saved model."""
    model, points = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, artifacts),
        lambda: behavior_points(spark, data_dir),
    )
    return model.transform(points)


def load_modelled_records(
    spark: SparkSession, data_dir: str, *artifacts: str
) -> DataFrame:
    """Load the feature records, embed them with the saved model and apply the given model artifacts."""
    model, records = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, EMBEDDING_ARTIFACTS + artifacts),
        lambda: feature_records(spark, data_dir),
    )
    return model.transform(records)


def load_modelled_lines(
    spark: SparkSession, data_dir: str, *artifacts: str
) -> DataFrame:
    """Add features to the clean lines, embed them with the saved model and apply the given model artifacts."""
    model, lines = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, EMBEDDING_ARTIFACTS + artifacts),
        lambda: add_features(load_clean_lines(spark, data_dir)),
    )
    return model.transform(lines)


def statement(*parts: str) -> str:
    """Build a SQL statement from CTE definitions followed by a final SELECT."""
    return "WITH RECURSIVE " + ",".join(parts[:-1]) + "\n" + parts[-1]


def build_feature_values_cte(source: str, key: str) -> str:
    """Build the ``feature_values`` CTE, which unpivots the features of ``source`` and nulls non-finite values."""
    return f"""
feature_values AS (
    SELECT id, feature_no, feature_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT {key} AS id, unnest(range({len(FEATURES)})) AS feature_no, unnest({list(FEATURES)}) AS feature_name,
                 unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS x
          FROM {source}))"""


def pivot_features_sql(value_expr: str) -> str:
    """Build the aggregate expressions that pivot per-feature rows into one column per feature."""
    return ", ".join(
        f"max({value_expr}) FILTER (feature_name = '{name}') AS {name}"
        for name in FEATURES
    )


COMPONENTS = component_names(10)
VECTOR_EXPR = "[" + ", ".join(COMPONENTS) + "]"

CLEAN_CTE = """
clean AS (
    SELECT * FROM invoice_lines
    WHERE customer_id IS NOT NULL AND description IS NOT NULL
      AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price))"""

LINE_CTES = f"""{CLEAN_CTE},
lines AS (
    SELECT *, quantity * unit_price AS total_price,
           year(invoice_date)::INT AS invoice_year, month(invoice_date)::INT AS invoice_month,
           day(invoice_date)::INT AS invoice_day, hour(invoice_date)::INT AS invoice_hour,
           CASE WHEN isodow(invoice_date) > 5 THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN hour(invoice_date) NOT BETWEEN 6 AND 21 THEN 1 ELSE 0 END AS is_night
    FROM clean)"""

CUSTOMER_CTES = f"""{LINE_CTES},
gaps AS (
    SELECT customer_id, (micros - lag(micros) OVER (PARTITION BY customer_id ORDER BY micros)) // 86400000000 AS days
    FROM (SELECT DISTINCT customer_id, epoch_us(invoice_date) AS micros FROM lines)),
customers AS (
    SELECT customer_id, avg(total_price) AS avg_purchase_value, count(DISTINCT invoice_no) AS purchase_frequency,
           count(DISTINCT stock_code) AS unique_products_bought,
           (SELECT avg(days) FROM gaps WHERE gaps.customer_id = lines.customer_id) AS avg_time_between_purchases,
           avg(is_weekend) AS weekend_purchase_ratio, avg(is_night) AS night_purchase_ratio,
           count(DISTINCT country) AS country_diversity
    FROM lines GROUP BY customer_id),
processed AS (SELECT * FROM lines JOIN customers USING (customer_id))"""

SCALED_CTES = f"""{build_feature_values_cte("feature_records", "record_id")},
medians AS (SELECT feature_name, coalesce(median(x), 0) AS fill_value FROM feature_values GROUP BY ALL),
filled AS (SELECT *, coalesce(x, fill_value) AS value FROM feature_values JOIN medians USING (feature_name)),
scaler AS (
    SELECT feature_name, min(value) AS low, max(value) AS high,
           CASE WHEN low = high THEN low ELSE avg(value) END AS mean_value,
           CASE WHEN low = high THEN 1 ELSE stddev_pop(value) END AS scale_value
    FROM filled GROUP BY feature_name),
scaled AS (SELECT *, (value - mean_value) / scale_value AS z FROM filled JOIN scaler USING (feature_name))"""

PROJECTION_CTE = f"""
points AS (
    SELECT id, [{", ".join(f"sum(z * {name} ORDER BY feature_no)" for name in COMPONENTS)}] AS v
    FROM (SELECT *, (coalesce(x, fill_value) - mean_value) / scale_value AS z
          FROM feature_values JOIN saved_scaler USING (feature_name) JOIN saved_loadings USING (feature_name))
    GROUP BY id)"""

# Three alternative definitions of the ``points`` CTE: an ``id`` and a vector ``v`` in the saved model's PCA space.
POINT_CTE = (
    f"\npoints AS (SELECT point_id AS id, {VECTOR_EXPR} AS v FROM behavior_points)"
)
RECORD_POINT_CTES = (
    f"{build_feature_values_cte('feature_records', 'record_id')},{PROJECTION_CTE}"
)
LINE_POINT_CTES = f"{CUSTOMER_CTES},{build_feature_values_cte('processed', 'txn_id')},{PROJECTION_CTE}"

CLUSTER_CTE = f"""
clusters AS (
    SELECT id, v, cluster_id, list_distance(v, {VECTOR_EXPR}) AS distance FROM points, saved_centroids
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, cluster_id) = 1)"""

PERSONA_CTE = """
personas AS (
    SELECT cluster_id, coalesce(persona_name, 'Unknown Profile') AS profile_meaning
    FROM saved_centroids LEFT JOIN persona_names USING (cluster_id))"""

_AVG_PATH_LENGTH = "if({0} <= 2, {0} - 1, 2 * (ln({0} - 1) + 0.5772156649015329) - 2 * ({0} - 1) / {0})".format
SCORE_CTES = f"""
walk AS (
    SELECT id, tree_no, node_no FROM points, saved_forest WHERE node_no = 1
    UNION ALL
    SELECT id, tree_no, 2 * node_no + (v[split_pc] > split_value)::INT
    FROM walk JOIN saved_forest USING (tree_no, node_no) JOIN points USING (id) WHERE split_pc > 0),
scores AS (
    SELECT id, avg(node_depth + {_AVG_PATH_LENGTH("node_size")} ORDER BY tree_no) AS mean_path,
           -pow(2, -mean_path / {_AVG_PATH_LENGTH(256)}) AS raw_score, raw_score - max(score_offset) AS anomaly_score,
           if(anomaly_score < 0, -1, 1) AS anomaly_label, if(anomaly_score < 0, 'Anomaly', 'Normal') AS status
    FROM walk JOIN saved_forest USING (tree_no, node_no) WHERE split_pc = 0 GROUP BY id)"""
