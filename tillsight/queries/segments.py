"""Profiles and business reports for the saved model's segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import segments
from tillsight.operators.anomalies import scatter_points
from tillsight.operators.sampling import sample_exact
from tillsight.operators.segments import PROFILE_FEATURES
from tillsight.plans.reporting import SCATTER_ROWS, run_dashboard, run_interpretation
from tillsight.queries.inputs import (
    CLUSTER_CTE,
    LINE_POINT_CTES,
    PERSONA_CTE,
    RECORD_POINT_CTES,
    SCORE_CTES,
    feature_records,
    load_modelled_lines,
    load_modelled_records,
    statement,
)
from tillsight.runtime import run_concurrently, new_scratch_path
from tillsight.sources.model_store import ARTIFACTS_WITHOUT_PERSONAS, load_model
from tillsight.sources.workspace import Workspace

_MEDIAN_EXPRS = ", ".join(
    f"round_even(median({name}) FILTER (isfinite({name})) * 100, 0) / 100 AS {name}"
    for name in PROFILE_FEATURES
)
_PROFILE_CTES = f"""{RECORD_POINT_CTES},{CLUSTER_CTE},
medians AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS customer_count, count(*) AS transaction_count, {_MEDIAN_EXPRS}
    FROM feature_records JOIN clusters ON id = record_id GROUP BY cluster_id),
traits AS (
    SELECT *, concat_ws(' ',
        CASE WHEN total_price > quantile_cont(total_price, 0.8) OVER () THEN 'High Spend'
             WHEN total_price < quantile_cont(total_price, 0.2) OVER () THEN 'Low Spend' END,
        CASE WHEN purchase_frequency > quantile_cont(purchase_frequency, 0.8) OVER () THEN 'Frequent'
             WHEN purchase_frequency < quantile_cont(purchase_frequency, 0.2) OVER () THEN 'Occasional' END,
        CASE WHEN weekend_purchase_ratio > 0.5 THEN 'Weekend' END) AS words
    FROM medians),
profiles AS (
    SELECT cluster_id, if(words = '', 'Standard / Typical', words) || ' Buyers' AS cluster_profile,
           * EXCLUDE (cluster_id, words)
    FROM traits)"""

_SEGMENTED_LINE_CTES = f"""{LINE_POINT_CTES},{CLUSTER_CTE},
segmented AS (SELECT * FROM processed JOIN clusters ON id = txn_id)"""


def interpret_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment assignments, run the interpretation job and return segment names, sizes and medians."""
    workspace = Workspace(spark, new_scratch_path(spark, "interpretation"))
    assignments = load_modelled_records(spark, data_dir, "centroids")
    clustered = workspace.store(
        "clustered", assignments.select("record_id", "cluster_id")
    )
    return run_interpretation(
        spark, feature_records(spark, data_dir), workspace.root, "record_id", clustered
    )


INTERPRET_SEGMENTS_SQL = statement(_PROFILE_CTES, "SELECT * FROM profiles")


def segment_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the segment profiles as display text for a business report."""
    return segments.report_labels(
        segments.segment_profiles(load_modelled_records(spark, data_dir, "centroids"))
    )


SEGMENT_REPORT_LABELS_SQL = statement(
    _PROFILE_CTES,
    """SELECT cluster_id, format('C{}: {}', cluster_id, cluster_profile) AS cluster_label,
              format('{:,}', customer_count) AS customers_text, format('{:,}', transaction_count) AS transactions_text,
              coalesce(format('${:,.2f}', total_price), 'N/A') AS total_price_text,
              coalesce(format('${:,.2f}', avg_purchase_value), 'N/A') AS avg_purchase_value_text
       FROM profiles""",
)


def cluster_profiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the segments over all clean invoice lines, using approximate medians and customer counts."""
    return segments.estimate_segment_profiles(
        load_modelled_lines(spark, data_dir, "centroids")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment count and most frequent segment, with its persona name and share of lines."""
    model, lines = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, ["personas"]),
        lambda: load_modelled_lines(spark, data_dir, "centroids"),
    )
    return segments.main_segments(lines).withColumn(
        "profile_meaning", model.persona("main_cluster")
    )


CUSTOMER_SEGMENTS_SQL = statement(
    _SEGMENTED_LINE_CTES,
    PERSONA_CTE,
    """SELECT customer_id, (sum(n) OVER customer)::BIGINT AS line_count, count(*) OVER customer AS cluster_count,
              cluster_id AS main_cluster, n / line_count AS main_share, profile_meaning
       FROM (SELECT customer_id, cluster_id, count(*) AS n FROM segmented GROUP BY ALL) JOIN personas USING (cluster_id)
       WINDOW customer AS (PARTITION BY customer_id)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, cluster_id) = 1""",
)


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold in each segment."""
    return segments.segment_top_products(
        load_modelled_lines(spark, data_dir, "centroids")
    )


SEGMENT_TOP_PRODUCTS_SQL = statement(
    _SEGMENTED_LINE_CTES,
    """SELECT cluster_id, description, sum(quantity)::BIGINT AS quantity_sold,
              (row_number() OVER (PARTITION BY cluster_id ORDER BY quantity_sold DESC, description))::INT AS place
       FROM segmented GROUP BY cluster_id, description QUALIFY place <= 10""",
)


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, line count and customer count for each segment."""
    return segments.segment_monthly_revenue(
        load_modelled_lines(spark, data_dir, "centroids")
    )


SEGMENT_MONTHLY_REVENUE_SQL = statement(
    _SEGMENTED_LINE_CTES,
    """SELECT cluster_id, invoice_year, invoice_month, sum(total_price) AS revenue, count(*) AS line_count,
              count(DISTINCT customer_id) AS customer_count
       FROM segmented WHERE invoice_date IS NOT NULL GROUP BY ALL""",
)


def embedding_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 records for scatter plots, with three PCA coordinates, segment and anomaly status.

    Only the sampled records are scored.
    """
    model, sampled_records = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir, ARTIFACTS_WITHOUT_PERSONAS),
        lambda: sample_exact(
            feature_records(spark, data_dir), "record_id", SCATTER_ROWS
        ),
    )
    return scatter_points(model.transform(sampled_records), "record_id")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature records, run the dashboard job on them and return the summary totals."""
    workspace = Workspace(spark, new_scratch_path(spark, "dashboard"))
    labelled = load_modelled_records(spark, data_dir, "centroids", "forest")
    dashboard_columns = (
        "record_id",
        "customer_id",
        *PROFILE_FEATURES,
        "pc1",
        "pc2",
        "pc3",
    )
    workspace.store(
        "labelled",
        labelled.select(
            *dashboard_columns, "cluster_id", "anomaly_score", "anomaly_label"
        ),
    )
    return run_dashboard(
        spark, workspace.table_path("labelled"), workspace.root, "record_id"
    )


REFRESH_DASHBOARD_SQL = statement(
    RECORD_POINT_CTES,
    CLUSTER_CTE,
    SCORE_CTES,
    """SELECT count(*) AS total_transactions,
              count(DISTINCT (cluster_id, customer_id)) FILTER (customer_id IS NOT NULL) AS customers_summed,
              count(DISTINCT customer_id) AS customers_distinct, count(*) FILTER (anomaly_score >= 0) AS normal_count,
              count(*) FILTER (anomaly_score < 0) AS anomaly_count
       FROM clusters JOIN scores USING (id) JOIN feature_records ON id = record_id""",
)
