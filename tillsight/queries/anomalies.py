"""Anomaly detection and reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.display import anomaly_status
from tillsight.operators import anomalies, neighbors
from tillsight.operators.forest import fit_forest
from tillsight.operators.lof import estimate_outlier_factors, local_outlier_factors
from tillsight.operators.model import Model
from tillsight.operators.profiling import compute_score_distribution
from tillsight.operators.thresholds import (
    estimate_threshold,
    compute_exact_threshold,
    flag_below_threshold,
)
from tillsight.plans.detection import SCORE_BINS, merge_columns, run_detection
from tillsight.queries.inputs import (
    CLUSTER_CTE,
    LINE_POINT_CTES,
    PERSONA_CTE,
    POINT_CTE,
    RECORD_POINT_CTES,
    SCORE_CTES,
    behavior_points,
    feature_records,
    load_modelled_lines,
    load_modelled_points,
    load_modelled_records,
    statement,
)
from tillsight.runtime import cached, checkpoint, run_concurrently, new_scratch_path
from tillsight.sources.model_store import EMBEDDING_ARTIFACTS, load_model, save_model
from tillsight.sources.workspace import Workspace

KEY = "point_id"

_NEIGHBOR_CTE = """
neighbors AS (
    SELECT a.id, b.id AS other, list_distance(a.v, b.v) AS distance,
           (row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id))::INT AS neighbor_no
    FROM points a JOIN points b ON a.id <> b.id QUALIFY neighbor_no <= 20)"""

_LOF_CTES = f"""{_NEIGHBOR_CTE},
radii AS (SELECT id AS other, max(distance) AS radius FROM neighbors GROUP BY id),
densities AS (
    SELECT id, 1 / (avg(greatest(distance, radius) ORDER BY neighbor_no) + 1e-10) AS density
    FROM neighbors JOIN radii USING (other) GROUP BY id),
ratios AS (
    SELECT n.id, avg(theirs.density ORDER BY neighbor_no) / own.density AS lof
    FROM neighbors n JOIN densities own ON own.id = n.id JOIN densities theirs ON theirs.id = n.other
    GROUP BY n.id, own.density),
factors AS (
    SELECT id, lof, if(lof > quantile_cont(lof, 0.99) OVER (), -1, 1) AS lof_label
    FROM points LEFT JOIN ratios USING (id))"""


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the embedded lines and save it with its 1% threshold. Returns one row per node."""
    forest = fit_forest(behavior_points(spark, data_dir), KEY)
    return save_model(spark, Model(forest=forest), new_scratch_path(spark, "forest"))[
        "forest"
    ]


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedded line's mean path length, anomaly score and label from the saved forest."""
    scored = load_modelled_points(spark, data_dir, "forest").withColumn(
        "status", anomaly_status("anomaly_label")
    )
    return scored.select(KEY, "mean_path", "anomaly_score", "anomaly_label", "status")


ISOLATION_FOREST_SCORE_SQL = statement(
    POINT_CTE,
    SCORE_CTES,
    "SELECT id AS point_id, mean_path, anomaly_score, anomaly_label, status FROM scores",
)


def flag_by_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the saved forest's threshold on the embedded lines and flag the most anomalous 1%."""
    scores = checkpoint(
        load_modelled_points(spark, data_dir, "forest").select(KEY, "raw_score")
    )
    return flag_below_threshold(
        scores, "raw_score", compute_exact_threshold(scores, "raw_score")
    )


FLAG_BY_CONTAMINATION_SQL = statement(
    POINT_CTE,
    SCORE_CTES,
    """SELECT id AS point_id, raw_score, quantile_cont(raw_score, 0.01) OVER () AS new_offset,
              if(raw_score < new_offset, -1, 1) AS anomaly_label FROM scores""",
)


def flag_by_contamination_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag roughly the most anomalous 1% of feature records, using exact scores and an approximate threshold."""
    scores = checkpoint(
        load_modelled_records(spark, data_dir, "forest").select(
            "record_id", "raw_score"
        )
    )
    return flag_below_threshold(
        scores, "raw_score", estimate_threshold(scores, "raw_score")
    )


def anomaly_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and density curve of the saved forest's scores, to check the decision boundary at 0."""
    with cached(
        load_modelled_points(spark, data_dir, "forest").select("anomaly_score")
    ) as scores:
        return compute_score_distribution(scores, "anomaly_score", SCORE_BINS)


ANOMALY_SCORE_DISTRIBUTION_SQL = statement(
    POINT_CTE,
    SCORE_CTES,
    """
span AS (
    SELECT if(min(anomaly_score) = max(anomaly_score), 0.5, 0) AS margin, min(anomaly_score) - margin AS low,
           (max(anomaly_score) + margin - low) / 50 AS w, stddev_samp(anomaly_score) * pow(count(*), -0.2) AS h
    FROM scores)""",
    """SELECT 'histogram' AS series, slot::INT AS slot_no, low + slot * w AS score_x,
              (count(*) FILTER (least(floor((anomaly_score - low) / w), 49) = slot))::DOUBLE AS height
       FROM scores, span, range(50) slots(slot) GROUP BY ALL
       UNION ALL
       SELECT 'density', slot::INT, low + slot * 50 * w / 199,
              sum(exp(-0.5 * pow((anomaly_score - low - slot * 50 * w / 199) / h, 2)) * w / (h * sqrt(2 * pi())))
       FROM scores, span, range(200) slots(slot) WHERE margin = 0 GROUP BY ALL""",
)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 20 nearest neighbours of each embedded line, to explain outliers and to choose a radius."""
    return neighbors.nearest_neighbors(behavior_points(spark, data_dir), KEY)


NEAREST_NEIGHBORS_SQL = statement(
    POINT_CTE,
    _NEIGHBOR_CTE,
    "SELECT id AS point_id, neighbor_no, other AS neighbor_id, distance AS neighbor_distance FROM neighbors",
)


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local outlier factor (LOF) of each embedded line and flag the highest 1%."""
    return local_outlier_factors(behavior_points(spark, data_dir), KEY)


LOCAL_OUTLIER_FACTOR_SQL = statement(
    POINT_CTE,
    _LOF_CTES,
    "SELECT id AS point_id, lof, lof_label AS anomaly_label FROM factors",
)


def local_outlier_factor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the LOF of each feature record using only the records in the same spatial partition."""
    return estimate_outlier_factors(load_modelled_records(spark, data_dir), "record_id")


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the saved forest's labels against the LOF labels for the embedded lines."""
    forest_df, lof_df = run_concurrently(
        spark,
        lambda: load_modelled_points(spark, data_dir, "forest"),
        lambda: local_outlier_factor(spark, data_dir),
    )
    forest_df = forest_df.selectExpr(KEY, "anomaly_label AS forest_label")
    return anomalies.detector_agreement(
        forest_df.join(lof_df.selectExpr(KEY, "anomaly_label AS lof_label"), KEY)
    )


DETECTOR_AGREEMENT_SQL = statement(
    POINT_CTE,
    SCORE_CTES,
    _LOF_CTES,
    "\nverdicts(code, name) AS (VALUES (-1, 'Anomaly'), (1, 'Normal'))",
    """SELECT f.name AS forest_status, l.name AS lof_status,
              (SELECT count(*) FROM scores JOIN factors USING (id) WHERE anomaly_label = f.code AND lof_label = l.code)
                  AS point_count
       FROM verdicts f, verdicts l""",
)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the embedded lines with their saved segments, run the detection job, and return both detectors' labels."""
    workspace = Workspace(spark, new_scratch_path(spark, "detection"))
    clustered = workspace.versioned("clustered")
    clustered.replace(load_modelled_points(spark, data_dir, "centroids"))
    predictions = run_detection(spark, clustered.path, workspace.root, KEY)
    return clustered.read().select(KEY, "cluster_id").join(predictions.drop("lof"), KEY)


def merge_anomaly_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clustered table, merge the saved forest's predictions into it, and return the stored table.

    The merge runs twice: first to add the anomaly columns, then to update them.
    """
    model = load_model(spark, data_dir, ["centroids", "forest"])
    points = behavior_points(spark, data_dir)
    clustered = Workspace(spark, new_scratch_path(spark, "merge")).versioned(
        "clustered"
    )
    _, predictions = run_concurrently(
        spark,
        lambda: clustered.replace(model.centroids.assign(points)),
        lambda: checkpoint(
            model.forest.transform(points).select(KEY, "anomaly_score", "anomaly_label")
        ),
    )
    merge_columns(clustered, predictions, KEY)
    merge_columns(clustered, predictions, KEY)
    return clustered.read()


MERGE_ANOMALY_COLUMNS_SQL = statement(
    POINT_CTE,
    CLUSTER_CTE,
    SCORE_CTES,
    """SELECT behavior_points.*, cluster_id, anomaly_score, anomaly_label
       FROM clusters JOIN scores USING (id) JOIN behavior_points ON id = point_id""",
)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the embedded lines flagged by the saved forest. Recalibrate the threshold if the rate is far from 1%."""
    return anomalies.anomaly_counts(load_modelled_points(spark, data_dir, "forest"))


_COUNT_EXPRS = """count(*) FILTER (anomaly_score >= 0) AS normal_count, count(*) FILTER (anomaly_score < 0) AS anomaly_count,
             avg((anomaly_score < 0)::INT) AS anomaly_share"""
ANOMALY_COUNTS_SQL = statement(
    POINT_CTE, SCORE_CTES, f"SELECT {_COUNT_EXPRS} FROM scores"
)


def segment_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous feature records per named segment."""
    scored = load_modelled_records(spark, data_dir, "centroids", "forest", "personas")
    return anomalies.anomaly_counts(scored, "cluster_id", "profile_meaning")


SEGMENT_ANOMALY_COUNTS_SQL = statement(
    RECORD_POINT_CTES,
    CLUSTER_CTE,
    SCORE_CTES,
    PERSONA_CTE,
    f"""SELECT cluster_id, profile_meaning, {_COUNT_EXPRS}
        FROM clusters JOIN scores USING (id) JOIN personas USING (cluster_id) GROUP BY ALL""",
)


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous flagged records per segment."""
    scored = load_modelled_records(spark, data_dir, "centroids", "forest")
    top_records = anomalies.top_anomalies(scored, "record_id")
    return top_records.select(
        "record_id", "cluster_id", "place", "customer_id", "anomaly_score"
    )


TOP_ANOMALIES_SQL = statement(
    RECORD_POINT_CTES,
    CLUSTER_CTE,
    SCORE_CTES,
    """SELECT record_id, cluster_id,
              (row_number() OVER (PARTITION BY cluster_id ORDER BY anomaly_score, record_id))::INT AS place,
              customer_id, anomaly_score
       FROM clusters JOIN scores USING (id) JOIN feature_records ON id = record_id
       WHERE anomaly_score < 0 QUALIFY place <= 10""",
)


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the largest absolute z-scores for each flagged feature record."""
    model = load_model(spark, data_dir, [*EMBEDDING_ARTIFACTS, "forest"])
    return anomalies.anomaly_reasons(
        model.transform(feature_records(spark, data_dir)), "record_id", model.scaler
    )


ANOMALY_REASONS_SQL = statement(
    RECORD_POINT_CTES,
    SCORE_CTES,
    """SELECT id AS record_id,
              (row_number() OVER (PARTITION BY id ORDER BY abs(deviations) DESC, feature_name))::INT AS reason_no,
              feature_name, x AS feature_value, deviations
       FROM (SELECT *, (coalesce(x, fill_value) - mean_value) / scale_value AS deviations
             FROM feature_values JOIN saved_scaler USING (feature_name)) JOIN scores USING (id)
       WHERE anomaly_score < 0 QUALIFY reason_no <= 3""",
)


def flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with flagged invoice lines and the revenue involved, to check for fraud or bulk buying."""
    return anomalies.flagged_customers(load_modelled_lines(spark, data_dir, "forest"))


FLAGGED_CUSTOMERS_SQL = statement(
    LINE_POINT_CTES,
    SCORE_CTES,
    """SELECT customer_id, count(*) AS line_count, count(*) FILTER (anomaly_score < 0) AS flagged_lines,
              sum(total_price) FILTER (anomaly_score < 0) AS flagged_revenue, min(anomaly_score) AS lowest_score
       FROM processed JOIN scores ON id = txn_id GROUP BY customer_id HAVING lowest_score < 0""",
)
