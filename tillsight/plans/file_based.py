"""End-to-end training pipeline with CSV intermediate tables, for teams that exchange CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_lines
from tillsight.plans.clustering import run_clustering
from tillsight.plans.detection import run_detection
from tillsight.plans.embedding import run_embedding, run_scaling
from tillsight.plans.preparation import read_lines, run_cleaning, run_features
from tillsight.plans.reporting import run_interpretation
from tillsight.runtime import run_concurrently
from tillsight.sources.model_store import load_model
from tillsight.sources.tables import Source, read_table
from tillsight.sources.workspace import Workspace


def run_csv_training(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Train a scoring model from an export directory or typed invoice lines, passing tables between jobs as CSV.

    Returns the stored ``processed`` lines with their embedding, segment persona and anomaly score.
    """
    workspace = Workspace(spark, output, csv=True)
    cleaned_path, processed_path, scaled_path, embedded_path, clustered_path = map(
        workspace.table_path,
        ("cleaned", "processed", "scaled", "embedded", "clustered"),
    )
    if isinstance(source, DataFrame):
        workspace.store("cleaned", clean_lines(read_lines(spark, source)))
    else:
        run_cleaning(spark, source, output, csv=True)
    lines = run_features(spark, cleaned_path, output, csv=True)
    run_scaling(spark, processed_path, output, csv=True)
    run_embedding(spark, scaled_path, output, csv=True)
    run_clustering(spark, embedded_path, output, methods=["kmeans"], csv=True)
    run_interpretation(spark, processed_path, output, clustered=clustered_path)
    run_detection(spark, embedded_path, output, with_lof=False, csv=True)
    model, labels = run_concurrently(
        spark,
        lambda: load_model(spark, workspace.model_path),
        lambda: read_table(spark, clustered_path),
    )
    return lines.join(
        labels.withColumn("cluster_profile", model.persona("cluster_id")), "txn_id"
    )
