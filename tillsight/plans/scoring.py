"""Batch scoring with a saved model. These jobs do no training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import add_features
from tillsight.operators.scaling import select_features
from tillsight.plans.preparation import read_lines
from tillsight.runtime import run_concurrently
from tillsight.sources.model_store import load_model
from tillsight.sources.tables import Source, read_table
from tillsight.sources.workspace import Workspace


def run_scoring(
    spark: SparkSession, source: Source, output: str, model: str, key: str = "record_id"
) -> DataFrame:
    """Write the segment, anomaly score and persona of each precomputed feature record to ``predictions``."""
    records = select_features(read_table(spark, source), key)
    return Workspace(spark, output).store(
        "predictions", load_model(spark, model).predict(records, key)
    )


def run_line_scoring(
    spark: SparkSession, source: Source, output: str, model: str
) -> DataFrame:
    """Clean raw invoice lines, compute their features and write their predictions to ``scored_lines``."""
    lines = clean_lines(read_lines(spark, source))
    saved_model, processed = run_concurrently(
        spark, lambda: load_model(spark, model), lambda: add_features(lines)
    )
    predictions = saved_model.predict(
        processed, "txn_id", "invoice_no", "customer_id", "total_price"
    )
    return Workspace(spark, output).store("scored_lines", predictions)
