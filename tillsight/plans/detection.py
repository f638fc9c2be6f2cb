"""Anomaly detection job."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.anomalies import anomaly_counts
from tillsight.operators.forest import Forest, grow_forest
from tillsight.operators.lof import local_outlier_factors
from tillsight.operators.model import Model
from tillsight.operators.profiling import compute_score_distribution
from tillsight.operators.thresholds import CONTAMINATION, compute_exact_threshold
from tillsight.plans.clustering import read_points
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.model_store import save_model
from tillsight.sources.tables import CsvTable, Source
from tillsight.sources.versioned import VersionedTable
from tillsight.sources.workspace import Workspace

SCORE_BINS = 50

log = logging.getLogger(__name__)


def run_detection(
    spark: SparkSession,
    source: Source,
    output: str,
    key: str = "txn_id",
    contamination: float = CONTAMINATION,
    with_lof: bool = True,
    csv: bool = False,
) -> DataFrame:
    """Score all points with an isolation forest and, optionally, local outlier factor (LOF).

    Writes the ``verdicts`` table, saves the forest for batch scoring, and merges the forest's scores
    and labels into the ``clustered`` table.
    """
    workspace = Workspace(spark, output, csv)
    points = read_points(spark, source, key)

    def fit_and_score_forest() -> tuple[Forest, DataFrame]:
        uncalibrated_forest = grow_forest(points, key)
        raw_scores = checkpoint(
            uncalibrated_forest.transform(points).select(key, "raw_score")
        )
        forest = replace(
            uncalibrated_forest,
            offset=compute_exact_threshold(raw_scores, "raw_score", contamination),
        )
        return forest, forest.judge(raw_scores).select(
            key, "anomaly_score", "anomaly_label"
        )

    lof_tasks = (
        [lambda: local_outlier_factors(points, key, contamination=contamination)]
        if with_lof
        else []
    )
    (forest, scores), *lof_results = run_concurrently(
        spark, fit_and_score_forest, *lof_tasks
    )
    predictions, detectors = scores.toDF(key, "forest_score", "forest_label"), [
        "forest"
    ]
    if with_lof:
        predictions, detectors = predictions.join(
            lof_results[0].toDF(key, "lof", "lof_label"), key
        ), ["forest", "lof"]
    predictions = workspace.store("verdicts", predictions)

    structs = ", ".join(
        f"('{name}' AS detector, {name}_label AS anomaly_label)" for name in detectors
    )
    stored_scores = predictions.select(key, "forest_score", "forest_label").toDF(
        *scores.columns
    )
    run_concurrently(
        spark,
        lambda: save_model(spark, Model(forest=forest), workspace.model_path),
        lambda: merge_columns(workspace.replaceable("clustered"), stored_scores, key),
        lambda: workspace.report(
            forest_score_distribution=lambda: compute_score_distribution(
                predictions, "forest_score", SCORE_BINS
            ),
            flagged_counts=lambda: anomaly_counts(
                predictions.selectExpr(f"inline(array({structs}))"), "detector"
            ),
        ),
    )
    return predictions


def merge_columns(
    table: VersionedTable | CsvTable, updates: DataFrame, key: str
) -> None:
    """Add or update the columns of ``updates`` in ``table``, joining on ``key``. No rows are inserted or deleted.

    Unmatched rows keep their existing values. Logs a warning and skips the merge if the table does not exist.
    """
    if not table.exists():
        log.warning(
            "There is no table at %s; %s were not merged.",
            table.path,
            updates.drop(key).columns,
        )
        return
    target = table.read()
    update_cols = updates.drop(key).columns
    joined = target.join(
        updates.select(key, F.struct(*update_cols).alias("_update")), key, "left"
    )
    merge_exprs = {
        name: F.when(F.isnotnull("_update"), F.col("_update")[name])
        for name in update_cols
    }
    merge_exprs |= {
        name: merge_exprs[name].otherwise(F.col(name))
        for name in update_cols
        if name in target.columns
    }
    table.replace(joined.withColumns(merge_exprs).drop("_update"))
