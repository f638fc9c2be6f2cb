"""Command-line interface with one subcommand per batch or streaming job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import (
    clustering,
    detection,
    embedding,
    file_based,
    loading,
    preparation,
    reporting,
    scoring,
    training,
    upkeep,
)
from tillsight.session import session_builder
from tillsight.streaming.centroids import StreamingKMeansJob
from tillsight.streaming.customers import CustomerFeaturesJob, LineScoringJob
from tillsight.streaming.exports import ExportCleaningJob
from tillsight.streaming.job import FILES_PER_BATCH, StreamJob
from tillsight.streaming.requests import (
    AnomalyMonitor,
    LatestPredictionJob,
    RequestScoringJob,
)

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    "clean": preparation.run_cleaning,
    "features": preparation.run_features,
    "explore": preparation.run_exploration,
    "prices": preparation.run_price_report,
    "load": loading.run_load,
    "scale": embedding.run_scaling,
    "embed": embedding.run_embedding,
    "cluster": clustering.run_clustering,
    "evaluate": clustering.run_evaluation,
    "choose-k": clustering.run_cluster_count_search,
    "hierarchy": clustering.run_hierarchy,
    "cut": clustering.run_hierarchy_cut,
    "interpret": reporting.run_interpretation,
    "detect": detection.run_detection,
    "train": training.run_training,
    "train-csv": file_based.run_csv_training,
    "backtest": upkeep.run_backtest,
    "migrate": upkeep.run_migration,
    "score": scoring.run_scoring,
    "score-lines": scoring.run_line_scoring,
    "scatter": reporting.run_scatter_tables,
    "dashboard": reporting.run_dashboard,
}
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream-clean": ExportCleaningJob,
    "stream-features": CustomerFeaturesJob,
    "stream-score-lines": LineScoringJob,
    "stream-score": RequestScoringJob,
    "stream-monitor": AnomalyMonitor,
    "stream-latest": LatestPredictionJob,
    "stream-centroids": StreamingKMeansJob,
}

# argparse settings by parameter name. Each job's options and defaults come from its function signature.
OPTIONS = {
    "source": {"help": "the input table or landing folder"},
    "output": {"help": "the folder for tables, reports and the model"},
    "model": {"help": "the folder of a saved model"},
    "date_format": {
        "help": "the pattern of the exports' dates, if not yyyy-MM-dd HH:mm:ss"
    },
    "key": {"help": "the column that identifies a row"},
    "clustered": {"help": "a table of key and cluster_id"},
    "hierarchy": {
        "help": "a stored table of Ward merges, if not the output folder's own"
    },
    "csv": {
        "action": argparse.BooleanOptionalAction,
        "help": "store tables as CSV instead of Parquet",
    },
    "methods": {
        "choices": clustering.METHOD_NAMES,
        "nargs": "+",
        "help": "the clustering methods to run",
    },
    "with_lof": {
        "action": argparse.BooleanOptionalAction,
        "help": "also compute local outlier factors",
    },
    "cut_date": {"help": "the first day that is held out, as yyyy-MM-dd"},
    "reports": {
        "action": argparse.BooleanOptionalAction,
        "help": "write the distribution reports",
    },
    "threshold": {"type": float, "help": "the share of variance to keep"},
    "components": {
        "type": int,
        "help": "a fixed number of components, instead of the threshold",
    },
    "clusters": {"type": int, "help": "the number of segments"},
    "cluster_counts": {
        "type": int,
        "nargs": "+",
        "help": "the numbers of segments to compare",
    },
    "radius": {"type": float, "help": "the radius of a dense neighbourhood"},
    "min_points": {"type": int, "help": "the points that make a neighbourhood dense"},
    "score_noise": {
        "action": argparse.BooleanOptionalAction,
        "help": "score noise as one more cluster",
    },
    "contamination": {"type": float, "help": "the share of rows to flag"},
    "scatter_rows": {"type": int, "help": "the size of the scatter sample"},
    "until": {"choices": training.STAGES, "help": "the last stage to run"},
    "resume": {
        "action": argparse.BooleanOptionalAction,
        "help": "reuse finished stages",
    },
    "interval": {
        "help": "the time between batches, such as '1 minute'; without it, stop when caught up"
    },
    "files_per_batch": {"type": int, "help": "the most files to take in one batch"},
}


def run_stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    model: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run a streaming job on the files that land in ``source`` and return its output table."""
    stream_job = STREAM_JOBS[job].with_saved_model(
        spark, output, model or f"{output}/model"
    )
    stream_job.watch(source, interval, files_per_batch).awaitTermination()
    return stream_job.table.read()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Segments and anomalies from invoice logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(
            job if name in BATCH_JOBS else run_stream
        ).parameters.values():
            if parameter.name not in ("spark", "job"):
                default = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **OPTIONS[parameter.name],
                    **default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    job = options.pop("job")
    spark = session_builder(f"tillsight {job}").getOrCreate()
    result_df = (
        BATCH_JOBS[job](spark, **options)
        if job in BATCH_JOBS
        else run_stream(spark, job, **options)
    )
    result_df.show()
