"""Streaming job tests that restart each job between batches and replay a batch after its writes complete."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.samples import at, make_lines_df, make_points_df, make_dirty_lines
from tillsight import cli
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import add_line_features, customer_features
from tillsight.operators.kmeans import Centroids
from tillsight.operators.model import Model
from tillsight.runtime import create_local_dataframe
from tillsight.schema import (
    CUSTOMER_FEATURES,
    FEATURES,
    PROCESSED_LINES,
    SCORE_REQUESTS,
    numeric_schema,
)
from tillsight.sources import versioned
from tillsight.sources.customer_history import BUCKETS, CustomerHistory
from tillsight.sources.exports import HEADER
from tillsight.sources.model_store import load_model
from tillsight.streaming.centroids import StreamingKMeansJob
from tillsight.streaming.customers import CustomerFeaturesJob, LineScoringJob
from tillsight.streaming.exports import ExportCleaningJob
from tillsight.streaming.requests import (
    AnomalyMonitor,
    LatestPredictionJob,
    RequestScoringJob,
)


def feed(job, batches):
    """Write and process each batch in turn, failing the second after its writes and then retrying it."""
    landing_dir = f"{job.workspace.root}/landing"
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped before the commit")

    for batch_id, input_df in enumerate(batches):
        input_df.coalesce(2).write.mode("append").parquet(landing_dir)
        if batch_id == 1:
            job.process = process_then_fail
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                job.watch(landing_dir).awaitTermination()
            job.process = original_process
        job.watch(landing_dir).awaitTermination()
    return job.table.read()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return load_model(spark, data_dir)


def test_customer_features_are_independent_of_arrival_order(
    spark, set_limits, monkeypatch, tmp_path
):
    monkeypatch.setattr(versioned, "TIER", 2)
    set_limits(broadcast_bytes=0, group_rows=10)
    rows = make_dirty_lines()
    batches = [
        make_lines_df(spark, batch) for batch in (rows[2::3], rows[::3], [], rows[1::3])
    ]
    expected_df = customer_features(clean_lines(make_lines_df(spark, rows)))
    assert_same_rows(
        feed(CustomerFeaturesJob(spark, str(tmp_path)), batches), expected_df
    )


def test_customer_history_compacts_small_batches_and_filters_reads_by_bucket(
    spark, tmp_path
):
    history = CustomerHistory(spark, str(tmp_path))
    null_row_df = create_local_dataframe(
        spark, [[None] * len(history.table.schema)], history.table.schema
    )
    for i in range(50):
        key_columns = {
            "customer_id": F.lit(i).cast("long"),
            "bucket": F.expr(f"pmod(hash({i}L), {BUCKETS})"),
        }
        history.table.add(null_row_df.withColumns(key_columns), i)
    assert len(history.table.live_runs()) == 6 + 2
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written == 50 + 48

    facts_df = history.facts_of(spark.range(7, 9).toDF("customer_id"), before=50)
    assert sorted(row.customer_id for row in facts_df.collect()) == [7, 8]
    assert "In(bucket" in facts_df._jdf.queryExecution().executedPlan().toString()


def expected_running_features(history) -> tuple:
    timestamps = sorted({line.invoice_date for line in history} - {None})
    gaps = [(later - earlier).days for earlier, later in pairwise(timestamps)]
    num_invoices, num_products, num_countries = (
        len({line[name] for line in history} - {None})
        for name in ("invoice_no", "stock_code", "country")
    )
    spend, weekend, night = (
        mean(line[name] for line in history)
        for name in ("total_price", "is_weekend", "is_night")
    )
    return (
        spend,
        num_invoices,
        num_products,
        mean(gaps) if gaps else None,
        weekend,
        night,
        num_countries,
    )


def test_line_scoring_uses_point_in_time_features(spark, set_limits, tmp_path, model):
    set_limits(group_rows=15)
    rows = make_dirty_lines(600)
    histories, feature_rows = defaultdict(list), []
    for line in sorted(
        add_line_features(clean_lines(make_lines_df(spark, rows))).collect()
    ):
        histories[line.customer_id].append(line)
        feature_rows.append(
            (*line, *expected_running_features(histories[line.customer_id]))
        )
    expected_df = model.predict(
        create_local_dataframe(spark, feature_rows, PROCESSED_LINES),
        "txn_id",
        "customer_id",
        *CUSTOMER_FEATURES,
    )

    batches = [
        make_lines_df(spark, batch) for batch in (rows[:130], rows[130:450], rows[450:])
    ]
    assert_same_rows(
        feed(LineScoringJob(spark, str(tmp_path), model), batches),
        expected_df.drop("profile_meaning"),
    )


def request_features(request_id: int) -> list[float]:
    return [float(request_id**3)] * 3 + [float(request_id % 2)] * 12


def make_request(
    request_id: int, sent_at: str | None, customer_id: int | None
) -> tuple:
    payload = json.dumps(dict(zip(FEATURES, request_features(request_id), strict=True)))
    return request_id, sent_at and at(sent_at), customer_id, payload


# Synthetic requests: duplicates within and across batches, a timestamp tie, a year-late event and a malformed payload.
MALFORMED_REQUEST = (6, at("2024-06-01 09:00"), 7, '{"quantity": 1')
REQUEST_BATCHES = [
    [
        make_request(1, "2024-03-10 02:30", 7),
        make_request(1, "2024-03-10 02:30", 7),
        make_request(2, None, 8),
        MALFORMED_REQUEST,
    ],
    [
        make_request(3, "2024-03-10 23:59", 7),
        make_request(4, "2024-03-10 23:59", 7),
        make_request(5, "2024-03-11 00:00", None),
    ],
    [
        make_request(1, "2024-03-10 02:30", 7),
        make_request(20, "2023-01-01 12:00", 7),
        make_request(30, "2024-03-10 12:00", 9),
    ],
]


@pytest.fixture(scope="module")
def answers(spark, model):
    """Return the batch prediction for each valid request, keyed by request ID."""
    rows = [
        (request_id, *request_features(request_id))
        for request_id in (1, 2, 3, 4, 5, 20, 30)
    ]
    predictions_df = model.predict(
        create_local_dataframe(spark, rows, numeric_schema("request_id", FEATURES)),
        "request_id",
    )
    return {row.request_id: row[1:] for row in predictions_df.collect()}


def run_request_batches(job):
    return sorted(
        feed(
            job,
            [
                create_local_dataframe(job.spark, batch, SCORE_REQUESTS)
                for batch in REQUEST_BATCHES
            ],
        ).collect()
    )


def test_each_valid_delivery_is_scored_exactly_once(spark, tmp_path, model, answers):
    job = RequestScoringJob(spark, str(tmp_path), model)
    expected = [
        (request_id, answers[request_id])
        for request_id in (1, 1, 1, 2, 3, 4, 5, 20, 30)
    ]
    assert job.table.read().isEmpty()
    for batch_id, batch in enumerate(REQUEST_BATCHES):
        create_local_dataframe(spark, batch, SCORE_REQUESTS).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        job.watch(f"{tmp_path}/landing").awaitTermination()
        # Delete the checkpoint commit to simulate a failure after the batch was written.
        for commit_file in (tmp_path / "streams" / job.name / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
        job.watch(f"{tmp_path}/landing").awaitTermination()
    assert [
        (row.request_id, row[2:]) for row in sorted(job.table.read().collect())
    ] == expected
    assert job.rejected.read().collect() == [(*MALFORMED_REQUEST, "malformed", None)]


def test_anomaly_monitor_deduplicates_requests(spark, tmp_path, model, answers):
    requests = {
        row
        for batch in REQUEST_BATCHES
        for row in batch
        if row[1] and row != MALFORMED_REQUEST
    }
    keys = [
        (sent_at.date(), answers[request_id][0], answers[request_id][1])
        for request_id, sent_at, *_ in requests
    ]
    request_counts = Counter(key[:2] for key in keys)
    anomaly_counts = Counter(key[:2] for key in keys if key[2])
    expected = sorted(
        (*key, count, anomaly_counts[key]) for key, count in request_counts.items()
    )
    assert run_request_batches(AnomalyMonitor(spark, str(tmp_path), model)) == expected


def test_late_request_does_not_overwrite_newer_prediction(
    spark, tmp_path, model, answers
):
    assert run_request_batches(LatestPredictionJob(spark, str(tmp_path), model)) == [
        (7, 4, at("2024-03-10 23:59"), *answers[4]),
        (9, 30, at("2024-03-10 12:00"), *answers[30]),
    ]


def test_streaming_kmeans_updates_centroids_with_exponential_decay(spark, tmp_path):
    saved_model = Model(
        centroids=Centroids(("pc1",), np.array([3, 8]), np.array([[0.0], [100.0]]))
    )
    job = StreamingKMeansJob(
        spark, str(tmp_path), saved_model, half_life=2, saved_weight=4
    )
    centroids_df = feed(
        job, [make_points_df(spark, batch) for batch in ([3.0, 5.0], [10.0, 10.0], [])]
    )
    assert sorted(centroids_df.collect()) == [
        (3, [6.0], 4.0, 4, 6.0),
        (8, [100.0], 1.0, 0, 0.0),
    ]
    assert StreamingKMeansJob(
        spark, str(tmp_path), saved_model
    ).centroids().positions.tolist() == [[6.0], [100.0]]


def test_export_files_are_ingested_once_with_increasing_txn_ids(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "out")
    landing_dir.mkdir()
    format_row = "A{0},007,mug,{1},2024-01-05 10:00:00,1.5,17.0,Ostrania".format
    for i in range(2):
        csv_lines = [
            HEADER,
            format_row(i, 2),
            format_row(i, 2),
            format_row(i, -2),
            "",
            format_row(i, "two"),
        ]
        (landing_dir / f"month{i}.csv").write_text("\n".join(csv_lines))
        cli.main(["stream-clean", "--source", str(landing_dir), "--output", output])
    lines = sorted(
        cli.run_stream(spark, "stream-clean", str(landing_dir), output).collect()
    )
    assert [line.invoice_no for line in lines] == ["A0", "A0", "A1", "A1"] and len(
        {line.txn_id for line in lines}
    ) == 4
    assert [
        row.reason
        for row in ExportCleaningJob(spark, output).quarantine.read().collect()
    ] == ["bad_quantity"] * 2
