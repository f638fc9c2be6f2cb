"""Streaming jobs that consume scoring requests."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from tillsight.operators.model import Model
from tillsight.runtime import create_local_dataframe
from tillsight.schema import (
    DOUBLE,
    FEATURES,
    FLAG,
    LONG,
    SCORE_REQUESTS,
    TEXT,
    TIME,
    struct,
)
from tillsight.sources import files
from tillsight.sources.model_store import ARTIFACTS_WITHOUT_PERSONAS, ALL_ARTIFACTS
from tillsight.sources.requests import (
    STATUS_VALID,
    parse_requests,
    select_valid_requests,
)
from tillsight.streaming.job import ForeachBatchJob, StreamJob

_RESPONSE_SCHEMA = struct(
    request_id=LONG,
    sent_at=TIME,
    assigned_cluster=LONG,
    is_anomaly=FLAG,
    anomaly_score=DOUBLE,
    profile_meaning=TEXT,
)
_REJECTION_SCHEMA = struct(SCORE_REQUESTS, status=TEXT, bad_feature=TEXT)


@dataclass(frozen=True)
class _ResponsePartition:
    """One ``outcome`` partition of the ``responses`` table."""

    spark: SparkSession
    path: str
    outcome: str
    schema: StructType

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        responses = self.spark.read.schema(struct(self.schema, outcome=TEXT)).parquet(
            self.path
        )
        return responses.where(F.col("outcome") == self.outcome).drop("outcome")


class RequestScoringJob(StreamJob):
    """Appends every delivered request to ``responses``, with its prediction if valid or its payload if invalid.

    The job is stateless, and Spark's file sink makes the appends exactly-once. Output is partitioned by ``outcome``.
    """

    name = "request_scoring"
    input_schema = SCORE_REQUESTS
    model_pieces = ALL_ARTIFACTS

    def __init__(self, spark: SparkSession, output: str, model: Model) -> None:
        super().__init__(spark, output)
        self.model = model
        self.table = _ResponsePartition(
            spark, self.workspace.table_path("responses"), "answered", _RESPONSE_SCHEMA
        )
        self.rejected = _ResponsePartition(
            spark, self.table.path, "rejected", _REJECTION_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        responses = self.model.predict(parse_requests(stream), *_REJECTION_SCHEMA.names)
        is_valid = F.col("status") == STATUS_VALID
        prediction_cols = {
            name: F.when(is_valid, F.col(name))
            for name in _RESPONSE_SCHEMA.names
            if name not in _REJECTION_SCHEMA.names
        }
        outcome = F.when(is_valid, self.table.outcome).otherwise(self.rejected.outcome)
        return responses.withColumns(
            prediction_cols
            | {"payload": F.when(~is_valid, F.col("payload")), "outcome": outcome}
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .option("path", self.table.path)
            .partitionBy("outcome")
        )


class _StatefulAggregationJob(ForeachBatchJob):
    """Aggregates in Spark's state store and upserts only changed rows, so cost scales with the batch size."""

    input_schema = SCORE_REQUESTS
    output_mode = "update"

    def finish(self, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert, given the aggregates that a batch updated."""
        return updates

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.last_version() == batch_id:
            # The rows are already written, but the state store commits only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.add(self.finish(batch_df), batch_id)


class AnomalyMonitor(_StatefulAggregationJob):
    """Maintains ``daily_counts``: request and anomaly counts per day and segment, deduplicated by ``request_id``.

    A request can be redelivered arbitrarily late, so there is no watermark and the state holds one
    id per request. Sessions created by this library keep that state off-heap in RocksDB.
    """

    name = "anomaly_monitor"
    model_pieces = ARTIFACTS_WITHOUT_PERSONAS

    def __init__(self, spark: SparkSession, output: str, model: Model) -> None:
        super().__init__(spark, output)
        self.model = model
        schema = struct(
            sent_day=DateType(), cluster_id=LONG, request_count=LONG, anomaly_count=LONG
        )
        self.table = self.workspace.versioned(
            "daily_counts", ["sent_day", "cluster_id"], schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = select_valid_requests(
            parse_requests(stream.where(F.isnotnull("sent_at")))
        )
        scored = self.model.transform(requests).selectExpr(
            "request_id",
            "date(sent_at) AS sent_day",
            "cluster_id",
            "anomaly_score < 0 AS is_anomaly",
        )
        deduplicated = scored.mapInArrow(
            _deduplicate_within_batches, scored.schema
        ).dropDuplicates(["request_id"])
        return deduplicated.groupBy("sent_day", "cluster_id").agg(
            F.count("*").alias("request_count"),
            F.count_if("is_anomaly").alias("anomaly_count"),
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``request_id``.

    Streaming deduplication has no map-side combine, so a retry storm would otherwise overload one task.
    """
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


class LatestPredictionJob(_StatefulAggregationJob):
    """Maintains ``latest_predictions``: the prediction for each customer's most recently sent request.

    Only a customer's latest request is scored, and a late-arriving older one never overwrites it.
    """

    name = "latest_prediction"
    model_pieces = ALL_ARTIFACTS

    def __init__(self, spark: SparkSession, output: str, model: Model) -> None:
        super().__init__(spark, output)
        self.model = model
        self.table = self.workspace.versioned(
            "latest_predictions",
            ["customer_id"],
            struct(struct(customer_id=LONG), _RESPONSE_SCHEMA),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = select_valid_requests(
            parse_requests(stream.dropna(subset=["customer_id", "sent_at"]))
        )
        return requests.groupBy("customer_id").agg(
            F.max(F.struct("sent_at", "request_id", *FEATURES)).alias("latest")
        )

    def finish(self, updates: DataFrame) -> DataFrame:
        return self.model.predict(
            updates.select("customer_id", "latest.*"),
            "customer_id",
            "request_id",
            "sent_at",
        )
