"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillsight.sources.model_store import load_model
from tillsight.sources.versioned import VersionedTable
from tillsight.sources.workspace import Workspace

FILES_PER_BATCH = 1000


class Readable(Protocol):
    def read(self) -> DataFrame: ...


class StreamJob(ABC):
    """A streaming job that keeps ``table`` up to date and resumes from its checkpoint."""

    name: str
    input_schema: StructType
    model_pieces: tuple[str, ...] = ()
    output_mode = "append"
    table: Readable

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.workspace = Workspace(spark, output)

    @classmethod
    def with_saved_model(
        cls, spark: SparkSession, output: str, model_path: str
    ) -> Self:
        """Create the job, loading any model artifacts it needs from ``model_path``."""
        if not cls.model_pieces:
            return cls(spark, output)
        return cls(spark, output, load_model(spark, model_path, cls.model_pieces))

    def read(self, reader: DataStreamReader, source: str) -> DataFrame:
        """Read the files in a landing directory as this job's input stream."""
        return reader.schema(self.input_schema).parquet(source)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming plan."""
        return stream

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute"); if unset, stop after the available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return self.sink(writer).start(
            checkpointLocation=f"{self.workspace.root}/streams/{self.name}"
        )

    def watch(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int | None = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Call :meth:`start` on a landing directory. ``files_per_batch`` caps the batch size during a backlog."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.start(
            self.read(self.spark.readStream.options(**options), source), interval
        )


class ForeachBatchJob(StreamJob):
    """A job that needs more than Spark's file sink supports: upserts, or reads of stored data.

    Batches are written to versioned tables, with the batch id as the version. When Spark retries an
    interrupted batch, completed writes are skipped and the others restart from the same state.
    """

    table: VersionedTable

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.process)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""
