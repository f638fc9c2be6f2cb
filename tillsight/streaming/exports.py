"""Streaming ingestion and cleaning of CSV exports."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillsight.operators.cleaning import clean_lines
from tillsight.runtime import checkpoint, run_concurrently, create_local_dataframe
from tillsight.schema import INVOICE_LINES, TEXT, struct
from tillsight.sources import exports, files
from tillsight.streaming.job import ForeachBatchJob


class ExportCleaningJob(ForeachBatchJob):
    """Parses a stream of export text, appends cleaned lines to ``arrived_lines`` and quarantines malformed ones.

    Surrogate keys increase from batch to batch, so they record arrival order.
    """

    name = "export_cleaning"

    def __init__(
        self, spark: SparkSession, output: str, date_format: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self.date_format = date_format
        self.table = self.workspace.versioned("arrived_lines", schema=INVOICE_LINES)
        quarantine_schema = struct(file_name=TEXT, line_text=TEXT, reason=TEXT)
        self.quarantine = self.workspace.versioned(
            "arrived_quarantine", schema=quarantine_schema
        )

    def read(self, reader: DataStreamReader, source: str) -> DataFrame:
        return exports.read_export_text(reader, source)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_export_lines(
            exports.with_layouts(batch_df), self.date_format
        )
        rejected_text = F.when(F.isnotnull("reason"), F.col("line_text"))
        keyed = self._with_keys(parsed.withColumn("line_text", rejected_text), batch_id)
        run_concurrently(
            self.spark,
            lambda: self.table.add(
                clean_lines(exports.select_valid_lines(keyed, "txn_id")), batch_id
            ),
            lambda: self.quarantine.add(exports.select_rejected_lines(keyed), batch_id),
        )

    def _with_keys(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Assign sequential ``txn_id`` keys that continue from the previous batch, without shuffling the lines.

        The offset alternates between two marker files, so a retried batch still reads its own starting key.
        """
        offset_path, next_offset_path = (
            f"{self.table.path}/_FIRST_KEY_{i % 2}" for i in (batch_id, batch_id + 1)
        )
        first_key = (
            int(files.read_text_file(self.spark, offset_path)) if batch_id else 0
        )
        position_expr = f"monotonically_increasing_id() % {2**33} AS position"
        indexed = checkpoint(
            lines.selectExpr("*", "spark_partition_id() AS part", position_expr)
        )
        row_counts = dict(sorted(indexed.groupBy("part").count().collect()))
        *starts, next_key = accumulate(row_counts.values(), initial=first_key)
        files.write_text_file(self.spark, next_offset_path, str(next_key))
        offsets = create_local_dataframe(
            lines.sparkSession,
            zip(row_counts, starts, strict=True),
            "part int, start long",
        )
        return indexed.join(F.broadcast(offsets), "part").withColumn(
            "txn_id", F.expr("start + position")
        )
