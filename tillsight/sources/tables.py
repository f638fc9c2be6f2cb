"""Readers and writers for the tables and reports shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.runtime import checkpoint
from tillsight.schema import TEXT, require_columns, stage_schema, struct
from tillsight.sources import files
from tillsight.sources.versioned import VersionedTable

Source = str | DataFrame

# RFC 4180 quoting. The line separator is fixed so that line breaks inside a field round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so keep them small.
CSV_ROWS_PER_FILE = 1_000_000


def read_table(
    spark: SparkSession,
    source: Source,
    required: Iterable[str] = (),
    csv_schema: StructType | None = None,
) -> DataFrame:
    """Read a Parquet, versioned or CSV table, or accept a DataFrame, and check for the ``required`` columns.

    CSV columns are resolved by name and typed with ``csv_schema``, which defaults to the stage table types.
    """
    if isinstance(source, DataFrame):
        require_columns(source.columns, required, "the input table")
        return source
    _require_path(spark, source)
    if files.is_csv_path(spark, source):
        df = read_csv(spark, source, csv_schema)
    else:
        versioned = VersionedTable(spark, source)
        df = versioned.read() if versioned.exists() else spark.read.parquet(source)
    require_columns(df.columns, required, source)
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table."""
    _require_not_input_path(df, path)
    df.write.mode("overwrite").options(**files.PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV files with headers. Empty strings become null."""
    _require_not_input_path(df, path)
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.csv(path)


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a small aggregated table as a single CSV file with a header."""
    write_csv(report_df.coalesce(1), path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files written by :func:`write_csv`, selecting the columns of ``schema`` (all by default) by name.

    A column missing from the header raises immediately. A file with a different header, or a value of
    the wrong type, fails the query that reads it.
    """
    _require_path(spark, path)
    header = spark.read.text(path).select(F.split("value", ",")).first()
    if header is None and schema is None:
        raise ValueError(f"{path} has no header")
    names = schema.names if header is None else [name.strip('"') for name in header[0]]
    schema = stage_schema(names) if schema is None else schema
    require_columns(names, schema.names, f"the header of {path}")
    file_schema = struct(
        **{
            name: schema[name].dataType if name in schema.names else TEXT
            for name in names
        }
    )
    reader = spark.read.schema(file_schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*schema.names)


class CsvTable:
    """A CSV table that a later job overwrites. Unlike a versioned table, it is unreadable during the write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` may be read from the existing table, so they are checkpointed first."""
        write_csv(checkpoint(rows) if self.exists() else rows, self.path)


def _require_path(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")


def _require_not_input_path(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    if files.exists(spark, path):
        target = files.qualify_path(spark, path).rstrip("/") + "/"
        if any(f"{input_file}/".startswith(target) for input_file in df.inputFiles()):
            raise ValueError(
                f"{path} cannot be replaced by a table that is read from it"
            )
