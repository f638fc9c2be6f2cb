"""Utilities for checkpointing, caching and moving small datasets between the driver and executors."""

from __future__ import annotations

import atexit
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    Only a local session may leave it unset, in which case a temporary directory is created and removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillsight-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(table.sparkSession)
    # New expression IDs keep the optimiser from confusing the result's columns with those of its source.
    return table.toDF(*table.columns).checkpoint()


def checkpoint_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``table`` and evaluate the aggregate expressions in ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        table.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return checkpointed, observation.get


def checkpoint_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``table`` and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(table, rows=F.count("*"))
    return checkpointed, metrics["rows"]


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of the block. If it was already cached, leave it cached on exit."""
    storage_level = table.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(table: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``table`` to the driver as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    arrow_table = table.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return arrow_table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can join or write without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a small object together with its code. Each worker unpickles it once for all tasks of a stage."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


class _SelfContainedPickle:
    """Wrapper that unpickles to its value, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
