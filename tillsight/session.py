"""SparkSession defaults and the size thresholds that control broadcasting and partitioning."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.tillsight."

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state may exceed the heap; RocksDB keeps it on disk, and each micro-batch uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so skip whole-stage codegen for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job generates more classes than the default codegen cache holds, and reuses them across steps.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tillsight") -> SparkSession.Builder:
    """Return a SparkSession builder with the library defaults. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)


@dataclass(frozen=True)
class Limits:
    """Size thresholds for broadcasting and partitioning. They affect how work is distributed, never the result.

    Each can be set in the session config, for example ``spark.tillsight.cell_points``.

    Attributes:
        broadcast_bytes: maximum measured size at which a lookup table is broadcast.
        group_rows: maximum rows per key in one task before the key is split across tasks.
        cell_points: maximum points that one task holds in memory for distance computations.
    """

    broadcast_bytes: int = 32 * 2**20
    group_rows: int = 250_000
    cell_points: int = 65_536

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        settings = {
            field.name: spark.conf.get(SETTING_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in settings.items()
                if value is not None
            }
        )
