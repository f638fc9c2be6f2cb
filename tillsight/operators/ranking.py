"""Top-k selection and row numbering without sorting a large table in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.runtime import checkpoint, create_local_dataframe
from tillsight.session import Limits

TOP_K = 10


def get_top_k_rows(
    table: DataFrame,
    order_by: Sequence[Column | str],
    k: int = TOP_K,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order_by``, overall or per ``partition_by`` group.

    The one-based rank is added as ``place``. In both cases, Spark limits each partition to ``k`` rows
    per group before the shuffle.
    """
    if partition_by:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return table.withColumn("place", rank).where(F.col("place") <= k)
    sortable_row = F.struct(
        F.struct(*order_by).alias("order"), F.struct("*").alias("row")
    )
    ranked_df = (
        table.orderBy(*order_by)
        .limit(k)
        .select(F.posexplode(F.sort_array(F.collect_list(sortable_row))))
    )
    return ranked_df.selectExpr("col.row.*", "pos + 1 AS place")


def range_slices(table: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Range-partition ``table`` by ``column`` into task-sized partitions and checkpoint it.

    Returns the table with each row's partition ID in ``slice``, and the last partition ID.
    """
    num_partitions = max(
        1, math.ceil(table.count() / Limits.of(table.sparkSession).group_rows)
    )
    return (
        checkpoint(
            table.repartitionByRange(num_partitions, column).withColumn(
                "slice", F.spark_partition_id()
            )
        ),
        num_partitions - 1,
    )


def add_row_numbers(table: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add zero-based row numbers, ordered by the unique column ``order_by``."""
    return add_running_total(checkpoint(table), [order_by], F.lit(1), output_col)


def add_running_total(
    table: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``amount`` over all preceding rows in ``order_by`` order.

    The table is range-partitioned and checkpointed to fix the partition boundaries. Running totals are
    computed per partition and offset by the totals of earlier partitions, so only one value per shuffle
    partition is collected. Sampling the boundaries scans ``table`` a second time; checkpoint it first
    if it is expensive to compute.
    """
    partitioned_df = checkpoint(
        table.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = sorted(partitioned_df.groupBy("_range").agg(F.sum(amount)).collect())
    end_offsets = accumulate(total for _, total in totals)
    offsets = [
        (partition_id, end - total)
        for (partition_id, total), end in zip(totals, end_offsets, strict=True)
    ]
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = partitioned_df.withColumn(
        "_within", F.sum(amount).over(running_window) - amount
    )
    joined_df = summed_df.join(
        F.broadcast(
            create_local_dataframe(
                table.sparkSession, offsets, "_range int, _start long"
            )
        ),
        "_range",
    )
    return joined_df.select(
        *table.columns, F.expr("_start + _within").alias(output_col)
    )
