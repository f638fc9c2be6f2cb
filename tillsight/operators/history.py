"""Incremental computation of customer features from a history table.

The history is an append-only table of the facts described in :mod:`tillsight.operators.features`,
in which each distinct value is counted only on its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.batches import Block
from tillsight.operators.features import (
    DISTINCT_TOTALS,
    FACT_COLUMNS,
    FEATURES_FROM_TOTALS,
    LINE_TOTALS,
    TOTALS,
    customer_daily_totals,
    customer_facts,
)
from tillsight.operators.joins import PartitionPlan
from tillsight.operators.parcels import apply_to_partitions, pack
from tillsight.operators.ranking import range_slices
from tillsight.runtime import checkpoint
from tillsight.schema import CUSTOMER_FEATURES, DOUBLE, INVOICE_FIELDS, LONG, struct

FACTS_SCHEMA = struct(
    customer_id=LONG,
    **{name: INVOICE_FIELDS[name].dataType for name in FACT_COLUMNS},
    first_txn=LONG,
    **{total: DOUBLE if total == "spend" else LONG for total in TOTALS},
)

_RUNNING_TOTALS = (*TOTALS, "gap_days")
_IS_FIRST = " + ".join(DISTINCT_TOTALS) + " = 1"
_MICROS_PER_DAY = 86_400 * 10**6
_MIN_LONG = -(2**63)


def new_facts(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the facts to append to the customers' ``history``, given cleaned ``lines`` with line features."""
    facts = customer_facts(
        lines, history.where(_IS_FIRST), _plan_customer_partitions(lines, history)
    )
    return facts.where(f"{_IS_FIRST} OR lines > 0").select(*FACTS_SCHEMA.names)


def add_running_features(
    lines: DataFrame, added_facts: DataFrame, history: DataFrame
) -> DataFrame:
    """Add point-in-time customer features to each line, accumulated in ``txn_id`` order.

    Every feature is a ratio of running totals. Customers whose lines and history fit in one task need a
    single shuffle. Only hot keys incur the extra shuffles needed to spread them across tasks.

    Args:
        lines: cleaned lines with their line features, all later than ``history``.
        added_facts: the result of :func:`new_facts` for ``lines``.
    """
    parts = _plan_customer_partitions(lines, history)
    if not parts.is_worth_packing:
        return _running_features_by_slice(lines, added_facts, history)
    hot_keys = F.broadcast(parts.hot_keys)
    running = _running_features_by_partition(
        *(df.join(hot_keys, "customer_id", "left_anti") for df in (lines, history)),
        parts,
    )
    if not parts.hot_keys.isEmpty():
        hot_key_dfs = (
            df.join(hot_keys, "customer_id", "left_semi")
            for df in (lines, added_facts, history)
        )
        running = running.unionByName(_running_features_by_slice(*hot_key_dfs))
    return running.select(*lines.columns, *CUSTOMER_FEATURES)


def _plan_customer_partitions(lines: DataFrame, history: DataFrame) -> PartitionPlan:
    return PartitionPlan.of(
        lines.select("customer_id").union(history.select("customer_id")), "customer_id"
    )


def _with_line_increments(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {total: F.expr(expr) for total, expr in LINE_TOTALS.items()}
        | {"is_line": F.lit(True)}
    )


def _running_features_by_partition(
    lines: DataFrame, history: DataFrame, parts: PartitionPlan
) -> DataFrame:
    """Compute running features for customers that each fit in a single partition of ``parts``."""
    steps = _union_by_name(
        _with_line_increments(lines),
        history.select("customer_id", *FACT_COLUMNS, *LINE_TOTALS),
    )
    schema = struct(
        lines.schema,
        **{total: FACTS_SCHEMA[total].dataType for total in TOTALS},
        gap_days=LONG,
    )
    running = apply_to_partitions(
        parts.count,
        _compute_running_totals,
        schema,
        pack(parts.assign(steps, "customer_id")),
    )
    return running.selectExpr(*lines.columns, *FEATURES_FROM_TOTALS)


def _compute_running_totals(steps: pa.Table) -> pa.Table:
    """Return the lines with running totals. ``steps`` must hold all lines and historical facts of its customers."""
    # Historical facts have a null txn_id, so they sort before the customer's lines.
    steps = steps.sort_by(
        [("customer_id", "ascending"), ("txn_id", "ascending")],
        null_placement="at_start",
    )
    customer_ids, row_idx = steps["customer_id"].to_numpy(), np.arange(len(steps))
    deltas = {total: steps[total].fill_null(0).to_numpy() for total in LINE_TOTALS}
    for total, name in DISTINCT_TOTALS.items():
        values = pa.table(
            {"customer": customer_ids, "value": steps[name], "turn": row_idx}
        ).drop_null()
        first_seen = values.group_by(
            ["customer", "value"], use_threads=False
        ).aggregate([("turn", "min")])
        deltas[total] = np.bincount(
            first_seen["turn_min"].to_numpy(), minlength=len(steps)
        )

    deltas["gap_days"] = np.zeros(len(steps), np.int64)
    events = Block(
        customer_id=customer_ids,
        txn_id=row_idx,
        invoice_date=steps["invoice_date"].to_numpy(),
    )
    if len(events := events[deltas["moments"] > 0].with_columns(slice=0)):
        gap_deltas = Block.from_arrow(
            _compute_gap_deltas(
                events[np.lexsort((events.invoice_date, events.customer_id))]
            )
        )
        deltas["gap_days"][gap_deltas.txn_id] = gap_deltas.gap_days

    lines, row_idx = (
        steps.filter(steps["is_line"]),
        row_idx[steps["is_line"].is_valid().to_numpy()],
    )
    txn_ids = lines["txn_id"].to_numpy()
    group_starts = np.flatnonzero(customer_ids[1:] != customer_ids[:-1]) + 1
    # Lines with the same txn_id are peers, as in a RANGE window frame: all get the totals of the last one.
    is_last = np.append(
        (txn_ids[1:] != txn_ids[:-1])
        | (customer_ids[row_idx[1:]] != customer_ids[row_idx[:-1]]),
        True,
    )[: len(row_idx)]
    row_idx = row_idx[is_last][np.cumsum(is_last) - is_last]
    totals = {
        total: _running_sums(increments, group_starts)[row_idx]
        for total, increments in deltas.items()
    }
    return pa.table(dict(zip(lines.column_names, lines.columns, strict=True)) | totals)


def _running_sums(increments: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at ``group_starts``. Floats are summed per group to isolate rounding error."""
    if increments.dtype.kind == "f":
        return np.concatenate(
            [group.cumsum() for group in np.split(increments, group_starts)]
        )
    sums = increments.cumsum()
    return sums - np.repeat(
        np.append(0, sums[group_starts - 1]),
        np.diff(group_starts, prepend=0, append=len(sums)),
    )


def _running_features_by_slice(
    lines: DataFrame, added_facts: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute running features for customers with any number of rows.

    To avoid skewed window partitions, the lines are split into slices by ``txn_id`` range. Each
    slice starts from the cumulative totals of the preceding slices.
    """
    sliced, last_slice = range_slices(lines, "txn_id")
    daily_history = checkpoint(
        customer_daily_totals(history).withColumn("slice", F.lit(-1))
    )
    first_seen = added_facts.where(_IS_FIRST).withColumnRenamed("first_txn", "txn_id")
    first_seen = checkpoint(first_seen.join(sliced.select("txn_id", "slice"), "txn_id"))
    steps = _union_by_name(
        _with_line_increments(sliced),
        first_seen.select("customer_id", "txn_id", "slice", *DISTINCT_TOTALS),
        checkpoint(
            _gap_changes(first_seen.where("moments = 1"), daily_history, last_slice)
        ),
    )

    # Carry each slice's closing totals forward as the opening totals of the customer's next slice.
    by_slice = _union_by_name(
        steps.where(F.col("slice") < last_slice), daily_history
    ).groupBy("customer_id", "slice")
    window_spec = "PARTITION BY customer_id ORDER BY slice"
    opening_totals = by_slice.agg(
        *(F.expr(f"sum({total}) AS {total}") for total in _RUNNING_TOTALS)
    ).selectExpr(
        "customer_id",
        f"lead(slice, 1, {last_slice}) OVER ({window_spec}) AS slice",
        *(f"sum({total}) OVER ({window_spec}) AS {total}" for total in _RUNNING_TOTALS),
    )

    # Opening totals have a null txn_id and sort first; rows with the same txn_id are summed together.
    running_sum_sql = "ifnull(sum({}) OVER (PARTITION BY customer_id, slice ORDER BY txn_id), 0)".format
    running = _union_by_name(steps, opening_totals).withColumns(
        {total: F.expr(running_sum_sql(total)) for total in _RUNNING_TOTALS}
    )
    return running.where("is_line").selectExpr(*lines.columns, *FEATURES_FROM_TOTALS)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _gap_changes(
    moments: DataFrame, daily_history: DataFrame, last_slice: int
) -> DataFrame:
    """Compute each new timestamp's delta to its customer's ``gap_days``; a late-arriving one splits an existing gap.

    Gaps within a day are 0, so each slice only needs the minimum and maximum timestamp per day
    across the preceding slices.
    """
    earlier_events = moments.where(F.col("slice") < last_slice)
    daily_bounds = earlier_events.groupBy(
        "customer_id", "slice", F.col("invoice_date").cast("date").alias("day")
    ).agg(
        F.min("invoice_date").alias("first_moment"),
        F.max("invoice_date").alias("last_moment"),
    )
    day_window = Window.partitionBy("customer_id", "day").orderBy("slice")
    versioned_bounds = daily_bounds.union(
        daily_history.where("day IS NOT NULL").select(*daily_bounds.columns)
    ).repartition("customer_id")
    versioned_bounds = versioned_bounds.select(
        "customer_id",
        F.col("slice").alias("since"),
        F.lead("slice").over(day_window).alias("until"),
        F.array(
            F.min("first_moment").over(day_window),
            F.max("last_moment").over(day_window),
        ).alias("ends"),
        F.array_append(
            F.collect_set("slice").over(Window.partitionBy("customer_id")), last_slice
        ).alias("slices"),
    )
    prior_timestamps = versioned_bounds.selectExpr(
        "customer_id",
        "explode(filter(slices, later -> later > since AND later <= ifnull(until, later))) AS slice",
        "explode(array_distinct(ends)) AS invoice_date",
        f"{_MIN_LONG}L AS txn_id",
    )
    timeline = (
        moments.select(*prior_timestamps.columns)
        .union(prior_timestamps)
        .repartition("customer_id", "slice")
    )
    timeline = timeline.sortWithinPartitions("customer_id", "slice", "invoice_date")
    return timeline.mapInArrow(
        _scan_timelines, "customer_id long, slice int, txn_id long, gap_days long"
    )


def _scan_timelines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield gap deltas per complete (customer, slice) group, buffering each batch's last group (at most one slice)."""
    pending = []
    for batch in filter(len, batches):
        rows = Block.concat([*pending, Block.from_arrow(batch)])
        is_last_group = (rows.customer_id == rows.customer_id[-1]) & (
            rows.slice == rows.slice[-1]
        )
        pending = [rows[is_last_group]]
        if not is_last_group.all():
            yield _compute_gap_deltas(rows[~is_last_group])
    yield from map(_compute_gap_deltas, pending)


def _compute_gap_deltas(rows: Block) -> pa.RecordBatch:
    """Compute each row's delta to the sum of whole-day gaps, given (customer, slice) groups sorted by timestamp.

    Each timestamp is inserted between its nearest neighbours in time that have a smaller ``txn_id``.
    """
    timestamps, num_rows = rows.invoice_date.astype("datetime64[us]").astype(
        np.int64
    ), len(rows)
    group_ids = np.cumsum(
        np.append(True, (np.diff(rows.customer_id) != 0) | (np.diff(rows.slice) != 0))
    )
    # Append a sentinel row that belongs to no group to handle the indices -1 and ``num_rows``.
    group_ids, timestamps = np.append(group_ids, 0), np.append(timestamps, 0)
    row_idx = np.arange(num_rows)
    prev_idx = _nearest_smaller_before(rows.txn_id)
    next_idx = num_rows - 1 - _nearest_smaller_before(rows.txn_id[::-1])[::-1]

    def days_between(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        in_same_group = (group_ids[start] == group_ids[row_idx]) & (
            group_ids[end] == group_ids[row_idx]
        )
        return np.where(
            in_same_group, (timestamps[end] - timestamps[start]) // _MICROS_PER_DAY, 0
        )

    rows = rows.with_columns(
        gap_days=days_between(prev_idx, row_idx)
        + days_between(row_idx, next_idx)
        - days_between(prev_idx, next_idx)
    )
    changed = rows[rows.gap_days != 0]
    return pa.record_batch(
        {
            name: vars(changed)[name]
            for name in ("customer_id", "slice", "txn_id", "gap_days")
        }
    )


def _nearest_smaller_before(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using a sparse table of range minima."""
    sparse_table = [values]
    indices = np.arange(len(values)) - 1
    while (span := 2 ** (len(sparse_table) - 1)) < len(values):
        sparse_table.append(
            np.append(
                sparse_table[-1][:span],
                np.minimum(sparse_table[-1][span:], sparse_table[-1][:-span]),
            )
        )
    for level in reversed(range(len(sparse_table))):
        indices = np.maximum(
            indices - 2**level * (sparse_table[level][indices] >= values), -1
        )
    return indices
