"""Exact quantiles by histogram refinement.

Spark's ``percentile`` gathers all distinct values of a column in one task. This module instead counts
values into ordered buckets and uses the counts to find the bucket containing each target rank. The next
pass refines only that bucket and reads only the columns with unresolved ranks. Two passes are enough for
most tables and four for 10^12 rows; only bucket counts are shuffled or collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import quoted
from tillsight.runtime import create_local_dataframe

BUCKETS = 4096

# Monotonically maps all doubles to 2 * BUCKETS + 1 buckets, so the first pass needs no bounds.
INITIAL_BUCKET_EXPR = (
    f"signum(value) * floor({BUCKETS} * (1 - 1 / (1 + sqrt(abs(value)))))"
)
# Splits a range of ``size`` values; small ranges are split finely enough to give each distinct value its own bucket.
REFINED_BUCKET_EXPR = f"floor((value - low) / (high - low) * if(size <= {4 * BUCKETS}, {2**52}, {BUCKETS}))"


class _Rank(NamedTuple):
    """A zero-based ``position`` in the sorted values of one column."""

    column_no: int
    position: int


class _Bracket(NamedTuple):
    """A closed interval containing ``size`` values of one column, starting at sorted position ``first``."""

    column_no: int
    low: float
    high: float
    first: int
    size: int


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of each column's finite values, omitting columns that have none."""
    counts: dict[int, int] = {}
    brackets: dict[_Rank, _Bracket] = {}
    values = unpivot_finite_values(df, columns, range(len(columns)))
    for column_no, buckets in _compute_histograms(
        values, "column_no", INITIAL_BUCKET_EXPR
    ):
        counts[column_no] = count = int(buckets["rows"].sum())
        positions = {
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
        brackets |= _locate_ranks(
            [_Rank(column_no, position) for position in positions], buckets, 0
        )

    while unresolved := {
        rank: bracket
        for rank, bracket in brackets.items()
        if _value_at(rank, bracket) is None
    }:
        brackets |= _refine_brackets(
            unpivot_finite_values(df, columns, {rank.column_no for rank in unresolved}),
            unresolved,
        )

    rank_values = {rank: _value_at(rank, bracket) for rank, bracket in brackets.items()}
    return {
        columns[column_no]: [
            _interpolate(
                rank_values[column_no, math.floor(pos)],
                rank_values[column_no, math.ceil(pos)],
                pos % 1,
            )
            for pos in (p * (count - 1) for p in probabilities)
        ]
        for column_no, count in counts.items()
    }


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    column_indices: Iterable[int],
    *extra_exprs: str,
) -> DataFrame:
    """Unpivot the selected ``columns`` to one row per finite ``value``, with its ``column_no`` and ``extra_exprs``."""
    structs_sql = ", ".join(
        f"({i} AS column_no, double({quoted(columns[i])}) AS value)"
        for i in sorted(column_indices)
    )
    return df.selectExpr(*extra_exprs, f"inline(array({structs_sql}))").where(
        "abs(value) < double('inf')"
    )


def _compute_histograms(
    values: DataFrame, key: str, bucket: str
) -> Iterable[tuple[int, pd.DataFrame]]:
    """Return the non-empty buckets (at most ``4 * BUCKETS``) for each value of ``key``, in ascending order."""
    counts_df = values.groupBy(key, F.expr(bucket).alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return (
        (int(group_id), buckets)
        for group_id, buckets in counts_df.toArrow()
        .sort_by("bucket")
        .to_pandas()
        .groupby(key)
    )


def _locate_ranks(
    ranks: Iterable[_Rank], buckets: pd.DataFrame, offset: int
) -> dict[_Rank, _Bracket]:
    """Find the bucket containing each rank; ``offset`` is the position of the first value in ``buckets``."""
    counts, lows, highs = (buckets[name].tolist() for name in ("rows", "low", "high"))
    end_offsets = offset + np.cumsum(counts)
    brackets = {}
    for rank in ranks:
        i = np.searchsorted(end_offsets, rank.position, side="right")
        brackets[rank] = _Bracket(
            rank.column_no,
            lows[i],
            highs[i],
            int(end_offsets[i]) - counts[i],
            counts[i],
        )
    return brackets


def _refine_brackets(
    values: DataFrame, unresolved: dict[_Rank, _Bracket]
) -> dict[_Rank, _Bracket]:
    """Narrow every unresolved bracket in one pass."""
    brackets = sorted(set(unresolved.values()))
    brackets_df = create_local_dataframe(
        values.sparkSession,
        [(bracket_no, *bracket) for bracket_no, bracket in enumerate(brackets)],
        "bracket_no int, column_no int, low double, high double, first long, size long",
    )
    in_range_df = values.join(F.broadcast(brackets_df), "column_no").where(
        "value BETWEEN low AND high"
    )
    refined = {}
    for bracket_no, buckets in _compute_histograms(
        in_range_df, "bracket_no", REFINED_BUCKET_EXPR
    ):
        ranks = [
            rank
            for rank, bracket in unresolved.items()
            if bracket == brackets[bracket_no]
        ]
        refined |= _locate_ranks(ranks, buckets, brackets[bracket_no].first)
    if len(refined) < len(unresolved):
        raise RuntimeError(
            "the table changed between two passes; store it before taking quantiles"
        )
    return refined


def _value_at(rank: _Rank, bracket: _Bracket) -> float | None:
    if bracket.low == bracket.high or rank.position == bracket.first:
        return bracket.low
    return bracket.high if rank.position == bracket.first + bracket.size - 1 else None


def _interpolate(low: float, high: float, fraction: float) -> float:
    """Interpolate linearly. The midpoint is exactly the mean of the bounds, which matters when medians are rounded."""
    return min(max(low * (1 - fraction) + high * fraction, low), high)
