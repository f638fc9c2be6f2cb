"""Deterministic uniform sampling. Rows are selected by key hash, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import quoted
from tillsight.operators.ranking import get_top_k_rows
from tillsight.schema import SEED


def uniform_hash(key: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a value in [0, 1), uniformly distributed over distinct keys."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, {quoted(key)}), 11) / {2**53}D"
    )


def sample_exact(
    df: DataFrame,
    key: str,
    sample_size: int,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, or all rows if there are fewer.

    Args:
        key: a column with unique values.
        row_count: the number of input rows, if known; avoids a count.
    """
    key_hash = uniform_hash(key, seed)
    return (
        _prefilter_candidates(df, key_hash, sample_size, row_count)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def sample_with_rank(
    df: DataFrame,
    key: str,
    sample_size: int,
    seed: int = SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Return the same rows as :func:`sample_exact` in pseudorandom order, with a one-based rank in ``place``."""
    key_hash = uniform_hash(key, seed)
    return get_top_k_rows(
        _prefilter_candidates(df, key_hash, sample_size, row_count),
        [key_hash, key],
        sample_size,
    )


def _prefilter_candidates(
    df: DataFrame, key_hash: Column, sample_size: int, row_count: int | None
) -> DataFrame:
    """Keep rows whose hash could be among the ``sample_size`` lowest, leaving slightly more rows than needed.

    Without this filter, every partition would send ``sample_size`` rows to one task. The margin keeps the
    probability of retaining too few rows below 1e-40 (Chernoff bound).
    """
    row_count = df.count() if row_count is None else row_count
    return df.where(
        key_hash < (sample_size + 15 * math.sqrt(sample_size) + 200) / max(row_count, 1)
    )
