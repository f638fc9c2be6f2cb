"""Calendar expressions for ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 5


def is_weekend(timestamp_col: str) -> Column:
    """Return true on Saturday and Sunday. Null timestamps return false."""
    return F.coalesce(F.weekday(timestamp_col) >= SATURDAY, F.lit(False))


def is_night(timestamp_col: str, first_hour: int, last_hour: int) -> Column:
    """Return true from ``first_hour`` through midnight to the end of ``last_hour``. Null timestamps return false."""
    hour = F.hour(timestamp_col)
    return F.coalesce((hour >= first_hour) | (hour <= last_hour), F.lit(False))


def whole_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``; ``datediff`` would count date boundaries instead."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
