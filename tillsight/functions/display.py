"""Anomaly labels and locale-independent formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels shared by both detectors, their display names, and the placeholder for missing values.
ANOMALY, NORMAL = -1, 1
STATUS_NAMES = {ANOMALY: "Anomaly", NORMAL: "Normal"}
NOT_AVAILABLE = "N/A"


def anomaly_label(is_anomaly: Column) -> Column:
    """Return -1 where ``is_anomaly`` is true, otherwise 1."""
    return F.when(is_anomaly, ANOMALY).otherwise(NORMAL)


def anomaly_status(label_col: str) -> Column:
    """Map an anomaly label to its display name."""
    return F.when(F.col(label_col) == ANOMALY, STATUS_NAMES[ANOMALY]).otherwise(
        STATUS_NAMES[NORMAL]
    )


def format_count(col_name: str) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(col_name, 0)


def format_currency(col_name: str) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50``. Adding 0.0 removes the sign from negative zero."""
    return F.coalesce(
        F.concat(F.lit("$"), F.format_number(F.col(col_name) + 0.0, 2)),
        F.lit(NOT_AVAILABLE),
    )


def format_metric(col_name: str) -> Column:
    """Format an evaluation metric to four decimal places."""
    return F.when(F.isnull(col_name), NOT_AVAILABLE).otherwise(
        F.format_string("%.4f", col_name)
    )
