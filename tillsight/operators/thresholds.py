"""Decision thresholds based on contamination, the expected fraction of anomalous rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.display import anomaly_label
from tillsight.operators.quantiles import compute_exact_quantiles

CONTAMINATION = 0.01


def compute_exact_threshold(
    scores_df: DataFrame, column: str, contamination: float = CONTAMINATION
) -> float:
    """Return the interpolated ``contamination`` quantile of a materialized score column, or 0 if there are no scores."""
    return compute_exact_quantiles(scores_df, [column], [contamination]).get(
        column, [0.0]
    )[0]


def estimate_threshold(
    scores_df: DataFrame, column: str, contamination: float = CONTAMINATION
) -> float:
    """Estimate the threshold from a sketch in one pass, with a relative rank error of at most ``contamination / 50``."""
    return (
        scores_df.agg(
            F.percentile_approx(column, contamination, math.ceil(50 / contamination))
        ).first()[0]
        or 0.0
    )


def flag_below_threshold(
    scores_df: DataFrame, column: str, threshold: float
) -> DataFrame:
    """Add the threshold as ``new_offset`` and flag scores strictly below it; ties are labelled normal."""
    return scores_df.withColumns(
        {
            "new_offset": F.lit(threshold),
            "anomaly_label": anomaly_label(F.col(column) < threshold),
        }
    )
