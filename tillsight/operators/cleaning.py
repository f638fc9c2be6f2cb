"""Data quality rules that determine which invoice lines are valid sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Guest purchases, unnamed products, refunds and free or mispriced lines do not reflect purchasing behaviour.
# Spark orders NaN above infinity, so the last rule also drops NaN prices.
CLEANING_RULES = {
    "customer_id": "customer_id IS NOT NULL",
    "description": "description IS NOT NULL",
    "quantity": "quantity > 0",
    "unit_price": "unit_price > 0 AND unit_price < double('inf')",
}
IS_CLEAN = " AND ".join(CLEANING_RULES.values())


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that pass every rule, keeping duplicates. All predicates are pushed down to the Parquet scan."""
    return lines.where(IS_CLEAN)


def cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count the input, dropped and output lines for each rule, applied in order, in a single scan."""
    conditions = ["true", *CLEANING_RULES.values()]
    count_exprs = [
        f"count_if({' AND '.join(conditions[: step + 1])})"
        for step in range(len(conditions))
    ]
    steps = ", ".join(
        f"({step} AS step_no, '{rule}' AS rule_name, {count_exprs[step - 1]} AS lines_in, {count_exprs[step]} AS lines_out)"
        for step, rule in enumerate(CLEANING_RULES, start=1)
    )
    return lines.selectExpr(f"inline(array({steps}))").selectExpr(
        "step_no",
        "rule_name",
        "lines_in",
        "lines_in - lines_out AS lines_dropped",
        "lines_out",
    )
