"""SQL string builders for large expressions.

A fitted model expands to hundreds of multiplications. A SQL string needs one Py4J call instead of
one per operator, and compiles to the same code.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double(value: float) -> str:
    """Return a SQL double literal that round-trips to exactly ``value``."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def finite_or_null(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that combines the columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"


def weighted_sum(columns: Iterable[str], weights: Iterable[float]) -> str:
    """Return SQL for the dot product of the columns with constant weights."""
    return " + ".join(
        f"{quoted(name)} * {double(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    )


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Return SQL for the squared Euclidean distance between two points, given one SQL term per coordinate."""
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )
