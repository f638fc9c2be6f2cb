"""Helper for adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import quoted


def with_costly_columns(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add columns from large SQL expressions, such as a parser or a model, evaluating each once per row.

    This avoids two problems with a plain projection. First, predicate pushdown inlines the expressions
    into downstream filters, which duplicates work and can stall the optimiser. A single-row generator
    acts as a pushdown barrier. Second, whole-stage codegen fuses them with adjacent operators, and the
    result can exceed the JVM's 8,000-byte JIT method limit and run ten times slower. Computing the row
    count with a lambda excludes this projection from whole-stage codegen, so it compiles to small methods.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in column_exprs]
    fields = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()
    )
    struct_df = df.selectExpr(
        *passthrough_cols,
        f"struct({fields}) AS _row",
        "size(filter(array(0), item -> true)) AS _once",
    )
    return struct_df.selectExpr(
        "* EXCEPT (_row, _once)", "inline(array_repeat(_row, _once))"
    )
