"""Behavioural features for invoice lines and customers.

Customer features are built in three steps. Each step pre-aggregates before its shuffle, so no
single task has to process all of a customer's lines:

1. *facts*: one row per customer and distinct invoice, product, country or timestamp;
2. *daily totals*: the facts aggregated per customer and calendar day;
3. *features*: computed with a window over each customer's daily totals, at most one row per day.

Facts are additive across loads, which lets the streaming jobs update features incrementally.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import calendar
from tillsight.functions.sql_text import quoted
from tillsight.operators.joins import Lookup, PartitionPlan
from tillsight.operators.parcels import PARTITION_COLUMN, apply_to_partitions, pack
from tillsight.schema import CUSTOMER_FEATURES

# Night hours (first and last, inclusive) for the model and for the analyst's order-level view.
NIGHT_HOURS = (22, 5)
WIDE_NIGHT_HOURS = (21, 6)

# Additive totals used to derive customer features: distinct counts and sums over lines.
DISTINCT_TOTALS = {
    "invoices": "invoice_no",
    "products": "stock_code",
    "countries": "country",
    "moments": "invoice_date",
}
LINE_TOTALS = {
    "lines": "1L",
    "spend": "total_price",
    "weekend_lines": "is_weekend",
    "night_lines": "is_night",
}
TOTALS = (*DISTINCT_TOTALS, *LINE_TOTALS)
FACT_COLUMNS = tuple(DISTINCT_TOTALS.values())
# Aggregate functions for merging rows of the same fact; the names are valid in both Spark and Arrow.
_MERGE_AGGREGATES = {"first_txn": "min", "is_new": "min"} | dict.fromkeys(
    LINE_TOTALS, "sum"
)

FEATURES_FROM_TOTALS = (
    "spend / lines AS avg_purchase_value",
    "invoices AS purchase_frequency",
    "products AS unique_products_bought",
    "if(moments > 1, gap_days / (moments - 1), null) AS avg_time_between_purchases",
    "weekend_lines / lines AS weekend_purchase_ratio",
    "night_lines / lines AS night_purchase_ratio",
    "countries AS country_diversity",
)


def add_line_features(
    lines: DataFrame, night_hours: tuple[int, int] = NIGHT_HOURS, flag_type: str = "int"
) -> DataFrame:
    """Add the line total, the date parts and the weekend and night flags."""
    return lines.withColumns(
        {
            "total_price": F.expr("quantity * unit_price"),
            "invoice_year": F.year("invoice_date"),
            "invoice_month": F.month("invoice_date"),
            "invoice_day": F.dayofmonth("invoice_date"),
            "invoice_hour": F.hour("invoice_date"),
            "is_weekend": calendar.is_weekend("invoice_date").cast(flag_type),
            "is_night": calendar.is_night("invoice_date", *night_hours).cast(flag_type),
        }
    )


def line_facts(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per non-null fact column, with the other fact columns set to null.

    ``lines`` must include the line features. Only the timestamp row carries the line's measures, and it
    is emitted even if the timestamp is null. The zeros in the other rows add negligible shuffle cost.
    """

    def build_fact_struct(column: str) -> str:
        values = (
            f"if({name == column}, {name}, null) AS {name}" for name in FACT_COLUMNS
        )
        measures = (
            f"if({column == 'invoice_date'}, {expr}, 0) AS {total}"
            for total, expr in LINE_TOTALS.items()
        )
        return f"struct({', '.join([*values, *measures])})"

    explode_expr = f"inline(array({', '.join(map(build_fact_struct, FACT_COLUMNS))}))"
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in FACT_COLUMNS)
    return lines.selectExpr("customer_id", "txn_id AS first_txn", explode_expr).where(
        f"{has_value} OR lines > 0"
    )


def customer_facts(
    lines: DataFrame,
    known_facts: DataFrame | None = None,
    parts: PartitionPlan | None = None,
) -> DataFrame:
    """Return one row per customer and distinct value of each fact column, in a single scan of ``lines``.

    ``lines`` must include the line features. Each row has nulls in the other fact columns and adds 1 to
    its column's distinct count; ``first_txn`` is the first line with that value. Timestamp rows carry
    the sums over lines. Values already in ``known_facts`` add 0, and are matched in the same shuffle.
    If ``parts`` is a partition plan by customer for both inputs, the shuffle uses packed batches and
    tasks stay small enough to avoid spilling.
    """
    keys = ["customer_id", *FACT_COLUMNS]
    facts = _union_known_facts(line_facts(lines), known_facts)
    merged = facts.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in _MERGE_AGGREGATES.items()
        )
    )
    if parts is not None and parts.is_worth_packing:
        merged = apply_to_partitions(
            parts.count,
            _merge_facts,
            merged.schema,
            _packed_facts(lines, known_facts, parts),
        )
        merged = merged.withColumns(
            {total: F.coalesce(total, F.lit(0)) for total in LINE_TOTALS}
        )
    is_new = "true" if known_facts is None else "is_new"
    counts = (
        f"bigint({name} IS NOT NULL AND {is_new}) AS {total}"
        for total, name in DISTINCT_TOTALS.items()
    )
    return merged.selectExpr(*keys, "first_txn", *LINE_TOTALS, *counts)


def _union_known_facts(df: DataFrame, known_facts: DataFrame | None) -> DataFrame:
    df = df.withColumn("is_new", F.lit(True))
    if known_facts is None:
        return df
    return df.unionByName(
        known_facts.selectExpr("customer_id", *FACT_COLUMNS, "false AS is_new"),
        allowMissingColumns=True,
    )


def _packed_facts(
    lines: DataFrame, known_facts: DataFrame | None, parts: PartitionPlan
) -> DataFrame:
    """Pack :func:`line_facts` rows and ``known_facts`` into batches. Each line is sent to Python once, then exploded."""
    measures = (f"{expr} AS {total}" for total, expr in LINE_TOTALS.items())
    df = _union_known_facts(
        lines.selectExpr(
            "customer_id", "txn_id AS first_txn", *FACT_COLUMNS, *measures
        ),
        known_facts,
    )
    for name in FACT_COLUMNS:
        df = parts.assign(df, name).withColumnRenamed(
            PARTITION_COLUMN, name + PARTITION_COLUMN
        )

    def extract_facts(batch: pa.Table, name: str) -> pa.Table:
        columns = [name + PARTITION_COLUMN, "customer_id", name, "first_txn", "is_new"]
        mask = batch[name].is_valid()
        if name == "invoice_date":
            columns = [*columns, *LINE_TOTALS]
            mask = pc.or_(mask, batch["is_new"])
        return _merge_facts(
            batch.select(columns)
            .filter(mask)
            .rename_columns({name + PARTITION_COLUMN: PARTITION_COLUMN})
        )

    def explode_facts(batch: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [extract_facts(batch, name) for name in FACT_COLUMNS],
            promote_options="default",
        )

    return pack(df, explode_facts)


def _merge_facts(facts: pa.Table) -> pa.Table:
    keys = [name for name in facts.column_names if name not in _MERGE_AGGREGATES]
    aggregates = [
        (name, _MERGE_AGGREGATES[name])
        for name in facts.column_names
        if name in _MERGE_AGGREGATES
    ]
    merged = facts.group_by(keys, use_threads=False).aggregate(aggregates)
    return merged.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in aggregates}
    )


def customer_daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate totals per customer and day, with the first and last timestamp and the gap since the previous purchase.

    Gaps are floored to whole days, so intraday gaps are 0 and only the interval between one day's last
    timestamp and the next day's first is needed. Facts without a timestamp are grouped under a null day.
    """
    daily_totals = facts.groupBy(
        "customer_id", F.col("invoice_date").cast("date").alias("day")
    ).agg(
        F.min("invoice_date").alias("first_moment"),
        F.max("invoice_date").alias("last_moment"),
        *(F.expr(f"sum({total}) AS {total}") for total in TOTALS),
    )
    previous_ts = F.lag("last_moment").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return daily_totals.withColumn(
        "gap_days",
        F.coalesce(calendar.whole_days(previous_ts, F.col("first_moment")), F.lit(0)),
    )


def features_from_facts(facts: DataFrame) -> DataFrame:
    """Compute the seven features and the ``lines`` count for each customer in ``facts``."""
    sums = (F.expr(f"sum({total}) AS {total}") for total in (*TOTALS, "gap_days"))
    totals = customer_daily_totals(facts).groupBy("customer_id").agg(*sums)
    return totals.selectExpr("customer_id", *FEATURES_FROM_TOTALS, "lines")


def customer_features(lines: DataFrame) -> DataFrame:
    """Compute the seven purchasing behaviour features from cleaned ``lines``, one row per customer."""
    return features_from_facts(customer_facts(add_line_features(lines))).drop("lines")


def add_features(lines: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Build the model input by adding line-level and customer-level features to cleaned ``lines``.

    Args:
        history: all cleaned lines for these customers, if ``lines`` has only a subset of the rows or columns.
    """
    history = lines if history is None else history
    facts = customer_facts(
        add_line_features(history), parts=PartitionPlan.of(history, "customer_id")
    )
    return join_features(lines, features_from_facts(facts))


def join_features(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Like :func:`add_features`, using the precomputed features and ``lines`` counts in ``customers``."""
    # Line features derive from existing columns, so add them after the join to avoid shuffling them.
    joined = add_line_features(
        Lookup(customers, "customer_id", matches="lines").attach_packed(lines, "txn_id")
    )
    return joined.select(
        *map(quoted, add_line_features(lines).columns), *CUSTOMER_FEATURES
    )


def add_order_features(lines: DataFrame) -> DataFrame:
    """Like :func:`add_features`, using the analyst's order-level definitions.

    Spend is averaged per invoice instead of per line, the night window is wider, and the flags are
    booleans. The purchase gap covers all lines with a timestamp and is floored only after averaging.
    These gaps sum to the time between the first and last line, so no sort is needed.
    """
    lines = add_line_features(lines, WIDE_NIGHT_HOURS, "boolean")
    totals = lines.groupBy("customer_id").agg(
        F.count("*").alias("lines"),
        F.sum("total_price").alias("spend"),
        F.count_if("is_weekend").alias("weekend_lines"),
        F.count_if("is_night").alias("night_lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
        F.count("invoice_date").alias("dated_lines"),
        calendar.whole_days(F.min("invoice_date"), F.max("invoice_date")).alias(
            "active_days"
        ),
    )
    customers = totals.selectExpr(
        "customer_id",
        "try_divide(spend, invoices) AS avg_purchase_value",
        "invoices AS purchase_frequency",
        "products AS unique_products_bought",
        "if(dated_lines > 1, active_days DIV (dated_lines - 1), null) AS avg_time_between_purchases",
        "weekend_lines / lines AS weekend_purchase_ratio",
        "night_lines / lines AS night_purchase_ratio",
        "countries AS country_diversity",
        "lines",
    )
    return Lookup(customers, "customer_id", matches="lines").attach(
        lines, row_id="txn_id"
    )
