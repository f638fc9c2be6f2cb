"""Column names and schemas of the tables shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
DOUBLES = ArrayType(DOUBLE)
LONGS = ArrayType(LONG)

SEED = 42

# Model inputs in training order: eight line-level features, then seven customer-level features.
LINE_FEATURES = (
    "quantity",
    "unit_price",
    "total_price",
    "invoice_month",
    "invoice_day",
    "invoice_hour",
    "is_weekend",
    "is_night",
)
CUSTOMER_FEATURES = (
    "avg_purchase_value",
    "purchase_frequency",
    "unique_products_bought",
    "avg_time_between_purchases",
    "weekend_purchase_ratio",
    "night_purchase_ratio",
    "country_diversity",
)
FEATURES = LINE_FEATURES + CUSTOMER_FEATURES


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def numeric_schema(key: str, columns: Sequence[str]) -> StructType:
    """Build the schema for a keyed table of doubles, such as the scaled features or an embedding."""
    return struct(**{key: LONG}, **dict.fromkeys(columns, DOUBLE))


INVOICE_FIELDS = struct(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=LONG,
    invoice_date=TIME,
    unit_price=DOUBLE,
    customer_id=LONG,
    country=TEXT,
)
INVOICE_LINES = struct(struct(txn_id=LONG), INVOICE_FIELDS)
PROCESSED_LINES = struct(
    INVOICE_LINES,
    total_price=DOUBLE,
    invoice_year=INT,
    invoice_month=INT,
    invoice_day=INT,
    invoice_hour=INT,
    is_weekend=INT,
    is_night=INT,
    avg_purchase_value=DOUBLE,
    purchase_frequency=LONG,
    unique_products_bought=LONG,
    avg_time_between_purchases=DOUBLE,
    weekend_purchase_ratio=DOUBLE,
    night_purchase_ratio=DOUBLE,
    country_diversity=LONG,
)
CUSTOMERS = struct(
    customer_id=LONG,
    **{name: PROCESSED_LINES[name].dataType for name in CUSTOMER_FEATURES},
)
SCORE_REQUESTS = struct(request_id=LONG, sent_at=TIME, customer_id=LONG, payload=TEXT)


def stage_schema(names: Sequence[str]) -> StructType:
    """Infer an untyped table's schema from its column names. Features are doubles because they may be scaled."""

    def infer_type(name: str) -> DataType:
        if (
            name in FEATURES
            or name in ("anomaly_score", "forest_score", "lof")
            or name in component_names(len(names))
        ):
            return DOUBLE
        if name in PROCESSED_LINES.names:
            return PROCESSED_LINES[name].dataType
        return (
            LONG if name.endswith("_id") else INT if name.endswith("_label") else TEXT
        )

    return struct(**{name: infer_type(name) for name in names})


def component_names(num_components: int) -> list[str]:
    """Return the principal component column names, ``pc1`` to ``pcN``."""
    return [f"pc{i}" for i in range(1, num_components + 1)]


def get_embedding_columns(points: DataFrame) -> list[str]:
    """Return the consecutively numbered embedding columns of ``points``, starting at ``pc1``."""
    available_columns = set(points.columns)
    require_columns(available_columns, ["pc1"], "the embedding")
    return list(takewhile(available_columns.__contains__, (f"pc{i}" for i in count(1))))


def require_columns(
    available_columns: Iterable[str], required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from the table."""
    available_columns = set(available_columns)
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing_columns)}"
        )
