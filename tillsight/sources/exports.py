"""Strict parsing of the shop's raw CSV exports, which hold one invoice line per text line.

Spark's CSV reader repairs stray quotes and cannot report which field of a line was invalid, so exports
are read as text and validated with SQL expressions. Each line is either parsed or given a rejection reason.
Columns are resolved by header name, so column order and extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillsight.functions.columns import with_costly_columns
from tillsight.functions.sql_text import finite_or_null, string
from tillsight.operators.joins import Lookup
from tillsight.schema import INVOICE_FIELDS

# The export format: its header and the tokens treated as null.
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

# Regex for each typed field, in validation order; the capture group is the part to cast.
VALUE_PATTERNS = {
    "quantity": r"([+-]?\d+)",
    "invoice_date": r"(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)",
    "unit_price": r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)",
    "customer_id": r"([+-]?\d+)(?:\.0)?",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
# Split into unquoted fields, or null if a quote is stray or unclosed. Most lines take the no-regex fast path.
_SPLIT_FIELDS_EXPR = f"""
    CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
         WHEN line_text RLIKE r'{RECORD_PATTERN}' THEN transform(
             regexp_extract_all(line_text || ',', r'({FIELD_PATTERN}),'),
             field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""


def read_export_text(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read ``file_name`` and ``line_text`` for every line under ``path``, in batch or streaming mode.

    ``block`` is the starting byte offset of the file split that contains the line.
    """
    text_df = reader.option("recursiveFileLookup", True).text(path)
    metadata_exprs = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
    )
    return text_df.selectExpr(*metadata_exprs, "value AS line_text")


def with_layouts(text_df: DataFrame) -> DataFrame:
    """Add the ``layout`` declared by its file's header to each line from :func:`read_export_text`.

    Raises if a header lacks a required column. A file whose first line has a digit and none of the
    column names is treated as headerless and assumed to have the standard columns.
    """
    ordered_df = text_df.withColumn("place", F.monotonically_increasing_id())
    first_line = F.expr(
        "min_by(line_text, if(block = 0 AND line_text <> '', place, null)) AS line_text"
    )
    first_lines_df = ordered_df.groupBy("file_name").agg(
        first_line, F.count("*").alias("lines")
    )
    name_pattern = HEADER.replace(",", "|")
    is_data = rf"line_text IS NULL OR line_text RLIKE r'\d' AND NOT line_text RLIKE r'(?i)(^|,)\W*({name_pattern})\W*(,|$)'"
    headers_df = first_lines_df.withColumn(
        "line_text", F.expr(f"if({is_data}, '{HEADER}', line_text)")
    )
    positions = ", ".join(
        f"int(ifnull(array_position(names, '{name}'), 0) - 1)"
        for name in HEADER.split(",")
    )
    layout_expr = f"struct(line_text AS header, array_size(names) AS width, array({positions}) AS positions) AS layout"
    layouts = headers_df.withColumn("names", F.expr(_SPLIT_FIELDS_EXPR)).selectExpr(
        "file_name", "lines", layout_expr
    )
    layouts = Lookup(layouts, "file_name", matches="lines")
    if bad_file := layouts.table.where("array_contains(layout.positions, -1)").first():
        missing = (
            name
            for name, index in zip(
                HEADER.split(","), bad_file.layout.positions, strict=True
            )
            if index < 0
        )
        raise ValueError(
            f"the header of {bad_file.file_name} lacks the required columns: {', '.join(missing)}"
        )
    return layouts.attach(text_df, "block").drop("block")


def parse_export_lines(text_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Add the eight typed fields of ``line_text`` and a rejection ``reason``, which is null for a valid line.

    Lines use the standard columns unless they have a ``layout``. Headers and empty lines are dropped.
    Dates are ``yyyy-MM-dd HH:mm:ss`` unless ``date_format`` gives another Spark pattern, such as ``M/d/yyyy H:mm``.
    """
    names = INVOICE_FIELDS.names
    passthrough_cols = text_df.drop("layout").columns
    if "layout" not in text_df.columns:
        default_layout = f"struct('{HEADER}' AS header, {len(names)} AS width, sequence(0, {len(names) - 1}) AS positions)"
        text_df = text_df.withColumn("layout", F.expr(default_layout))
    split_df = text_df.where("line_text NOT IN ('', layout.header)").selectExpr(
        "*", f"{_SPLIT_FIELDS_EXPR} AS _fields"
    )
    field_exprs = (
        f"get(_fields, layout.positions[{index}])" for index in range(len(names))
    )
    value_exprs = (
        f"if({field} IN {MISSING_TOKENS}, null, {field})" for field in field_exprs
    )
    raw_df = split_df.selectExpr(
        "*",
        *(
            f"{value} AS _{name}"
            for name, value in zip(names, value_exprs, strict=True)
        ),
    )
    typed_df = with_costly_columns(
        raw_df, {name: _cast_field_sql(name, date_format) for name in names}
    )
    error_cases = " ".join(
        f"WHEN _{name} IS NOT NULL AND {name} IS NULL THEN 'bad_{name}'"
        for name in VALUE_PATTERNS
    )
    reason = f"CASE WHEN NOT array_size(_fields) <=> layout.width THEN 'bad_fields' {error_cases} END AS reason"
    return typed_df.withColumn(
        "unit_price", F.expr(finite_or_null("unit_price"))
    ).select(*passthrough_cols, *names, F.expr(reason))


def select_valid_lines(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` and the typed fields of the lines that parsed successfully."""
    return parsed_df.where(F.isnull("reason")).select(*keys, *INVOICE_FIELDS.names)


def select_rejected_lines(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys``, file name, raw text and rejection reason of the lines that failed to parse."""
    return parsed_df.where(F.isnotnull("reason")).select(
        *keys, "file_name", "line_text", "reason"
    )


def _cast_field_sql(name: str, date_format: str | None) -> str:
    """Build SQL that casts a raw field to its type, yielding null if the value is invalid."""
    if name not in VALUE_PATTERNS:
        return f"_{name}"
    if name == "invoice_date" and date_format:
        arguments = f"_{name}, {string(date_format)}"
        return f"if(try_to_timestamp({arguments}) IS NULL, null, to_timestamp_ntz({arguments}))"
    data_type = INVOICE_FIELDS[name].dataType.simpleString()
    return rf"try_cast(regexp_extract(_{name}, r'\A{VALUE_PATTERNS[name]}\z') AS {data_type})"
