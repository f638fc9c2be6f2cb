"""Queries that read, validate and clean the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, profiling, sampling
from tillsight.queries import inputs
from tillsight.queries.inputs import CLEAN_CTE, pivot_features_sql, statement
from tillsight.runtime import new_scratch_path
from tillsight.schema import FEATURES, INVOICE_FIELDS, INVOICE_LINES
from tillsight.sources import exports
from tillsight.sources.requests import parse_requests
from tillsight.sources.tables import read_csv, write_csv, write_table

SAMPLE_ROWS = 10_000

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(INVOICE_FIELDS))
EXPORT_CTES = rf"""
matched AS (
    SELECT *, regexp_full_match(line_text, '{_RECORD_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_RECORD_PATTERN}$', {INVOICE_FIELDS.names}) AS raw
    FROM export_lines WHERE line_text NOT IN ('', '{exports.HEADER}')),
fields AS (
    SELECT *, [if(text IN {exports.MISSING_TOKENS}, NULL, text)
               FOR text IN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                            FOR field IN [{", ".join(f"raw.{name}" for name in INVOICE_FIELDS.names)}]]] AS f
    FROM matched),
exports AS (
    SELECT line_id, file_name, line_text, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           if(regexp_full_match(f[4], '[+-]?\d+'), try_cast(f[4] AS BIGINT), NULL) AS quantity,
           if(length(f[5]) = 19, try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), NULL) AS invoice_date,
           if(regexp_full_match(f[6], '[-+.\deE]+') AND isfinite(try_cast(f[6] AS DOUBLE)), f[6]::DOUBLE, NULL)
               AS unit_price,
           if(regexp_full_match(f[7], '[+-]?\d+(\.0)?'), try_cast(f[7] AS BIGINT), NULL) AS customer_id,
           f[8] AS country,
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
                WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'bad_invoice_date'
                WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_unit_price'
                WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer_id' END AS reason
    FROM fields)"""


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports and return the valid lines, typed but not cleaned."""
    return exports.select_valid_lines(
        exports.parse_export_lines(inputs.export_lines(spark, data_dir)), "line_id"
    )


READ_TRANSACTIONS_SQL = statement(
    EXPORT_CTES,
    "SELECT * EXCLUDE (file_name, line_text, reason) FROM exports WHERE reason IS NULL",
)


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed export lines to a quarantine table, each with its first rejection reason."""
    rejected = exports.select_rejected_lines(
        exports.parse_export_lines(inputs.export_lines(spark, data_dir)), "line_id"
    )
    return write_table(rejected, new_scratch_path(spark, "quarantine"))


QUARANTINE_EXPORT_LINES_SQL = statement(
    EXPORT_CTES,
    "SELECT line_id, file_name, line_text, reason FROM exports WHERE reason IS NOT NULL",
)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales: invoice lines with a customer, a description and a positive quantity and price."""
    return inputs.load_clean_lines(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = statement(CLEAN_CTE, "SELECT * FROM clean")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines dropped by each cleaning rule."""
    return cleaning.cleaning_funnel(inputs.invoice_lines(spark, data_dir))


CLEANING_FUNNEL_SQL = """
WITH fates AS (
    SELECT CASE WHEN customer_id IS NULL THEN 1 WHEN description IS NULL THEN 2 WHEN (quantity > 0) IS NOT TRUE THEN 3
                WHEN (isfinite(unit_price) AND unit_price > 0) IS NOT TRUE THEN 4 ELSE 5 END AS stopped_at
    FROM invoice_lines)
SELECT step_no, rule_name, count(stopped_at) AS lines_in, count(*) FILTER (stopped_at = step_no) AS lines_dropped,
       count(*) FILTER (stopped_at > step_no) AS lines_out
FROM (VALUES (1, 'customer_id'), (2, 'description'), (3, 'quantity'), (4, 'unit_price')) rules(step_no, rule_name)
LEFT JOIN fates ON stopped_at >= step_no
GROUP BY ALL"""


def cleaned_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines to CSV and read them back. The only change is that empty strings become null."""
    csv_dir = new_scratch_path(spark, "cleaned-csv")
    write_csv(inputs.load_clean_lines(spark, data_dir), csv_dir)
    return read_csv(spark, csv_dir, INVOICE_LINES)


CLEANED_CSV_ROUNDTRIP_SQL = statement(
    CLEAN_CTE,
    """SELECT * REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
                         nullif(description, '') AS description, nullif(country, '') AS country) FROM clean""",
)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request's validation status, first invalid feature and, if valid, its 15 features."""
    parsed = parse_requests(
        inputs.score_requests(spark, data_dir).select("request_id", "payload")
    )
    return parsed.drop("payload").distinct()


VALIDATE_SCORE_REQUESTS_SQL = f"""
WITH requests AS (
    SELECT DISTINCT request_id, try_cast(payload AS JSON) AS body,
           coalesce(json_type(body) = 'OBJECT', false) AS is_object
    FROM score_requests),
entries AS (
    SELECT *, json_type(body, '$.' || feature_name) AS kind, try_cast(body ->> feature_name AS DOUBLE) AS x
    FROM (SELECT *, unnest({list(FEATURES)}) AS feature_name, unnest(range(15)) AS feature_no FROM requests)),
verdicts AS (
    SELECT request_id, arg_min(feature_name, feature_no) FILTER (kind IS NULL) AS absent,
           arg_min(feature_name, feature_no) FILTER (kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS wrong,
           CASE WHEN NOT is_object THEN 'malformed' WHEN absent IS NOT NULL THEN 'missing_feature'
                WHEN wrong IS NOT NULL THEN 'not_numeric' ELSE 'ok' END AS status,
           if(is_object, coalesce(absent, wrong), NULL) AS bad_feature
    FROM entries GROUP BY request_id, is_object)
SELECT request_id, status, bad_feature, {pivot_features_sql("if(status = 'ok', x, NULL)")}
FROM verdicts JOIN entries USING (request_id) GROUP BY ALL"""


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw column before cleaning."""
    return profiling.count_missing_values(
        inputs.invoice_lines(spark, data_dir), INVOICE_FIELDS.names
    )


_NOT_MISSING_EXPRS = {name: f"{name} IS NOT NULL" for name in INVOICE_LINES.names} | {
    "unit_price": "NOT isnan(unit_price)"
}
MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(*) FILTER ({_NOT_MISSING_EXPRS[name]}) AS missing_count,
               100 * missing_count / nullif(count(*), 0) AS missing_pct FROM invoice_lines"""
    for name in INVOICE_FIELDS.names
)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, column types and completeness of the invoice lines before and after cleaning."""
    lines = inputs.invoice_lines(spark, data_dir)
    return profiling.summarize_table(
        lines, {"raw": "true", "cleaned": cleaning.IS_CLEAN}
    )


TABLE_SUMMARY_SQL = statement(
    CLEAN_CTE,
    " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, {position} AS column_no,
                   CASE typeof(any_value({name})) WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                        WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'timestamp' END AS column_kind,
                   count(*) AS row_count, count(*) FILTER ({_NOT_MISSING_EXPRS[name]}) AS filled_count FROM {table}"""
        for stage, table in (("raw", "invoice_lines"), ("cleaned", "clean"))
        for position, name in enumerate(INVOICE_LINES.names, start=1)
    ),
)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 10,000 clean lines, or all lines if there are fewer."""
    return sampling.sample_exact(
        inputs.load_clean_lines(spark, data_dir), "txn_id", SAMPLE_ROWS
    )
