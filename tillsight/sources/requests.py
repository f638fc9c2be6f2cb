"""Parsing and validation of scoring requests: JSON objects that map feature names to numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.functions.columns import with_costly_columns
from tillsight.functions.sql_text import quoted
from tillsight.schema import FEATURES

STATUS_VALID = "ok"


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add ``status``, ``bad_feature`` and the features in training order.

    ``status`` is the first match among ``malformed`` (not exactly one JSON object),
    ``missing_feature``, ``not_numeric`` and ``ok``; ``bad_feature`` is the first feature with that
    error. Features are null unless the request is valid. The payload is parsed as a variant because
    ``from_json`` cannot distinguish a missing key from a null, or the string "NaN" from a number.
    """
    # The parser ignores trailing content after the first value. To detect it, append a sentinel,
    # which is the second array element only if nothing else follows that value.
    json_df = requests_df.selectExpr(
        "*",
        "try_parse_json('[' || payload || ',' || xxhash64(payload) || ']') AS _json",
    )
    payload_schema = (
        "struct<" + ", ".join(f"{name}: variant" for name in FEATURES) + ">"
    )
    values_df = json_df.selectExpr(
        "*", f"try_variant_get(_json, '$[0]', '{payload_schema}') AS _values"
    )
    non_numeric_expr = _first_matching_feature_sql(
        "left(schema_of_variant(_values.{}), 7) NOT IN ('VOID', 'BIGINT', 'DECIMAL', 'DOUBLE')"
    )
    validation_exprs = {
        "_is_object": "_values IS NOT NULL AND try_variant_get(_json, '$[1]', 'bigint') <=> xxhash64(payload)",
        "_absent": _first_matching_feature_sql("_values.{} IS NULL"),
        # Skip the type check unless some value starts like a string, boolean, array or object.
        "_wrong": rf"""if(payload RLIKE r':\s*["tf\[{{]', {non_numeric_expr}, null)""",
    }
    feature_exprs = {name: f"try_cast(_values.{name} AS double)" for name in FEATURES}
    validated_df = with_costly_columns(values_df, validation_exprs | feature_exprs)
    return validated_df.selectExpr(
        *map(quoted, requests_df.columns),
        f"""CASE WHEN NOT _is_object THEN 'malformed'
                 WHEN _absent IS NOT NULL THEN 'missing_feature'
                 WHEN _wrong IS NOT NULL THEN 'not_numeric'
                 ELSE '{STATUS_VALID}' END AS status""",
        "if(_is_object, coalesce(_absent, _wrong), null) AS bad_feature",
        *(
            f"if(_is_object AND coalesce(_absent, _wrong) IS NULL, {name}, null) AS {name}"
            for name in FEATURES
        ),
    )


def select_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the valid requests, without the payload and validation columns."""
    return parsed_df.where(f"status = '{STATUS_VALID}'").drop(
        "payload", "status", "bad_feature"
    )


def _first_matching_feature_sql(condition: str) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {condition.format(name)} THEN '{name}'" for name in FEATURES)
        + " END"
    )
