"""Tests for export and request parsing, table I/O and model persistence. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows
from tests.samples import HAND_CHECKED_LINES, at, make_lines_df
from tillsight.operators.model import Model
from tillsight.queries.inputs import feature_records
from tillsight.runtime import create_local_dataframe
from tillsight.schema import FEATURES, INVOICE_LINES
from tillsight.sources.exports import HEADER, MISSING_TOKENS, parse_export_lines
from tillsight.sources.model_store import load_model, save_model
from tillsight.sources.requests import parse_requests
from tillsight.sources.tables import read_csv, read_table, write_csv, write_table


def export_line(
    description="mug",
    quantity="2",
    date="2024-03-10 02:30:00",
    price="1.5",
    customer="17.0",
) -> str:
    return f"A1,007,{description},{quantity},{date},{price},{customer},Ostrania"


def parse(spark, lines, date_format=None):
    parsed_df = parse_export_lines(
        create_local_dataframe(
            spark, enumerate(lines), "line_id long, line_text string"
        ),
        date_format,
    )
    return sorted(parsed_df.collect())


def test_parses_valid_line_into_typed_columns_and_drops_headers(spark):
    (row,) = parse(spark, [HEADER, "", export_line()])
    assert row[2:] == (
        "A1",
        "007",
        "mug",
        2,
        at("2024-03-10 02:30"),
        1.5,
        17,
        "Ostrania",
        None,
    )


def test_parses_custom_date_format(spark):
    rows = parse(
        spark,
        [export_line(date="3/10/2024 2:30"), export_line(date="2/30/2024 8:00")],
        "M/d/yyyy H:mm",
    )
    assert [(row.invoice_date, row.reason) for row in rows] == [
        (at("2024-03-10 02:30"), None),
        (None, "bad_invoice_date"),
    ]


def test_parsing_preserves_text_fields(spark):
    long_text = '""x,' * 50_000
    cases = {
        '"9"" mug, blue"': '9" mug, blue',
        " Mug ": " Mug ",
        '"back\\"': "back\\",
        '""""': '"',
        "na": "na",
        "odd break": "odd break",
        f'"{long_text}"': long_text.replace('""', '"'),
    }
    cases |= {
        variant: None for token in MISSING_TOKENS for variant in (token, f'"{token}"')
    }
    rows = parse(spark, map(export_line, cases))
    assert [(row.description, row.reason) for row in rows] == [
        (text, None) for text in cases.values()
    ]


def test_malformed_lines_report_first_validation_error(spark):
    lines_by_reason = {
        "bad_fields": [
            *(export_line(text) for text in ('9" mug', '"open', '"a"b', ' "a"', "a,b")),
            export_line(quantity="x") + ",",
            "A1,00",
            " ",
        ],
        "bad_quantity": [
            export_line(quantity=text, price="x")
            for text in ("2.0", " 2", "1e3", "9" * 20, "٢")
        ],
        "bad_invoice_date": [
            *(
                export_line(date=f"{day} 10:00:00", customer="x")
                for day in ("2023-02-29", "2024-1-1", "0000-01-01")
            ),
            *(
                export_line(date=f"2024-01-01{time}")
                for time in ("", " 24:00:00", " 10:00:60", "T10:00:00")
            ),
        ],
        "bad_unit_price": [
            export_line(price=text)
            for text in ("inf", "1e999", "1.5d", "0x1p3", '"1,5"', "1.5 ", ".")
        ],
        "bad_customer_id": [
            export_line(customer=text) for text in ("17.5", "17.00", "17.", "walk-in")
        ],
    }
    expected = [
        (line, reason) for reason, lines in lines_by_reason.items() for line in lines
    ]
    assert [
        (row.line_text, row.reason) for row in parse(spark, dict(expected))
    ] == expected


def payload(exclude=(), **overrides) -> str:
    return json.dumps(
        {name: 1.25 for name in reversed(FEATURES) if name not in exclude} | overrides
    )


def test_request_status_reports_first_validation_error(spark):
    valid = payload()
    malformed = [
        None,
        "",
        "null",
        "7",
        valid[:-1],
        f"[{valid}]",
        valid + "x",
        valid * 2,
        f"{valid},{valid}",
        valid + "] }",
    ]
    malformed += [
        valid.replace('"', "'"),
        payload(quantity=float("nan")),
        json.dumps(valid),
    ]
    cases = dict.fromkeys(malformed, ("malformed", None)) | {
        "{}": ("missing_feature", "quantity"),
        payload(["unit_price"], Unit_Price=1, inner={"unit_price": 1}): (
            "missing_feature",
            "unit_price",
        ),
        payload(["is_night"], quantity="x"): ("missing_feature", "is_night"),
        **{
            payload(is_night="x", invoice_day=value): ("not_numeric", "invoice_day")
            for value in ("12", True, [1], {})
        },
        payload(quantity=False).replace(": ", ":\n\t"): ("not_numeric", "quantity"),
        f" {payload(origin={'quantity': 'pieces'})}\n": ("ok", None),
    }
    rows = sorted(
        parse_requests(
            create_local_dataframe(
                spark, enumerate(cases), "request_id long, payload string"
            )
        ).collect()
    )
    assert [(row.status, row.bad_feature) for row in rows] == list(cases.values())
    assert all(row[4:] == (1.25 if row.status == "ok" else None,) * 15 for row in rows)


def test_request_parsing_preserves_precision_and_nulls(spark):
    values = {
        "quantity": None,
        "unit_price": 0.1 + 0.2,
        "total_price": 1e-300,
        "invoice_month": 10**40,
    }
    row = parse_requests(
        create_local_dataframe(spark, [[payload(**values)]], "payload string")
    ).first()
    assert (row.status, *row[3:7]) == ("ok", None, 0.1 + 0.2, 1e-300, 1e40)


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        " edge ",
        " ",
        "a,b",
        '"',
        '""',
        '"a"',
        'a""b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "NA",
    ]
    texts += ["null", "#1", "é", "\t", "a\x00b", "﻿a", "x" * 70_000, None]
    timestamp = at("2024-03-10 02:30:00.000001")
    rows = [
        (txn_id, text, "007", text, 1, timestamp, 0.1 + 0.2, 7, text)
        for txn_id, text in enumerate(texts)
    ]
    path = str(tmp_path / "lines")
    write_csv(make_lines_df(spark, HAND_CHECKED_LINES), path)
    write_csv(
        make_lines_df(spark, [*rows, (99, "", "", "", None, None, 5e-324, None, "")]),
        path,
    )
    assert sorted(read_csv(spark, path, INVOICE_LINES).collect()) == [
        *rows,
        (99, *[None] * 5, 5e-324, None, None),
    ]


def test_read_csv_resolves_columns_by_name_and_rejects_missing_columns(spark, tmp_path):
    lines_df = make_lines_df(spark, HAND_CHECKED_LINES)
    write_csv(
        lines_df.selectExpr("1 AS extra", *reversed(lines_df.columns)),
        str(tmp_path / "reordered"),
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "reordered"), INVOICE_LINES), lines_df
    )
    write_csv(lines_df.drop("country"), str(tmp_path / "narrow"))
    with pytest.raises(ValueError, match="country"):
        read_csv(spark, str(tmp_path / "narrow"), INVOICE_LINES)


def test_table_io_rejects_missing_path_missing_column_and_source_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "stored lines")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    stored_df = write_table(make_lines_df(spark, HAND_CHECKED_LINES), path)
    with pytest.raises(ValueError, match="total_price"):
        read_table(spark, path, ["txn_id", "total_price"])
    with pytest.raises(ValueError, match="read from it"):
        write_table(stored_df.where("quantity > 1"), path)
    assert stored_df.count() == len(HAND_CHECKED_LINES)


def test_model_round_trip_preserves_predictions(spark, data_dir, tmp_path):
    model = replace(
        load_model(spark, data_dir), personas={1: 'Owner\'s \\ "Café" ${spark.master}'}
    )
    save_model(spark, model, str(tmp_path))
    records_df = feature_records(spark, data_dir)
    reloaded_predictions = (
        load_model(spark, str(tmp_path)).predict(records_df, "record_id").toArrow()
    )
    assert_same_rows(
        reloaded_predictions, model.predict(records_df, "record_id"), tolerance=0
    )
    assert set(reloaded_predictions["profile_meaning"].to_pylist()) == {
        model.personas[1],
        "Unknown Profile",
    }


def test_single_record_prediction_matches_batch_prediction(spark, data_dir):
    model = load_model(spark, data_dir)
    records_df = feature_records(spark, data_dir).where("record_id = 1")
    assert (
        model.predict_record(spark, records_df.first().asDict())
        == model.predict(records_df).first().asDict()
    )
    with pytest.raises(ValueError, match="unit_price"):
        model.predict_record(spark, {"quantity": 5})


def test_model_rejects_artifacts_from_different_embeddings(spark, data_dir):
    model = load_model(spark, data_dir)
    with pytest.raises(ValueError, match="another embedding"):
        replace(
            model,
            projection=replace(
                model.projection, weights=model.projection.weights[:, :4]
            ),
        )


def test_load_model_raises_on_missing_artifacts(spark, tmp_path):
    save_model(spark, Model(personas={}), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="saved_scaler.*saved_forest"):
        load_model(spark, str(tmp_path))
