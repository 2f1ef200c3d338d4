"""Edge-case tests for column expressions."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from cellarscope.functions import clock, json_values, text
from tests.comparing import rows_of
from tests.conftest import options


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps each case's key to its value."""

    def assert_cases(expression, data_type: str, cases: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        results = [row["y"] for row in rows_of(input_df.select(expression.alias("y")))]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_local_datetime_uses_cellar_time_zone(check):
    cases = {
        "10/8/2026 14:41": utc(2026, 8, 10, 7, 41),
        "01/01/2025\t0:05": utc(2024, 12, 31, 17, 5),
        "29/2/2024 7:00": utc(2024, 2, 29),
    }
    out_of_range = [
        "29/2/2025 7:00",
        "1/13/2025 7:00",
        "1/1/2025 24:00",
        "1/1/2025 7:60",
        "1/1/0000 7:00",
    ]
    malformed = ["1/1/25 7:00", "1/1/2025", "1/1/2025 7:5", "1/1/2025 7:00\n", "", None]
    check(
        clock.parse_local_datetime("x", r"\s+"),
        "string",
        cases | dict.fromkeys(out_of_range + malformed),
    )
    check(clock.parse_local_datetime("x"), "string", cases | {"01/01/2025\t0:05": None})


def test_parse_instant_requires_utc_offset_and_valid_date(check):
    valid_inputs = [
        "2025-03-01T00:00:00Z",
        "2025-03-01T07:00:00+07:00",
        "2025-02-28T20:30:00.000-0330",
        "2025-03-01T07:00+07:00",
    ]
    invalid_inputs = [
        "2025-03-01T00:00:00",
        "2025-02-30T00:00:00Z",
        "2025-03-01T00:00:00+25:00",
        "2025-03-01",
        "now",
    ]
    cases = dict.fromkeys(valid_inputs, utc(2025, 3, 1)) | dict.fromkeys(invalid_inputs)
    check(clock.parse_instant(col("x")), "string", cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_local_date_functions_ignore_session_time_zone(spark, check, zone):
    before = utc(2018, 11, 3, 16, 59, 59)
    after = utc(2018, 11, 3, 17, 30)
    with options(spark, {"spark.sql.session.timeZone": zone}):
        check(
            clock.format_local_datetime("x"),
            "timestamp",
            {before: "03/11 23:59", after: "04/11 00:30"},
        )
        check(clock.day_label("x"), "timestamp", {after: "04/11/2018", None: None})
        check(
            clock.local_day("x"),
            "timestamp",
            {utc(1969, 12, 31, 16): date(1969, 12, 31)},
        )


def test_finds_next_and_previous_scheduled_runs(check):
    just_after = utc(2025, 3, 1, 13, 0, 0, 1)
    exact_matches = {
        utc(2025, 3, 1, 5): utc(2025, 3, 1, 5),
        utc(1969, 1, 1, 9): utc(1969, 1, 1, 9),
    }
    check(
        clock.run_time(clock.run_at_or_after("x")),
        "timestamp",
        exact_matches | {just_after: utc(2025, 3, 2, 1)},
    )
    check(
        clock.run_time(clock.run_at_or_before("x")),
        "timestamp",
        exact_matches | {just_after: utc(2025, 3, 1, 13)},
    )


def test_format_fixed_uses_decimal_rounding_without_negative_zero(check):
    cases = {
        1.005: "1.01",
        -2.675: "-2.68",
        -0.004: "0.00",
        12345.0: "12345.00",
        None: "-",
        1e40: f"1{'0' * 40}.00",
    }
    check(text.format_fixed("x", 2), "double", cases)


def test_message_limit_counts_code_points(check):
    at_limit = "🍺" * 1900
    check(
        text.truncate_text("x"),
        "string",
        {at_limit: at_limit, at_limit + "a": at_limit + "…"},
    )
    mixed = "a🍺\n" * 1300
    chunks = [mixed[:1900], mixed[1900:3800], mixed[3800:]]
    check(
        text.split_into_chunks("x"),
        "string",
        {"": [], at_limit: [at_limit], mixed: chunks},
    )


def test_json_validation_matches_strict_parser(spark):
    def is_valid(candidate: str) -> bool:
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    # Deliberately corrupt a synthetic document: truncate, delete and insert at every position.
    document = '[{"a": [1, -2.5e3, null], "a": {"b": "x\\"}]"}}, true]'
    tokens = ["]", "}", ",", '"', "'", "0", "\n", " NaN", "],[", ",1]", "/**/"]
    candidates = {document[:i] for i in range(len(document) + 1)} | {
        document[i:] for i in range(len(document))
    }
    for i in range(len(document) + 1):
        candidates |= {
            document[:i] + document[i + 1 :],
            *(document[:i] + token + document[i:] for token in tokens),
        }
    input_df = spark.createDataFrame(
        [(candidate,) for candidate in candidates], "text string"
    )
    parsed_df = json_values.with_json(input_df, "value", "text").filter(
        col("value").isNotNull()
    )
    accepted = {row["text"] for row in parsed_df.select("text").collect()}
    assert accepted == set(filter(is_valid, candidates))


def test_conform_to_schema_returns_null_on_type_mismatch(spark):
    schema = json_values.object_schema(
        texts=ArrayType(json_values.TEXT),
        numbers=ArrayType(json_values.NUMBER),
        flags=ArrayType(json_values.BOOLEAN),
        twice=json_values.NUMBER,
        nested=json_values.object_schema(name=json_values.TEXT),
    )
    values = '["1.5", 17.3434753417969, 1e-7, "1e3", true, "true", null, [1]]'
    array_fields = f'"texts": {values}, "numbers": {values}, "flags": {values}'
    document = f'{{{array_fields}, "twice": 1, "twice": 2, "Twice": 3, "nested": 4}}'
    input_df = spark.createDataFrame([(document,)], "text string")
    parsed_df = json_values.with_json(input_df, "value", "text")
    (row,) = rows_of(
        parsed_df.select(json_values.conform_to_schema("value", schema).alias("read"))
    )
    assert row["read"] == {
        "texts": ["1.5", None, None, "1e3", None, "true", None, None],
        "numbers": [1.5, 17.3434753417969, 1e-7, None, None, None, None, None],
        "flags": [None, None, None, None, True, None, None, None],
        "twice": 2.0,
        "nested": {"name": None},
    }
