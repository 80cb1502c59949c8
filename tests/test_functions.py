import base64
import datetime as dt
import itertools
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.functions import dates, documents, text
from tallylake.functions import money as amounts
from tests.support import collect_by_key, day, make_df, instant, money, rows

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, function, inputs):
    input_df = make_df(spark, "input string", [(value,) for value in inputs])
    return collect_by_key(
        input_df.withColumn("output", function(F.col("input"))), "input", "output"
    )


def test_amounts_are_rounded_to_cents_or_null(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 125e-2 ": "1.25",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        "1,000.00",
        "$5.00",
        "n/a",
        "",
        "\t1",
        "1\n",
        "٣",
        "1e",
        "9999999999999999.995",
        None,
    ]
    expected = {key: money(value) for key, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, amounts.parse_amount, expected) == expected


@few_examples
@given(st.lists(st.decimals(-(10**15), 10**15, places=4), min_size=30, max_size=60))
def test_amounts_round_half_away_from_zero(spark, values):
    expected = {
        str(value): value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values
    }
    assert evaluate(spark, amounts.parse_amount, expected) == expected


def test_plain_amounts_are_parsed_strictly_without_regex(spark, monkeypatch):
    monkeypatch.setattr(amounts, "_EXPORTED_NUMBER", "matches no amount")
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("05.-", repeat=length)
    ]
    numbers = [text for text in inputs if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", text)]
    expected = dict.fromkeys(inputs) | {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in numbers
    }
    assert evaluate(spark, amounts.parse_amount, inputs) == expected


def test_parse_date_requires_valid_calendar_date(spark):
    valid = dict.fromkeys(
        ["2025-1-5", " 2025-01-05 ", "2025-01-05T23:59:59Z", "2025-01-05 09:00"],
        day("2025-01-05"),
    )
    expected = valid | dict.fromkeys(
        [
            "2025-02-30",
            "1/5/2025",
            "2025",
            "2025-01",
            "0000-01-01",
            "12025-01-05",
            "",
            None,
        ]
    )
    assert evaluate(spark, dates.parse_date, expected) == expected


def test_parse_sheet_date_requires_full_match(spark):
    valid = {
        "2024-01-31": "2024-01-31",
        "1/31/2024": "2024-01-31",
        "May 2024": "2024-05-01",
        "March 2024": "2024-03-01",
    }
    invalid = [
        "2024",
        "2024-1-31",
        "31/1/2024",
        "Jan 2024 ",
        "Janu 2024",
        "2024-01-31 x",
        "TBD",
    ]
    expected = {key: day(value) for key, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, dates.parse_sheet_date, expected) == expected


def test_converts_excel_serial_dates(spark):
    expected = {
        "45322": day("2024-01-31"),
        "45322.99": day("2024-01-31"),
        "-1": None,
        "1e99": None,
        "NaN": None,
    }
    assert evaluate(spark, dates.from_day_serial, expected) == expected


def test_dates_use_utc_and_seconds_round_down(spark):
    timestamps = make_df(
        spark, "at timestamp", [("2024-12-31T23:59:59.9",), ("1969-12-31T23:59:59",)]
    )
    result = timestamps.select(
        dates.utc_date("at"), dates.seconds_between(F.lit(instant("2025-01-01")), "at")
    )
    assert rows(result) == [(day("1969-12-31"), -1735689601), (day("2024-12-31"), -1)]
    assert dates.run_timestamp(
        dt.datetime.fromisoformat("2025-01-01T01:00+02:00")
    ).date() == day("2024-12-31")


def test_ratio_is_zero_without_a_positive_denominator(spark):
    pairs = [(1, 4), (None, 4), (1, 0), (1, -4), (1, None), (None, None)]
    input_df = make_df(
        spark,
        "n int, top decimal(18,2), bottom decimal(18,2)",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    result = input_df.select("n", amounts.ratio_or_zero(F.col("top"), F.col("bottom")))
    assert [ratio for _, ratio in rows(result)] == [0.25, None, 0, 0, 0, 0]


def test_label_functions_differ_in_null_handling(spark):
    input_df = make_df(spark, "name string, id string", [(None, "m9")])
    labels = input_df.select(
        text.merchant_display("name", "id"),
        text.product_id("A", F.col("name")),
        text.customer_key("name", "id"),
    )
    assert rows(labels) == [(" (m9)", None, "m9")]


def test_normalize_token_strips_all_whitespace(spark):
    assert evaluate(spark, text.normalize_token, ["\t DAILY\n\u00a0"]) == {
        "\t DAILY\n\u00a0": "daily"
    }


def test_decode_base64_requires_standard_encoding_and_valid_utf8(spark):
    expected = {
        "w6k=": "é",
        "w6k": None,
        "w6 k=": None,
        "%%%%": None,
        base64.b64encode(b"\xff").decode(): None,
        "": "",
    }
    assert evaluate(spark, text.decode_base64, expected) == expected


def parse_documents(spark, inputs):
    parsed_df = documents.with_parsed_json(
        make_df(spark, "input string", [(value,) for value in inputs]), F.col("input")
    )
    return collect_by_key(
        parsed_df.withColumn("json", documents.to_json_text(F.col("document"))),
        "input",
        "json",
    )


def test_document_must_be_exactly_one_json_value(spark):
    valid = {
        " {} ": "{}",
        "null": "null",
        '{"a":1,"a":2}': '{"a":2}',
        "[90000000000080.01]": "[90000000000080.01]",
    }
    expected = valid | dict.fromkeys(
        [
            "{}{}",
            "{}\n{}",
            "{},{}",
            "{}]",
            "1,2",
            "1,2] x",
            "[1,]",
            "{'a':1}",
            "NaN",
            "",
            None,
        ]
    )
    assert parse_documents(spark, expected) == expected


@few_examples
@given(st.lists(st.text('[]{},:"1a \n', max_size=7), min_size=150, max_size=200))
def test_json_validation_matches_standard_library(spark, inputs):
    def is_valid(candidate):
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    assert {
        key: value is not None for key, value in parse_documents(spark, inputs).items()
    } == {key: is_valid(key) for key in inputs}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            documents.json_type,
            ["string", "number", "number", "boolean", "null", "object", "array"],
        ),
        (documents.scalar_text, ["7.0", "7", "7.5", None, None, None, None]),
        (documents.key_text, ["7.0", "7", None, None, None, None, None]),
    ],
)
def test_json_values_by_type(spark, function, expected):
    values = ['"7.0"', "7", "7.5", "true", "null", '{"a":1}', "[1]"]
    assert evaluate(
        spark, lambda value: function(documents.parse_json(value)), values
    ) == dict(zip(values, expected))


def test_json_numbers_preserve_source_text(spark):
    numbers = [
        "1234567890123456.78e0",
        "1.50",
        "1e2",
        "1e400",
        "1" * 40,
        "-0",
        "0.0000001",
    ]
    document = '{"n":[' + ",".join(numbers) + '],"s":"1.50, \\"2e0]"}'
    expected = {document: document} | dict.fromkeys(["{1:2}", "[01]", "[1.]"])
    assert parse_documents(spark, expected) == expected
    actual = evaluate(
        spark, lambda text: documents.scalar_text(documents.parse_json(text)), numbers
    )
    assert actual == dict(zip(numbers, numbers))
    expected_keys = {
        "1.50": None,
        "1e2": "100",
        "1.0": "1",
        "-120e-1": "-12",
        "1" * 40: "1" * 40,
    }
    expected_keys |= {"0e9": "0", "1e999999999": None}
    assert (
        evaluate(
            spark,
            lambda text: documents.key_text(documents.parse_json(text)),
            expected_keys,
        )
        == expected_keys
    )


def test_json_array_is_parsed_into_elements(spark):
    expected = {" [ ] ": 0, "[{}, 3, null]\n": 3, "{}": 1, "7": None}
    malformed = [
        "[{}] x",
        "[{}][{}]",
        "[{},]",
        "[{}",
        "{}\n{}",
        "[{}]]",
        "{},{}",
        "",
        None,
    ]
    input_df = make_df(
        spark, "input string", [(text,) for text in [*expected, *malformed]]
    )
    result = documents.with_elements(input_df, F.col("input")).withColumn(
        "size", F.array_size("elements")
    )
    assert collect_by_key(result, "input", "size") == expected | dict.fromkeys(
        malformed
    )
    assert collect_by_key(result, "input", "is_json") == dict.fromkeys(
        expected, True
    ) | dict.fromkeys(malformed, False)


def test_amounts_with_extreme_exponents(spark):
    expected = {
        "0e50": 0,
        "1e-10000": 0,
        "1e-999999999": 0,
        "-0.0e99999999999": 0,
        "1e99999999999": None,
    }
    expected |= {"0.001e18": 10**15, "1e16": None}
    expected |= {
        "5e-3": Decimal("0.01"),
        "4.9e-3": 0,
        " 125E-2 ": Decimal("1.25"),
        "1" + "0" * 12_000 + "e-12000": 1,
    }
    assert evaluate(spark, amounts.parse_amount, expected) == expected
