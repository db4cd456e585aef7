"""Test JSON parsing. All inputs, including the malformed ones, are synthetic."""

import json
import re
from base64 import b64encode
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull

from airledger.functions import json_fields
from tests.building import make_df, utc
from tests.comparing import collect_rows

JSON_SCHEMA = (
    "struct<n: int, x: double, t: string, v: variant, o: struct<n: bigint, t: string>>"
)


def read(spark, texts, *columns) -> list:
    df = make_df(spark, list(enumerate(texts)), "place int, text string")
    parsed_rows = sorted(
        collect_rows(
            json_fields.with_parsed_json(df, "text", JSON_SCHEMA).select(
                "place", *columns
            )
        )
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in parsed_rows]


def assert_field_reads(spark, field_name: str, column, cases: dict) -> None:
    """Assert that each value parses as expected, with and without an invalid sibling field."""
    for sibling_field in ("", ', "o": {"n": "junk"}'):
        texts = [f'{{"{field_name}": {value}{sibling_field}}}' for value in cases]
        assert dict(zip(cases, read(spark, texts, column))) == cases


def test_integers_round_half_away_from_zero_and_are_null_on_overflow(spark):
    valid_cases = {
        "7": 7,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        '"007"': 7,
        '"-0.5"': -1,
        "1e2": 100,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        "2147483648",
        "2147483647.5",
        '"1e2"',
        '" 5"',
        '"+5"',
        '""',
        "true",
        "[1]",
        '{"a": 1, "a": 2}',
    ]
    assert_field_reads(
        spark, "n", "document.n", valid_cases | dict.fromkeys(invalid_values)
    )


def test_doubles_are_finite(spark):
    valid_cases = {
        "1": 1.0,
        "-0.25": -0.25,
        "1e-5": 1e-5,
        '"51.503"': 51.503,
        "0.1234567890123456": 0.1234567890123456,
    }
    invalid_values = [
        "1e999",
        "-1e999",
        "9" * 400,
        f'"{"9" * 400}"',
        '"NaN"',
        '"Infinity"',
        '"5d"',
        '"1,5"',
        "false",
    ]
    assert_field_reads(
        spark, "x", "document.x", valid_cases | dict.fromkeys(invalid_values)
    )


def test_string_field_returns_non_string_values_as_json(spark):
    cases = {
        '" a "': " a ",
        r'"s\u00fcd"': "süd",
        "17": "17",
        "true": "true",
        '["a"]': '["a"]',
        "null": None,
    }
    assert_field_reads(spark, "t", "document.t", cases)


def test_decimals_round_without_floating_point_error(spark):
    cases = {
        "1.005": "1.01",
        '"-1.005"': "-1.01",
        "1.00499999999999999999": "1.00",
        "999.994": "999.99",
    }
    expected = {text: Decimal(value) for text, value in cases.items()} | {
        "999.995": None
    }
    assert_field_reads(
        spark, "v", json_fields.read_number("document.v", "decimal(5,2)"), expected
    )


def test_read_hundredths_decodes_base64_unless_value_is_numeric(spark):
    base64_cases = {
        '"B9A="': 20.0,
        '"/gw="': -5.0,
        '"AJxA"': 400.0,
        '"AA=="': 0.0,
        '"gA=="': -1.28,
    }
    other_cases = {
        '"1234"': 1234.0,
        "1234": 1234.0,
        "22.4": 22.4,
        "true": None,
        '"B9A"': None,
        '"B=A="': None,
    }
    assert_field_reads(
        spark,
        "v",
        json_fields.read_hundredths("document.v"),
        base64_cases | other_cases,
    )


def test_base64_decimals_round_trip(spark):
    numbers = [*range(-99_999, 100_000, 97), -129, -128, 127, 128, 2**52, -(2**52)]
    rows = [
        (n, b64encode(n.to_bytes(n.bit_length() // 8 + 1, signed=True)).decode())
        for n in numbers
    ]
    decoded_df = make_df(spark, rows, "n bigint, text string").select(
        "n", json_fields.decode_decimal("text", scale=2)
    )
    assert dict(collect_rows(decoded_df)) == {n: n / 100 for n in numbers}


def test_timestamp_parsing_is_strict_and_defaults_to_utc(spark):
    valid_cases = {
        "2026-01-03T23:30:00-05:00": utc("2026-01-04 04:30"),
        "2026-01-03 12:00:00": utc("2026-01-03 12:00"),
        "2026-01-03T12:00:00.000001Z": utc("2026-01-03 12:00:00.000001"),
        "2024-02-29T00:00:00+05:30": utc("2024-02-28 18:30"),
    }
    invalid_values = [
        "2026-02-29T00:00:00Z",
        "2026-01-03T24:00:00Z",
        "2026-01-03T12:00:60Z",
        "0000-01-01T00:00:00Z",
    ]
    unsupported_formats = [
        "2026-01-03",
        "2026-1-3T12:00:00Z",
        "2026-01-03T12:00Z",
        " 2026-01-03T12:00:00Z",
        "now",
    ]
    cases = valid_cases | dict.fromkeys(invalid_values + unsupported_formats)
    column = json_fields.read_timestamp("document.t")
    assert_field_reads(
        spark, "t", column, {f'"{text}"': value for text, value in cases.items()}
    )


def reference_parse_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def reference_parse_integer(value, bits: int) -> int | None:
    if isinstance(value, Decimal) or (
        isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    ):
        rounded = Decimal(value).to_integral_value(ROUND_HALF_UP)
        return int(rounded) if -(2 ** (bits - 1)) <= rounded < 2 ** (bits - 1) else None
    return None


@pytest.fixture(scope="module")
def mangled_texts() -> list[str]:
    rng = Random(1)
    seed_texts = [
        '{"o": {"t": "a", "n": 12}, "x": [0.5], "n": "-3.5", "v": null}',
        '{"n":41,"v":{"a":"b"},"o":{"n":1.5}}',
    ]
    fuzz_tokens = [*"{}[]\",:\\ \n\t'0.e-", "", "null", "NaN", "/**/", "],[", '"n":']
    texts = set()
    for _ in range(20_000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(fuzz_tokens)
                + text[index + rng.choice([0, 0, 1, 1, 3, 99]) :]
            )
        texts.add(text)
    return sorted(texts)


def test_fuzzed_json_parsing_matches_python_reference(spark, mangled_texts):
    parsed_rows = read(
        spark,
        mangled_texts,
        isnotnull("document"),
        "document.n",
        col("document.o.n").alias("inner"),
    )
    for text, fields in zip(mangled_texts, parsed_rows):
        document = reference_parse_object(text)
        outer = document or {}
        inner = outer["o"] if isinstance(outer.get("o"), dict) else {}
        expected = (
            document is not None,
            reference_parse_integer(outer.get("n"), 32),
            reference_parse_integer(inner.get("n"), 64),
        )
        assert fields == expected, text


def test_only_valid_json_objects_parse_as_variants(spark, mangled_texts):
    df = make_df(spark, [(text,) for text in mangled_texts], "text string")
    objects_df = (
        json_fields.with_json_variant(df, "text")
        .filter(isnotnull("document"))
        .select("text")
    )
    assert set(collect_rows(objects_df)) == {
        (text,) for text in mangled_texts if reference_parse_object(text) is not None
    }
