"""Test the ingestion, bronze, silver and gold rules against explicit expected results.

The malformed messages and envelopes are synthetic.
"""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from airledger import schemas
from airledger.operators import (
    changelog,
    dashboard,
    envelopes,
    medallion,
    messages,
    quality,
)
from airledger.operators.quality import DataTest
from airledger.plans.lake import SILVER_SCHEMA
from tests.building import (
    NOON,
    envelope,
    make_df,
    landed,
    make_telemetry_message,
    payload,
    utc,
)
from tests.comparing import assert_same_rows, collect_rows


def make_landed_records(spark, contents: list[str | None]):
    rows = [landed(offset, content) for offset, content in enumerate(contents)]
    return envelopes.landing_to_records(make_df(spark, rows, schemas.LANDING))


def make_silver_df(spark, rows: list[dict]):
    contents = [
        envelope("c", payload(id=id) | overrides) for id, overrides in enumerate(rows)
    ]
    return medallion.silver(
        envelopes.bronze(make_landed_records(spark, contents)), NOON
    )


def collect_ordered_column(df, order_by: str, column: str) -> list:
    return [value for _, value in sorted(collect_rows(df.select(order_by, column)))]


def test_message_is_rejected_with_first_matching_reason(spark):
    cases = [
        (payload(), None),
        (payload(aqi=None, temperature=None, timestamp=None, humidity="wet"), None),
        (payload(device_id="é" * 50, temperature=999.994), None),
        (None, "no_value"),
        ("", "malformed"),
        ('{"device_id": "a"', "malformed"),
        (payload(device_id=None, aqi="high"), "unreadable_field"),
        (payload(temperature="B9A="), "unreadable_field"),
        (payload(timestamp="yesterday"), "unreadable_field"),
        (payload(device_id="x" * 51, latitude=None), "missing_field"),
        (payload(device_id="x" * 51, temperature=1000), "device_id_too_long"),
        (payload(temperature=-999.995), "temperature_overflow"),
    ]
    messages_df = make_df(
        spark,
        [make_telemetry_message(n, value) for n, (value, _) in enumerate(cases)],
        schemas.TELEMETRY_MESSAGES,
    )
    assert collect_ordered_column(
        messages.validate_messages(messages_df), "kafka_offset", "reason"
    ) == [reason for _, reason in cases]


def test_salvage_drops_only_invalid_optional_fields(spark):
    values = [
        payload(aqi="high", timestamp="yesterday"),
        payload(latitude="north"),
        "cut",
    ]
    messages_df = make_df(
        spark,
        [make_telemetry_message(n, value) for n, value in enumerate(values)],
        schemas.TELEMETRY_MESSAGES,
    )
    salvaged_df = messages.salvaged(messages.get_rejected_messages(messages_df)).select(
        "aqi", "temperature", "event_timestamp"
    )
    assert collect_rows(salvaged_df) == [(None, Decimal("20.00"), NOON)]


@pytest.mark.parametrize(
    ("by_op", "expected"), [(False, [70, 70, 70, None]), (True, [None, None, 70, None])]
)
def test_bronze_falls_back_to_before_image_unless_reading_by_op(spark, by_op, expected):
    before = payload(id=1, aqi=70)
    contents = [
        envelope("u", before | {"aqi": None}, before),
        envelope("D", None, before),
        envelope("d", None, before),
        "cut",
    ]
    assert (
        collect_ordered_column(
            envelopes.bronze(make_landed_records(spark, contents), by_op),
            "kafka_offset",
            "aqi",
        )
        == expected
    )


def test_silver_keeps_complete_readings_unless_op_is_lowercase_d(spark):
    contents = [
        envelope(op, payload(id=id), payload(id=id))
        for id, op in enumerate(["c", None, "D", "d"])
    ]
    contents += [
        envelope("c", payload(id=4, longitude=None)),
        envelope("c", payload(id=5, timestamp="soon")),
    ]
    silver_df = medallion.silver(envelopes.bronze(make_landed_records(spark, contents)))
    assert dict(
        collect_rows(silver_df.select("event_id", "event_date"))
    ) == dict.fromkeys([0, 1, 2], NOON.date()) | {5: None}


def test_severity_bands_include_upper_bounds(spark):
    bands = {
        "Unknown": [None],
        "Good": [-1, 50],
        "Moderate": [51, 100],
        "Unhealthy for Sensitive Groups": [101, 150],
        "Unhealthy": [151, 200],
        "Hazardous": [201],
    }
    severity_by_aqi = {aqi: band for band, values in bands.items() for aqi in values}
    assert (
        dict(
            collect_rows(
                make_silver_df(spark, [{"aqi": aqi} for aqi in severity_by_aqi]).select(
                    "aqi", "aqi_severity"
                )
            )
        )
        == severity_by_aqi
    )
    severity_by_temperature = {
        None: "Normal",
        -0.01: "Extreme Cold",
        0.0: "Normal",
        35.0: "Normal",
        35.01: "Extreme Heat",
    }
    silver_df = make_silver_df(
        spark, [{"temperature": temperature} for temperature in severity_by_temperature]
    )
    assert (
        dict(collect_rows(silver_df.select("temperature", "temp_severity")))
        == severity_by_temperature
    )


def test_event_dates_use_utc(spark):
    timestamps = ["2026-01-03T23:30:00-05:00", "1969-12-31T23:59:59.5Z"]
    silver_df = make_silver_df(
        spark, [{"timestamp": timestamp} for timestamp in timestamps]
    )
    assert collect_ordered_column(silver_df, "event_id", "event_date") == [
        date(2026, 1, 4),
        date(1969, 12, 31),
    ]


def test_gold_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [1.005],
        [-1.005],
        [1.0, 1.01],
        [9999.99, 20.0],
        [1.0050000001, 1.0049999999],
        [1.00499999999],
    ]
    groups += [
        [round(rng.uniform(-40, 40), rng.choice([2, 2, 3, 9])) for _ in range(2)]
        for _ in range(300)
    ]
    rows = [
        {"device_id": str(n), "temperature": value}
        for n, values in enumerate(groups)
        for value in values
    ]
    means = (
        sum(Decimal(repr(value)) for value in values) / len(values) for values in groups
    )
    expected = {
        str(n): float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n, mean in enumerate(means)
    }
    assert (
        dict(
            collect_rows(
                medallion.gold(make_silver_df(spark, rows)).select(
                    "device_id", "avg_temperature"
                )
            )
        )
        == expected
    )


def test_gold_means_handle_values_too_large_for_exact_sum(spark):
    groups = {
        "huge": [1.5e308] * 40,
        "overflowing": [9e12] * 40,
        "mixed": [4e20, 0.0],
        "none": [None],
    }
    rows = [
        {"device_id": device, "temperature": value}
        for device, values in groups.items()
        for value in values
    ]
    means = dict(
        collect_rows(
            medallion.gold(make_silver_df(spark, rows)).select(
                "device_id", "avg_temperature"
            )
        )
    )
    assert means == pytest.approx(
        {"huge": 1.5e308, "overflowing": 9e12, "mixed": 2e20, "none": None}
    )


def test_incremental_gold_merge_matches_full_rebuild(spark):
    silver_df = make_silver_df(
        spark,
        [{"aqi": aqi, "latitude": 10 + aqi / 7} for aqi in range(9)] + [{"id": None}],
    )
    existing_gold_df = medallion.gold(silver_df.filter("aqi < 4"), NOON)
    assert_same_rows(
        medallion.merge_into_gold(existing_gold_df, silver_df.filter("aqi >= 4"), NOON),
        medallion.gold(silver_df, NOON),
    )


def test_current_state_uses_latest_change_in_log_order(spark):
    changes = [
        ("c", 1, 10),
        ("u", 1, 20),
        ("c", 2, 30),
        ("d", 2, 30),
        ("d", 3, 40),
        ("c", 3, 50),
    ]
    contents = [
        envelope(op, payload(id=id, aqi=aqi), {"id": id}) for op, id, aqi in changes
    ]
    state_df = changelog.current_state(
        envelopes.changes(make_landed_records(spark, contents))
    )
    assert dict(collect_rows(state_df.select("event_id", "aqi"))) == {1: 20, 3: 50}


def test_key_figures_round_half_even_and_report_latest_max_aqi_device(spark):
    later_timestamp = utc("2026-01-03 13:00").isoformat()
    rows = [{"aqi": 12}, {"aqi": 12, "device_id": "c", "timestamp": later_timestamp}]
    rows += [
        {"aqi": 12, "device_id": "b", "timestamp": later_timestamp},
        {"aqi": 1},
        {"aqi": None},
    ]
    assert collect_rows(dashboard.key_figures(make_silver_df(spark, rows))) == [
        (3, 9.2, 12, "b", 5)
    ]
    assert collect_rows(dashboard.key_figures(make_df(spark, [], SILVER_SCHEMA))) == [
        (0, None, None, None, 0)
    ]


def test_data_tests_count_nulls_per_row_and_other_failures_per_distinct_value(spark):
    df = make_df(
        spark,
        [(value,) for value in ["a", "a", "a", "b", "x", "x", None, None]],
        "value string",
    )
    expected = {
        DataTest("any", "value", quality.NOT_NULL): (2, [None, None]),
        DataTest("any", "value", quality.UNIQUE): (2, ["a", "a", "a", "x", "x"]),
        DataTest("any", "value", quality.ACCEPTED_VALUES, ("a", "b")): (1, ["x", "x"]),
    }
    failure_counts = dict(
        collect_rows(
            quality.build_failure_report({"any": df}, list(expected)).select(
                "rule", "failures"
            )
        )
    )
    for test, expected_result in expected.items():
        failing_values = (
            quality.failing_rows(df, [test])
            .orderBy("value")
            .toArrow()["value"]
            .to_pylist()
        )
        assert (failure_counts[test.rule], failing_values) == expected_result


def test_data_test_rejects_unknown_rule_on_construction():
    with pytest.raises(ValueError, match="unknown rule"):
        DataTest("silver", "aqi", "positive")
