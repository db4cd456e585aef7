"""Test extreme values and settings against hand-computed results. The malformed inputs are synthetic."""

import json
from datetime import timedelta
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from airledger import schemas
from airledger.functions import descent, json_fields, means
from airledger.operators import capture, homes, medallion, messages, quality
from airledger.plans.lake import landing_to_bronze
from airledger.plans.sync import IncrementalSync
from airledger.sources.topics import Batching, FileSource
from airledger.streaming.batches import start_batch_stream
from tests.building import (
    NOON,
    add_parquet_file,
    envelope,
    make_df,
    landed,
    make_telemetry_message,
    payload,
    reading,
    make_readings_df,
)
from tests.comparing import collect_rows


def test_mean_keeps_precision_with_large_values_in_any_order(spark):
    cases = {
        (1e17, -1e17, 3.0): 1.0,
        (1e300, -1e300, -3.015): -1.01,
        (9e12, 9e12, 0.015): 6000000000000.01,
        (-1000.005, -1000.005, -1000.005): -1000.01,
        (1234.5650001, 1234.5649998, 1234.565): 1234.56,
    }
    permuted_cases = [
        (mean, permutation)
        for values, mean in cases.items()
        for permutation in permutations(values)
    ]
    rows = [
        (group, mean, value)
        for group, (mean, permutation) in enumerate(permuted_cases)
        for value in permutation
    ]
    partial_sums_df = (
        make_df(spark, rows, "g int, mean double, x double")
        .coalesce(1)
        .select("g", "mean", *means.to_partial_sums("x"))
    )
    result_df = (
        partial_sums_df.groupBy("g", "mean")
        .agg(*means.merge_partial_sums("x"))
        .select("mean", means.rounded_mean("x", 2))
    )
    assert set(collect_rows(result_df)) == {(mean, mean) for mean in cases.values()}


def test_json_injection_cannot_escape_parser_wrapper(spark):
    suffixes = [
        '],"x":[1',
        '],"found":[{"n":2}',
        ',null],"x":[1',
        ',"end_of_wrapped_text"]',
        "]}",
        ",{}",
        " ",
    ]
    df = make_df(spark, [('{"n":1}' + suffix,) for suffix in suffixes], "text string")
    for parsed_df in (
        json_fields.with_parsed_json(df, "text", "struct<n: int>"),
        json_fields.with_json_variant(df, "text"),
    ):
        assert collect_rows(
            parsed_df.filter("document IS NOT NULL").select("text")
        ) == [('{"n":1} ',)]


def test_extreme_timestamps_round_trip_through_cdc(spark):
    timestamp = expr(
        "timestamp(if(id = 1, '9999-12-31T23:00:00-05:00', '0001-01-01T01:00:00+05:00'))"
    )
    readings_df = make_readings_df(spark, [reading(1), reading(2)]).withColumn(
        "event_timestamp", timestamp
    )
    records_df = capture.build_change_records(
        capture.build_insert_changes(readings_df, "c"),
        make_df(spark, [], schemas.CHANGE_MESSAGES),
        NOON,
        1,
    )
    assert (
        capture.parse_published_records(records_df)
        .filter(col("event_timestamp") == timestamp)
        .count()
        == 2
    )


def test_numeric_overflow_is_not_schema_drift(spark):
    drift_df = quality.detect_message_drift(
        make_df(
            spark,
            [make_telemetry_message(1, '{"aqi":1e999}')],
            schemas.TELEMETRY_MESSAGES,
        )
    )
    assert collect_rows(drift_df.select("path", "json_type", "status")) == [
        ("aqi", "number", "expected")
    ]


def test_clock_status_matches_estimated_offset(spark):
    reset_timestamp = "1970-01-01T00:00:00Z"
    payloads = [
        payload(),
        payload(timestamp=reset_timestamp),
        payload(device_id="b", timestamp=reset_timestamp),
    ]
    offsets_df = messages.estimate_clock_offsets(
        make_df(
            spark,
            [make_telemetry_message(*m) for m in enumerate(payloads)],
            schemas.TELEMETRY_MESSAGES,
        )
    )
    assert sorted(collect_rows(offsets_df.drop("arrival_date"))) == [
        ("a", 0, "right", 1),
        ("b", -NOON.timestamp(), "reset", 1),
    ]


@pytest.mark.parametrize("block_size", [2, homes.FIXES_PER_BLOCK])
def test_finds_geometric_median_of_scattered_fixes_at_any_block_size(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(homes, "FIXES_PER_BLOCK", block_size)
    gps_fixes = [
        (23.0, -86.0),
        (-17.0, 70.0),
        (-26.0, 119.0),
        (53.0, 130.0),
        (-32.0, -75.0),
    ]
    rows = [
        reading(id, latitude=latitude, longitude=longitude)
        for id, (latitude, longitude) in enumerate(gps_fixes)
    ]
    assert homes.estimate_home_positions(
        make_readings_df(spark, rows)
    ).first().mean_distance_m == pytest.approx(8.97e6, rel=1e-3)


def test_fibonacci_lattice_covers_the_sphere():
    points = descent._normalize_vectors(
        np.random.default_rng(1).normal(size=(50_000, 3))
    )
    assert (
        np.arccos((points @ descent._fibonacci_lattice().T).max(axis=1)).max()
        < descent.LATTICE_REACH
    )


def test_file_source_batches_by_bytes_and_rejects_record_limit(spark, tmp_path):
    for n in range(3):
        topic = add_parquet_file(tmp_path / "topic", [(n,)], "n int")
    with pytest.raises(ValueError, match="never split"):
        FileSource(topic, Batching(max_records=10))
    source = FileSource(
        topic,
        Batching(
            max_bytes=2 * max(file.stat().st_size for file in Path(topic).iterdir())
        ),
    )
    batch_sizes = []
    checkpoint_dir = tmp_path / "restart"
    stream_df = source.stream(spark, "n int", checkpoint_dir)
    start_batch_stream(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        checkpoint_dir,
        source.batching,
    ).awaitTermination()
    assert batch_sizes == [2, 1]


def test_watermark_advances_only_after_external_store_write(spark, tmp_path):
    sink_dir = tmp_path / "inbox"
    silver_df = medallion.silver(
        landing_to_bronze(
            make_df(spark, [landed(1, envelope("c", payload(id=1)))], schemas.LANDING)
        )
    )
    job = IncrementalSync(
        spark,
        tmp_path / "sync",
        lambda: lambda batch: (sink_dir / "sent").write_text(json.dumps(batch)),
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        job.run(silver_df, NOON + timedelta(minutes=1))
    assert job.marks.last() is None
    sink_dir.mkdir()
    assert (
        job.run(silver_df, NOON + timedelta(minutes=1)).records
        == job.marks.last()["records"]
        == 1
    )
    assert [
        record["record_time"] for record in json.loads((sink_dir / "sent").read_text())
    ] == ["1767441600000"]
