"""Check every query against its reference SQL on sample, edge-case and empty tables."""

from collections import defaultdict

import pyarrow as pa
import pytest

from airledger.queries import capture_sql, ingestion_sql, layers_sql
from airledger.queries.catalog import QUERIES
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    get_reference_sql,
    get_tolerance,
)
from tests.running import run_concurrently


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from run_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


@pytest.fixture
def result(results, name) -> pa.Table:
    return results[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(result, data_dir, name):
    assert_same_rows(
        result, run_sql(get_reference_sql(name), data_dir), get_tolerance(name)
    )


@pytest.mark.parametrize(
    ("name", "stamp", "sql"),
    [
        ("silver_events", "processed_at", layers_sql.SILVER_READINGS),
        ("gold_daily_aggregates", "last_aggregated_at", layers_sql.DAILY_STATISTICS),
    ],
    ids=["silver", "gold"],
)
def test_layer_matches_reference_sql_and_has_one_processing_timestamp(
    result, data_dir, stamp, sql
):
    assert_same_rows(result.drop_columns(stamp), run_sql(sql, data_dir))
    assert len(result[stamp].unique()) <= 1 and not result[stamp].null_count


@pytest.mark.parametrize("name", ["ingest_telemetry"])
def test_ingested_readings_match_reference_sql_and_have_unique_ids(result, data_dir):
    assert_same_rows(
        result.drop_columns("id"), run_sql(ingestion_sql.INGESTED_READINGS, data_dir)
    )
    assert len({id for id in result["id"].to_pylist() if id > 0}) == result.num_rows


@pytest.mark.parametrize("name", ["capture_initial_snapshot"])
def test_snapshot_matches_table_and_partition_offsets_are_contiguous_from_zero(
    result, data_dir
):
    kafka_columns = ["kafka_partition", "kafka_offset"]
    assert_same_rows(
        result.drop_columns(kafka_columns),
        run_sql(capture_sql.SNAPSHOT_RECORDS, data_dir),
    )
    offsets_by_partition = defaultdict(list)
    for partition, offset in sorted(collect_rows(result.select(kafka_columns))):
        offsets_by_partition[partition].append(offset)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("recent_events", "event_timestamp", True),
        ("daily_summary", "display_order", False),
    ],
)
def test_serving_queries_return_rows_in_display_order(result, column, descending):
    values = result[column].to_pylist()
    assert values == sorted(values, reverse=descending)


@pytest.mark.parametrize(
    ("name", "estimate"),
    [
        ("approx_active_devices", "active_devices_7d"),
        ("approx_aqi_percentiles", "p99_aqi"),
        ("approx_delay_percentiles", "p99_delay_ms"),
        ("approx_chatty_devices", "estimated_messages"),
        ("robust_device_position", "mean_distance_m"),
        ("forecast_daily_aqi", "predicted_aqi"),
        ("unhealthy_day_risk", "risk"),
        ("estimate_missing_aqi", "estimated_aqi"),
        ("device_profile_clusters", "cluster_no"),
        ("sensor_fault_scores", "fault_score"),
    ],
)
def test_estimates_are_finite_and_empty_only_for_empty_input(
    result, data_dir, empty_dir, estimate
):
    assert all(abs(value) < float("inf") for value in result[estimate].to_pylist())
    assert (result.num_rows == 0) == (data_dir == empty_dir)
