"""Tests for optimizations on large input: splitting skewed keys, parsing JSON once and pruning scans."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    row_number,
    spark_partition_id,
    unix_micros,
)
from airledger.operators import (
    changelog,
    dashboard,
    envelopes,
    medallion,
    messages,
    ordering,
    rolling,
    skew,
)
from airledger.operators.ordering import SLICE
from airledger.queries import common
from airledger.queries.catalog import QUERIES
from airledger.queries.timeline import LANDED_UNTIL
from tests.building import envelope, landed, payload, utc, write_tables
from tests.comparing import assert_same_rows, collect_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    ids_df = spark.range(NUM_ROWS, numPartitions=8)
    return ids_df.selectExpr(
        "id", "if(id % 3 = 0, 'busy', string(id % 1000)) AS key", "hash(id) AS value"
    )


@pytest.fixture
def plain_shuffles(configure):
    """Disable AQE and automatic broadcast joins so they don't mask the library's own partitioning."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_salted_join_matches_plain_join_and_reduces_skew(skewed, plain_shuffles):
    lookup_df = skewed.filter("id < 600").selectExpr("key", "id % 2 AS tag").distinct()
    joined_df = skew.salted_join(skewed, lookup_df, "key", col("id"), "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert max_group_size(joined_df, spark_partition_id()) < NUM_ROWS / 2


def test_broadcasts_only_within_row_count_threshold(
    skewed, monkeypatch, plain_shuffles, plan_of
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined_df = skewed.join(
            skew.broadcast_if_small(skewed.sparkSession.range(row_count)), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "bucket", ["id div 2000", "0L"], ids=["running clock", "stopped clock"]
)
def test_sliced_windows_match_plain_windows_and_split_hot_key(
    skewed, monkeypatch, bucket
):
    def build_lag_lead_columns(window):
        return {
            "before": lag("value", 3).over(window),
            "after": lead("value").over(window),
        }

    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", NUM_ROWS // 10)
    sliced_df = ordering.slice_skewed_keys(skewed, "key", ["id"], expr(bucket))
    assert max_group_size(sliced_df, "key", SLICE) <= NUM_ROWS // 10
    actual_df = ordering.with_bounded_window_columns(
        ordering.with_row_number(sliced_df, ["key"], ["id"], "n"),
        ["key"],
        ["id"],
        build_lag_lead_columns,
        3,
        1,
    )
    key_window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        build_lag_lead_columns(key_window) | {"n": row_number().over(key_window)}
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_global_row_numbers_are_contiguous_when_duplicates_span_slices(skewed):
    assert (
        max_group_size(ordering.slice_by_range(skewed.select("key"), ["key"]), SLICE)
        < NUM_ROWS / 4
    )
    actual = sorted(
        collect_rows(
            ordering.with_global_row_number(
                skewed.select("key"), ["key"], "rank"
            ).select("rank", "key")
        )
    )
    assert actual == list(
        enumerate(sorted(key for (key,) in collect_rows(skewed.select("key"))), start=1)
    )


@pytest.mark.parametrize("hours", [1, 2])
def test_rolling_aqi_matches_range_frame_for_custom_window_lengths(
    spark, odd_dir, hours
):
    readings_df = common.readings(spark, odd_dir).filter(isnotnull("event_timestamp"))
    window = Window.partitionBy("device_id").orderBy(unix_micros("event_timestamp"))
    aggregates = {
        "window_readings": count,
        f"avg_aqi_{hours}h": avg,
        f"max_aqi_{hours}h": F.max,
    }
    rolling_columns = {
        name: agg_fn("aqi").over(window.rangeBetween(-hours * 3_600_000_000, 0))
        for name, agg_fn in aggregates.items()
    }
    actual_df = rolling.compute_rolling_aqi(readings_df, hours)
    assert_same_rows(
        actual_df, readings_df.withColumns(rolling_columns).select(*actual_df.columns)
    )


@pytest.mark.parametrize(
    "operator",
    [changelog.history, changelog.field_changes, changelog.sequence_problems],
)
def test_changelog_operators_shuffle_once_without_skew(
    spark, sample_dir, plan_of, operator
):
    records_df = envelopes.landing_to_records(common.landing(spark, sample_dir))
    assert plan_of(operator(records_df), "simple").count("Exchange") == 1


def test_prefilter_skips_only_records_provably_before_cutoff(spark, tmp_path):
    cutoff = utc("2026-01-03 01:00")
    old = payload(id=1, timestamp="2025-12-01T00:00:00Z")
    new = payload(id=2, timestamp="2026-01-03 01:00:00")
    # The unusual timestamp formats are synthetic test cases.
    recent = [
        envelope("c", new),
        envelope("c", payload(id=3, timestamp="2026-01-02T07:00:00-18:00")),
        envelope("c", payload(id=4, timestamp="9999-01-01T00:00:00Z")),
        envelope("u", new, before=old),
        envelope("u", payload(id=5, timestamp=None), before=new),
        envelope("c", new).replace("2026", r"202\u0036"),
    ]
    contents = [
        *recent,
        envelope("u", old, before=new),
        envelope("c", old),
        "cut",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        {"change_landing": [landed(*record) for record in enumerate(contents)]},
    )
    assert (
        common.landing(spark, data_dir)
        .filter(envelopes.may_contain_reading_since(cutoff))
        .count()
        == len(recent) + 1
    )
    expected = (
        medallion.filter_measured_since(common.silver(spark, data_dir), cutoff)
        .drop("processed_at")
        .toArrow()
    )
    assert expected.num_rows == len(recent)
    assert_same_rows(
        common.silver_since(spark, data_dir, cutoff).drop("processed_at"), expected
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("approx_chatty_devices", "kafka_partition:int,message_key:string"),
        ("device_reporting_gaps", "device_id:string,event_timestamp:timestamp"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan_of, name, columns):
    assert set(
        re.findall(
            "ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, sample_dir))
        )
    ) == {columns}


def test_dashboard_time_filter_is_pushed_down_to_silver_scan(
    spark, sample_dir, plan_of
):
    silver_df = common.create_lake_with_silver(spark, sample_dir).silver.read()
    plan = plan_of(
        dashboard.event_log(
            dashboard.filter_recent_readings(
                silver_df, LANDED_UNTIL, timedelta(hours=2)
            )
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2026-01-03", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp", plan)
    assert "TakeOrderedAndProject" in plan
