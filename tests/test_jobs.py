"""Test job side effects: output files, auxiliary tables, reports, failure handling and reruns.

The malformed messages are synthetic.
"""

import json
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import expr, raise_error, unix_millis, year

from airledger import schemas
from airledger.functions.instants import DAY, HOUR, epoch_day
from airledger.operators import changelog, envelopes, measures, reconcile
from airledger.plans import backups, capture, dashboard, layers, sync
from airledger.plans.lake import Lake
from airledger.queries import common, dashboard_sql, timeline
from airledger.sources.backup import backup_lines, read_backup
from airledger.sources.inputs import read_input
from airledger.sources.tables import Table, TableError, read_table
from airledger.sources.topics import FileSource
from airledger.streaming import ingestion
from airledger.streaming.layers import FinalizedDailyStatistics
from tests.building import (
    NOON,
    add_parquet_file,
    envelope,
    make_df,
    landed,
    make_telemetry_message,
    payload,
    reading,
    utc,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def odd_lake(spark, odd_dir) -> Lake:
    return common.create_lake_with_gold(spark, odd_dir)


def insert(offset: int, measured_at=NOON, created_at=NOON, **overrides) -> tuple:
    """Build a landing row containing a CDC insert for one reading."""
    row = payload(id=offset, timestamp=measured_at and measured_at.isoformat())
    return landed(offset, envelope("c", row | overrides), created_at)


def backed_up(spark, base_dir: Path, messages: list[tuple]) -> Path:
    topic = FileSource(
        add_parquet_file(base_dir / "topic", messages, schemas.TELEMETRY_MESSAGES)
    )
    ingestion.start_backup(
        spark, topic, base_dir / "backup", base_dir / "restart"
    ).awaitTermination()
    return base_dir / "backup"


def test_ingestion_requires_existing_table_with_matching_schema(
    spark, odd_dir, tmp_path
):
    topic = common.create_stream_source(odd_dir, "telemetry_messages")
    for target_path in (
        tmp_path / "absent",
        Table(spark, tmp_path / "other", "id int").create().path,
    ):
        with pytest.raises(TableError):
            ingestion.start_ingest(
                spark, topic, target_path, tmp_path / "quarantine", tmp_path / "restart"
            )


def test_fanout_fails_when_a_sink_fails(spark, odd_dir, tmp_path, monkeypatch):
    error_expr = raise_error("the disk is full").cast("string")
    monkeypatch.setattr(
        ingestion,
        "backup_lines",
        lambda df: backup_lines(df).withColumn("line", error_expr),
    )
    target_path = ingestion.operational_table(spark, tmp_path / "table").create().path
    other_paths = (tmp_path / name for name in ("quarantine", "backup", "restart"))
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        ingestion.run_fanout(
            spark,
            common.create_stream_source(odd_dir, "telemetry_messages"),
            target_path,
            *other_paths,
        )
    assert not spark.streams.active


def test_backup_files_have_zero_padded_partitions_and_at_most_1000_lines(
    spark, tmp_path
):
    backup_dir = backed_up(
        spark,
        tmp_path,
        [
            make_telemetry_message(n, f"{n}\r\n", utc("2026-01-03 04:59:59"))
            for n in range(2500)
        ],
    )
    lines_per_file = [
        path.read_text().splitlines()
        for path in backup_dir.glob("year=2026/month=01/day=03/hour=04/part-*")
    ]
    assert sorted(map(len, lines_per_file)) == [500, 1000, 1000]
    assert sorted(line for lines in lines_per_file for line in lines) == sorted(
        f"{n}  " for n in range(2500)
    )


def test_restore_prunes_hour_partitions_and_quarantines_bad_lines(spark, tmp_path):
    in_range_messages = [
        make_telemetry_message(0, payload(timestamp=None), NOON + HOUR / 2),
        make_telemetry_message(1, "cut"),
    ]
    backup_dir = backed_up(
        spark,
        tmp_path,
        [*in_range_messages, make_telemetry_message(2, payload(), NOON + HOUR)],
    )
    # Corrupt the out-of-range file so that reading it would fail the job with a checksum error.
    out_of_range_file = next(backup_dir.glob("*/*/*/hour=13/part-*"))
    out_of_range_file.write_text(out_of_range_file.read_text().upper())
    restored_df = backups.restore(
        spark, backup_dir, NOON, NOON + HOUR, tmp_path / "restored"
    )
    assert collect_rows(restored_df.select("backup_hour", "event_timestamp")) == [
        (NOON, NOON)
    ]
    assert collect_rows(read_table(spark, tmp_path / "restored/bad_lines")) == [
        (NOON, "malformed", "cut")
    ]


def test_compaction_rewrites_only_days_with_new_data(spark, tmp_path):
    backup_dir = backed_up(
        spark,
        tmp_path,
        [make_telemetry_message(0, "a"), make_telemetry_message(1, "b", NOON + DAY)],
    )
    first_df = backups.compact(spark, backup_dir, tmp_path / "archive")
    backed_up(spark, tmp_path, [make_telemetry_message(2, "b", NOON + DAY)])
    second_df = backups.compact(spark, backup_dir, tmp_path / "archive")
    assert_same_rows(
        second_df.select("hour", "line"),
        read_backup(spark, backup_dir).select("hour", "line"),
    )
    assert len(set(first_df.inputFiles()) & set(second_df.inputFiles())) == 1
    assert set(
        backups.compact(spark, backup_dir, tmp_path / "archive").inputFiles()
    ) == set(second_df.inputFiles())


def test_cdc_replay_reproduces_new_snapshot(spark, odd_dir, tmp_path):
    old_df, new_df = (
        read_input(spark, odd_dir, name).where("abs(latitude) < 1000")
        for name in ("sensor_readings_prior", "sensor_readings")
    )
    topic = capture.change_topic(spark, tmp_path)
    for _ in range(2):
        capture.publish_snapshot(old_df, topic, timeline.PRIOR_DUMP_TIME)
        changes_df = capture.publish_differences(
            old_df, new_df, topic, timeline.DUMP_TIME
        )
    records_df = envelopes.messages_to_records(topic.read())
    assert (
        topic.read().count()
        == records_df.count()
        == old_df.count() + changes_df.count()
    )
    assert reconcile.find_row_differences(
        new_df, changelog.current_state(envelopes.changes(records_df))
    ).isEmpty()
    assert changelog.find_offset_gaps(records_df).isEmpty()
    assert changelog.sequence_problems(records_df).isEmpty()


def test_no_layer_is_built_without_a_valid_landing_table(spark, tmp_path):
    for history in (
        None,
        add_parquet_file(tmp_path / "other", [("{}",)], "record_content string"),
    ):
        lake = Lake.under(spark, tmp_path, history=history)
        with pytest.raises(TableError):
            layers.build(lake)
        assert not any(
            table.exists() for table in (lake.bronze, lake.silver, lake.gold)
        )


@pytest.mark.parametrize("store_bronze", [True, False])
def test_catch_up_rewrites_only_gold_partitions_with_new_readings(
    spark, tmp_path, store_bronze
):
    lake = Lake.under(spark, tmp_path, store_bronze=store_bronze)
    for token, timestamps in {
        "first": [NOON - DAY, NOON, None],
        "second": [NOON - DAY, None],
    }.items():
        lake.landed.append(
            make_df(
                spark,
                [insert(n, timestamp) for n, timestamp in enumerate(timestamps)],
                schemas.LANDING,
            ),
            token,
        )
        layers.catch_up(lake)
        layers.catch_up(lake)
    assert lake.gold.days(lake.gold.commits()[1:]) == {epoch_day(NOON - DAY), None}
    lake.create_views()
    totals = dict(
        collect_rows(spark.sql("SELECT event_date, total_readings FROM gold"))
    )
    assert totals == {(NOON - DAY).date(): 2, NOON.date(): 1, None: 2}


def test_layers_handle_extreme_timestamps(spark, tmp_path):
    lake = Lake.under(spark, tmp_path)
    timestamps = ["0001-01-01T00:00:00+05:00", "9999-12-31T23:00:00-05:00"]
    for token in ("first", "second"):
        lake.landed.append(
            make_df(
                spark,
                [insert(1, timestamp=timestamp) for timestamp in timestamps],
                schemas.LANDING,
            ),
            token,
        )
        layers.catch_up(lake)
    assert dict(
        collect_rows(lake.gold.read().select(year("event_date"), "total_readings"))
    ) == {0: 2, 10000: 2}
    assert lake.silver_since(NOON).count() == 2


def test_daily_statistics_publish_once_at_deadline_and_store_late_readings_separately(
    spark, tmp_path
):
    job = FinalizedDailyStatistics(spark, tmp_path)
    deadline = utc("2026-01-04 02:00")
    published = []
    for offset, arrival_time in enumerate(
        [NOON, deadline - timedelta(milliseconds=1), deadline, deadline + DAY]
    ):
        job.apply(
            make_df(spark, [insert(offset, NOON, arrival_time)], schemas.LANDING),
            str(offset),
        )
        job.publish()
        published.append(collect_rows(job.table.read().select("total_readings")))
    assert published == [[], [], [(2,)], [(2,)]] and len(job.table.commits()) == 1
    assert sorted(collect_rows(job.late.read().select("event_id"))) == [(2,), (3,)]


def test_dashboard_refresh_writes_every_panel(odd_lake, odd_dir, tmp_path):
    panels = {
        "key_figures": dashboard_sql.DASHBOARD_REFRESH,
        "map_points": dashboard_sql.DEVICE_MAP_POINTS,
        "device_ranking": dashboard_sql.DEVICE_RANKING,
        "trend": dashboard_sql.AQI_TREND_BY_MINUTE,
        "event_log": dashboard_sql.LATEST_EVENT_LOG,
        "daily_summary": dashboard_sql.DAILY_SUMMARY,
    }
    assert (
        dashboard.refresh(odd_lake, timeline.LANDED_UNTIL, tmp_path).keys()
        == panels.keys()
    )
    for name, sql in panels.items():
        assert_same_rows(
            read_table(odd_lake.spark, tmp_path / name), run_sql(sql, odd_dir)
        )


def test_sync_reports_record_count_and_skips_empty_window(spark, odd_lake, tmp_path):
    store = sync.get_record_store(spark, tmp_path)
    silver_df = odd_lake.silver.read()
    assert (
        str(sync.sync_recent(silver_df, store, utc("2300-01-01"))) == "no data"
        and not store.commits()
    )
    for _ in range(2):
        report = sync.sync_recent(silver_df, store, timeline.LANDED_UNTIL, 10 * DAY)
        assert str(report) == f"sent {store.read().count()} records"
    batches = (
        store.read()
        .toArrow()
        .to_pandas()
        .astype({"record_time": int})
        .groupby("batch_no")["record_time"]
    )
    assert (
        report.records > 100 >= batches.size().max()
        and batches.is_monotonic_increasing.all()
    )


def test_external_store_receives_complete_sorted_batches(odd_lake, tmp_path):
    def connect():
        return lambda batch: (tmp_path / uuid4().hex).write_text(json.dumps(batch))

    store = sync.get_record_store(odd_lake.spark, tmp_path / "store")
    manifest_df = sync.backfill(odd_lake.silver.read(), store)
    sync.forward_records(store.read(), connect)
    received_batches = [
        json.loads(path.read_text()) for path in tmp_path.iterdir() if path.is_file()
    ]
    times_per_batch = [
        [int(record["record_time"]) for record in batch] for batch in received_batches
    ]
    assert all(times == sorted(times) for times in times_per_batch)
    assert sorted(
        (len(times), times[0], times[-1]) for times in times_per_batch
    ) == sorted(collect_rows(manifest_df.drop("batch_no")))


def test_watermark_advances_only_after_successful_write(spark, odd_lake, tmp_path):
    job = sync.IncrementalSync(spark, tmp_path)
    silver_df = odd_lake.silver.read()
    end_time = utc("2027-01-01")
    with pytest.raises(PySparkException):
        job.run(silver_df.withColumn("aqi", expr("int(aqi div 0)")), end_time)
    assert job.marks.last() is None
    assert job.run(silver_df, end_time).records == job.store.read().count() > 0
    stored_df = job.store.read().select(
        "device_id", unix_millis("event_timestamp").cast("string").alias("record_time")
    )
    assert_same_rows(
        job.store.read().select(measures.record_device_id(), "record_time"), stored_df
    )
    assert [
        job.run(silver_df, watermark).records
        for watermark in (end_time, end_time + DAY)
    ] == [0, 0]
    assert len(job.store.commits()) == 1 and job.marks.last()["run_no"] == 2
