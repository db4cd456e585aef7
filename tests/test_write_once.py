"""Check, commit by commit, that streaming jobs write each result exactly once and only when it is final."""

import pytest

from airledger import schemas
from airledger.functions.instants import DAY, MINUTE
from airledger.sources.tables import APPEND, Table
from airledger.sources.topics import Batching, FileSource
from airledger.streaming import batches, monitors
from airledger.streaming.layers import FinalizedDailyStatistics
from tests.building import (
    NOON,
    add_parquet_file,
    make_change_message,
    envelope,
    landed,
    make_telemetry_message,
    payload,
)
from tests.comparing import collect_rows


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def send(tmp_path):
    """Provide a function that appends a file of (offset, minutes after noon, fields) messages and returns the source."""

    def publish_messages(*messages: tuple[int, int, dict]) -> FileSource:
        rows = [
            make_telemetry_message(offset, payload(**fields), NOON + minutes * MINUTE)
            for offset, minutes, fields in messages
        ]
        return FileSource(
            add_parquet_file(tmp_path / "topic", rows, schemas.TELEMETRY_MESSAGES),
            Batching(max_files=1),
        )

    return publish_messages


def collect_rows_per_commit(table: Table, *columns: str) -> list[list[tuple]]:
    assert {commit.mode for commit in table.commits()} <= {APPEND}
    return [
        sorted(collect_rows(table.read_commits([commit]).select(*columns)))
        for commit in table.commits()
    ]


def test_sessions_are_written_when_closed_and_ignore_redeliveries(
    spark, tmp_path, send
):
    job = monitors.DeviceSessions(spark, tmp_path / "job")
    checkpoint_dir = tmp_path / "restart"
    send((0, 0, {}), (2, 20, {}))
    job.run(send((1, 10, {})), checkpoint_dir)
    job.run(send((2, 20, {}), (3, 35, {}), (4, 51, {})), checkpoint_dir)
    job.run(send((0, 0, {})), checkpoint_dir, final=True)
    assert collect_rows_per_commit(job.table, "messages") == [[], [(4,)], [(1,)]]


def test_alert_state_survives_interrupted_publish(spark, tmp_path, send, monkeypatch):
    def interrupt(*_) -> None:
        raise InterruptedError

    job = monitors.SeverityAlerts(spark, tmp_path / "job")
    checkpoint_dir = tmp_path / "restart"
    send((1, 1, {"aqi": 160}))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", interrupt)
        job.run(send((0, 0, {"aqi": 170})), checkpoint_dir)
    job.run(
        send((2, 2, {"aqi": 180}), (3, 3, {"aqi": 120}), (4, 4, {"aqi": 100})),
        checkpoint_dir,
    )
    assert collect_rows_per_commit(job.table, "kafka_offset", "alert_state") == [
        [(0, "raised")],
        [(4, "cleared")],
    ]


def test_capture_latency_is_written_only_after_match_timeout(spark, tmp_path, send):
    def publish_change(offset: int, minutes: int, device_id: str) -> FileSource:
        change = make_change_message(
            offset,
            envelope("c", payload(id=offset, device_id=device_id)),
            NOON + minutes * MINUTE,
        )
        return FileSource(
            add_parquet_file(tmp_path / "changes", [change], schemas.CHANGE_MESSAGES)
        )

    job = monitors.CaptureLatency(spark, tmp_path / "job", NOON)
    checkpoint_dir = tmp_path / "restart"
    job.run(
        send((0, 0, {}), (1, 0, {"device_id": "lost"})),
        publish_change(0, 0, "other"),
        checkpoint_dir,
    )
    job.run(
        send((2, 11, {"device_id": "young"})), publish_change(1, 1, "a"), checkpoint_dir
    )
    assert collect_rows_per_commit(job.table, "device_id", "latency_ms") == [
        [],
        [("a", 60_000), ("lost", None)],
    ]


def test_daily_statistics_are_published_once_from_out_of_order_backlog(spark, tmp_path):
    def append_landing_record(id: int, days_later: int) -> FileSource:
        row = landed(id, envelope("c", payload(id=id)), NOON + days_later * DAY)
        return FileSource(
            add_parquet_file(tmp_path / "landing", [row], schemas.LANDING),
            Batching(max_files=1),
        )

    job = FinalizedDailyStatistics(spark, tmp_path / "job")
    checkpoint_dir = tmp_path / "restart"
    append_landing_record(0, 0)
    append_landing_record(1, 2)
    job.run(append_landing_record(2, 0), checkpoint_dir)
    job.run(append_landing_record(3, 0), checkpoint_dir)
    assert collect_rows_per_commit(job.table, "total_readings") == [[(2,)]]
    assert sorted(collect_rows(job.late.read().select("event_id"))) == [(1,), (3,)]


def test_deduplicates_positive_and_negative_zero_coordinates(spark, tmp_path, send):
    job = monitors.DistinctReadings(spark, tmp_path / "job")
    job.start(
        send((0, 0, {"latitude": 0.0}), (1, 1, {"latitude": -0.0})),
        tmp_path / "restart",
    ).awaitTermination()
    assert collect_rows_per_commit(job.table, "latitude") == [[(0.0,)]]


def test_triggers_respect_configured_interval(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(batches, "sleep", sleep_durations.append)
    assert len(list(batches.iter_triggers(Batching()))) == 1 and not sleep_durations
    list(zip(range(3), batches.iter_triggers(Batching(interval="2 minutes"))))
    assert sleep_durations == pytest.approx([120, 120], abs=1)
