"""Test CLI commands end to end in typical operator workflows. The malformed message is synthetic test data."""

import shlex

import pytest

from airledger import schemas
from airledger.cli import main
from airledger.queries.catalog import QUERIES
from airledger.sources.tables import read_table
from airledger.streaming import monitors
from tests.building import (
    NOON,
    add_parquet_file,
    make_change_message,
    envelope,
    make_telemetry_message,
    payload,
    reading,
)
from tests.comparing import collect_rows

LAKE_ARGS = "--raw {0}/raw --clean {0}/clean --analytics {0}/analytics"
LAND_COMMAND = f"land --source {{0}}/changes --raw {{0}}/raw --routes {schemas.READINGS_TOPIC}:change_landing --restart {{0}}/r"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Seed a device topic and provide a CLI runner that replaces {0} with `tmp_path` and returns the command's stdout."""

    def run_command(command: str) -> str:
        main(shlex.split(command.format(tmp_path)))
        return capsys.readouterr().out

    payloads = [payload(), payload(device_id="b", aqi=160), "cut"]
    add_parquet_file(
        tmp_path / "devices",
        [make_telemetry_message(n, value) for n, value in enumerate(payloads)],
        schemas.TELEMETRY_MESSAGES,
    )
    return run_command


def test_end_to_end_from_device_topic_to_dashboard_and_store(spark, run, tmp_path):
    run("create-table --target {0}/table")
    run(
        "ingest --source {0}/devices --target {0}/table --quarantine {0}/bad --restart {0}/ingest --max-files 1"
    )
    run("snapshot --dump {0}/table --topic {0}/changes --captured-at 2026-01-03T13:00")
    run(LAND_COMMAND)
    assert "silver" in run(f"build {LAKE_ARGS}")
    run(f"catch-up {LAKE_ARGS}")
    assert "pass" in run(f"check {LAKE_ARGS}")
    run(
        f"refresh-dashboard {LAKE_ARGS} --serving {{0}}/panels --as-of 2026-01-03T13:00"
    )
    assert collect_rows(read_table(spark, tmp_path / "panels/key_figures")) == [
        (2, 100.0, 160, "b", 2)
    ]
    assert (
        run(f"sync-recent {LAKE_ARGS} --store {{0}}/store --as-of 2026-01-03T13:00")
        == "no data\n"
    )
    assert (
        run(
            f"sync-recent {LAKE_ARGS} --store {{0}}/store --as-of 2026-01-03T13:00 --lookback 60"
        )
        == "sent 2 records\n"
    )
    assert (
        run(f"sync-new {LAKE_ARGS} --store {{0}}/points --until 2026-01-03T14:00+01:00")
        == "sent 2 records\n"
    )
    backfill_command = f"sync-missed {LAKE_ARGS} --store {{0}}/gaps --since 2026-01-03 --until 2026-01-04"
    assert [run(backfill_command), run(backfill_command)] == [
        "sent 2 records\n",
        "no data\n",
    ]
    assert run(f"sync-history {LAKE_ARGS} --store {{0}}/store") == "wrote 1 batches\n"
    assert "malformed" in run("show --table {0}/bad")


def test_fan_out_and_migrate(spark, run, tmp_path):
    run("create-table --target {0}/table")
    run(
        "fan-out --source {0}/devices --target {0}/table --quarantine {0}/bad --backup {0}/backup --restart {0}/r"
    )
    assert read_table(spark, tmp_path / "table").count() == 2
    assert "fail " not in run("migrate --source {0}/devices --root {0}/all")
    assert (
        read_table(spark, tmp_path / "all/analytics/gold_daily_aggregates").count() == 2
    )
    with pytest.raises(ValueError, match="interval"):
        run("migrate --source {0}/devices --root {0}/all --interval '1 second'")


def test_compaction_between_runs_does_not_double_count_readings(spark, run, tmp_path):
    def migrate_with_message(offset: int) -> None:
        add_parquet_file(
            tmp_path / "devices",
            [make_telemetry_message(offset, payload())],
            schemas.TELEMETRY_MESSAGES,
        )
        run("migrate --source {0}/devices --root {0}/all")

    migrate_with_message(3)
    migrate_with_message(4)
    for table in (
        "operational/sensor_readings",
        "operational/quarantine",
        "change_topic",
        "clean/silver_events",
    ):
        compact_command = f"fold --table {{0}}/all/{table}"
        assert [run(compact_command), run(compact_command)] == [
            "folded 2 commits\n",
            "folded 0 commits\n",
        ]
    migrate_with_message(5)
    gold_df = read_table(spark, tmp_path / "all/analytics/gold_daily_aggregates")
    assert dict(collect_rows(gold_df.select("device_id", "total_readings"))) == {
        "a": 4,
        "b": 1,
    }
    assert (
        read_table(spark, tmp_path / "all/clean/silver_events")
        .select("event_id")
        .distinct()
        .count()
        == 5
    )
    assert read_table(spark, tmp_path / "all/operational/quarantine").count() == 1


def test_backup_restore_and_archive(run):
    run("back-up --source {0}/devices --backup {0}/backup --restart {0}/restart")
    restore_output = run(
        "restore --backup {0}/backup --since 2026-01-03 --until 2026-01-04 --target {0}/restored"
    )
    assert restore_output == "restored 2 readings\n"
    assert (
        run("archive --backup {0}/backup --target {0}/archive --since 2026-01-04")
        == "the archive holds 0 lines\n"
    )
    assert (
        run("archive --backup {0}/backup --target {0}/archive --since 2026-01-03")
        == "the archive holds 3 lines\n"
    )


def test_monitors(spark, run, tmp_path):
    add_parquet_file(
        tmp_path / "sites",
        [("site", (11.0, 20.0, 500), None, ["b"])],
        schemas.DEVICE_TEMPLATES,
    )
    add_parquet_file(
        tmp_path / "changes",
        [make_change_message(0, envelope("c", payload(id=1)))],
        schemas.CHANGE_MESSAGES,
    )
    run(
        "monitor --kind severity-alerts --source {0}/devices --target {0}/alerts --restart {0}/a"
    )
    run(
        "watch-fences --source {0}/devices --templates {0}/sites --target {0}/fences --restart {0}/b"
    )
    topic_args = "--source {0}/devices --changes {0}/changes --final"
    run(
        f"watch-latency {topic_args} --since 2026-01-01 --target {{0}}/lag --restart {{0}}/c"
    )
    assert collect_rows(
        monitors.SeverityAlerts(spark, tmp_path / "alerts")
        .table.read()
        .select("device_id")
    ) == [("b",)]
    assert collect_rows(read_table(spark, tmp_path / "fences").select("device_id")) == [
        ("b",)
    ]
    latencies_df = monitors.CaptureLatency(spark, tmp_path / "lag", NOON).table.read()
    assert dict(collect_rows(latencies_df.select("device_id", "latency_ms"))) == {
        "a": 0,
        "b": None,
    }


def test_queries_are_listed_and_run_by_name(spark, run, sample_dir, tmp_path):
    assert [line.split()[0] for line in run("list-queries").splitlines()] == list(
        QUERIES
    )
    run(f"query --name landing_peek --data {sample_dir} --target {{0}}/peek")
    assert read_table(spark, tmp_path / "peek").count() == 10
    with pytest.raises(SystemExit, match="2"):
        run(f"query --name unknown --data {sample_dir}")
