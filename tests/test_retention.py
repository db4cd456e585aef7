"""Check that compacting a table and vacuuming its superseded commits neither loses nor duplicates rows."""

import shutil

import pytest

from airledger import schemas
from airledger.plans import capture, layers
from airledger.plans.lake import Lake
from airledger.sources.tables import Table
from airledger.sources.topics import FileSource
from airledger.streaming.monitors import DistinctReadings
from tests.building import (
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


def compact_and_vacuum(table: Table, num_retained: int = 0) -> None:
    table.fold()
    for commit_dir in table.superseded()[num_retained:]:
        shutil.rmtree(commit_dir)


@pytest.mark.parametrize("skipping", [0, 1])
def test_existing_and_new_consumers_read_each_row_exactly_once(
    spark, tmp_path, skipping
):
    def run_consumer(name: str) -> list[int]:
        checkpoint_dir = f"{tmp_path}/{name}-restart"
        output_dir = f"{tmp_path}/{name}"
        writer = (
            FileSource(log.path)
            .stream(spark, "id bigint", checkpoint_dir)
            .writeStream.trigger(availableNow=True)
        )
        writer.start(output_dir, checkpointLocation=checkpoint_dir).awaitTermination()
        return sorted(id for (id,) in collect_rows(spark.read.parquet(output_dir)))

    log = Table(spark, tmp_path / "log", "id bigint")
    for n in range(3):
        log.append(spark.range(n, n + 1, numPartitions=1), str(n))
    assert run_consumer("old") == [0, 1, 2]
    compact_and_vacuum(log, skipping)
    log.append(spark.range(3, 4, numPartitions=1), "3")
    assert run_consumer("old") == run_consumer("new") == [0, 1, 2, 3]
    compact_and_vacuum(log)
    assert run_consumer("new") == [0, 1, 2, 3]


def test_deduplication_survives_vacuum_and_last_batch_replay(spark, tmp_path):
    def ingest_and_collect(aqi_values: list[int]) -> list[int]:
        messages = [make_telemetry_message(aqi, payload(aqi=aqi)) for aqi in aqi_values]
        topic = FileSource(
            add_parquet_file(tmp_path / "topic", messages, schemas.TELEMETRY_MESSAGES)
        )
        job.start(topic, tmp_path / "restart").awaitTermination()
        return sorted(aqi for (aqi,) in collect_rows(job.table.read().select("aqi")))

    job = DistinctReadings(spark, tmp_path / "readings")
    assert (ingest_and_collect([1]), ingest_and_collect([1, 2])) == ([1], [1, 2])
    compact_and_vacuum(job.table)
    # Delete the second batch's entry from Spark's commit log to force a replay.
    for entry in (tmp_path / "restart/commits").glob("*1*"):
        entry.unlink()
    assert ingest_and_collect([1]) == [1, 2]
    assert ingest_and_collect([1, 2, 3]) == [1, 2, 3]


def test_inserts_are_published_after_their_commits_are_vacuumed(spark, tmp_path):
    readings = Table(spark, tmp_path / "readings", schemas.SENSOR_READINGS)
    topic = capture.change_topic(spark, tmp_path / "topic")
    readings.append(make_readings_df(spark, [reading(1)]), "1")
    capture.publish_inserts(readings, topic)
    for id in (2, 3):
        readings.append(make_readings_df(spark, [reading(id)]), str(id))
    compact_and_vacuum(readings)
    for _ in range(2):
        capture.publish_inserts(readings, topic)
    assert sorted(collect_rows(topic.read().select("message_key"))) == [
        (f'{{"id":{id}}}',) for id in (1, 2, 3)
    ]


def test_compacting_landing_table_does_not_rebuild_layers(spark, tmp_path):
    def append_landing_record(id: int) -> None:
        lake.landed.append(
            make_df(
                spark, [landed(id, envelope("c", payload(id=id)))], schemas.LANDING
            ),
            str(id),
        )

    lake = Lake.under(spark, tmp_path)
    append_landing_record(1)
    layers.catch_up(lake)
    append_landing_record(2)
    compact_and_vacuum(lake.landed)
    append_landing_record(3)
    layers.catch_up(lake)
    assert [commit.mode for commit in lake.silver.commits()] == ["replace", "append"]
    lake.create_views()
    assert len(spark.table("gold").columns) == 12
    assert collect_rows(spark.table("gold").select("total_readings")) == [(3,)]
