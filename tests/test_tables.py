"""Tests for table storage, sources and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from airledger import schemas
from airledger.functions.instants import epoch_day
from airledger.sources.files import ProgressLog
from airledger.sources.scratch import checkpoint_df, get_scratch_dir
from airledger.sources.tables import (
    Table,
    TableError,
    UpsertTable,
    resolve_stream_path,
    read_rows,
    read_table,
)
from airledger.sources.topics import (
    LOW_LATENCY,
    FileSource,
    KafkaSource,
    from_kafka,
    create_source,
)
from tests.building import NOON, add_parquet_file, make_df, utc
from tests.comparing import collect_rows

SCHEMA = "day date, n bigint"
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table", SCHEMA, partition_by="day")


def collect_sorted_numbers(df) -> list[int]:
    return sorted(n for (n,) in collect_rows(df.select("n")))


def test_append_is_idempotent_per_token(spark, table):
    for token in ("first", "second", "first"):
        table.append(make_df(spark, [(MONDAY, 1)], SCHEMA), token)
    assert collect_sorted_numbers(table.read()) == [1, 1]


def test_replace_days_does_not_rewrite_other_partitions(spark, table):
    table.replace(make_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], SCHEMA))
    monday_files = table.read_days([epoch_day(utc("2026-01-05"))]).inputFiles()
    table.replace_days(make_df(spark, [(TUESDAY, 4), (None, 5)], SCHEMA), "update")
    assert collect_sorted_numbers(read_table(spark, table.path)) == [1, 4, 5]
    assert collect_sorted_numbers(table.read_days([None])) == [5]
    assert table.read_days([epoch_day(utc("2026-01-05"))]).inputFiles() == monday_files


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(make_df(spark, [(MONDAY, 1)], SCHEMA)).read()
    table.replace(snapshot_df.withColumn("n", col("n") + 1))
    assert (
        collect_sorted_numbers(snapshot_df),
        collect_sorted_numbers(table.read()),
    ) == ([1], [2])
    assert table.superseded() == [f"{table.path}/{table.commits()[0].folder}"]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    def reject_write(written_df):
        raise TableError(f"{written_df.count()} rows are too few")

    df = table.replace(make_df(spark, [(MONDAY, 1)], SCHEMA)).read()
    with pytest.raises(PySparkException):
        table.replace(df.withColumn("n", expr("n div 0")))
    with pytest.raises(TableError, match="0 rows"):
        table.replace(df.limit(0), check=reject_write)
    assert collect_sorted_numbers(table.read()) == [1]


def test_missing_table_or_schema_mismatch_raises(spark, table):
    with pytest.raises(TableError, match="no table"):
        table.require()
    with pytest.raises(TableError, match="takes"):
        table.create().append(
            make_df(spark, [(MONDAY, "1")], "day date, n string"), "text"
        )
    with pytest.raises(TableError, match="should be"):
        Table(spark, table.path, "n bigint").require()


def test_upsert_is_idempotent_and_rewrites_only_affected_ranges(spark, tmp_path):
    totals = UpsertTable(
        spark,
        tmp_path / "totals",
        SCHEMA,
        lambda df: df.groupBy("day").agg(F.sum("n").alias("n")),
        year("day"),
    )
    totals.upsert(
        make_df(
            spark, [(date.fromordinal(730_000 + n), 0) for n in range(2000)], SCHEMA
        ),
        "load",
    )
    initial_files = set(totals.read().inputFiles())
    for token in ["a", "b", "c", "c", "a"]:
        totals.upsert(make_df(spark, [(MONDAY, 1)], SCHEMA), token)
    assert (
        collect_rows(totals.written("c"))
        == collect_rows(totals.read().filter("n > 0"))
        == [(MONDAY, 3)]
    )
    assert initial_files < set(totals.read().inputFiles())
    assert len(totals.superseded()) == 2
    assert read_table(spark, totals.path).count() == 2001
    with pytest.raises(TableError, match="overwritten"):
        resolve_stream_path(spark, totals.path, tmp_path / "restart")


def test_read_rows_supports_tables_and_plain_parquet(spark, table, tmp_path):
    table.replace(make_df(spark, [(MONDAY, 1)], SCHEMA))
    for path in (
        table.path,
        add_parquet_file(tmp_path / "plain", [(MONDAY, 1)], SCHEMA),
    ):
        assert collect_rows(read_rows(spark, path, "n bigint")) == [(1,)]


@pytest.mark.parametrize("first_write", [Table.append, Table.replace])
def test_stream_reads_each_row_exactly_once_across_table_rewrites(
    spark, tmp_path, first_write
):
    def run_stream_and_collect() -> list[int]:
        writer = (
            FileSource(log.path)
            .stream(spark, SCHEMA, tmp_path / "restart")
            .writeStream.trigger(availableNow=True)
        )
        writer.start(
            str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "restart")
        ).awaitTermination()
        return collect_sorted_numbers(
            spark.read.schema(SCHEMA).parquet(str(tmp_path / "copy"))
        )

    log = Table(spark, tmp_path / "log", SCHEMA).create()
    assert run_stream_and_collect() == []
    first_write(log, make_df(spark, [(MONDAY, 1)], SCHEMA), "first")
    assert run_stream_and_collect() == [1]
    log.append(make_df(spark, [(MONDAY, 2)], SCHEMA), "second")
    log.replace(log.read())
    log.append(make_df(spark, [(MONDAY, 3)], SCHEMA), "third")
    assert run_stream_and_collect() == [1, 2, 3]


def test_progress_log_returns_latest_entry(spark, tmp_path):
    assert ProgressLog(spark, tmp_path).last() is None
    for number in range(11):
        ProgressLog(spark, tmp_path).add({"number": number})
    assert ProgressLog(spark, tmp_path).last() == {"number": 10}


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint_df(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints


def test_scratch_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_create_source_resolves_file_and_kafka_uris():
    assert create_source("hdfs:///topic") == FileSource("hdfs:///topic")
    assert create_source("kafka://a:1,b:2/x,y", LOW_LATENCY) == KafkaSource(
        "a:1,b:2", ("x", "y"), LOW_LATENCY
    )
    assert LOW_LATENCY.trigger == {"processingTime": "10 seconds"}


def test_from_kafka_maps_records_to_message_schemas(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = make_df(
        spark, [(None, "süd".encode(), "changes", 2, 7, NOON)], kafka_schema
    )
    assert collect_rows(from_kafka(kafka_df, schemas.CHANGE_MESSAGES)) == [
        (7, 2, "changes", None, "süd", NOON)
    ]
    assert collect_rows(from_kafka(kafka_df, schemas.TELEMETRY_MESSAGES)) == [
        (7, 2, None, "süd", NOON)
    ]
