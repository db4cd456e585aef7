"""Sync silver readings to a time-series store."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.functions.instants import (
    DAY,
    MINUTE,
    as_utc,
    epoch_micros,
    timestamp_literal,
    period_number,
)
from airledger.operators import measures
from airledger.operators.dashboard import filter_recent_readings
from airledger.operators.ordering import last_per_key
from airledger.sources.files import ProgressLog
from airledger.sources.scratch import checkpoint_df
from airledger.sources.tables import Table, UpsertTable

LOOKBACK = 5 * MINUTE

# Opens a connection to an external store and returns a function that sends one batch of records.
ConnectionFactory = Callable[[], Callable[[list[dict]], None]]


@dataclass(frozen=True)
class SyncReport:
    """The number of records sent by a sync run."""

    records: int

    def __str__(self) -> str:
        return f"sent {self.records} records" if self.records else "no data"


def get_record_store(spark: SparkSession, path: str) -> Table:
    """Get or create the table that represents the time-series store, holding records and their batch numbers."""
    return Table(spark, path, f"{schemas.MEASURE_RECORDS}, batch_no bigint").create()


def _send_once(
    readings: DataFrame, store: Table, token: str, connect: ConnectionFactory | None
) -> SyncReport:
    points = checkpoint_df(measures.points(readings))
    if points.isEmpty():
        return SyncReport(0)
    store.append(measures.batch_within_partitions(points), token)
    if connect:
        forward_records(store.written(token), connect)
    return SyncReport(store.written(token).count())


def sync_recent(
    silver: DataFrame,
    store: Table,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    connect: ConnectionFactory | None = None,
) -> SyncReport:
    """Store readings in the `lookback` window before `as_of`, once per `as_of`, and forward them if `connect` is set.

    A failed write fails the run, and a retry forwards the same records again.
    """
    token = f"recent-{epoch_micros(as_of - lookback)}-{epoch_micros(as_of)}"
    return _send_once(
        filter_recent_readings(silver, as_of, lookback), store, token, connect
    )


def sync_missed(
    silver: DataFrame,
    synced_records: DataFrame,
    store: Table,
    since: datetime,
    until: datetime,
) -> SyncReport:
    """Send the points in [since, until) that are missing from `synced_records`.

    If `synced_records` is read from `store`, a rerun sends only points that arrived since the previous run.
    """
    return _send_once(
        measures.find_unsynced_readings(silver, synced_records, since, until),
        store,
        f"missed-{uuid4().hex}",
        None,
    )


def backfill(silver: DataFrame, store: Table) -> DataFrame:
    """Overwrite the store with the full history in time-ordered batches, and return the batch manifest."""
    return measures.build_batch_manifest(
        store.replace(measures.batch_in_global_order(silver), "backfill").read()
    )


def forward_records(records: DataFrame, connect: ConnectionFactory) -> None:
    """Send batched records from the executors to an external store.

    Batch numbers are only unique within a run, so the records should come from a single record store
    commit. Each task calls `connect` once, then sends one batch at a time, each sorted by ascending time.
    Any error fails the run. A retried task resends its batches, so the store must tolerate duplicates.
    """

    def send_partition(rows: Iterator[Row]) -> None:
        send_batch = connect()
        for _, batch in groupby(rows, lambda row: row.batch_no):
            send_batch([row.record.asDict(recursive=True) for row in batch])

    record = struct(*(name for name in records.columns if name != "batch_no")).alias(
        "record"
    )
    sorted_records = records.repartition("batch_no").sortWithinPartitions(
        "batch_no", col("record_time").cast("bigint")
    )
    sorted_records.select("batch_no", record).foreachPartition(send_partition)


class IncrementalSync:
    """Incremental sync using an arrival-time high-water mark. Picks up late readings and deduplicates points.

    If `connect` is set, each run also forwards its points to an external store before advancing the high-water mark.
    """

    def __init__(
        self, spark: SparkSession, path: str, connect: ConnectionFactory | None = None
    ):
        self._connect = connect
        schema = f"{schemas.MEASURE_RECORDS}, {schemas.ROW_IMAGE_SCHEMA}, kafka_ingest_at timestamp, event_id bigint, run_no int"
        event_day = period_number("event_timestamp", DAY)
        self.store = UpsertTable(
            spark, f"{path}/records", schema, self._winning_records, event_day
        ).create()
        self.marks = ProgressLog(spark, f"{path}/marks")

    def _winning_records(self, df: DataFrame) -> DataFrame:
        """Deduplicate by point key. The large record columns are built afterwards to keep them out of the shuffle."""
        readings = df.select(*measures.POINT_KEY, *measures.PRECEDENCE_ORDER, "run_no")
        return measures.with_record_columns(
            last_per_key(readings, measures.POINT_KEY, measures.PRECEDENCE_ORDER)
        )

    def run(self, silver: DataFrame, until: datetime) -> SyncReport:
        """Upsert the readings that arrived in (high-water mark, `until`], then advance the mark to `until`."""
        until = as_utc(until)
        pending = silver.filter(
            isnotnull("event_timestamp")
            & (col("kafka_ingest_at") <= timestamp_literal(until))
        )
        run_no = 1
        if last_run := self.marks.last():
            high_water_mark = datetime.fromisoformat(last_run["mark"])
            if until <= high_water_mark:
                return SyncReport(0)
            pending = pending.filter(
                col("kafka_ingest_at") > timestamp_literal(high_water_mark)
            )
            run_no = last_run["run_no"] + 1
        record_count = (
            0
            if pending.isEmpty()
            else self._send(pending, run_no, f"run-{run_no}-{epoch_micros(until)}")
        )
        self.marks.add(
            {"run_no": run_no, "mark": until.isoformat(), "records": record_count}
        )
        return SyncReport(record_count)

    def _send(self, readings: DataFrame, run_no: int, token: str) -> int:
        points = readings.withColumns(
            {"event_timestamp": measures.truncated_event_time(), "run_no": lit(run_no)}
        )
        self.store.upsert(measures.with_record_columns(points), token)
        upserted_records = self.store.written(token).filter(col("run_no") == run_no)
        if self._connect:
            batches = measures.batch_within_partitions(upserted_records)
            forward_records(
                batches.select(
                    *StructType.fromDDL(schemas.MEASURE_RECORDS).names, "batch_no"
                ),
                self._connect,
            )
        return upserted_records.count()
