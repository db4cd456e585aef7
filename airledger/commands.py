"""CLI commands. Each public function defines a subcommand, and its parameters become the options."""

import inspect
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.plans import (
    backups,
    capture,
    dashboard,
    layers,
    migration,
    replication,
    sync,
)
from airledger.plans.lake import Lake
from airledger.queries.catalog import QUERIES
from airledger.sources.tables import open_table, read_rows, read_table, replace_table
from airledger.sources.topics import Source
from airledger.streaming import ingestion, landing, monitors
from airledger.streaming.layers import (
    FinalizedDailyStatistics,
    CurrentState,
    start_medallion,
)
from airledger.streaming.write_once import WriteOnceJob

# Streaming jobs that need only a source and a target path.
MONITORS = {
    "distinct-readings": monitors.DistinctReadings,
    "device-status": monitors.DeviceStatus,
    "sliding-aqi": monitors.SlidingAqi,
    "device-sessions": monitors.DeviceSessions,
    "severity-alerts": monitors.SeverityAlerts,
    "current-state": CurrentState,
    "closed-days": FinalizedDailyStatistics,
}
# Allowed values, keyed by option name.
CHOICES = {"kind": list(MONITORS), "name": list(QUERIES)}


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


def create_table(spark: SparkSession, target: str) -> None:
    """Create the empty operational table. Ingestion does not create it automatically."""
    ingestion.operational_table(spark, target).create()


def ingest(
    spark: SparkSession, source: Source, target: str, quarantine: str, restart: str
) -> None:
    """Stream device messages into the operational table and quarantine rejected messages."""
    ingestion.start_ingest(
        spark, source, target, quarantine, restart
    ).awaitTermination()


def back_up(spark: SparkSession, source: Source, backup: str, restart: str) -> None:
    """Stream device messages into text files partitioned by hour."""
    ingestion.start_backup(spark, source, backup, restart).awaitTermination()


def fan_out(
    spark: SparkSession,
    source: Source,
    target: str,
    quarantine: str,
    backup: str,
    restart: str,
) -> None:
    """Stream the device topic to the operational table, the quarantine and the hourly backup."""
    ingestion.run_fanout(spark, source, target, quarantine, backup, restart)


def restore(
    spark: SparkSession, backup: str, since: datetime, until: datetime, target: str
) -> None:
    """Restore readings from the backup for a range of hours."""
    print(
        f"restored {backups.restore(spark, backup, since, until, target).count()} readings"
    )


def archive(
    spark: SparkSession, backup: str, target: str, since: datetime | None = None
) -> None:
    """Compact the hourly backup into a daily Parquet archive, optionally starting from a given day."""
    print(
        f"the archive holds {backups.compact(spark, backup, target, since).count()} lines"
    )


def snapshot(
    spark: SparkSession,
    dump: str,
    topic: str,
    captured_at: datetime,
    partitions: int = capture.TOPIC_PARTITIONS,
) -> None:
    """Publish each row of an operational table dump as a CDC snapshot record."""
    readings = read_rows(spark, dump, schemas.SENSOR_READINGS)
    capture.publish_snapshot(
        readings, capture.change_topic(spark, topic), captured_at, partitions
    )


def capture_changes(
    spark: SparkSession,
    old: str,
    new: str,
    topic: str,
    captured_at: datetime,
    partitions: int = capture.TOPIC_PARTITIONS,
) -> None:
    """Publish the inserts, updates and deletes between two dumps of the operational table."""
    dumps = (read_rows(spark, path, schemas.SENSOR_READINGS) for path in (old, new))
    changes = capture.publish_differences(
        *dumps, capture.change_topic(spark, topic), captured_at, partitions
    )
    _show(changes.groupBy("op").count())


def land(
    spark: SparkSession, source: Source, raw: str, routes: dict[str, str], restart: str
) -> None:
    """Stream CDC topics into landing tables in the raw layer. Specify routes as topic:table,topic:table."""
    landing.start_landing(spark, source, raw, routes, restart).awaitTermination()


def build(lake: Lake) -> None:
    """Rebuild bronze, silver and gold from the landing table, and run the data quality tests."""
    _show(layers.build(lake).orderBy("build_order"))


def catch_up(lake: Lake) -> None:
    """Incrementally update bronze, silver and gold with records landed since the last run."""
    layers.catch_up(lake)


def check(lake: Lake, failing_rows: str | None = None) -> None:
    """Run data quality tests on the stored layers, optionally save failing rows, and exit with 1 on any failure."""
    report = layers.run_tests(lake)
    _show(report)
    if failing_rows:
        layers.store_failing_rows(lake.layers(), failing_rows)
    if not report.filter("failures > 0").isEmpty():
        raise SystemExit(1)


def stream_layers(source: Source, lake: Lake, restart: str) -> None:
    """Keep landing, bronze, silver and gold up to date from the CDC topic."""
    start_medallion(source, lake, restart).awaitTermination()


def migrate(spark: SparkSession, source: Source, root: str) -> None:
    """Process available device messages end to end, through the operational table and CDC to gold."""
    _show(migration.telemetry_to_gold(spark, source, root).test_report.read())


def replicate(
    spark: SparkSession, dump: str, dumped_at: datetime, landed: str, target: str
) -> None:
    """Replicate the operational table: load an initial dump, then merge later changes in daily batches."""
    replica = replication.Replica(spark, target)
    replica.load(read_rows(spark, dump, schemas.SENSOR_READINGS))
    replica.merge_daily(read_rows(spark, landed, schemas.LANDING), dumped_at)


def reconcile(
    spark: SparkSession,
    dump: str,
    dumped_at: datetime,
    landed: str,
    topic: str,
    target: str,
) -> None:
    """Reconcile a dump with the replicated state, write mismatched readings and print counts by status."""
    _, counts = replication.verify_migration(
        read_rows(spark, dump, schemas.SENSOR_READINGS),
        dumped_at,
        read_rows(spark, landed, schemas.LANDING),
        read_rows(spark, topic, schemas.CHANGE_MESSAGES),
        target,
    )
    print(counts)


def compact_log(
    spark: SparkSession, landed: str, cutoff: datetime, target: str
) -> None:
    """Write a compacted landing table, dropping duplicate deliveries and superseded pre-cutoff changes."""
    replication.write_compacted(
        read_rows(spark, landed, schemas.LANDING), target, cutoff
    )


def fold(spark: SparkSession, table: str) -> None:
    """Compact a table's small commits into one. Use only between runs of the job that writes the table."""
    print(f"folded {open_table(spark, table).fold()} commits")


def refresh_dashboard(lake: Lake, serving: str, as_of: datetime | None = None) -> None:
    """Overwrite the serving table for each dashboard panel as of the given time (default: now)."""
    _show(dashboard.refresh(lake, as_of or datetime.now(UTC), serving)["key_figures"])


def sync_recent(
    lake: Lake,
    store: str,
    as_of: datetime | None = None,
    lookback: timedelta = sync.LOOKBACK,
) -> None:
    """Sync silver readings within the lookback window to the time-series store."""
    as_of = as_of or datetime.now(UTC)
    print(
        sync.sync_recent(
            lake.silver_since(as_of - lookback),
            sync.get_record_store(lake.spark, store),
            as_of,
            lookback,
        )
    )


def sync_new(lake: Lake, store: str, until: datetime) -> None:
    """Sync silver readings that arrived since the last run. Silver must be complete up to `until`."""
    print(sync.IncrementalSync(lake.spark, store).run(lake.silver.read(), until))


def sync_missed(lake: Lake, store: str, since: datetime, until: datetime) -> None:
    """Backfill points in a time range that sync-recent missed due to late arrival or a failed run."""
    record_store = sync.get_record_store(lake.spark, store)
    print(
        sync.sync_missed(
            lake.silver_since(since), record_store.read(), record_store, since, until
        )
    )


def sync_history(lake: Lake, store: str) -> None:
    """Overwrite the time-series store with all silver readings, in time-ordered batches."""
    print(
        f"wrote {sync.backfill(lake.silver.read(), sync.get_record_store(lake.spark, store)).count()} batches"
    )


def monitor(
    spark: SparkSession,
    kind: str,
    source: Source,
    target: str,
    restart: str,
    final: bool = False,
) -> None:
    """Run a streaming job. current-state reads the CDC topic, closed-days a landing table, the rest device messages."""
    job = MONITORS[kind](spark, target)
    if isinstance(job, WriteOnceJob):
        job.run(source, restart, final)
    elif isinstance(job, FinalizedDailyStatistics):
        job.run(source, restart)
    else:
        job.start(source, restart).awaitTermination()


def watch_fences(
    spark: SparkSession, source: Source, templates: str, target: str, restart: str
) -> None:
    """Emit a geofence alert for each device message sent from outside its site's radius."""
    monitors.GeofenceAlerts(spark, target, templates).start(
        source, restart
    ).awaitTermination()


def watch_latency(
    spark: SparkSession,
    source: Source,
    changes: Source,
    since: datetime,
    target: str,
    restart: str,
    final: bool = False,
) -> None:
    """Measure how long each device message takes to appear on the CDC topic."""
    monitors.CaptureLatency(spark, target, since).run(source, changes, restart, final)


def query(spark: SparkSession, name: str, data: str, target: str | None = None) -> None:
    """Run a query on a directory of input tables and show the first rows, optionally saving the result."""
    result = QUERIES[name](spark, data)
    _show(replace_table(result, target) if target else result)


def list_queries() -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query_fn)}")


def show(spark: SparkSession, table: str) -> None:
    """Show the first rows of a stored table."""
    _show(read_table(spark, table))
