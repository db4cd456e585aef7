"""Telemetry topic queries: ingestion, quarantine, backup, and detection of missing or duplicate readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import cleanup, messages, quality
from airledger.plans import backups
from airledger.queries import common, timeline
from airledger.schemas import DELIVERY_KEY, READING_FIELDS
from airledger.sources.backup import HOUR_PARTITION_COLUMNS, read_backup
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.scratch import new_scratch_path
from airledger.sources.tables import replace_table
from airledger.streaming import ingestion


def _write_backup(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = new_scratch_path(spark, "backup")
    source = common.create_stream_source(data_dir, "telemetry_messages")
    ingestion.start_backup(
        spark, source, f"{scratch_dir}/lines", f"{scratch_dir}/restart"
    ).awaitTermination()
    return f"{scratch_dir}/lines"


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry topic into a new operational table, and return the table."""
    scratch_dir = new_scratch_path(spark, "ingest")
    table = ingestion.operational_table(spark, f"{scratch_dir}/readings").create()
    source = common.create_stream_source(data_dir, "telemetry_messages")
    ingestion.start_ingest(
        spark, source, table.path, f"{scratch_dir}/quarantine", f"{scratch_dir}/restart"
    ).awaitTermination()
    return table.read().select("id", *DELIVERY_KEY, *READING_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that fail validation to the quarantine table with their rejection reason."""
    rejected_df = messages.get_rejected_messages(
        repartition_small_scan(common.messages(spark, data_dir))
    )
    return (
        ingestion.quarantine_table(spark, new_scratch_path(spark, "quarantine"))
        .replace(rejected_df)
        .read()
    )


def salvage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined messages, and stage the readings that are valid once invalid optional fields are nulled."""
    return replace_table(
        messages.salvaged(quarantine_messages(spark, data_dir)),
        new_scratch_path(spark, "salvaged"),
    )


def backup_telemetry_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry topic into text files partitioned by hour, and read them back."""
    return read_backup(spark, _write_backup(spark, data_dir)).select(
        *HOUR_PARTITION_COLUMNS, "line"
    )


def telemetry_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the telemetry topic to the operational table, quarantine and backup, and reconcile hourly counts."""
    scratch_dir = new_scratch_path(spark, "fanout")
    table = ingestion.operational_table(spark, f"{scratch_dir}/readings").create()
    sink_paths = table.path, f"{scratch_dir}/quarantine", f"{scratch_dir}/backup"
    ingestion.run_fanout(
        spark,
        common.create_stream_source(data_dir, "telemetry_messages"),
        *sink_paths,
        f"{scratch_dir}/restart",
    )
    return ingestion.reconcile_hourly_counts(
        common.messages(spark, data_dir), *sink_paths
    )


def backup_restore_range(
    spark: SparkSession,
    data_dir: str,
    since: datetime = timeline.RESTORE_SINCE,
    until: datetime = timeline.RESTORE_UNTIL,
) -> DataFrame:
    """Back up the telemetry topic, then restore readings from a range of hourly partitions."""
    return backups.restore(
        spark,
        _write_backup(spark, data_dir),
        since,
        until,
        new_scratch_path(spark, "restored"),
    )


def backup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the telemetry topic, compact the files into a daily archive, and return its manifest."""
    return backups.build_archive_manifest(
        backups.compact(
            spark, _write_backup(spark, data_dir), new_scratch_path(spark, "archive")
        )
    )


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid telemetry readings that are missing from the operational table."""
    missing_df = messages.find_missing_readings(
        repartition_small_scan(common.messages(spark, data_dir)),
        common.readings(spark, data_dir),
    )
    return replace_table(missing_df, new_scratch_path(spark, "backfill"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and future-dated readings per device and day."""
    return messages.summarize_arrival_delays(
        repartition_small_scan(common.messages(spark, data_dir))
    )


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's daily clock offset, and flag clocks that are ahead, behind or reset."""
    return messages.estimate_clock_offsets(
        repartition_small_scan(common.messages(spark, data_dir))
    )


def message_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in telemetry messages, and flag drift from the operational table's schema."""
    return quality.detect_message_drift(
        repartition_small_scan(common.messages(spark, data_dir))
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in the operational table caused by redeliveries and resends."""
    return cleanup.find_duplicate_readings(common.readings(spark, data_dir))


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of device IDs to their canonical form to avoid overcounting devices."""
    return cleanup.find_device_id_variants(common.readings(spark, data_dir))
