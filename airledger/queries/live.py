"""Queries that run each streaming monitor over its entire topic, starting from empty state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.queries import common, timeline
from airledger.schemas import DELIVERY_KEY, READING_FIELDS
from airledger.sources.inputs import input_path
from airledger.sources.scratch import new_scratch_path
from airledger.streaming import monitors
from airledger.streaming.layers import CurrentState


def _run_monitor(monitor: monitors.Monitor, data_dir: str) -> DataFrame:
    source = common.create_stream_source(data_dir, "telemetry_messages")
    monitor.start(
        source, new_scratch_path(monitor.table.spark, "restart")
    ).awaitTermination()
    return monitor.table.read()


def _run_and_finalize(
    job: monitors.DeviceSessions | monitors.SeverityAlerts, data_dir: str
) -> DataFrame:
    job.run(
        common.create_stream_source(data_dir, "telemetry_messages"),
        new_scratch_path(job.table.spark, "restart"),
        final=True,
    )
    return job.table.read()


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate telemetry readings, dropping redeliveries and resends."""
    monitor = monitors.DistinctReadings(spark, new_scratch_path(spark, "distinct"))
    return _run_monitor(monitor, data_dir).select(*READING_FIELDS)


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest reading with its first-seen and last-seen timestamps."""
    status_df = _run_monitor(
        monitors.DeviceStatus(spark, new_scratch_path(spark, "status")), data_dir
    )
    return status_df.select(*READING_FIELDS, "first_heard_at", "last_heard_at")


def stream_sliding_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AQI per device over one-hour windows that slide every 15 minutes."""
    return _run_monitor(
        monitors.SlidingAqi(spark, new_scratch_path(spark, "sliding")), data_dir
    ).drop("aqi_sum")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages into the periods when each device was online."""
    return _run_and_finalize(
        monitors.DeviceSessions(spark, new_scratch_path(spark, "sessions")), data_dir
    )


def stream_severity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that raised or cleared a device's AQI alert."""
    alerts_df = _run_and_finalize(
        monitors.SeverityAlerts(spark, new_scratch_path(spark, "alerts")), data_dir
    )
    return alerts_df.select(
        *DELIVERY_KEY, "device_id", "created_at", "aqi", "alert_state"
    )


def stream_geofence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages sent from outside the geofence around their device's site."""
    monitor = monitors.GeofenceAlerts(
        spark,
        new_scratch_path(spark, "geofence"),
        input_path(data_dir, "device_templates"),
    )
    return _run_monitor(monitor, data_dir).drop("created_at")


def stream_capture_latency(
    spark: SparkSession,
    data_dir: str,
    since: datetime = timeline.CHANGE_TOPIC_START_TIME,
) -> DataFrame:
    """Return the CDC latency of each telemetry message, or null if it is not captured within ten minutes."""
    job = monitors.CaptureLatency(spark, new_scratch_path(spark, "latency"), since)
    sources = common.create_stream_source(
        data_dir, "telemetry_messages"
    ), common.create_stream_source(data_dir, "change_messages")
    job.run(*sources, new_scratch_path(spark, "restart"), final=True)
    return job.table.read()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each reading on the CDC topic, keeping deletes as soft-deleted rows."""
    job = CurrentState(spark, new_scratch_path(spark, "current-state"))
    job.start(
        common.create_stream_source(data_dir, "change_messages"),
        new_scratch_path(spark, "restart"),
    ).awaitTermination()
    return job.table.read()
