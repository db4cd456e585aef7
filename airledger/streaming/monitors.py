"""Streaming monitors for the telemetry topic. Each monitor stores its output, `table`, under a single path.

Redeliveries are deduplicated in Spark's state store without a watermark, so late records are never dropped.
"""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airledger import schemas
from airledger.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from airledger.operators import live
from airledger.operators.messages import get_accepted_readings
from airledger.operators.ordering import last_per_key
from airledger.operators.sites import find_geofence_breaches
from airledger.schemas import DELIVERY_KEY, READING_FIELDS
from airledger.sources.tables import Table, UpsertTable
from airledger.sources.topics import Source
from airledger.streaming.batches import start_deduplicated_stream
from airledger.streaming.write_once import ExpiryPredicate, WriteOnceJob

DEVICE_BUCKETS = 8
ZERO_TOLERANCE = timedelta(0)


def _read_topic_stream(
    spark: SparkSession, source: Source, schema: str, checkpoint_path: str
) -> DataFrame:
    """Read a topic as a stream, repartitioning small backlogs so that parsing uses all cores."""
    stream_df = source.stream(spark, schema, checkpoint_path)
    is_small = source.is_small_backlog(spark, schema)
    return (
        stream_df.repartition(spark.sparkContext.defaultParallelism)
        if is_small
        else stream_df
    )


def _read_accepted_readings(
    spark: SparkSession, source: Source, checkpoint_path: str
) -> DataFrame:
    return get_accepted_readings(
        _read_topic_stream(spark, source, schemas.TELEMETRY_MESSAGES, checkpoint_path)
    )


class Monitor(ABC):
    """Base class for jobs that update a table from the accepted readings in each micro-batch."""

    table: Table
    # Deduplication key columns. Only the first row per key reaches `apply`.
    identity: tuple[str, ...] = DELIVERY_KEY

    def start(self, source: Source, checkpoint_path: str) -> StreamingQuery:
        """Start consuming the telemetry topic."""
        readings_df = self.relevant(
            _read_accepted_readings(self.table.spark, source, checkpoint_path)
        )
        return start_deduplicated_stream(
            readings_df, self.identity, self.apply, checkpoint_path, source.batching
        )

    def relevant(self, readings_df: DataFrame) -> DataFrame:
        """Select only the rows and columns the job needs, to keep the state store small."""
        return readings_df

    @abstractmethod
    def apply(self, readings_df: DataFrame, token: str) -> None:
        """Process a micro-batch. Must be idempotent per token."""


class DistinctReadings(Monitor):
    """Deduplicates readings, regardless of how far apart the duplicates arrive."""

    identity = READING_FIELDS

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            f"{schemas.READING_SCHEMA}, event_date date",
            partition_by="event_date",
        ).create()

    def relevant(self, readings_df: DataFrame) -> DataFrame:
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        return readings_df.select(*READING_FIELDS).withColumns(
            {c: col(c) + 0.0 for c in ("latitude", "longitude")}
        )

    def apply(self, readings_df: DataFrame, token: str) -> None:
        self.table.append(
            readings_df.withColumn("event_date", utc_date("event_timestamp")), token
        )


class DeviceStatus(Monitor):
    """Tracks each device's latest reading and its first-seen and last-seen times. Redeliveries have no effect."""

    identity = ()

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.READING_SCHEMA}, first_heard_at timestamp, last_heard_at timestamp, {schemas.ARRIVAL_SCHEMA}"
        bucket = pmod(F.hash("device_id"), lit(DEVICE_BUCKETS))
        self.table = UpsertTable(
            spark, path, schema, live.merged_statuses, bucket
        ).create()

    def apply(self, readings_df: DataFrame, token: str) -> None:
        self.table.upsert(live.to_device_statuses(readings_df), token)


class SlidingAqi(Monitor):
    """Aggregates AQI per device and sliding window, excluding stale and future-dated readings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
        max_age: timedelta = HOUR,
        max_clock_skew: timedelta = MINUTE,
    ):
        schema = (
            "device_id string, window_start timestamp, window_end timestamp, readings bigint, "
            "avg_aqi double, max_aqi int, aqi_sum bigint"
        )
        window_day = period_number("window_start", DAY)
        self.table = UpsertTable(
            spark, f"{path}/windows", schema, live.merged_windows, window_day
        ).create()
        self._length = length
        self._step = slide
        self._ages = (-to_micros(max_clock_skew), to_micros(max_age))

    def relevant(self, readings_df: DataFrame) -> DataFrame:
        is_on_time = micros_between("event_timestamp", "created_at").between(
            *self._ages
        )
        return readings_df.filter(isnotnull("aqi") & is_on_time).select(
            *DELIVERY_KEY, "device_id", "event_timestamp", "aqi"
        )

    def apply(self, readings_df: DataFrame, token: str) -> None:
        self.table.upsert(
            live.aggregate_sliding_windows(readings_df, self._length, self._step), token
        )


class GeofenceAlerts(Monitor):
    """Emits one alert per message located outside all of its device's sites. Templates are reloaded for each batch."""

    def __init__(self, spark: SparkSession, path: str, templates: str):
        fields = "device_id string, event_timestamp timestamp, latitude double, longitude double, overshoot_m double"
        self.table = Table(spark, path, f"{schemas.ARRIVAL_SCHEMA}, {fields}").create()
        self._templates = str(templates)

    def apply(self, readings_df: DataFrame, token: str) -> None:
        templates_df = readings_df.sparkSession.read.schema(
            schemas.DEVICE_TEMPLATES
        ).parquet(self._templates)
        self.table.append(find_geofence_breaches(readings_df, templates_df), token)


class DeviceSessions(WriteOnceJob):
    """Sessionizes each device's messages that arrive at most `max_gap` apart, appending each session once it closes."""

    arrival_column = "ended_at"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: timedelta = 15 * MINUTE,
        allowed_lateness: timedelta = ZERO_TOLERANCE,
    ):
        schema = "device_id string, started_at timestamp, ended_at timestamp, messages bigint, max_aqi int"
        super().__init__(
            Table(spark, f"{path}/sessions", schema),
            Table(spark, f"{path}/pending", schema),
            allowed_lateness,
        )
        self._max_gap = max_gap

    def run(self, source: Source, checkpoint_path: str, final: bool = False) -> None:
        """Consume the telemetry topic. If `final` is set, also flush sessions still open at the end of the input."""
        readings_df = _read_accepted_readings(
            self.table.spark, source, checkpoint_path
        ).select(*live.ARRIVAL_ORDER, "device_id", "aqi")
        self._follow(readings_df, DELIVERY_KEY, checkpoint_path, source.batching, final)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        super().apply(live.build_partial_sessions(batch_df, self._max_gap), token)

    def _settle(
        self, pending_df: DataFrame, is_expired: ExpiryPredicate
    ) -> tuple[DataFrame, DataFrame]:
        sessions_df = live.merge_sessions(pending_df, self._max_gap)
        is_closed = is_expired("ended_at", self._max_gap)
        return sessions_df.filter(is_closed), sessions_df.filter(~is_closed)


class SeverityAlerts(WriteOnceJob):
    """Raises an alert when a device's AQI becomes unhealthy and clears it when the AQI is acceptable again.

    While a device's alert is active, its latest signal stays pending (`is_reminder`) to carry the state forward.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness: timedelta = ZERO_TOLERANCE,
    ):
        signal_schema = (
            f"{schemas.ARRIVAL_SCHEMA}, device_id string, aqi int, alert_state string"
        )
        pending_table = Table(
            spark, f"{path}/pending", f"{signal_schema}, is_reminder boolean"
        )
        super().__init__(
            Table(spark, f"{path}/alerts", signal_schema),
            pending_table,
            allowed_lateness,
        )

    def run(self, source: Source, checkpoint_path: str, final: bool = False) -> None:
        """Consume the telemetry topic. If `final` is set, flush the remaining signals without waiting for late data."""
        signals_df = live.get_alert_signals(
            _read_accepted_readings(self.table.spark, source, checkpoint_path)
        )
        self._follow(
            signals_df.withColumn("is_reminder", lit(False)),
            DELIVERY_KEY,
            checkpoint_path,
            source.batching,
            final,
        )

    def _settle(
        self, pending_df: DataFrame, is_expired: ExpiryPredicate
    ) -> tuple[DataFrame, DataFrame]:
        is_carried_over = col("is_reminder")
        is_ready = is_carried_over | is_expired("created_at", -timedelta.resolution)
        min_arrival_micros = (
            pending_df.agg(unix_micros(F.min("created_at"))).first()[0] or 0
        )
        arrival_time = when(
            is_carried_over, timestamp_micros(lit(min_arrival_micros - 1))
        ).otherwise(col("created_at"))
        signals_df = pending_df.filter(is_ready).withColumn("created_at", arrival_time)
        active_alerts_df = last_per_key(
            signals_df, ["device_id"], live.ARRIVAL_ORDER
        ).filter(col("alert_state") == live.RAISED)
        remaining_df = pending_df.filter(~is_ready).unionByName(
            active_alerts_df.withColumn("is_reminder", lit(True))
        )
        return (
            live.detect_alert_transitions(signals_df).filter(~is_carried_over),
            remaining_df,
        )


class CaptureLatency(WriteOnceJob):
    """Measures how long each message from `since` onward takes to appear as an insert on the CDC topic.

    A message stays pending until `max_wait` has elapsed, so a null latency always means that no insert arrived in time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        since: datetime,
        max_wait: timedelta = 10 * MINUTE,
        allowed_lateness: timedelta = ZERO_TOLERANCE,
    ):
        reading_key_schema = "device_id string, event_timestamp timestamp"
        latency_table = Table(
            spark,
            f"{path}/latencies",
            f"{schemas.KAFKA_POSITION_SCHEMA}, {reading_key_schema}, latency_ms bigint",
        )
        pending_table = Table(
            spark,
            f"{path}/pending",
            f"{schemas.ARRIVAL_SCHEMA}, {reading_key_schema}, is_insert boolean",
        )
        super().__init__(latency_table, pending_table, allowed_lateness)
        self._since, self._max_wait = since, max_wait

    def run(
        self,
        telemetry_source: Source,
        cdc_source: Source,
        checkpoint_path: str,
        final: bool = False,
    ) -> None:
        """Consume both topics as one stream on the telemetry trigger. If `final` is set, flush all pending messages."""
        spark = self.table.spark
        is_in_range = col("created_at") >= timestamp_literal(self._since)
        telemetry_df = _read_topic_stream(
            spark, telemetry_source, schemas.TELEMETRY_MESSAGES, checkpoint_path
        ).filter(is_in_range)
        changes_df = _read_topic_stream(
            spark, cdc_source, schemas.CHANGE_MESSAGES, checkpoint_path
        ).filter(is_in_range)
        inserts_df = live.extract_captured_inserts(
            changes_df.filter(col("topic") == schemas.READINGS_TOPIC)
        )
        events_df = live.get_timestamped_messages(
            get_accepted_readings(telemetry_df)
        ).unionByName(inserts_df)
        self._follow(
            events_df,
            ("is_insert", *DELIVERY_KEY),
            checkpoint_path,
            telemetry_source.batching,
            final,
        )

    def _settle(
        self, pending_df: DataFrame, is_expired: ExpiryPredicate
    ) -> tuple[DataFrame, DataFrame]:
        is_past_deadline = is_expired("created_at", self._max_wait)
        latencies_df = live.compute_capture_latencies(
            pending_df.filter(is_past_deadline | col("is_insert")), self._max_wait
        )
        return latencies_df, pending_df.filter(~is_past_deadline)
