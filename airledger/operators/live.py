"""Transformations for the live monitors. Most come in pairs: a per-batch step and a merge step."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from airledger.functions.instants import (
    HOUR,
    floor_div,
    to_micros,
    micros_between,
    period_number,
    period_start,
)
from airledger.functions.json_fields import (
    prevent_reevaluation,
    read_timestamp,
    with_parsed_json,
)
from airledger.functions.severity import MAX_ACCEPTABLE_AQI, UNHEALTHY_AQI_THRESHOLD
from airledger.operators.envelopes import INSERT
from airledger.operators.ordering import (
    SLICE,
    slice_skewed_keys,
    with_bounded_window_columns,
)
from airledger.operators.skew import salted_join
from airledger.schemas import DELIVERY_KEY, READING_FIELDS

RAISED, CLEARED = "raised", "cleared"
ARRIVAL_ORDER = ("created_at", *DELIVERY_KEY)
OBSERVATION_COLUMNS = (*DELIVERY_KEY, "created_at", "device_id", "event_timestamp")


def to_device_statuses(readings: DataFrame) -> DataFrame:
    """Convert each accepted message to a device status, using its arrival time as the first and last contact."""
    return readings.withColumns(
        {"first_heard_at": col("created_at"), "last_heard_at": col("created_at")}
    )


def merged_statuses(statuses: DataFrame) -> DataFrame:
    """Merge statuses per device, keeping the latest reading by event time and the first and last contact times."""
    measurement_columns = READING_FIELDS[1:-1]
    return (
        statuses.groupBy("device_id")
        .agg(
            F.max(
                struct("event_timestamp", *ARRIVAL_ORDER, *measurement_columns)
            ).alias("newest"),
            F.min("first_heard_at").alias("first_heard_at"),
            F.max("last_heard_at").alias("last_heard_at"),
        )
        .select("device_id", "newest.*", "first_heard_at", "last_heard_at")
    )


def aggregate_sliding_windows(
    readings: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Compute partial sliding-window aggregates, pre-aggregating readings into panes before expanding to windows."""
    if duration % slide:
        raise ValueError("a window must be a whole number of steps long")
    panes = readings.groupBy(
        "device_id", period_start("event_timestamp", slide).alias("pane")
    ).agg(
        count("*").alias("readings"),
        F.sum("aqi").alias("aqi_sum"),
        F.max("aqi").alias("max_aqi"),
    )
    window = F.window(
        "pane",
        f"{to_micros(duration)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    return panes.select("*", window).selectExpr(
        "* EXCEPT (pane, window)",
        "window.start AS window_start",
        "window.end AS window_end",
        "aqi_sum / readings AS avg_aqi",
    )


def merged_windows(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per device and window."""
    return totals.groupBy("device_id", "window_start", "window_end").agg(
        F.sum("readings").alias("readings"),
        F.sum("aqi_sum").alias("aqi_sum"),
        (F.sum("aqi_sum") / F.sum("readings")).alias("avg_aqi"),
        F.max("max_aqi").alias("max_aqi"),
    )


def build_partial_sessions(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate messages per device and `max_gap` time bucket, since these always belong to the same session."""
    return readings.groupBy("device_id", period_number("created_at", max_gap)).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("messages"),
        F.max("aqi").alias("max_aqi"),
    )


def merge_sessions(partial_sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each device's partial sessions that overlap or are at most `max_gap` apart.

    The number of partial sessions per device is bounded by the time span, not the message volume.
    """
    device_window = Window.partitionBy("device_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "is_break",
            micros_between(max_previous_end, "started_at") > to_micros(max_gap),
        )
        .withColumn("session", count_if("is_break").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.max("max_aqi").alias("max_aqi"),
        )
        .drop("session")
    )


def get_alert_signals(
    readings: DataFrame,
    raise_threshold: int = UNHEALTHY_AQI_THRESHOLD,
    clear_threshold: int = MAX_ACCEPTABLE_AQI,
) -> DataFrame:
    """Map readings to alert states, dropping those between the thresholds to prevent flapping (hysteresis)."""
    state = when(col("aqi") > raise_threshold, RAISED).when(
        col("aqi") <= clear_threshold, CLEARED
    )
    signals = readings.filter(state.isNotNull())
    return signals.select(
        *DELIVERY_KEY, "device_id", "created_at", "aqi", state.alias("alert_state")
    )


def detect_alert_transitions(signals: DataFrame) -> DataFrame:
    """Return the signals that change a device's alert state. The initial state is cleared."""
    with_previous_state = with_bounded_window_columns(
        slice_skewed_keys(
            signals, "device_id", ARRIVAL_ORDER, period_number("created_at", HOUR)
        ),
        ["device_id"],
        ARRIVAL_ORDER,
        lambda window: {
            "state_before": lag("alert_state", default=CLEARED).over(window)
        },
        before=1,
    )
    return with_previous_state.filter(col("alert_state") != col("state_before")).drop(
        SLICE, "state_before"
    )


def get_timestamped_messages(readings: DataFrame) -> DataFrame:
    """Return the accepted messages with a device timestamp, which is needed to match them to CDC inserts."""
    return readings.filter(isnotnull("device_time")).select(
        *OBSERVATION_COLUMNS, lit(False).alias("is_insert")
    )


def extract_captured_inserts(cdc_messages: DataFrame) -> DataFrame:
    """Extract the insert events from messages on the readings CDC topic."""
    schema = "struct<op: string, after: struct<device_id: string, timestamp: string>>"
    changes = prevent_reevaluation(
        with_parsed_json(cdc_messages, "message_value", schema),
        device_id=col("document.after.device_id"),
        event_timestamp=read_timestamp("document.after.timestamp"),
        is_insert=col("document.op") == INSERT,
    )
    return (
        changes.filter("is_insert").select(*OBSERVATION_COLUMNS, "is_insert").dropna()
    )


def compute_capture_latencies(
    observations: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Compute each message's latency to the next CDC insert with the same device and timestamp, if within `max_wait`.

    A matching insert falls in the message's `max_wait` time bucket or the next one. Each insert is
    therefore replicated to the preceding bucket, so a running minimum finds it without a many-to-many
    join. Resent messages with the same arrival time are deduplicated for this lookup.
    """
    is_insert = col("is_insert")
    period = period_number("created_at", max_wait)
    join_key = concat_ws(
        "/", unix_micros("created_at"), unix_micros("event_timestamp"), "device_id"
    )
    lookahead_window = Window.partitionBy(
        "device_id", "event_timestamp", "period"
    ).orderBy(desc("created_at"))
    next_insert_at = F.min(when(is_insert, col("created_at"))).over(lookahead_window)
    latencies = (
        observations.drop(*DELIVERY_KEY)
        .distinct()
        .withColumn(
            "period",
            explode(
                when(is_insert, array(period - 1, period)).otherwise(array(period))
            ),
        )
        .withColumn("wait", micros_between("created_at", next_insert_at))
        .filter(~is_insert & (col("wait") <= to_micros(max_wait)))
        .select(
            join_key.alias("moment"), floor_div(col("wait"), 1000).alias("latency_ms")
        )
    )
    messages = observations.filter(~is_insert).withColumn("moment", join_key)
    matched = salted_join(messages, latencies, "moment", struct(*DELIVERY_KEY), "left")
    return matched.select(*DELIVERY_KEY, "device_id", "event_timestamp", "latency_ms")
