"""Parse device messages and validate them against the operational table's constraints."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from airledger.functions.instants import (
    DAY,
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_date,
)
from airledger.functions.json_fields import (
    prevent_reevaluation,
    has_value,
    read_number,
    read_timestamp,
    with_parsed_json,
)
from airledger.operators.ordering import first_per_key
from airledger.schemas import (
    DELIVERY_KEY,
    MAX_DEVICE_ID_LENGTH,
    READING_FIELDS,
    TEMPERATURE_TYPE,
)

MESSAGE_SCHEMA = (
    "struct<device_id: string, latitude: double, longitude: double, aqi: int, "
    "temperature: variant, timestamp: string>"
)
# Device clocks reset to the epoch after a power loss. No real reading predates this cutoff.
CLOCK_RESET_CUTOFF = datetime(2000, 1, 1, tzinfo=UTC)


def first_violated_constraint(has_temperature: Column) -> Column:
    """Return the first operational table constraint that a row violates, or null.

    Expects `temperature` to be already cast to the table's type, so a value that overflowed is null.
    """
    return (
        when(
            expr("device_id IS NULL OR latitude IS NULL OR longitude IS NULL"),
            "missing_field",
        )
        .when(length("device_id") > MAX_DEVICE_ID_LENGTH, "device_id_too_long")
        .when(has_temperature & isnull("temperature"), "temperature_overflow")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed reading fields and a rejection `reason`, which is null for valid messages.

    `device_time` is the timestamp in the payload; `event_timestamp` falls back to the arrival time.
    """
    fields = {
        "device_id": col("document.device_id"),
        "latitude": col("document.latitude"),
        "longitude": col("document.longitude"),
        "aqi": col("document.aqi"),
        "temperature": read_number("document.temperature", TEMPERATURE_TYPE),
        "device_time": read_timestamp("document.timestamp"),
    }
    has_temperature = has_value("document.temperature")
    has_unreadable_field = (
        (isnull("latitude") & has_value("misfit.latitude"))
        | (isnull("longitude") & has_value("misfit.longitude"))
        | (isnull("aqi") & has_value("misfit.aqi"))
        | (
            isnull("temperature")
            & has_temperature
            & read_number("document.temperature").isNull()
        )
        | (isnull("device_time") & isnotnull("document.timestamp"))
    )
    reason = (
        when(isnull("message_value"), "no_value")
        .when(isnull("document"), "malformed")
        .when(has_unreadable_field, "unreadable_field")
        .otherwise(first_violated_constraint(has_temperature))
    )
    parsed = with_parsed_json(messages, "message_value", MESSAGE_SCHEMA).withColumns(
        fields
    )
    return prevent_reevaluation(parsed, *fields, reason=reason).select(
        *messages.columns,
        *fields,
        coalesce("device_time", "created_at").alias("event_timestamp"),
        "reason",
    )


def get_accepted_readings(messages: DataFrame) -> DataFrame:
    """Return readings from valid messages with their delivery key. Redeliveries are not deduplicated."""
    accepted = validate_messages(messages).filter(isnull("reason"))
    return accepted.select(*DELIVERY_KEY, "created_at", *READING_FIELDS, "device_time")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original payload and rejection reason."""
    rejected = validate_messages(messages).filter(isnotnull("reason"))
    return rejected.select(*DELIVERY_KEY, "created_at", "reason", "message_value")


def salvaged(quarantine: DataFrame) -> DataFrame:
    """Recover readings from rejected messages where only optional fields are invalid, leaving those fields null.

    `reason` holds the rejection reason. An unparseable timestamp falls back to the arrival time.
    """
    readings = validate_messages(quarantine.drop("reason"))
    satisfies_constraints = first_violated_constraint(
        has_temperature=lit(False)
    ).isNull()
    return readings.filter(satisfies_constraints).select(
        *DELIVERY_KEY, *READING_FIELDS, "reason"
    )


def find_missing_readings(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the earliest accepted reading for each device and device time missing from `readings`."""
    point_key = ["device_id", "event_timestamp"]
    timestamped = (
        get_accepted_readings(messages)
        .filter(isnotnull("device_time"))
        .drop("device_time")
    )
    earliest = first_per_key(timestamped, point_key, ["created_at", *DELIVERY_KEY])
    return earliest.join(
        readings.select(*point_key).distinct(), point_key, "left_anti"
    ).select(*READING_FIELDS, *DELIVERY_KEY)


def summarize_arrival_delays(
    messages: DataFrame,
    clock_tolerance: timedelta = MINUTE,
    sync_lookback: timedelta = 5 * MINUTE,
    dashboard_window: timedelta = DAY,
) -> DataFrame:
    """Count readings that are ahead, on time, late or very late, per device and arrival date.

    Late readings fall outside the sync lookback; very late ones also fall outside the dashboard window.
    """
    delay = col("delay")
    tolerance_us = to_micros(clock_tolerance)
    lookback_us = to_micros(sync_lookback)
    window_us = to_micros(dashboard_window)
    return (
        get_accepted_readings(messages)
        .select(
            *DELIVERY_KEY,
            "device_id",
            utc_date("created_at").alias("arrival_date"),
            micros_between("device_time", "created_at").alias("delay"),
        )
        .distinct()
        .groupBy("device_id", "arrival_date")
        .agg(
            count("*").alias("messages"),
            count_if(delay.isNull()).alias("untimed"),
            count_if(delay < -tolerance_us).alias("ahead"),
            count_if(delay.between(-tolerance_us, lookback_us)).alias("on_time"),
            count_if((delay > lookback_us) & (delay <= window_us)).alias("late"),
            count_if(delay > window_us).alias("very_late"),
        )
    )


def estimate_clock_offsets(
    messages: DataFrame,
    clock_tolerance: timedelta = MINUTE,
    max_transport_delay: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Estimate and classify how far each device's clock is ahead of the topic's, per arrival date.

    Transport only adds delay, so the day's lowest-latency message gives the best estimate. A clock that is
    `behind` is indistinguishable from a device that only uploaded old readings that day. The status is `reset`
    only if every device time predates the cutoff; `reset_messages` also reveals resets lasting part of the day.
    """
    offset_us = F.max(micros_between("created_at", "device_time"))
    clock_status = (
        when(F.max("device_time") < timestamp_literal(CLOCK_RESET_CUTOFF), "reset")
        .when(offset_us > to_micros(clock_tolerance), "ahead")
        .when(offset_us < -to_micros(max_transport_delay), "behind")
        .otherwise("right")
    )
    return (
        get_accepted_readings(messages)
        .filter(isnotnull("device_time"))
        .groupBy("device_id", utc_date("created_at").alias("arrival_date"))
        .agg(
            (offset_us / 1e6).alias("offset_seconds"),
            clock_status.alias("clock"),
            count_if(col("device_time") < timestamp_literal(CLOCK_RESET_CUTOFF)).alias(
                "reset_messages"
            ),
        )
    )
