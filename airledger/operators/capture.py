"""Change data capture (CDC) from snapshots of the operational table: row changes and their Kafka records."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    unix_millis,
    when,
    xxhash64,
)

from airledger.functions.instants import timestamp_literal
from airledger.functions.json_fields import read_timestamp
from airledger.operators.changelog import list_differing_fields
from airledger.operators.envelopes import DELETE, INSERT, UPDATE
from airledger.operators.ordering import SLICE, with_row_number
from airledger.operators.skew import broadcast_if_small
from airledger.schemas import (
    DELIVERY_KEY,
    READING_SCHEMA,
    READING_FIELDS,
    READINGS_TOPIC,
    SENSOR_READINGS,
)
from airledger.session import get_shuffle_partitions

_SLICES_PER_TASK = 32
_ENVELOPE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_BOUNDARY_TIMEZONE_CONDITIONS = {
    "-18:00": "> TIMESTAMP '9999-12-31 23:59:59.999999Z'",
    "+18:00": "< TIMESTAMP '0001-01-01 00:00:00Z'",
}


def _to_row_image(readings: DataFrame, image_col: str) -> DataFrame:
    return readings.select("id", struct("id", *READING_FIELDS).alias(image_col))


def build_insert_changes(readings: DataFrame, op: str) -> DataFrame:
    """Convert each row to a snapshot or insert change with a null before image."""
    null_image = lit(None).cast(f"struct<{SENSOR_READINGS}>")
    return _to_row_image(readings, "after").select(
        "id", lit(op).alias("op"), null_image.alias("before"), "after"
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old snapshot into the new one."""
    op = (
        when(isnull("before"), INSERT)
        .when(isnull("after"), DELETE)
        .when(list_differing_fields("before", "after") != "", UPDATE)
    )
    joined = _to_row_image(old_snapshot, "before").join(
        _to_row_image(new_snapshot, "after"), "id", "full"
    )
    return joined.select("id", op.alias("op"), "before", "after").filter(
        isnotnull("op")
    )


def _encode_row_image(image_col: str) -> Column:
    """Convert a row image to the envelope format. NaN and infinity become null because JSON cannot represent them."""

    def nullify_non_finite(field: str) -> Column:
        value = col(f"{image_col}.{field}")
        return when(F.abs(value) < float("inf"), value).alias(field)

    row = struct(
        f"{image_col}.id",
        f"{image_col}.device_id",
        nullify_non_finite("latitude"),
        nullify_non_finite("longitude"),
        f"{image_col}.aqi",
        f"{image_col}.temperature",
        col(f"{image_col}.event_timestamp").alias("timestamp"),
    )
    return when(isnotnull(image_col), row)


def _serialize_envelope(envelope: Column) -> Column:
    """Serialize an envelope to JSON. Timestamps use UTC unless a four-digit year requires another time zone."""
    boundary_cases = (
        when(
            expr(f"{image_col}.event_timestamp {condition}"),
            to_json(envelope, _ENVELOPE_JSON_OPTIONS | {"timeZone": zone}),
        )
        for image_col in ("after", "before")
        for zone, condition in _BOUNDARY_TIMEZONE_CONDITIONS.items()
    )
    return coalesce(*boundary_cases, to_json(envelope, _ENVELOPE_JSON_OPTIONS))


def build_change_records(
    changes: DataFrame,
    published_records: DataFrame,
    captured_at: datetime,
    num_partitions: int,
) -> DataFrame:
    """Build one keyed JSON envelope per row change, to be appended after `published_records`.

    A reading always maps to the same partition, and offsets continue from that partition's last offset
    without gaps, so later captures come later in log order.
    """
    # Order across readings is arbitrary, so each partition is numbered in slices distributed over all tasks.
    num_slices = math.ceil(
        _SLICES_PER_TASK * get_shuffle_partitions(changes.sparkSession) / num_partitions
    )
    partitioned = changes.withColumns(
        {
            "kafka_partition": pmod(F.hash("id"), lit(num_partitions)),
            SLICE: pmod(xxhash64("id"), lit(num_slices)),
        }
    )
    last_offsets = broadcast_if_small(
        published_records.filter(col("topic") == READINGS_TOPIC)
        .groupBy("kafka_partition")
        .agg(F.max("kafka_offset").alias("last_offset"))
    )
    capture_ts = timestamp_literal(captured_at)
    envelope = struct(
        _encode_row_image("before").alias("before"),
        _encode_row_image("after").alias("after"),
        "op",
        unix_millis(capture_ts).alias("ts_ms"),
    )
    numbered = with_row_number(partitioned, ["kafka_partition"], ["id"], "place").join(
        last_offsets, "kafka_partition", "left"
    )
    return numbered.select(
        (coalesce("last_offset", lit(-1)) + col("place")).alias("kafka_offset"),
        "kafka_partition",
        lit(READINGS_TOPIC).alias("topic"),
        to_json(struct("id")).alias("message_key"),
        _serialize_envelope(envelope).alias("message_value"),
        capture_ts.alias("created_at"),
    )


def parse_published_records(records: DataFrame) -> DataFrame:
    """Parse `build_change_records` output into each record's key, topic position and after image."""
    row_schema = READING_SCHEMA.replace("event_timestamp timestamp", "timestamp string")
    envelope = from_json(
        "message_value", f"op string, ts_ms bigint, after struct<{row_schema}>"
    )
    return records.withColumn("envelope", envelope).select(
        from_json("message_key", "id bigint")["id"].alias("id"),
        "topic",
        *DELIVERY_KEY,
        "envelope.op",
        "envelope.ts_ms",
        *(
            f"envelope.after.{name}"
            for name in READING_FIELDS
            if name != "event_timestamp"
        ),
        read_timestamp("envelope.after.timestamp").alias("event_timestamp"),
    )
