"""Land raw CDC envelopes and parse them into typed rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    lit,
    regexp_extract_all,
    to_json,
    unix_millis,
    when,
)

from airledger.functions.instants import DAY, as_utc
from airledger.functions.json_fields import (
    prevent_reevaluation,
    read_hundredths,
    read_timestamp,
    with_parsed_json,
)
from airledger.operators.skew import broadcast_if_small
from airledger.schemas import DELIVERY_KEY, READING_FIELDS, READINGS_TOPIC

SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"

_ROW_IMAGE_SCHEMA = (
    "struct<id: bigint, device_id: string, latitude: double, longitude: double, aqi: int, "
    "temperature: variant, timestamp: string>"
)
ENVELOPE_SCHEMA = f"struct<before: {_ROW_IMAGE_SCHEMA}, after: {_ROW_IMAGE_SCHEMA}, op: string, ts_ms: bigint>"
METADATA_SCHEMA = (
    "struct<topic: string, partition: int, offset: bigint, CreateTime: bigint>"
)


def is_delete(op_column: str = "op_type") -> Column:
    """Return whether a change is a delete. A null op evaluates to false."""
    return col(op_column).eqNullSafe(DELETE)


def may_contain_reading_since(cutoff: datetime) -> Column:
    """Build a cheap pre-filter on raw JSON that keeps every record with a reading at or after `cutoff`.

    The date comparison allows one day for time zone offsets. Records with Unicode escapes always pass,
    because escapes can hide the date from the regex.
    """
    earliest_date = (as_utc(cutoff) - DAY).date().isoformat()
    dates = regexp_extract_all(
        "record_content", lit(r'"timestamp"\s*:\s*"(\d{4}-\d\d-\d\d)')
    )
    return (array_max(dates) >= earliest_date) | col("record_content").contains("\\u")


def messages_to_records(
    messages: DataFrame, topics: Sequence[str] = (READINGS_TOPIC,)
) -> DataFrame:
    """Convert Kafka messages from the given topics to records, dropping tombstones."""
    return messages.filter(
        col("topic").isin(*topics) & isnotnull("message_value")
    ).select(
        "topic",
        *DELIVERY_KEY,
        unix_millis("created_at").alias("create_time_ms"),
        col("message_value").alias("record_content"),
    )


def landing_to_records(landing: DataFrame) -> DataFrame:
    """Convert landing rows to records, flattening the Kafka metadata and leaving the payload unparsed."""
    return landing.withColumn(
        "metadata", from_json("record_metadata", METADATA_SCHEMA)
    ).selectExpr(
        "metadata.topic",
        "metadata.partition AS kafka_partition",
        "metadata.offset AS kafka_offset",
        "metadata.CreateTime AS create_time_ms",
        "* EXCEPT (metadata, record_metadata)",
    )


def records_to_landing(records: DataFrame) -> DataFrame:
    """Convert records to the landing table schema."""
    metadata = expr(
        "struct(create_time_ms AS CreateTime, kafka_offset AS offset, kafka_partition AS partition, topic)"
    )
    return records.select(to_json(metadata).alias("record_metadata"), "record_content")


def get_landed_offsets(landing: DataFrame) -> DataFrame:
    """Return the Kafka partition and offset of each landing row without reading its payload."""
    return prevent_reevaluation(landing_to_records(landing), *DELIVERY_KEY).select(
        *DELIVERY_KEY
    )


def filter_unlanded_records(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the records whose Kafka partition and offset are not yet in the landing table.

    Landed offsets below each partition's minimum incoming offset are pruned before the shuffle,
    so the anti-join scales with the incoming records rather than the table's history.
    """
    min_offsets = broadcast_if_small(
        records.groupBy("kafka_partition").agg(
            F.min("kafka_offset").alias("least_offset")
        )
    )
    landed_offsets = (
        get_landed_offsets(landing)
        .join(min_offsets, "kafka_partition")
        .filter("kafka_offset >= least_offset")
    )
    return records.join(
        landed_offsets.select(*DELIVERY_KEY).distinct(), list(DELIVERY_KEY), "left_anti"
    )


def extract_image_fields(image: str) -> dict[str, Column]:
    """Return the typed fields of a parsed row image, leaving the timestamp as a string."""
    return {
        "event_id": col(f"{image}.id"),
        "device_id": col(f"{image}.device_id"),
        "latitude": col(f"{image}.latitude"),
        "longitude": col(f"{image}.longitude"),
        "aqi": col(f"{image}.aqi"),
        "temperature": read_hundredths(f"{image}.temperature"),
        "event_timestamp_raw": col(f"{image}.timestamp"),
    }


def with_row_image(records: DataFrame, schema: str = ENVELOPE_SCHEMA) -> DataFrame:
    """Add the parsed envelope as `document`, plus `image`: the before image for deletes, otherwise the after image."""
    image = when(is_delete("document.op"), col("document.before")).otherwise(
        col("document.after")
    )
    return with_parsed_json(records, "record_content", schema).withColumn(
        "image", image
    )


def bronze(records: DataFrame, by_op: bool = False) -> DataFrame:
    """Parse each record into one typed bronze row, even if its payload is malformed.

    By default, each field comes from the after image and falls back to the before image when null.
    With `by_op`, the op type selects one image for all fields, so updates to null are preserved.
    """
    if by_op:
        fields = extract_image_fields("image")
    else:
        before = extract_image_fields("document.before")
        after = extract_image_fields("document.after")
        fields = {name: coalesce(after[name], before[name]) for name in after}
    fields |= {"op_type": col("document.op"), "cdc_timestamp_ms": col("document.ts_ms")}
    return prevent_reevaluation(with_row_image(records), **fields).selectExpr(
        *fields, *DELIVERY_KEY, "create_time_ms AS kafka_ingest_timestamp_ms"
    )


def changes(records: DataFrame) -> DataFrame:
    """Build the typed change log from records whose row image has an ID. Redeliveries are not deduplicated."""
    fields = extract_image_fields("image") | {
        "event_timestamp": read_timestamp("image.timestamp")
    }
    return (
        prevent_reevaluation(
            with_row_image(records), **fields, op_type=col("document.op")
        )
        .filter(isnotnull("event_id"))
        .select("event_id", *READING_FIELDS, "op_type", *DELIVERY_KEY, "create_time_ms")
    )


def with_reading_id(records: DataFrame) -> DataFrame:
    """Add each record's `op_type` and the `event_id` of its row image without parsing any other field."""
    id_schema = (
        "struct<before: struct<id: bigint>, after: struct<id: bigint>, op: string>"
    )
    parsed = prevent_reevaluation(
        with_row_image(records, id_schema),
        event_id=col("image.id"),
        op_type=col("document.op"),
    )
    return parsed.select(*records.columns, "event_id", "op_type")
