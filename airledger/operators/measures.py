"""Build, batch, unpack and audit multi-measure records for a time-series store."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    timestamp_millis,
    unix_millis,
    when,
)

from airledger.functions.instants import (
    HOUR,
    floor_div,
    timestamp_literal,
    period_start,
)
from airledger.operators.ordering import last_per_key, with_global_row_number

# The store's record format: measure names and types, and the constant tags set on every record.
MEASURE_TYPES = {
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "aqi": "BIGINT",
    "temperature": "DOUBLE",
}
RECORD_TAGS = {
    "measure_name": "telemetry",
    "measure_value_type": "MULTI",
    "time_unit": "MILLISECONDS",
}
# Maximum number of records that the store accepts per request.
BATCH_SIZE = 100

# The store holds one record per point key. Deduplication keeps the last reading in precedence order.
POINT_KEY = ("device_id", "event_timestamp")
PRECEDENCE_ORDER = (
    "kafka_ingest_at",
    "event_id",
    "aqi",
    "temperature",
    "latitude",
    "longitude",
)

_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def points(readings: DataFrame) -> DataFrame:
    """Select the point key and measure columns from readings that have a timestamp."""
    return readings.filter(isnotnull("event_timestamp")).select(
        "device_id", "event_timestamp", *MEASURE_TYPES
    )


def truncated_event_time() -> Column:
    """Truncate the event timestamp to milliseconds to match the store's precision."""
    return timestamp_millis(unix_millis("event_timestamp"))


def with_record_columns(readings: DataFrame) -> DataFrame:
    """Add the store's record columns. Values are serialized as strings, and null measures are omitted."""
    measures_sql = ", ".join(
        f"if({name} IS NULL, array(), array(struct('{name}' AS name, string({name}) AS value, '{data_type}' AS type)))"
        for name, data_type in MEASURE_TYPES.items()
    )
    return readings.withColumns(
        {
            "record_time": unix_millis("event_timestamp").cast("string"),
            "dimensions": expr(
                "array(struct('device_id' AS name, device_id AS value))"
            ),
            "measure_values": expr(f"concat({measures_sql})"),
        }
        | {name: lit(tag) for name, tag in RECORD_TAGS.items()}
    )


def batch_within_partitions(
    readings: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build time-sorted batches of at most `batch_size` records within each partition, avoiding a shuffle."""
    sorted_points = points(readings).sortWithinPartitions("event_timestamp")
    numbered = sorted_points.withColumn("_place", monotonically_increasing_id())
    return with_record_columns(
        numbered.withColumn("batch_no", floor_div(col("_place"), batch_size)).drop(
            "_place"
        )
    )


def batch_in_global_order(
    readings: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Fill batches, numbered from 0, with records in time order across all devices."""
    numbered = with_global_row_number(points(readings), ["event_timestamp"], "_place")
    return with_record_columns(
        numbered.withColumn("batch_no", floor_div(col("_place") - 1, batch_size)).drop(
            "_place"
        )
    )


def build_batch_manifest(records: DataFrame) -> DataFrame:
    """Return the record count and time range of each batch."""
    time_ms = col("record_time").cast("bigint")
    return records.groupBy("batch_no").agg(
        count("*").cast("int").alias("records"),
        F.min(time_ms).alias("first_time_ms"),
        F.max(time_ms).alias("last_time_ms"),
    )


def record_device_id() -> Column:
    """Extract the device ID from a record's dimensions."""
    return expr(
        "get(filter(dimensions, entry -> entry.name = 'device_id'), 0).value AS device_id"
    )


def explode_measures(records: DataFrame) -> DataFrame:
    """Explode each record into one row per measure, casting the value to double."""
    return records.withColumn("entry", explode("measure_values")).select(
        record_device_id(),
        "measure_name",
        "record_time",
        "time_unit",
        col("entry.name").alias("measure"),
        col("entry.type").alias("measure_type"),
        col("entry.value").try_cast("double").alias("measure_value"),
    )


def _filter_valid_points(records: DataFrame) -> DataFrame:
    """Keep records with a device ID and a valid timestamp, extracting both as columns."""
    time_ms = when(
        col("record_time").rlike(r"^\d{1,14}\z"), col("record_time").try_cast("bigint")
    )
    parsed = records.select(
        record_device_id(), timestamp_millis(time_ms).alias("time"), "measure_values"
    )
    return parsed.filter(isnotnull("device_id") & isnotnull("time"))


def compute_hourly_rollup(records: DataFrame) -> DataFrame:
    """Compute statistics per device, hour and measure, ignoring duplicate records and non-numeric values."""
    raw_value = col("entry.value")
    value = when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double"))
    return (
        _filter_valid_points(records.distinct())
        .select(
            "device_id",
            period_start("time", HOUR).alias("hour_start"),
            explode("measure_values").alias("entry"),
        )
        .select(
            "device_id",
            "hour_start",
            col("entry.name").alias("measure"),
            value.alias("value"),
        )
        .filter(isnotnull("measure") & (F.abs("value") < float("inf")))
        .groupBy("device_id", "hour_start", "measure")
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("avg_value"),
        )
    )


def find_sync_gaps(
    silver: DataFrame, records: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Count missed, orphaned and resent points per hour in [since, until), keyed by device and millisecond."""
    expected = silver.select(
        "device_id", truncated_event_time().alias("time"), lit(False).alias("sent")
    )
    sent = _filter_valid_points(records).select(
        "device_id", "time", lit(True).alias("sent")
    )
    point_status = (
        expected.unionByName(sent)
        .filter(
            (col("time") >= timestamp_literal(since))
            & (col("time") < timestamp_literal(until))
        )
        .groupBy("device_id", "time")
        .agg(
            bool_or(~col("sent")).alias("in_silver"),
            count_if("sent").alias("times_sent"),
        )
    )
    in_silver = col("in_silver")
    times_sent = col("times_sent")
    return point_status.groupBy(period_start("time", HOUR).alias("hour_start")).agg(
        count_if(in_silver).alias("silver_points"),
        count_if(times_sent > 0).alias("sent_points"),
        count_if(times_sent == 0).alias("missed"),
        count_if(~in_silver).alias("orphaned"),
        count_if(times_sent > 1).alias("resent"),
    )


def find_unsynced_readings(
    silver: DataFrame, records: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the highest-precedence reading for each point in [since, until) that was never sent."""
    event_time = col("event_timestamp")
    truncated = silver.withColumn("event_timestamp", truncated_event_time()).select(
        *POINT_KEY, *PRECEDENCE_ORDER
    )
    expected = last_per_key(
        truncated.filter(
            (event_time >= timestamp_literal(since))
            & (event_time < timestamp_literal(until))
        ),
        POINT_KEY,
        PRECEDENCE_ORDER,
    )
    sent = (
        _filter_valid_points(records)
        .select("device_id", col("time").alias("event_timestamp"))
        .distinct()
    )
    return expected.join(sent, list(POINT_KEY), "left_anti")
