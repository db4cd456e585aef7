"""The silver and gold models: clean readings, and daily statistics per device."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, isnotnull

from airledger.functions import means
from airledger.functions.instants import (
    as_utc,
    timestamp_literal,
    millis_to_timestamp,
    utc_date,
)
from airledger.functions.json_fields import prevent_reevaluation, read_timestamp
from airledger.functions.severity import aqi_severity, temperature_severity
from airledger.operators.envelopes import is_delete

DEVICE_DAY_KEY = ("device_id", "event_date")
STATISTIC_COLUMNS = (
    "total_readings",
    "avg_aqi",
    "max_aqi",
    "min_aqi",
    "avg_temperature",
    "max_temperature",
    "min_temperature",
    "center_latitude",
    "center_longitude",
)
# Maps each averaged field to its output column name and number of decimal places.
MEANS = {
    "aqi": ("avg_aqi", 1),
    "temperature": ("avg_temperature", 2),
    "latitude": ("center_latitude", 6),
    "longitude": ("center_longitude", 6),
}
# Partial sums stored in each gold row so that its means can be updated incrementally.
RUNNING_TOTALS_SCHEMA = ", ".join(means.partial_sums_schema(field) for field in MEANS)


def run_timestamp(run_time: datetime | None) -> Column:
    """Return `run_time` as a timestamp column, defaulting to the query start time."""
    return timestamp_literal(run_time) if run_time else current_timestamp()


def is_complete() -> Column:
    """Check that a reading has a device ID, latitude and longitude."""
    return expr(
        "device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )


def with_date_and_severity(readings: DataFrame) -> DataFrame:
    """Add each reading's UTC date and its AQI and temperature severity bands."""
    return readings.withColumns(
        {
            "event_date": utc_date("event_timestamp"),
            "aqi_severity": aqi_severity(col("aqi")),
            "temp_severity": temperature_severity(col("temperature")),
        }
    )


def silver(bronze: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Build silver rows from complete, non-delete CDC events, keeping every version of a reading."""
    valid_changes = bronze.filter(is_complete() & ~is_delete())
    timestamped = prevent_reevaluation(
        valid_changes, event_timestamp=read_timestamp("event_timestamp_raw")
    )
    return with_date_and_severity(timestamped).select(
        "event_id",
        "device_id",
        "latitude",
        "longitude",
        "aqi",
        "temperature",
        "event_timestamp",
        "event_date",
        "aqi_severity",
        "temp_severity",
        "op_type",
        millis_to_timestamp("cdc_timestamp_ms").alias("cdc_processed_at"),
        millis_to_timestamp("kafka_ingest_timestamp_ms").alias("kafka_ingest_at"),
        run_timestamp(processed_at).alias("processed_at"),
    )


def filter_measured_since(readings: DataFrame, since: datetime) -> DataFrame:
    """Keep silver rows measured at or after `since`. The date predicate enables partition pruning."""
    since_utc = as_utc(since)
    return readings.filter(
        (col("event_date") >= since_utc.date())
        & (col("event_timestamp") >= timestamp_literal(since_utc))
    )


def gold(readings: DataFrame, aggregated_at: datetime | None = None) -> DataFrame:
    """Aggregate silver rows into daily statistics per device. Rows with a null date form their own group."""
    return _aggregate_daily_statistics(_to_partial_aggregates(readings), aggregated_at)


def merge_into_gold(
    existing_gold: DataFrame, readings: DataFrame, aggregated_at: datetime | None = None
) -> DataFrame:
    """Merge new silver rows into existing gold aggregates without rescanning earlier readings."""
    new_partials = _to_partial_aggregates(readings)
    return _aggregate_daily_statistics(
        new_partials.unionByName(existing_gold.selectExpr(*new_partials.columns)),
        aggregated_at,
    )


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each silver row to a partial daily aggregate of one reading."""
    return readings.select(
        *DEVICE_DAY_KEY,
        isnotnull("event_id").cast("bigint").alias("total_readings"),
        *(
            col(field).alias(f"{stat}_{field}")
            for field in ("aqi", "temperature")
            for stat in ("max", "min")
        ),
        *(
            partial_sum
            for field in MEANS
            for partial_sum in means.to_partial_sums(field)
        ),
    )


def _aggregate_daily_statistics(
    partials: DataFrame, aggregated_at: datetime | None
) -> DataFrame:
    return (
        partials.groupBy(*DEVICE_DAY_KEY)
        .agg(
            F.sum("total_readings").alias("total_readings"),
            F.max("max_aqi").alias("max_aqi"),
            F.min("min_aqi").alias("min_aqi"),
            F.max("max_temperature").alias("max_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            *(total for field in MEANS for total in means.merge_partial_sums(field)),
        )
        .withColumns(
            {
                name: means.rounded_mean(field, decimals)
                for field, (name, decimals) in MEANS.items()
            }
        )
        .withColumn("last_aggregated_at", run_timestamp(aggregated_at))
    )
