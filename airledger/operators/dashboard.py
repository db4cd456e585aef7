"""Queries for the dashboard panels. Most take the output of `filter_recent_readings`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from airledger.functions.instants import DAY, HOUR, MINUTE, as_utc, period_start
from airledger.operators.medallion import (
    DEVICE_DAY_KEY,
    STATISTIC_COLUMNS,
    filter_measured_since,
)
from airledger.operators.ordering import (
    last_per_key,
    with_row_number,
    slice_by_range,
    with_global_row_number,
)

PANEL_WINDOW = DAY
TREND_WINDOW = 2 * HOUR
EVENT_LOG_LENGTH = 10

# Sorts oldest to newest; the columns after the timestamp are deterministic tie-breakers.
_RECENCY_ORDER = (
    "event_timestamp",
    "event_id",
    "cdc_processed_at",
    "aqi",
    "temperature",
)


def filter_recent_readings(
    silver: DataFrame, as_of: datetime, lookback: timedelta = PANEL_WINDOW
) -> DataFrame:
    """Return the silver rows measured at or after `as_of - lookback`."""
    return filter_measured_since(silver, as_utc(as_of) - lookback)


def sort_newest_first(readings: DataFrame) -> DataFrame:
    """Select the display columns and sort by event time, newest first."""
    return readings.select(
        "event_id",
        "device_id",
        "latitude",
        "longitude",
        "aqi",
        "temperature",
        "event_timestamp",
        "event_date",
        "aqi_severity",
    ).orderBy(desc("event_timestamp"))


def key_figures(readings: DataFrame) -> DataFrame:
    """Return one row of KPIs: active devices, mean and max AQI, the last device to report that max, and event count."""
    aqi = col("aqi")
    worst_aqi_key = when(
        aqi.isNotNull(),
        struct(-aqi.cast("bigint"), -unix_micros("event_timestamp"), "device_id"),
    )
    device_stats = readings.groupBy("device_id").agg(
        count("*").alias("events"),
        count(aqi).alias("aqi_count"),
        F.sum(aqi).alias("aqi_sum"),
        F.max(aqi).alias("max_aqi"),
        F.min(worst_aqi_key).alias("worst"),
    )
    exact_mean = try_divide(F.sum("aqi_sum").cast("decimal(20,0)"), F.sum("aqi_count"))
    return device_stats.agg(
        count("device_id").alias("active_devices"),
        bround(exact_mean, 1).cast("double").alias("avg_aqi"),
        F.max("max_aqi").alias("max_aqi"),
        F.min("worst")["device_id"].alias("max_aqi_device"),
        coalesce(F.sum("events"), lit(0)).alias("total_events"),
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each device, including any null fields."""
    output_columns = [
        "event_id",
        "device_id",
        "latitude",
        "longitude",
        "aqi",
        "temperature",
        "event_timestamp",
        "aqi_severity",
    ]
    rows = readings.select(*output_columns, "cdc_processed_at")
    return last_per_key(
        rows, ["device_id"], [*_RECENCY_ORDER, "latitude", "longitude"]
    ).select(*output_columns)


def map_points(readings: DataFrame) -> DataFrame:
    """Return each device's latest non-null coordinates, AQI and temperature, which may come from different readings."""
    reading = struct(*_RECENCY_ORDER, "latitude", "longitude")
    latest_non_null = (
        F.max(when(isnotnull(name), reading))[name].alias(name)
        for name in ("latitude", "longitude", "aqi", "temperature")
    )
    return readings.groupBy("device_id").agg(
        *latest_non_null, F.max("event_timestamp").alias("last_seen")
    )


def device_ranking(readings: DataFrame) -> DataFrame:
    """Rank all devices by maximum AQI and, separately, by event count."""
    device_stats = readings.groupBy("device_id").agg(
        F.max("aqi").alias("max_aqi"), count("*").alias("event_count")
    )
    ranked_by_aqi = with_global_row_number(
        device_stats, [desc_nulls_last("max_aqi"), "device_id"], "aqi_rank"
    )
    return with_global_row_number(
        ranked_by_aqi, [desc("event_count"), "device_id"], "activity_rank"
    )


def build_aqi_series(readings: DataFrame) -> DataFrame:
    """Return each device's raw AQI series, numbered in time order. Nulls are kept as gaps in the trend line."""
    sort_columns = ["event_timestamp", "aqi"]
    points = slice_by_range(
        readings.select("device_id", *sort_columns), ["device_id", *sort_columns]
    )
    return with_row_number(points, ["device_id"], sort_columns, "point_no").select(
        "device_id", "point_no", *sort_columns
    )


def aggregate_aqi_by_minute(readings: DataFrame) -> DataFrame:
    """Aggregate the AQI series to one row per device and minute."""
    return readings.groupBy(
        "device_id", period_start("event_timestamp", MINUTE).alias("minute_start")
    ).agg(
        count("*").alias("readings"),
        avg("aqi").alias("avg_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
    )


def event_log(readings: DataFrame, limit: int = EVENT_LOG_LENGTH) -> DataFrame:
    """Return the latest `limit` readings, numbered from 1, newest first."""
    rows = readings.select(
        struct(*_RECENCY_ORDER, "device_id", "aqi_severity").alias("row")
    )
    latest_rows = rows.orderBy(desc("row")).limit(limit)
    sorted_rows = latest_rows.agg(
        sort_array(collect_list("row"), asc=False).alias("rows")
    )
    return sorted_rows.select(posexplode("rows").alias("index", "row")).selectExpr(
        "index + 1 AS log_position",
        "row.device_id",
        "row.aqi",
        "row.temperature",
        "row.aqi_severity",
        "row.event_timestamp",
    )


def daily_summary(gold: DataFrame) -> DataFrame:
    """Number the gold rows in display order: by date descending with nulls first, then by device."""
    columns = [*DEVICE_DAY_KEY, *STATISTIC_COLUMNS]
    summary = with_global_row_number(
        gold.select(*columns),
        [desc_nulls_first("event_date"), "device_id"],
        "display_order",
    )
    return summary.select("display_order", *columns)


def count_by_severity(silver: DataFrame) -> DataFrame:
    """Count readings and devices per date and severity pair, with each pair's share of that day's readings."""
    counts = silver.groupBy("event_date", "aqi_severity", "temp_severity").agg(
        count("*").alias("readings"), count_distinct("device_id").alias("devices")
    )
    daily_total = F.sum("readings").over(Window.partitionBy("event_date"))
    return counts.withColumn("share_of_day", col("readings") / daily_total)
