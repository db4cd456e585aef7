"""Queries for the full dashboard refresh and for individual panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.instants import as_utc
from airledger.operators import dashboard
from airledger.plans.dashboard import refresh
from airledger.queries import common
from airledger.queries.timeline import LANDED_UNTIL
from airledger.sources.scratch import checkpoint_df, new_scratch_path


def _read_recent_silver(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    lookback: timedelta = dashboard.PANEL_WINDOW,
) -> DataFrame:
    return common.silver_since(spark, data_dir, as_utc(as_of) - lookback)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Build the layers, write every panel, and return the KPIs for the last 24 hours."""
    return refresh(
        common.create_lake_with_gold(spark, data_dir),
        as_of,
        new_scratch_path(spark, "panels"),
    )["key_figures"]


def recent_events(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Return the last 24 hours of readings from the silver table, newest first."""
    lake = common.create_lake_with_silver(spark, data_dir)
    return dashboard.sort_newest_first(
        dashboard.filter_recent_readings(
            lake.silver_since(as_of - dashboard.PANEL_WINDOW), as_of
        )
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table with rows numbered in display order."""
    return dashboard.daily_summary(
        common.create_lake_with_gold(spark, data_dir).gold.read()
    )


def latest_reading_per_device(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Return the latest reading for each device in the last 24 hours."""
    return dashboard.get_latest_readings(_read_recent_silver(spark, data_dir, as_of))


def device_map_points(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Return each device's last known position and measurements in the last 24 hours."""
    return dashboard.map_points(_read_recent_silver(spark, data_dir, as_of))


def device_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Rank devices by maximum AQI and by event count over the last 24 hours."""
    return dashboard.device_ranking(_read_recent_silver(spark, data_dir, as_of))


def aqi_series(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Return each device's two-hour AQI time series with sequentially numbered points."""
    recent_df = _read_recent_silver(spark, data_dir, as_of, dashboard.TREND_WINDOW)
    return dashboard.build_aqi_series(
        checkpoint_df(recent_df.select("device_id", "event_timestamp", "aqi"))
    )


def aqi_trend_by_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Aggregate AQI per device and minute over the last two hours."""
    return dashboard.aggregate_aqi_by_minute(
        _read_recent_silver(spark, data_dir, as_of, dashboard.TREND_WINDOW)
    )


def latest_event_log(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDED_UNTIL
) -> DataFrame:
    """Return the ten most recent readings."""
    return dashboard.event_log(_read_recent_silver(spark, data_dir, as_of))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and devices per day and severity."""
    return dashboard.count_by_severity(common.silver(spark, data_dir))
