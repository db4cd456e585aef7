"""Per-device time-series queries on the operational table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import baselines, rolling, series
from airledger.queries import common, timeline


def device_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a device's consecutive readings."""
    return series.find_reporting_gaps(common.readings(spark, data_dir))


def unhealthy_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's unhealthy-air episodes with their start time, end time and peak AQI."""
    return series.find_unhealthy_episodes(common.readings(spark, data_dir))


def time_in_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds spent in each AQI severity band per device and day."""
    return series.compute_time_in_severity(common.readings(spark, data_dir))


def rolling_aqi_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its device's mean and maximum AQI over a trailing 24-hour window."""
    return rolling.compute_rolling_aqi(common.readings(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's AQI to an hourly series and interpolate short gaps."""
    return series.interpolate_hourly_aqi(common.readings(spark, data_dir))


def aqi_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample for charting, keeping the first, last, minimum and maximum AQI readings per device and hour."""
    return series.downsample_readings(common.readings(spark, data_dir))


def aqi_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose AQI is more than twice their device's trailing median."""
    return series.detect_spikes(common.readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reports identical values."""
    return series.find_stuck_runs(common.readings(spark, data_dir))


def clipped_aqi_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline AQI after removing outliers by iterative sigma clipping."""
    return baselines.compute_sigma_clipped_baselines(common.readings(spark, data_dir))


def device_aqi_trend(
    spark: SparkSession,
    data_dir: str,
    since: datetime = timeline.TABLE_START_TIME,
    until: datetime = timeline.DUMP_TIME,
) -> DataFrame:
    """Fit a linear trend to each device's AQI to reveal sensor drift and worsening air quality."""
    return series.fit_linear_trend(common.readings(spark, data_dir), since, until)
