"""Approximate queries based on sketches and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.instants import as_utc
from airledger.operators import faults, forecasts, profiles, sketches
from airledger.queries import common, timeline


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active device counts for each day and its trailing week."""
    return sketches.active_devices(common.readings(spark, data_dir))


def approx_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper AQI percentiles per device and fleet-wide."""
    return sketches.compute_aqi_percentiles(common.readings(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency between a reading and its insert event on the CDC topic."""
    return sketches.compute_delay_percentiles(common.silver(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices sending at least 1% of the messages in a telemetry topic partition."""
    return sketches.find_heavy_hitters(common.messages(spark, data_dir))


def forecast_daily_aqi(
    spark: SparkSession, data_dir: str, test_from: datetime = timeline.BACKTEST_FROM
) -> DataFrame:
    """Backtest the next-day AQI forecast for each device."""
    return forecasts.daily_forecast(
        common.readings(spark, data_dir), as_utc(test_from).date()
    )


def unhealthy_day_risk(
    spark: SparkSession, data_dir: str, test_from: datetime = timeline.BACKTEST_FROM
) -> DataFrame:
    """Backtest the predicted probability that a device reports an unhealthy AQI the next day."""
    return forecasts.unhealthy_risk(
        common.readings(spark, data_dir), as_utc(test_from).date()
    )


def estimate_missing_aqi(
    spark: SparkSession, data_dir: str, test_from: datetime = timeline.BACKTEST_FROM
) -> DataFrame:
    """Impute missing AQI values, and also predict AQI for the latest readings to evaluate the model."""
    return forecasts.estimated_aqi(common.readings(spark, data_dir), test_from)


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by the distribution of their readings across AQI bands."""
    return profiles.cluster_devices_by_exposure(common.readings(spark, data_dir))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of a sensor fault per device and day, and identify the fault type."""
    return faults.compute_fault_scores(
        common.readings(spark, data_dir), common.read_templates(spark, data_dir)
    )
