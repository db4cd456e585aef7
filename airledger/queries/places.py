"""Geospatial queries: configured sites, grid cells, neighbour comparisons and site clustering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import homes, maps, proximity, sites
from airledger.queries import common, timeline


def template_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that violate their site template, with the violation type."""
    return sites.find_violations(
        common.readings(spark, data_dir), common.read_templates(spark, data_dir)
    )


def site_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings at site-day, site and fleet grain."""
    return sites.compute_site_rollup(
        common.readings(spark, data_dir), common.read_templates(spark, data_dir)
    )


def silent_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = timeline.DUMP_TIME
) -> DataFrame:
    """Return the devices listed in a site template that have never reported or have not reported for a day."""
    return sites.find_silent_devices(
        common.readings(spark, data_dir), common.read_templates(spark, data_dir), as_of
    )


def aqi_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading counts and AQI statistics per day and grid cell."""
    return maps.build_grid_heatmap(common.readings(spark, data_dir))


def pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's adjacent polluted grid cells into hotspots."""
    return maps.find_hotspots(common.readings(spark, data_dir))


def spherical_daily_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily spherical centroid, handling positions across the antimeridian."""
    return maps.compute_daily_centers(common.readings(spark, data_dir))


def device_daily_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled and the number of implausible position jumps per device and day."""
    return maps.compute_daily_travel(common.readings(spark, data_dir))


def neighbour_aqi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's daily mean AQI with the median of its neighbours within 500 m."""
    return proximity.compare_with_neighbours(common.readings(spark, data_dir))


def discover_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into sites by their latest positions."""
    return proximity.cluster_devices_into_sites(common.readings(spark, data_dir))


def robust_device_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outlier-robust position estimate for each device."""
    return homes.estimate_home_positions(common.readings(spark, data_dir))
