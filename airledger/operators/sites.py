"""Validation and rollups of readings using the manually maintained site templates.

Templates grow with the fleet, so they are never explicitly broadcast. Readings are either aggregated
per device before the join, or joined with salting on hot devices. For a device listed in many templates,
the limits are consolidated first to avoid join fan-out.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from airledger.functions.geo import is_valid_position, unit_vector
from airledger.functions.instants import DAY, timestamp_literal, utc_date
from airledger.functions.severity import UNHEALTHY_AQI_THRESHOLD
from airledger.operators import limits
from airledger.operators.skew import salted_join
from airledger.schemas import DELIVERY_KEY
from airledger.sources.scratch import materialize_as_parquet

_CENTER_COLUMNS = ("site_location.center_latitude", "site_location.center_longitude")
_VIOLATION_COLUMNS = ("id", "violation", "device_id")

# Takes rows and their devices' listings, and returns the violations.
_Validator = Callable[[DataFrame, DataFrame], DataFrame]


def listings(templates: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode templates into distinct combinations of device id and the given template columns."""
    listed = templates.select(explode("devices").alias("device_id"), *columns)
    return listed.filter(isnotnull("device_id")).distinct()


def get_first_site_per_device(templates: DataFrame) -> DataFrame:
    """Return the lexicographically first `template_name` for each listed device."""
    return (
        listings(templates, "template_name")
        .groupBy("device_id")
        .agg(F.min("template_name").alias("template_name"))
    )


def _with_listing_count(listed: DataFrame, key: str = "device_id") -> DataFrame:
    """Add a `listings` column with the row count for each key."""
    return listed.join(listed.groupBy(key).agg(count("*").alias("listings")), key)


def _geofence_columns() -> list[Column]:
    center = when(is_valid_position(*_CENTER_COLUMNS), unit_vector(*_CENTER_COLUMNS))
    return [center.alias("center"), col("site_location.radius_meters")]


def _validate_against_listings(
    rows: DataFrame,
    listed: DataFrame,
    validate_direct: _Validator,
    validate_skewed: _Validator,
) -> DataFrame:
    """Validate rows against their device's listings, choosing the direct or skewed validator by listing count."""
    is_direct = col("listings") <= limits.MAX_DIRECT_LIMITS
    counted_listings = materialize_as_parquet(_with_listing_count(listed))
    if counted_listings.filter(~is_direct).isEmpty():
        return validate_direct(rows, counted_listings)
    skewed_devices = (
        counted_listings.filter(~is_direct).select("device_id", "listings").distinct()
    )
    tagged_rows = materialize_as_parquet(
        salted_join(rows, skewed_devices, "device_id", spark_partition_id(), "left")
    )
    direct_rows, skewed_rows = (
        tagged_rows.filter(predicate("listings")).drop("listings")
        for predicate in (isnull, isnotnull)
    )
    return validate_direct(direct_rows, counted_listings.filter(is_direct)).unionByName(
        validate_skewed(skewed_rows, counted_listings.filter(~is_direct))
    )


def find_violations(readings: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each reading's violations. A limit is reported only if violated in every template listing the device."""
    listed = listings(templates, *_geofence_columns(), "metric_ranges")
    return _validate_against_listings(
        readings.drop("event_timestamp"),
        listed,
        _find_violations_direct,
        _find_violations_skewed,
    )


def _find_violations_direct(readings: DataFrame, listed: DataFrame) -> DataFrame:
    """Find violations by left-joining each reading to all of its device's listings."""
    is_listed = isnotnull("listings")
    checks = {
        "unlisted_device": ~is_listed,
        "bad_position": is_listed & ~is_valid_position(),
        "outside_radius": is_valid_position() & (limits.overshoot_m() > 0),
    } | {
        f"{name}_range": ~col(name).cast("double").between(*limits.allowed_range(name))
        for name in limits.METRICS
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in checks.items())
    )
    return (
        salted_join(readings, listed, "device_id", col("id"), "left")
        .withColumn("position", unit_vector())
        .select("id", explode(violations).alias("violation"), "device_id", "listings")
        .filter(isnotnull("violation"))
        .groupBy(*_VIOLATION_COLUMNS, "listings")
        .count()
        .filter(~is_listed | (col("count") == col("listings")))
        .select(*_VIOLATION_COLUMNS)
    )


def _find_violations_skewed(readings: DataFrame, listed: DataFrame) -> DataFrame:
    """Find violations for devices with many listings, joining only their merged ranges and nearby geofences."""
    cast_readings = readings.withColumns(
        {name: col(name).cast("double") for name in limits.METRICS}
    )
    metric_value = coalesce(
        *(when(col("metric") == name, col(name)) for name in limits.METRICS)
    )
    with_intervals = salted_join(
        cast_readings,
        limits.compute_disallowed_intervals(listed),
        "device_id",
        col("id"),
    )
    out_of_range = with_intervals.filter(
        (metric_value > col("above")) & (metric_value < col("below"))
    )
    # A device is exempt from the geofence check if any of its templates has no geofence.
    exempt_devices = (
        listed.filter("center IS NULL OR radius_meters IS NULL")
        .select("device_id")
        .distinct()
    )
    breaches = _find_breaches_by_zone(
        readings.filter(is_valid_position()),
        listed.join(exempt_devices, "device_id", "left_anti"),
    )
    violation_dfs = (
        readings.filter(~is_valid_position()).withColumn(
            "violation", lit("bad_position")
        ),
        breaches.withColumn("violation", lit("outside_radius")),
        out_of_range.withColumn("violation", concat("metric", lit("_range"))),
    )
    return reduce(
        DataFrame.union, (df.select(*_VIOLATION_COLUMNS) for df in violation_dfs)
    )


def find_geofence_breaches(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return accepted messages located outside all of their device's geofences, with the minimum overshoot in meters."""
    output_columns = [
        *DELIVERY_KEY,
        "created_at",
        "device_id",
        "event_timestamp",
        "latitude",
        "longitude",
    ]
    fences = listings(templates, *_geofence_columns()).dropna()
    return _validate_against_listings(
        messages.filter(is_valid_position()).select(*output_columns),
        fences,
        _find_breaches_direct,
        _find_breaches_by_zone,
    )


def _find_breaches_direct(
    rows: DataFrame, fences: DataFrame, key: str = "device_id"
) -> DataFrame:
    """Return the distinct rows outside every geofence for their join key, with the minimum `overshoot_m`."""
    return (
        salted_join(rows, fences, key, spark_partition_id())
        .withColumn("position", unit_vector())
        .withColumn("overshoot_m", limits.overshoot_m())
        .filter(col("overshoot_m") > 0)
        .groupBy(*rows.columns, "listings")
        .agg(
            count_distinct("center", "radius_meters").alias("left"),
            F.min("overshoot_m").alias("overshoot_m"),
        )
        .filter(col("left") == col("listings"))
        .select(*rows.columns, "overshoot_m")
    )


def _find_breaches_by_zone(rows: DataFrame, fences: DataFrame) -> DataFrame:
    """Find breaches for devices with many listings, joining each row only to the geofences of its zone."""
    zoned_rows, zone_fences = limits.assign_geofence_zones(
        rows.withColumn("position", unit_vector()), fences
    )
    return _find_breaches_direct(
        zoned_rows.drop("position"), _with_listing_count(zone_fences, "zone"), "zone"
    ).drop("zone")


def compute_site_rollup(readings: DataFrame, templates: DataFrame) -> DataFrame:
    """Aggregate readings at site-day, site and fleet grain. Fleet totals count a multi-site device once."""
    device_days = (
        readings.filter(isnotnull("event_timestamp"))
        .groupBy("device_id", utc_date("event_timestamp").alias("event_date"))
        .agg(
            count("*").alias("readings"),
            count_if(col("aqi") > UNHEALTHY_AQI_THRESHOLD).alias("unhealthy"),
            count("aqi").alias("aqi_count"),
            F.sum("aqi").alias("aqi_sum"),
            F.max("aqi").alias("max_aqi"),
        )
    )
    aggs = [
        coalesce(F.sum("readings"), lit(0)).alias("readings"),
        count_distinct("device_id").alias("devices"),
        coalesce(F.sum("unhealthy"), lit(0)).alias("unhealthy_readings"),
        try_divide(F.sum("aqi_sum"), F.sum("aqi_count")).alias("avg_aqi"),
        F.max("max_aqi").alias("max_aqi"),
    ]
    site_devices = listings(templates, "template_name").dropna()
    site_day_keys = ["template_name", "event_date"]
    grain = when(grouping("event_date") == 0, "site_day").otherwise("site")
    site_stats = (
        device_days.join(site_devices, "device_id")
        .groupingSets([site_day_keys, ["template_name"]], *site_day_keys)
        .agg(grain.alias("grain"), *aggs)
    )
    fleet_stats = device_days.join(site_devices, "device_id", "left_semi").agg(
        lit("fleet").alias("grain"), *aggs
    )
    return site_stats.unionByName(fleet_stats, allowMissingColumns=True).select(
        "grain", *site_day_keys, *fleet_stats.columns[1:]
    )


def find_silent_devices(
    readings: DataFrame,
    templates: DataFrame,
    as_of: datetime,
    max_inactivity: timedelta = DAY,
) -> DataFrame:
    """Return listed devices that, at `as_of`, had never reported or had been inactive for over `max_inactivity`."""
    last_seen = (
        readings.filter(col("event_timestamp") <= timestamp_literal(as_of))
        .groupBy("device_id")
        .agg(F.max("event_timestamp").alias("last_seen"))
    )
    status = when(isnull("last_seen"), "never_seen").when(
        col("last_seen") < timestamp_literal(as_of - max_inactivity), "silent"
    )
    return (
        get_first_site_per_device(templates)
        .join(last_seen, "device_id", "left")
        .select("device_id", "template_name", status.alias("status"), "last_seen")
        .filter(isnotnull("status"))
    )
