"""Prune range and geofence checks for devices listed in many templates.

Checking every reading of a device against each of its templates is O(readings * templates). Instead,
its allowed ranges are merged and inverted into disallowed intervals, and its geofences are assigned
to the small zones it has reported from. Neither optimisation changes the validation results.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnan, lit, struct, when

from airledger.functions.geo import EARTH_RADIUS_M, grid_cell_indexes, distance_m
from airledger.operators.skew import salted_join
from airledger.sources.scratch import materialize_as_parquet

METRICS = ("aqi", "temperature")
# With up to this many distinct limits, readings are checked against each one directly.
MAX_DIRECT_LIMITS = 16

# Cell sizes of a hierarchical 3D grid over the unit sphere, from about 200 km down to 50 m.
_ZONE_SIZES = (2**-5, 2**-9, 2**-13, 2**-17)


def allowed_range(metric: str) -> tuple[Column, Column]:
    """Return a template's lower and upper bounds for a metric. Null or NaN means unbounded."""

    def get_bound(field: str, default: float) -> Column:
        value = col(f"metric_ranges.{metric}.{field}")
        return when(value.isNull() | isnan(value), default).otherwise(value)

    return get_bound("min_value", -math.inf), get_bound("max_value", math.inf)


def overshoot_m() -> Column:
    """Return the signed distance in meters from `position` to the geofence boundary, negative inside."""
    return distance_m("position", "center") - col("radius_meters")


def compute_disallowed_intervals(device_templates: DataFrame) -> DataFrame:
    """Return the open intervals (`above`, `below`) that none of a device's templates allows, per metric.

    The intervals are disjoint, so a value matches at most one.
    """

    def select_ranges(metric: str) -> DataFrame:
        low, high = allowed_range(metric)
        return device_templates.select(
            "device_id",
            lit(metric).alias("metric"),
            low.alias("below"),
            high.alias("high"),
        )

    ranges = reduce(DataFrame.union, map(select_ranges, METRICS))
    # A sentinel range at infinity closes the interval above the highest allowed range.
    sentinels = ranges.withColumns({"below": lit(math.inf), "high": lit(math.inf)})
    preceding_window = (
        Window.partitionBy("device_id", "metric")
        .orderBy("below")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.filter("below <= high")
        .union(sentinels)
        .groupBy("device_id", "metric", "below")
        .agg(F.max("high").alias("high"))
        .withColumn(
            "above", coalesce(F.max("high").over(preceding_window), lit(-math.inf))
        )
        .filter("above < below")
        .drop("high")
    )


def assign_geofence_zones(
    readings: DataFrame, fences: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the readings with a `zone` for their `position`, and the candidate geofences for each zone.

    Candidates are the device's geofences that could have the smallest overshoot within the zone.
    Zones are subdivided until each has at most `MAX_DIRECT_LIMITS` candidates or the finest grid is reached.
    """
    finest_zones = readings.groupBy(
        "device_id", *grid_cell_indexes("position", _ZONE_SIZES[-1])
    )
    cell_positions = materialize_as_parquet(
        finest_zones.agg(F.min("position").alias("position")).select(
            "device_id", "position"
        )
    )
    zone = col("device_id")
    fences = materialize_as_parquet(
        fences.select(zone.alias("zone"), "center", "radius_meters").distinct()
    )
    for cell_size in _ZONE_SIZES:
        if (
            fences.groupBy("zone")
            .count()
            .filter(col("count") > MAX_DIRECT_LIMITS)
            .isEmpty()
        ):
            break
        subzone = concat_ws("/", *grid_cell_indexes("position", cell_size), "device_id")
        subzones = cell_positions.groupBy(
            zone.alias("zone"), subzone.alias("part")
        ).agg(F.min("position").alias("position"))
        # The great-circle distance between two positions in a cell is less than twice the cell size.
        zone = subzone
        fences = materialize_as_parquet(
            _propagate_fences_to_subzones(
                fences, subzones, width_m=2 * cell_size * EARTH_RADIUS_M
            )
        )
    return readings.withColumn("zone", zone), fences


def _propagate_fences_to_subzones(
    fences: DataFrame, subzones: DataFrame, width_m: float
) -> DataFrame:
    """Propagate each zone's geofences to its subzones, pruning them at one representative position per subzone.

    Moving one meter changes an overshoot by at most one meter. A geofence whose overshoot exceeds the
    minimum at that position by more than `2 * width_m` cannot be the minimum anywhere in the subzone.
    """
    fence = struct("center", "radius_meters")
    min_overshoots = (
        salted_join(fences, subzones, "zone", fence)
        .groupBy(*subzones.columns)
        .agg(F.min(overshoot_m()).alias("best_m"))
    )
    return (
        salted_join(fences, min_overshoots, "zone", fence)
        .filter(overshoot_m() <= col("best_m") + 2 * width_m)
        .select(col("part").alias("zone"), "center", "radius_meters")
    )
