"""Geospatial aggregations of readings: grid heatmaps, hotspots, daily centres and distance travelled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hypot,
    lag,
    lit,
    pmod,
    struct,
    when,
)

from airledger.functions.geo import (
    AXES,
    distance_m,
    is_valid_position,
    vector_to_latitude,
    vector_to_longitude,
    unit_vector,
)
from airledger.functions.instants import micros_between, utc_date
from airledger.functions.severity import MAX_ACCEPTABLE_AQI
from airledger.operators.components import find_connected_components
from airledger.operators.ordering import with_bounded_window_columns
from airledger.operators.series import TIME_ORDER, slice_by_device, filter_timestamped
from airledger.operators.skew import with_group_totals
from airledger.sources.scratch import checkpoint_df

CELLS_PER_DEGREE = 256
_CELL_KEY = ("event_date", "cell_row", "cell_col")
# (row, column) offsets to four of a cell's eight neighbours. Edges are undirected, so symmetry covers the rest.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Below this norm, the position vectors effectively cancel out and the centre is undefined.
_MIN_MEAN_VECTOR_NORM = 1e-9


def filter_geolocated_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Keep readings with a timestamp and a valid position, and add `event_date`."""
    geolocated = filter_timestamped(
        readings.filter(is_valid_position()), "latitude", "longitude", *columns
    )
    return geolocated.withColumn("event_date", utc_date("event_timestamp"))


def _wrap_cell_column(cell_col: Column) -> Column:
    half_grid_width = 180 * CELLS_PER_DEGREE
    return (
        pmod(cell_col + half_grid_width, lit(2 * half_grid_width)) - half_grid_width
    ).cast("int")


def _assign_grid_cells(readings: DataFrame) -> DataFrame:
    return filter_geolocated_readings(readings, "aqi").withColumns(
        {
            "cell_row": floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int"),
            "cell_col": _wrap_cell_column(floor(F.col("longitude") * CELLS_PER_DEGREE)),
        }
    )


def build_grid_heatmap(readings: DataFrame) -> DataFrame:
    """Aggregate reading counts, device counts and AQI per date and grid cell."""
    return (
        _assign_grid_cells(readings)
        .groupBy(*_CELL_KEY)
        .agg(
            count("*").alias("readings"),
            count_distinct("device_id").alias("devices"),
            avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )


def find_hotspots(
    readings: DataFrame, aqi_threshold: int = MAX_ACCEPTABLE_AQI
) -> DataFrame:
    """Group cells whose daily mean AQI exceeds the threshold into hotspots, connected by edges or corners."""
    date, row, col = map(F.col, _CELL_KEY)
    hot_cells = checkpoint_df(
        _assign_grid_cells(readings)
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum(F.col("aqi").cast("bigint") - aqi_threshold).alias("excess"),
            F.max("aqi").alias("max_aqi"),
        )
        .filter(F.col("excess") > 0)
        .withColumn("node", concat_ws("/", date, row, col))
    )
    neighbours = [
        concat_ws("/", date, row + d_row, _wrap_cell_column(col + d_col))
        for d_row, d_col in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = hot_cells.select(
        "node",
        explode(array(*neighbours)).alias("other"),
        date.cast("string").alias("plane"),
        array(row, col).alias("place"),
    ).join(hot_cells.selectExpr("node AS other"), "other", "left_semi")
    return with_group_totals(
        checkpoint_df(find_connected_components(hot_cells, edges)),
        "component",
        least=F.min(struct(row, col)),
        hotspot_cells=count("*"),
        hotspot_max_aqi=F.max("max_aqi"),
    ).selectExpr(
        *_CELL_KEY,
        "least.cell_row AS hotspot_row",
        "least.cell_col AS hotspot_col",
        "hotspot_cells",
        "hotspot_max_aqi",
    )


def compute_daily_centers(readings: DataFrame) -> DataFrame:
    """Compute each device's daily centre by averaging unit vectors, which is correct across the antimeridian."""
    mean_vector = struct(*(avg(f"position.{axis}").alias(axis) for axis in AXES))
    has_direction = hypot(hypot("mean.x", "mean.y"), "mean.z") >= _MIN_MEAN_VECTOR_NORM
    return (
        filter_geolocated_readings(readings)
        .withColumn("position", unit_vector())
        .groupBy("device_id", "event_date")
        .agg(count("*").alias("readings"), mean_vector.alias("mean"))
        .select(
            "device_id",
            "event_date",
            "readings",
            when(has_direction, vector_to_latitude("mean")).alias("center_latitude"),
            when(has_direction, vector_to_longitude("mean")).alias("center_longitude"),
        )
    )


def compute_daily_travel(
    readings: DataFrame, jitter_m: float = 100.0, max_speed_m_per_s: float = 50.0
) -> DataFrame:
    """Compute daily distance per device, excluding jumps: steps longer than jitter and maximum speed allow."""
    fixes = slice_by_device(filter_geolocated_readings(readings)).withColumn(
        "position", unit_vector()
    )
    steps = with_bounded_window_columns(
        fixes,
        ["device_id", "event_date"],
        TIME_ORDER,
        lambda window: {
            "previous": lag(struct("event_timestamp", "position")).over(window)
        },
        before=1,
    ).withColumn(
        "step_m", coalesce(distance_m("previous.position", "position"), lit(0.0))
    )
    step_m = F.col("step_m")
    elapsed_seconds = (
        micros_between("previous.event_timestamp", "event_timestamp") / 1e6
    )
    is_jump = step_m > jitter_m + max_speed_m_per_s * elapsed_seconds
    return steps.groupBy("device_id", "event_date").agg(
        count("*").alias("fixes"),
        count_if(is_jump).alias("jumps"),
        F.sum(when(is_jump, 0.0).otherwise(step_m)).alias("distance_m"),
        F.max(step_m).alias("longest_step_m"),
    )
