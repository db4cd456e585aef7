"""Fixed-radius neighbour search for comparing nearby devices and clustering them into sites.

Points are joined to candidate neighbours by tile, a cube in a 3D grid around the unit sphere. In a sparse
tile, each point scans the candidates as a single array. Dense tiles are subdivided, and each subtile keeps
only the candidates that can affect its results: those out of range of all its points are dropped, and
those in range of all its points are pruned where that changes no result. Pairs are never materialized
as rows, no device scans all of a dense tile's candidates, and the results remain exact.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    unix_date,
    when,
)

from airledger.functions.geo import (
    AXES,
    meters_to_chord,
    grid_cell_indexes,
    squared_chord_distance,
    unit_vector,
)
from airledger.operators.components import find_connected_components
from airledger.operators.maps import filter_geolocated_readings
from airledger.operators.ordering import (
    first_per_key,
    last_per_key,
    with_row_number,
    slice_by_range,
)
from airledger.operators.series import TIME_ORDER
from airledger.operators.skew import salted_join, with_group_totals
from airledger.sources.scratch import checkpoint_df, materialize_as_parquet

NEIGHBOUR_RADIUS_M = 500.0
# A tile at this limit takes about a second to check.
MAX_DIRECT_CANDIDATES = 1024
_PARTS_PER_SIDE = 4


def _tile_id(side: float, cell_indexes: list[Column | str]) -> Column:
    """Build a tile ID that is unique across tile sizes."""
    return concat_ws("/", "plane", lit(round(math.log2(side))), *cell_indexes)


def _explode_to_reachable_tiles(
    candidates: DataFrame, chord_radius: float, side: float
) -> DataFrame:
    """Explode each candidate into one row per tile in range (at most eight)."""
    for axis in AXES:
        coordinate = col(f"other.{axis}")
        indexes = sequence(
            floor((coordinate - chord_radius) / side),
            floor((coordinate + chord_radius) / side),
        )
        candidates = candidates.withColumn(axis, explode(indexes))
    return candidates.withColumns(
        {"tile": _tile_id(side, list(AXES)), "reaches_all": lit(False)}
    ).drop("plane", *AXES)


def _assign_to_subtiles(
    candidates: DataFrame, points: DataFrame, chord_radius: float
) -> DataFrame:
    """Assign each candidate to the subtiles of its tile whose points' bounding box is in range."""
    bounding_boxes = points.groupBy(
        col("parent").alias("tile"), col("tile").alias("part")
    ).agg(
        *(
            expr(f"{bound}(position.{axis}) AS {bound}_{axis}")
            for axis in AXES
            for bound in ("min", "max")
        )
    )
    min_squared_distance = " + ".join(
        f"pow(greatest(min_{axis} - other.{axis}, other.{axis} - max_{axis}, 0), 2)"
        for axis in AXES
    )
    max_squared_distance = " + ".join(
        f"pow(greatest(other.{axis} - min_{axis}, max_{axis} - other.{axis}), 2)"
        for axis in AXES
    )
    return (
        salted_join(candidates, bounding_boxes, "tile", struct(*candidates.columns))
        .filter(expr(min_squared_distance) <= chord_radius**2)
        .withColumns(
            {
                "tile": col("part"),
                "reaches_all": expr(max_squared_distance) <= chord_radius**2,
            }
        )
        .select(*candidates.columns)
    )


def _find_dense_tiles(candidates: DataFrame) -> DataFrame:
    """Find tiles over the candidate limit, skipping those where subdividing cannot eliminate any candidates."""
    tile_sizes = candidates.groupBy("tile").agg(
        count("*").alias("size"), bool_and("reaches_all").alias("is_plain")
    )
    dense_tiles = tile_sizes.filter(
        (col("size") > MAX_DIRECT_CANDIDATES) & ~col("is_plain")
    )
    return dense_tiles.select("tile", lit(True).alias("is_crowded"))


def _split_by_tile_density(
    df: DataFrame, dense_tiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (rows in sparse tiles, rows in dense tiles)."""
    flagged = materialize_as_parquet(
        salted_join(df, dense_tiles, "tile", struct(*df.columns), "left")
    )
    return flagged.filter(isnull("is_crowded")).drop("is_crowded"), flagged.filter(
        "is_crowded"
    ).drop("is_crowded")


def _iter_sparse_tiles(
    points: DataFrame,
    candidates: DataFrame,
    chord_radius: float,
    prune: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the points and candidates in sparse tiles, tagged with their `tile`, for each subdivision level."""
    side = 2 * chord_radius
    points = points.withColumn(
        "tile", _tile_id(side, grid_cell_indexes("position", side))
    )
    candidates = _explode_to_reachable_tiles(candidates, chord_radius, side)
    while not (dense_tiles := _find_dense_tiles(candidates)).isEmpty():
        sparse_points, points = _split_by_tile_density(points, dense_tiles)
        sparse_candidates, candidates = _split_by_tile_density(candidates, dense_tiles)
        yield sparse_points, sparse_candidates
        side /= _PARTS_PER_SIDE
        subtile_points = points.withColumns(
            {
                "parent": col("tile"),
                "tile": _tile_id(side, grid_cell_indexes("position", side)),
            }
        )
        candidates = checkpoint_df(
            prune(
                checkpoint_df(
                    _assign_to_subtiles(candidates, subtile_points, chord_radius)
                )
            )
        )
        points = subtile_points.drop("parent")
    yield points, candidates


def _with_neighbour_values(
    points: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add to each point the sorted `values` of the candidates within the radius that remain after pruning.

    Points need a `position`. Candidates need a position (`other`), a `value` and a count of pruned
    candidates (`left_out`), which is propagated to the result. Only rows with the same `plane` are matched.
    """
    if radius_m <= 0:
        raise ValueError("the radius must be positive")
    chord_radius = meters_to_chord(radius_m)
    levels = list(_iter_sparse_tiles(points, candidates, chord_radius, prune))
    points, candidates = (reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels))
    tiles = candidates.groupBy("tile").agg(
        expr("sort_array(collect_list(struct(value, other.*))) AS candidates"),
        F.max("left_out").alias("left_out"),
    )
    # Salt the join after subdivision: a tile whose candidates were pruned may still contain many points.
    joined = (
        salted_join(points, tiles, "tile", struct(*points.columns))
        if levels[1:]
        else points.join(tiles, "tile")
    )
    neighbours = F.filter(
        "candidates",
        lambda candidate: squared_chord_distance(col("position"), candidate)
        <= chord_radius**2,
    )
    return joined.select(
        *points.columns, "left_out", neighbours["value"].alias("values")
    )


def _trim_median_candidates(candidates: DataFrame) -> DataFrame:
    """Trim equal numbers of low and high values from the candidates in range of every point in a tile.

    This preserves every median, provided enough remain to cover any shift caused by the tile's other
    candidates and a point's own value. `left_out` tracks the number trimmed.
    """
    certain_count = count_if("reaches_all")
    uncertain_count = count_if(~col("reaches_all"))
    tiles = candidates.groupBy("tile").agg(
        certain_count.alias("sure"),
        greatest(floor((certain_count - uncertain_count) / 2) - 2, lit(0)).alias("cut"),
    )
    group_keys = ["tile", "reaches_all"]
    ranked = with_row_number(
        slice_by_range(candidates, [*group_keys, "value"]),
        group_keys,
        ["value"],
        "place",
    )
    is_within_trim_bounds = col("place").between(
        col("cut") + 1, col("sure") - col("cut")
    )
    return (
        salted_join(checkpoint_df(ranked), tiles, "tile", col("place"))
        .filter(~col("reaches_all") | is_within_trim_bounds)
        .withColumn("left_out", col("left_out") + 2 * col("cut"))
        .select(*candidates.columns)
    )


def compare_with_neighbours(
    readings: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Return each device's daily mean AQI and the exact median across the other devices within the radius."""
    last_fix = F.max(struct(*TIME_ORDER, "latitude", "longitude"))
    device_days = checkpoint_df(
        filter_geolocated_readings(readings.filter(isnotnull("aqi")), "aqi")
        .groupBy("device_id", "event_date")
        .agg(avg("aqi").alias("avg_aqi"), last_fix.alias("last"))
        .withColumns(
            {
                "position": unit_vector("last.latitude", "last.longitude"),
                "plane": unix_date("event_date"),
            }
        )
        .drop("last")
    )
    candidates = device_days.selectExpr(
        "plane", "position AS other", "avg_aqi AS value", "0L AS left_out"
    )
    neighbourhoods = _with_neighbour_values(
        device_days, candidates, radius_m, _trim_median_candidates
    )

    def get_neighbour_value(index: Column) -> Column:
        # The sorted array includes the device's own value; skip it by reading index + 1 from that value onward.
        value = get("values", index)
        next_value = get("values", index + 1)
        return when(value < col("avg_aqi"), value).otherwise(next_value)

    neighbour_count = size("values") - 1
    median = (
        get_neighbour_value(shiftright(neighbour_count - 1, 1))
        + get_neighbour_value(shiftright(neighbour_count, 1))
    ) / 2
    return neighbourhoods.select(
        "device_id",
        "event_date",
        "avg_aqi",
        (neighbour_count + col("left_out")).alias("neighbours"),
        when(neighbour_count > 0, median).alias("neighbour_median_aqi"),
    )


def _prune_redundant_candidates(candidates: DataFrame) -> DataFrame:
    """If a candidate is in range of all of a tile's points, drop the rest of its cluster there: they add no edges."""
    keyed = candidates.withColumn("link", concat_ws(">", "tile", "value"))
    representatives = first_per_key(keyed.filter("reaches_all"), ["link"], ["other"])
    confirmed_links = representatives.select("link", lit(True).alias("is_proven"))
    unconfirmed_links = salted_join(
        keyed, confirmed_links, "link", col("other"), "left"
    ).filter(isnull("is_proven"))
    return representatives.select(*candidates.columns).unionByName(
        unconfirmed_links.select(*candidates.columns)
    )


def cluster_devices_into_sites(
    readings: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Cluster devices by latest position into sites: connected components linking devices within the radius."""
    # A cube with this side has a diagonal shorter than the radius, so its devices can share one graph node.
    side = meters_to_chord(radius_m) / 2
    devices = checkpoint_df(
        last_per_key(
            filter_geolocated_readings(readings).drop("event_date"),
            ["device_id"],
            TIME_ORDER,
        )
        .select("device_id", "latitude", "longitude", unit_vector().alias("position"))
        .withColumn("node", concat_ws("/", *grid_cell_indexes("position", side)))
    )
    distinct_positions = devices.select(
        lit("").alias("plane"), "position", "node"
    ).distinct()
    candidates = distinct_positions.selectExpr(
        "plane", "position AS other", "node AS value", "0L AS left_out"
    )
    edges = (
        _with_neighbour_values(
            distinct_positions, candidates, radius_m, _prune_redundant_candidates
        )
        .withColumn("other", explode(array_distinct("values")))
        .filter(col("node") < col("other"))
        .select(
            "node",
            "other",
            "plane",
            array(*grid_cell_indexes("position", side)).alias("place"),
        )
        .distinct()
    )
    return with_group_totals(
        checkpoint_df(find_connected_components(devices.drop("position"), edges)),
        "component",
        site_id=F.min("device_id"),
        site_devices=count("*"),
    ).select("device_id", "latitude", "longitude", "site_id", "site_devices")
