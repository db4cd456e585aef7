"""Rolling window statistics per reading, computed in linear time without shuffling a whole device to one task.

Spark's sliding frame re-aggregates the entire window for every row. This module splits time into blocks,
so a window consists of the tail of its oldest block, the full blocks in between and the head of the current
block. Heads and tails are running aggregates within a block, and full blocks are pre-aggregated to one row each.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
    unix_micros,
    when,
)

from airledger.functions.instants import (
    HOUR,
    MINUTE,
    floor_div,
    to_micros,
    period_number,
)
from airledger.operators import ordering
from airledger.operators.series import filter_timestamped
from airledger.operators.skew import estimate_max_bucket_sizes, salted_join

# Maps each partial aggregate to the function that merges it across time buckets.
_MERGE_FUNCTIONS = {"count": F.sum, "sum": F.sum, "peak": F.max}


def compute_rolling_aqi(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the device's AQI count, mean and maximum over the `hours` up to each reading, bounds inclusive."""
    df = filter_timestamped(readings, "aqi")
    max_hourly_rows = estimate_max_bucket_sizes(
        df, "device_id", period_number("event_timestamp", HOUR)
    )
    hour_fits_in_task = (
        max(max_hourly_rows.values(), default=0) <= ordering.MAX_SLICE_ROWS
    )
    window_duration = hours * HOUR
    block_duration = HOUR if hour_fits_in_task and hours > 1 else MINUTE

    def with_window_stats(points: DataFrame) -> DataFrame:
        partial_aggs = _with_partial_block_totals(
            points, window_duration, block_duration
        ).join(
            _aggregate_full_blocks(df, window_duration, block_duration),
            ["device_id", "block"],
        )
        return partial_aggs.select(
            *points.drop(*_MERGE_FUNCTIONS).columns,
            _sum_window_parts("count").alias("window_readings"),
            try_divide(_sum_window_parts("sum"), _sum_window_parts("count")).alias(
                f"avg_aqi_{hours}h"
            ),
            greatest("tail_peak", "middle_peak", "head_peak").alias(
                f"max_aqi_{hours}h"
            ),
        )

    if hour_fits_in_task:
        row_totals = ("int(aqi IS NOT NULL) AS count", "aqi AS sum", "aqi AS peak")
        return with_window_stats(df.selectExpr("* EXCEPT (aqi)", *row_totals))
    # A stuck device clock can produce any number of readings with the same timestamp, so pre-aggregate them.
    window_stats = with_window_stats(_aggregate_per_bucket(df, col("event_timestamp")))
    join_key = expr("unix_micros(event_timestamp) || ' ' || device_id AS point")
    joined = salted_join(
        df.select("id", join_key),
        window_stats.select("*", join_key),
        "point",
        col("id"),
    )
    return joined.select("id", *window_stats.columns)


def _sum_window_parts(agg_name: str) -> Column:
    return expr(
        f"nvl(tail_{agg_name}, 0) + nvl(middle_{agg_name}, 0) + nvl(head_{agg_name}, 0)"
    )


def _aggregate_per_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.groupBy("device_id", bucket).agg(
        count("aqi").alias("count"),
        F.sum("aqi").alias("sum"),
        F.max("aqi").alias("peak"),
    )


def _with_partial_block_totals(
    points: DataFrame, window_duration: timedelta, block_duration: timedelta
) -> DataFrame:
    """Add each point's `block` and the aggregates of the two blocks that its window partially covers.

    Each point gets a copy (`is_echo`) shifted forward by `window_duration`. A window's tail is then the
    aggregate of the copies at or after the window's end within the same block.
    """
    is_shifted = col("is_echo")
    expanded = (
        points.withColumn("is_echo", explode(array(lit(False), lit(True))))
        .withColumn(
            "time",
            unix_micros("event_timestamp")
            + when(is_shifted, to_micros(window_duration)).otherwise(0),
        )
        .withColumn("block", floor_div(col("time"), to_micros(block_duration)))
    )
    block_window = Window.partitionBy("device_id", "block")
    asc_window = block_window.orderBy("time")
    desc_window = block_window.orderBy(desc("time"))
    partial_aggs = {}
    for agg_name, merge_fn in _MERGE_FUNCTIONS.items():
        partial_aggs[f"head_{agg_name}"] = merge_fn(
            when(~is_shifted, col(agg_name))
        ).over(asc_window)
        partial_aggs[f"tail_{agg_name}"] = merge_fn(
            when(is_shifted, col(agg_name))
        ).over(desc_window)
    return (
        expanded.withColumns(partial_aggs)
        .filter(~is_shifted)
        .select(*points.columns, "block", *partial_aggs)
    )


def _aggregate_full_blocks(
    df: DataFrame, window_duration: timedelta, block_duration: timedelta
) -> DataFrame:
    """For each device and block, aggregate the preceding blocks fully covered by every window ending in it."""
    window = (
        Window.partitionBy("device_id")
        .orderBy("block")
        .rangeBetween(1 - window_duration // block_duration, -1)
    )
    middle_aggs = (
        merge_fn(agg_name).over(window).alias(f"middle_{agg_name}")
        for agg_name, merge_fn in _MERGE_FUNCTIONS.items()
    )
    blocks = _aggregate_per_bucket(
        df, period_number("event_timestamp", block_duration).alias("block")
    )
    return blocks.select("device_id", "block", *middle_aggs)
