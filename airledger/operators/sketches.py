"""Approximate aggregations using mergeable sketches, which keep shuffle size independent of fleet size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    when,
    xxhash64,
)

from airledger.functions.instants import utc_date
from airledger.operators.envelopes import INSERT

# 2^14 retained hashes: exact up to that many devices, and a standard error of 0.8 percent beyond.
THETA_LOG_ENTRIES = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def active_devices(readings: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices per date and over the trailing `days` ending on that date, in one scan.

    A union of theta sketches depends only on the set of devices, not on row order or partitioning.
    """
    sketch = theta_sketch_agg(xxhash64("device_id"), THETA_LOG_ENTRIES)
    daily_sketches = (
        readings.filter(isnotnull("event_timestamp"))
        .groupBy(utc_date("event_timestamp").alias("seen_on"))
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
    )
    is_same_day = col("age") == 0

    def estimate_device_count(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, THETA_LOG_ENTRIES))

    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("seen_on", col("age")).alias("event_date"))
        .agg(
            F.sum(when(is_same_day, col("readings"))).alias("readings"),
            estimate_device_count(when(is_same_day, col("sketch"))).alias(
                "active_devices"
            ),
            estimate_device_count(col("sketch")).alias(f"active_devices_{days}d"),
        )
        .filter(isnotnull("readings"))
    )


def _percentile_columns(column: str, percentiles: tuple[int, ...]) -> list[Column]:
    values = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return [
        values[index].alias(f"p{percentile}_{column}")
        for index, percentile in enumerate(percentiles)
    ]


def compute_aqi_percentiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate AQI percentiles per device, plus a fleet-wide row with a null `device_id`."""
    aqi_readings = readings.filter(isnotnull("aqi"))
    aggs = [count("*").alias("readings"), *_percentile_columns("aqi", percentiles)]
    fleet_stats = aqi_readings.agg(*aggs).filter(col("readings") > 0)
    return (
        aqi_readings.groupBy("device_id")
        .agg(*aggs)
        .unionByName(fleet_stats, allowMissingColumns=True)
    )


def compute_delay_percentiles(
    silver: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of insert latency, from device to change topic, per ingest date."""
    delay_ms = unix_millis("kafka_ingest_at") - unix_millis("event_timestamp")
    return (
        silver.filter((col("op_type") == INSERT) & delay_ms.isNotNull())
        .select(
            utc_date("kafka_ingest_at").alias("ingest_date"), delay_ms.alias("delay_ms")
        )
        .groupBy("ingest_date")
        .agg(
            count("*").alias("readings"),
            *_percentile_columns("delay_ms", percentiles),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Find keys that account for at least `min_share` of a Kafka partition's keyed messages.

    Counts are approximate, but no key below `min_share - max_error` is returned.
    """
    # A frequent-items sketch with m entries has an error of at most 3.5 / m of the total count.
    max_items_tracked = math.ceil(3.5 / (max_error / 2))
    threshold = min_share - max_error / 2
    top_keys = expr(
        f"approx_top_k(message_key, {math.ceil(1 / (min_share - max_error))}, {max_items_tracked})"
    )
    return (
        messages.filter(isnotnull("message_key"))
        .groupBy("kafka_partition")
        .agg(count("*").alias("partition_messages"), top_keys.alias("top_keys"))
        .selectExpr(
            "kafka_partition",
            "inline(top_keys) AS (message_key, estimated_messages)",
            "partition_messages",
        )
        .filter(col("estimated_messages") >= threshold * col("partition_messages"))
    )
