"""Per-device air quality baselines, computed by iterative sigma clipping.

Spark aggregates the readings into one histogram per device, which a single task clips to convergence.
A device with too many distinct values is clipped once using its moments, and Spark re-aggregates the
remaining values. Bounds use exact integer arithmetic, so a value exactly on a bound is retained.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
)

from airledger.operators.skew import salted_join
from airledger.sources.scratch import checkpoint_df, materialize_as_parquet

# Maximum length of a histogram passed to a single task. A healthy sensor has a few hundred distinct values.
MAX_HISTOGRAM_LENGTH = 10_000

# Until a device converges (`is_final`), only its bounds and iteration count are up to date.
_CLIPPED_SCHEMA = (
    "device_id string, readings bigint, kept bigint, baseline_aqi double, low_aqi int, high_aqi int, "
    "rounds int, is_final boolean"
)


def compute_sigma_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute per-device baselines, dropping values beyond `num_stddevs` sigma from the mean until convergence."""
    if num_stddevs < 1:
        raise ValueError(
            "a limit below one standard deviation could discard every value"
        )
    counts = readings.where(isnotnull("aqi")).groupBy("device_id", "aqi").count()
    histograms = checkpoint_df(
        counts.selectExpr("*", "bigint(NULL) AS readings", "0 AS rounds")
    )
    converged_dfs = []
    while True:
        clipped = checkpoint_df(
            _sigma_clip_summaries(
                _summarize_histograms(histograms), Fraction(num_stddevs)
            )
        )
        converged_dfs.append(clipped.where("is_final").drop("is_final"))
        unconverged = clipped.where("NOT is_final")
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        with_bounds = salted_join(
            histograms.select(*counts.columns), unconverged, "device_id", col("aqi")
        )
        histograms = materialize_as_parquet(
            with_bounds.where("aqi BETWEEN low_aqi AND high_aqi").select(
                *histograms.columns
            )
        )


def _summarize_histograms(histograms: DataFrame) -> DataFrame:
    """Compute each device's exact moments, min and max, and collect its histogram if within `MAX_HISTOGRAM_LENGTH`."""
    moments = histograms.groupBy("device_id").agg(
        coalesce(F.max("readings"), F.sum("count")).alias("readings"),
        F.max("rounds").alias("rounds"),
        F.sum("count").alias("kept"),
        expr("sum(decimal(aqi) * count) AS total"),
        expr("sum(decimal(aqi) * aqi * count) AS squares"),
        F.min("aqi").alias("low"),
        F.max("aqi").alias("high"),
        F.count("*").alias("length"),
    )
    low_cardinality_devices = moments.where(
        col("length") <= MAX_HISTOGRAM_LENGTH
    ).select("device_id")
    entries = (
        salted_join(histograms, low_cardinality_devices, "device_id", col("aqi"))
        .groupBy("device_id")
        .agg(flatten(collect_list(array("aqi", "count"))).alias("entries"))
    )
    return moments.join(entries, "device_id", "left")


def _sigma_clip_summaries(summaries: DataFrame, num_stddevs: Fraction) -> DataFrame:
    """Sigma-clip each device to convergence if its histogram was collected, otherwise for one iteration."""

    def compute_bounds(
        num_retained: int, total: int, sum_squares: int
    ) -> tuple[int, int]:
        scaled_margin = math.isqrt(
            int(num_stddevs**2 * (num_retained * sum_squares - total**2))
        )
        return math.ceil(Fraction(total - scaled_margin, num_retained)), math.floor(
            Fraction(total + scaled_margin, num_retained)
        )

    def clip_device(device) -> tuple:
        num_retained = int(device.kept)
        total = int(device.total)
        sum_squares = int(device.squares)
        low, high, iterations = device.low, device.high, device.rounds
        histogram = (
            None
            if device.entries is None
            else dict(device.entries.reshape(-1, 2).tolist())
        )
        while True:
            lower_bound, upper_bound = compute_bounds(num_retained, total, sum_squares)
            has_converged = lower_bound <= low and high <= upper_bound
            if not has_converged:
                low, high, iterations = lower_bound, upper_bound, iterations + 1
            if has_converged or histogram is None:
                aqi_range = max(low, device.low), min(high, device.high)
                return (
                    device.device_id,
                    device.readings,
                    num_retained,
                    total / num_retained,
                    *aqi_range,
                    iterations,
                    has_converged,
                )
            histogram = {
                value: count
                for value, count in histogram.items()
                if low <= value <= high
            }
            num_retained, total, sum_squares = (
                sum(n * value**power for value, n in histogram.items())
                for power in range(3)
            )
            low, high = min(histogram), max(histogram)

    def clip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(clip_device, batch.itertuples()))

    return summaries.mapInPandas(clip_batches, _CLIPPED_SCHEMA)
