"""Estimate each device's home position as the geometric median of its position fixes.

Each device's fixes are hashed into blocks of bounded size. A single-block device is solved within one
task. Larger devices use an iterative descent initialised from their block medians: each iteration
evaluates a few trial points against every block, and Spark aggregates the partial sums.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from airledger.functions import descent
from airledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    is_valid_position,
    vector_to_latitude,
    vector_to_longitude,
    unit_vector,
)
from airledger.operators.ordering import first_per_key
from airledger.operators.skew import salted_join
from airledger.session import get_shuffle_partitions
from airledger.sources.scratch import checkpoint_df

FIXES_PER_BLOCK = 4096

# Grouping key of a median search and schema of its trial points; `best` is the lowest mean distance so far.
_SEARCH = ["device_id", "fixes", "blocks", "search"]
_TRIAL = (
    "device_id string, fixes bigint, blocks bigint, search int, "
    "x double, y double, z double, best double, is_over boolean"
)
_SUMS = [f"sum_{name}" for name in descent.SUM_COLUMNS]


def estimate_home_positions(readings: DataFrame) -> DataFrame:
    """Find the point that minimises the mean great-circle distance to each device's valid positions."""
    blocks = checkpoint_df(_pack_fixes_into_blocks(readings.where(is_valid_position())))
    trials = checkpoint_df(_compute_block_medians(blocks))
    completed_trials = [trials.where("is_over")]
    while not (active_trials := trials.where("NOT is_over")).isEmpty():
        trials = checkpoint_df(_advance_search(_evaluate_trials(active_trials, blocks)))
        completed_trials.append(trials.where("is_over"))
    return (
        first_per_key(
            reduce(DataFrame.unionByName, completed_trials), ["device_id"], ["best"]
        )
        .withColumn("home", struct(*AXES))
        .select(
            "device_id",
            "fixes",
            vector_to_latitude("home").alias("home_latitude"),
            vector_to_longitude("home").alias("home_longitude"),
            (col("best") * EARTH_RADIUS_M).alias("mean_distance_m"),
        )
    )


def _pack_fixes_into_blocks(fixes: DataFrame) -> DataFrame:
    """Return one row per device and block, with a flat x, y, z array of up to roughly FIXES_PER_BLOCK fixes."""
    fix_counts = fixes.groupBy("device_id").agg(count("*").alias("fixes"))
    block_id = pmod(F.hash("id"), "blocks")
    return (
        salted_join(fixes, fix_counts, "device_id", col("id"))
        .withColumn("blocks", ceil(col("fixes") / FIXES_PER_BLOCK))
        .withColumns({"block": block_id, "fix": unit_vector()})
        .groupBy("device_id", "fixes", "blocks", "block")
        .agg(expr("flatten(collect_list(array(fix.*))) AS coordinates"))
    )


def _compute_block_medians(blocks: DataFrame) -> DataFrame:
    """Compute the geometric medians of each block.

    These are final for single-block devices. Other devices get one starting point per lattice cell
    that contains a block median.
    """

    def compute_medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                (
                    row.device_id,
                    row.fixes,
                    row.blocks,
                    descent.cells(point),
                    *point,
                    distance,
                    row.blocks == 1,
                )
                for row in batch.itertuples()
                for point, distance in descent.find_geometric_medians(
                    row.coordinates.reshape(-1, 3)
                )
            )

    initial_trials = first_per_key(
        blocks.mapInPandas(compute_medians, _TRIAL), _SEARCH, ["best", *AXES]
    )
    return initial_trials.withColumn(
        "best", when(col("is_over"), col("best")).otherwise(np.inf)
    )


def _evaluate_trials(trials: DataFrame, blocks: DataFrame) -> DataFrame:
    """Evaluate each trial point against all blocks of its device and aggregate the partial sums."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for row in batch.itertuples():
                points = row.points.reshape(-1, 3)
                sums = descent.measure(row.coordinates.reshape(-1, 3), points, row.best)
                search_key = (row.device_id, row.fixes, row.blocks, row.search)
                results += [
                    (*search_key, *point, row.best, False, *point_sums)
                    for point, point_sums in zip(points, sums)
                ]
            yield pd.DataFrame(results)

    searches = trials.groupBy(*_SEARCH, "best").agg(
        expr("flatten(collect_set(array(x, y, z))) AS points")
    )
    search_blocks = searches.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    # These rows are few but CPU-intensive, so fix the partition count instead of deriving it from data size.
    join_keys = ["device_id", "block"]
    num_partitions = get_shuffle_partitions(trials.sparkSession)
    return (
        search_blocks.repartition(num_partitions, *join_keys)
        .join(
            blocks.where(col("blocks") > 1)
            .select(*join_keys, "coordinates")
            .repartition(num_partitions, *join_keys),
            join_keys,
        )
        .mapInPandas(
            compute_partial_sums,
            ", ".join([_TRIAL, *(f"{name} double" for name in _SUMS)]),
        )
        .groupBy(*trials.columns)
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )


def _advance_search(evaluated_trials: DataFrame) -> DataFrame:
    """Return the next trial points for each search, or its result if it has finished."""

    def run_descent_step(search_key: tuple, trials: pd.DataFrame) -> pd.DataFrame:
        points, sums = trials[list(AXES)].to_numpy(), trials[_SUMS].to_numpy()
        points, best_distance, is_complete = descent.advance_median_search(
            points, sums, trials["best"].iloc[0]
        )
        return pd.DataFrame(
            (*search_key, *point, best_distance, is_complete) for point in points
        )

    return evaluated_trials.groupBy(*_SEARCH).applyInPandas(run_descent_step, _TRIAL)
