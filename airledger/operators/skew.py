"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from airledger.session import get_shuffle_partitions
from airledger.sources.scratch import checkpoint_df

# Sampling only affects how work is partitioned; results never depend on which rows are sampled.
PROBE_FRACTION = 0.01
# Keys with fewer rows are not worth splitting, regardless of their share of the data.
MIN_BUSY_ROWS = 10_000
MAX_BROADCAST_ROWS = 100_000


def find_hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Map each key larger than half an average shuffle partition to the number of splits it needs.

    The number of hot keys is at most twice the number of shuffle partitions.
    """
    num_splits = 2 * get_shuffle_partitions(df.sparkSession)
    size_rollup = (
        _sample_rows(df.select(key))
        .filter(isnotnull(key))
        .rollup(key)
        .agg(_estimated_row_count())
    )
    sizes = dict(_get_largest_groups(size_rollup, num_splits + 1).collect())
    split_size = sizes.pop(None, 0) / num_splits
    return {
        value: math.ceil(size / split_size)
        for value, size in sizes.items()
        if size > split_size
    }


def estimate_max_bucket_sizes(
    df: DataFrame, key: str, bucket: Column
) -> dict[object, float]:
    """Estimate the maximum rows per bucket for the N largest keys, where N is at most the shuffle partition count."""
    bucket_sizes = _sample_rows(df).groupBy(key, bucket).agg(_estimated_row_count())
    key_sizes = bucket_sizes.groupBy(key).agg(
        F.sum("size").alias("size"), F.max("size").alias("fullest")
    )
    return {
        row[key]: row.fullest
        for row in _get_largest_groups(
            key_sizes, get_shuffle_partitions(df.sparkSession)
        ).collect()
    }


def has_skewed_key(
    df: DataFrame, extract_keys: Callable[[DataFrame], DataFrame]
) -> bool:
    """Return whether any key is large enough to be worth splitting. `extract_keys` runs only on a sample."""
    keys = extract_keys(_sample_rows(df)).dropna()
    return not _get_largest_groups(
        keys.groupBy(*keys.columns).agg(_estimated_row_count()), 1
    ).isEmpty()


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "inner",
    busy_in: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys with a hash of `salt_by` to spread them across tasks.

    Only lookup rows with hot keys are replicated. If `df` is expensive to compute, pass a cheaper
    DataFrame with the same keys as `busy_in` to sample it instead.
    """
    hot_keys = find_hot_keys(df if busy_in is None else busy_in, key)
    if not hot_keys:
        return df.join(lookup, key, how)
    num_buckets = _salt_bucket_count(key, hot_keys)
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if it has at most MAX_BROADCAST_ROWS rows.

    Assumes narrow rows. Larger inputs are left to a shuffle join.
    """
    checkpointed = checkpoint_df(df)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_ROWS
        else checkpointed
    )


def with_group_totals(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this avoids processing a hot key in a single task.

    `df` is scanned three times, so it should be materialized or checkpointed.
    """
    group_totals = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return salted_join(df, group_totals, key, struct(*df.columns))


def _sample_rows(df: DataFrame) -> DataFrame:
    """Return a reproducible sample for estimating group sizes."""
    return df.sample(PROBE_FRACTION, seed=1)


def _estimated_row_count() -> Column:
    return (F.count("*") / PROBE_FRACTION).alias("size")


def _get_largest_groups(groups: DataFrame, count: int) -> DataFrame:
    return (
        groups.filter(col("size") >= MIN_BUSY_ROWS).orderBy(desc("size")).limit(count)
    )


def _salt_bucket_count(key: str, hot_keys: dict[object, int]) -> Column:
    """Return the number of salt buckets for each row's key.

    Counts are rounded up to powers of two, so a few set lookups cover any number of hot keys.
    """
    keys_by_bucket_count = defaultdict(list)
    for value, num_buckets in hot_keys.items():
        keys_by_bucket_count[2 ** math.ceil(math.log2(num_buckets))].append(value)
    return coalesce(
        *(
            when(col(key).isin(keys), num_buckets)
            for num_buckets, keys in keys_by_bucket_count.items()
        ),
        lit(1),
    )
