"""Salted aggregation over arbitrarily large groups of duplicate rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from airledger.session import get_shuffle_partitions

SALT_COLUMN = "salt"


def with_salt(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Add a `salt` column that spreads each group's rows over as many buckets as there are shuffle partitions."""
    return df.withColumn(
        SALT_COLUMN,
        pmod(xxhash64(*hash_columns), lit(get_shuffle_partitions(df.sparkSession))),
    )


def aggregate_salted_groups(
    df: DataFrame, key: str, value: Column, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per (key, salt) with the key's overall min or max value as `chosen`, omitting single-row keys.

    Join the result back to `df` on the key and salt. To avoid skew, each group is pre-aggregated to one row per salt
    before the shuffle by key.
    """
    key_window = Window.partitionBy(key)
    partial_aggs = df.groupBy(key, SALT_COLUMN).agg(
        agg_fn(value).alias("chosen"), count("*").alias("size")
    )
    final_aggs = partial_aggs.withColumns(
        {
            "chosen": agg_fn(col("chosen")).over(key_window),
            "size": F.sum("size").over(key_window),
        }
    )
    return final_aggs.filter(col("size") > 1).drop("size")
