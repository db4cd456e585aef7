"""Detect duplicate rows and inconsistent device ids written to the operational table by an insert-only sink."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lower, struct, trim

from airledger.schemas import READING_FIELDS


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find readings stored under multiple ids, returning the lowest id and the number of extra rows for each.

    Rows without a timestamp are excluded because duplicates are indistinguishable from repeated measurements.
    """
    return (
        readings.filter(isnotnull("event_timestamp"))
        .groupBy(*READING_FIELDS)
        .agg(F.min("id").alias("first_id"), (count("*") - 1).alias("surplus_rows"))
        .filter(col("surplus_rows") > 0)
    )


def find_device_id_variants(readings: DataFrame) -> DataFrame:
    """Map device ids that differ only in case or padding to their most frequent variant, `usual_id`."""
    variant_counts = (
        readings.groupBy("device_id")
        .agg(count("*").alias("readings"))
        .withColumn("plain_id", lower(trim("device_id")))
    )
    most_frequent = F.min(struct(-col("readings"), "device_id", "readings"))
    canonical_ids = variant_counts.groupBy("plain_id").agg(
        most_frequent["device_id"].alias("usual_id"),
        most_frequent["readings"].alias("usual_readings"),
    )
    return (
        variant_counts.join(canonical_ids, "plain_id")
        .filter(col("device_id") != col("usual_id"))
        .drop("plain_id")
    )
