"""Reconciliation of the operational table against its CDC replica."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from airledger.functions.instants import utc_date
from airledger.operators.changelog import list_differing_fields
from airledger.schemas import READING_FIELDS

MISSING, EXTRA, DIFFERENT = STATUSES = (
    "missing_in_replica",
    "extra_in_replica",
    "different",
)


def find_row_differences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the ids that differ between a source snapshot and the replica, with a status and the differing columns."""
    reading = struct(*READING_FIELDS)
    source_rows = source.withColumn(
        "temperature", col("temperature").cast("double")
    ).select("id", reading.alias("source"))
    replica_rows = replica.select(col("event_id").alias("id"), reading.alias("replica"))
    diff_columns = list_differing_fields("source", "replica")
    status = (
        when(isnull("replica"), MISSING)
        .when(isnull("source"), EXTRA)
        .when(diff_columns != "", DIFFERENT)
    )
    return (
        source_rows.join(replica_rows, "id", "full")
        .select(
            "id",
            status.alias("status"),
            when(status == DIFFERENT, diff_columns).alias("differing_columns"),
        )
        .filter(isnotnull("status"))
    )


def compare_daily_totals(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare daily row counts, device counts and AQI sums between the source and the replica."""

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        event_date = utc_date("event_timestamp").alias("event_date")
        return df.select(lit(side).alias("side"), event_date, "device_id", "aqi")

    sides = ("source", "replica")
    per_device = (
        tag_side(source, "source")
        .unionByName(tag_side(replica, "replica"))
        .groupBy("event_date", "device_id")
        .agg(
            *(count_if(col("side") == side).alias(f"{side}_rows") for side in sides),
            *(
                F.sum(when(col("side") == side, col("aqi"))).alias(f"{side}_aqi")
                for side in sides
            ),
        )
    )
    totals = per_device.groupBy("event_date").agg(
        *(expr(f"sum({side}_rows) AS {side}_rows") for side in sides),
        *(
            expr(
                f"count_if({side}_rows > 0 AND device_id IS NOT NULL) AS {side}_devices"
            )
            for side in sides
        ),
        *(expr(f"coalesce(sum({side}_aqi), 0) AS {side}_aqi_sum") for side in sides),
    )
    totals_match = " AND ".join(
        f"source_{metric} = replica_{metric}"
        for metric in ("rows", "devices", "aqi_sum")
    )
    return totals.withColumn("in_step", expr(totals_match))
