"""Medallion layer queries: full rebuilds, incremental updates, streaming and data quality tests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from airledger.operators import envelopes, medallion, quality
from airledger.plans import layers, migration
from airledger.plans.lake import Lake
from airledger.queries import common
from airledger.queries.common import GOLD_COLUMNS
from airledger.sources.scratch import new_scratch_path
from airledger.streaming.layers import FinalizedDailyStatistics, start_medallion


def bronze_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed CDC envelopes as typed bronze rows, with null fields falling back to the before image."""
    lake = common.create_lake(spark, data_dir, store_bronze=True)
    layers.publish_bronze(lake)
    return lake.bronze.read()


def bronze_changes_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed CDC envelope into a typed row from a single image, preserving updates to null."""
    return envelopes.bronze(common.records(spark, data_dir), by_op=True)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver: complete readings with parsed timestamps and severity bands."""
    return common.create_lake_with_silver(spark, data_dir).silver.read()


def gold_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and then gold, aggregating AQI, temperature and position per device and day."""
    return (
        common.create_lake_with_gold(spark, data_dir)
        .gold.read()
        .select(*GOLD_COLUMNS, "last_aggregated_at")
    )


def medallion_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and test all three layers, and return a summary of each."""
    return layers.build(common.create_lake(spark, data_dir, store_bronze=True))


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from the landing table, then apply new CDC topic records in daily increments."""
    lake = common.create_lake(spark, data_dir)
    layers.apply_increments(lake, common.change_messages(spark, data_dir))
    return lake.gold.read().select(*GOLD_COLUMNS)


def gold_from_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics from the latest version of each non-deleted reading."""
    return layers.rebuild_from_current_state(
        common.create_lake(spark, data_dir)
    ).select(*GOLD_COLUMNS)


def telemetry_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the telemetry topic through the operational table, CDC and all layers to gold."""
    source = common.create_stream_source(data_dir, "telemetry_messages")
    lake = migration.telemetry_to_gold(
        spark, source, new_scratch_path(spark, "migration")
    )
    return lake.gold.read().select(*GOLD_COLUMNS)


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC topic into empty layers, and return the gold table."""
    scratch_dir = new_scratch_path(spark, "lake")
    lake = Lake.under(spark, scratch_dir)
    start_medallion(
        common.create_stream_source(data_dir, "change_messages"),
        lake,
        f"{scratch_dir}/restart",
    ).awaitTermination()
    return lake.gold.read().select(*GOLD_COLUMNS)


def stream_gold_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing table and publish statistics as each daily window closes, dropping late readings."""
    scratch_dir = new_scratch_path(spark, "closed-days")
    job = FinalizedDailyStatistics(spark, scratch_dir)
    job.run(
        common.create_stream_source(data_dir, "change_landing"),
        f"{scratch_dir}/restart",
    )
    return job.table.read().select(*GOLD_COLUMNS)


def _build_layers_from_bronze(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Build the layers, materializing only bronze so JSON is parsed once and each test computes only the columns it needs."""
    bronze_df = bronze_changes(spark, data_dir)
    silver_df = medallion.silver(bronze_df)
    return {
        "bronze": bronze_df,
        "silver": silver_df,
        "gold": medallion.gold(silver_df).select(*GOLD_COLUMNS),
    }


def data_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data quality tests on the three layers and count failures per test."""
    return quality.build_failure_report(_build_layers_from_bronze(spark, data_dir))


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that fail data quality tests, and count them per test, reading and device."""
    failure_dfs = layers.store_failing_rows(
        _build_layers_from_bronze(spark, data_dir), new_scratch_path(spark, "failures")
    )
    all_failures_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        failure_dfs.values(),
    )
    return all_failures_df.groupBy(*quality.TEST_KEY, "event_id", "device_id").agg(
        count("*").alias("failing_rows")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in landed CDC envelopes, and flag new fields and type changes."""
    return quality.detect_schema_drift(common.records(spark, data_dir))
