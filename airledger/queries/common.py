"""Input readers and lake setup helpers shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import envelopes, medallion
from airledger.plans import layers
from airledger.plans.lake import Lake, landing_to_bronze
from airledger.sources.inputs import input_path, read_input, repartition_small_scan
from airledger.sources.scratch import new_scratch_path
from airledger.sources.topics import FileSource

GOLD_COLUMNS = (*medallion.DEVICE_DAY_KEY, *medallion.STATISTIC_COLUMNS)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest dump of the operational table."""
    return read_input(spark, data_dir, "sensor_readings")


def read_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the device templates, which are manually maintained site documents."""
    return read_input(spark, data_dir, "device_templates")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the telemetry messages from the device topic."""
    return read_input(spark, data_dir, "telemetry_messages")


def change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages from the change topics."""
    return read_input(spark, data_dir, "change_messages")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landing table."""
    return read_input(spark, data_dir, "change_landing")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed records, with their Kafka metadata as columns."""
    return envelopes.landing_to_records(
        repartition_small_scan(landing(spark, data_dir))
    )


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver from the landing table without materializing it, for queries that read it once."""
    return medallion.silver(landing_to_bronze(landing(spark, data_dir)))


def silver_since(spark: SparkSession, data_dir: str, since: datetime) -> DataFrame:
    """Return the silver rows measured at or after `since`. Clearly older records are filtered out before parsing."""
    candidates = landing(spark, data_dir).filter(
        envelopes.may_contain_reading_since(since)
    )
    return medallion.filter_measured_since(
        medallion.silver(landing_to_bronze(candidates)), since
    )


def create_lake(spark: SparkSession, data_dir: str, store_bronze: bool = False) -> Lake:
    """Create an empty lake that uses the landing table in `data_dir` as its history."""
    history_path = input_path(data_dir, "change_landing")
    return Lake.under(
        spark,
        new_scratch_path(spark, "lake"),
        history=history_path,
        store_bronze=store_bronze,
    )


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with silver materialized."""
    lake = create_lake(spark, data_dir)
    layers.rebuild_silver(lake)
    return lake


def create_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with silver and gold materialized."""
    lake = create_lake_with_silver(spark, data_dir)
    layers.rebuild_gold(lake)
    return lake


def create_stream_source(data_dir: str, table_name: str) -> FileSource:
    """Create a streaming file source for an input table."""
    return FileSource(input_path(data_dir, table_name))
