"""Change data capture (CDC) queries: publish the operational table to the change topic and land the topics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.capture import parse_published_records
from airledger.operators.envelopes import landing_to_records
from airledger.plans import capture
from airledger.queries import common, timeline
from airledger.schemas import READING_FIELDS, READINGS_TOPIC
from airledger.sources.inputs import read_input
from airledger.sources.scratch import new_scratch_path
from airledger.sources.tables import Table
from airledger.streaming import landing

ROUTES = {READINGS_TOPIC: "raw_readings", "cdc.public.service_visits": "raw_visits"}


def capture_initial_snapshot(
    spark: SparkSession, data_dir: str, captured_at: datetime = timeline.DUMP_TIME
) -> DataFrame:
    """Publish every row of the operational table as a snapshot record, and read the records back."""
    topic = capture.change_topic(spark, new_scratch_path(spark, "topic"))
    return parse_published_records(
        capture.publish_snapshot(common.readings(spark, data_dir), topic, captured_at)
    )


def capture_table_changes(
    spark: SparkSession, data_dir: str, captured_at: datetime = timeline.DUMP_TIME
) -> DataFrame:
    """Publish the inserts, updates and deletes between the two dumps, and return them with before and after images."""
    old_snapshot = read_input(spark, data_dir, "sensor_readings_prior")
    new_snapshot = common.readings(spark, data_dir)
    topic = capture.change_topic(spark, new_scratch_path(spark, "topic"))
    changes = capture.publish_differences(
        old_snapshot, new_snapshot, topic, captured_at
    )
    fields = (
        f"{image}.{name} AS {image}_{name}"
        for image in ("before", "after")
        for name in READING_FIELDS
    )
    return changes.selectExpr("id", "op", *fields)


def _land_topics(spark: SparkSession, data_dir: str, routes: Mapping[str, str]) -> str:
    scratch_path = new_scratch_path(spark, "landing")
    source = common.create_stream_source(data_dir, "change_messages")
    landing.start_landing(
        spark, source, f"{scratch_path}/raw", routes, f"{scratch_path}/restart"
    ).awaitTermination()
    return f"{scratch_path}/raw"


def land_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings' change topic into a new landing table, and read its records back."""
    raw_path = _land_topics(spark, data_dir, {READINGS_TOPIC: "change_landing"})
    return landing_to_records(
        Table(spark, f"{raw_path}/change_landing", schemas.LANDING).read()
    )


def route_topics(
    spark: SparkSession, data_dir: str, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Stream several change topics into separate landing tables, and reconcile the record counts per topic."""
    return landing.reconcile_topic_counts(
        common.change_messages(spark, data_dir),
        _land_topics(spark, data_dir, routes),
        routes,
    )
