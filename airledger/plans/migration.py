"""End-to-end pipeline from the device topic to gold, run as a single job."""

from pyspark.sql import SparkSession

from airledger.plans import capture
from airledger.plans.lake import Lake
from airledger.plans.layers import catch_up, run_tests
from airledger.schemas import READINGS_TOPIC
from airledger.sources.topics import FileSource, Source
from airledger.streaming import ingestion, landing


def telemetry_to_gold(spark: SparkSession, source: Source, root: str) -> Lake:
    """Ingest telemetry messages, publish and land the inserts, then update and test the layers.

    Each stage checkpoints its progress under `root`. A rerun, including after an interruption,
    resumes each stage from its checkpoint and processes only new data.
    """
    if source.batching.interval:
        raise ValueError(
            "the stages run one after another, so the source must not have an interval"
        )
    readings = ingestion.operational_table(
        spark, f"{root}/operational/sensor_readings"
    ).create()
    quarantine_path = f"{root}/operational/quarantine"
    ingestion.start_ingest(
        spark, source, readings.path, quarantine_path, f"{root}/restart/ingest"
    ).awaitTermination()

    topic = capture.change_topic(spark, f"{root}/change_topic")
    capture.publish_inserts(readings, topic)

    lake = Lake.under(spark, root)
    routes = {READINGS_TOPIC: lake.landing_name}
    landing.start_landing(
        spark, FileSource(topic.path), lake.raw, routes, f"{root}/restart/landing"
    ).awaitTermination()
    catch_up(lake)
    run_tests(lake)
    return lake
