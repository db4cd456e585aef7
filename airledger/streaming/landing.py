"""Ingest CDC topics into their landing tables."""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from airledger import schemas
from airledger.operators.envelopes import (
    landing_to_records,
    records_to_landing,
    messages_to_records,
)
from airledger.sources.scratch import cached
from airledger.sources.tables import Table
from airledger.sources.topics import Source
from airledger.streaming.batches import start_batch_stream


def start_landing(
    spark: SparkSession,
    source: Source,
    raw_path: str,
    routes: Mapping[str, str],
    checkpoint_path: str,
) -> StreamingQuery:
    """Append unparsed records and their metadata to tables under `raw_path`. `routes` maps topics to table names.

    Records from unmapped topics and records without a value are skipped. Topics may share a table.
    """
    tables = {
        name: Table(spark, f"{raw_path}/{name}", schemas.LANDING).create()
        for name in routes.values()
    }

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) if len(tables) > 1 else nullcontext():
            for name, table in tables.items():
                topics = [topic for topic, target in routes.items() if target == name]
                table.append(
                    records_to_landing(messages_to_records(batch_df, topics)), token
                )

    return start_batch_stream(
        source.stream(spark, schemas.CHANGE_MESSAGES, checkpoint_path),
        process_batch,
        checkpoint_path,
        source.batching,
    )


def reconcile_topic_counts(
    messages_df: DataFrame, raw_path: str, routes: Mapping[str, str]
) -> DataFrame:
    """Return each topic's target table, if any, and its received, landed and skipped message counts."""
    combined_df = messages_df.selectExpr("topic", "false AS is_landed")
    for name in set(routes.values()):
        landing_df = Table(
            messages_df.sparkSession, f"{raw_path}/{name}", schemas.LANDING
        ).read()
        combined_df = combined_df.union(
            landing_to_records(landing_df).selectExpr("topic", "true AS is_landed")
        )
    target_exprs = (when(col("topic") == topic, name) for topic, name in routes.items())
    return (
        combined_df.groupBy(
            "topic",
            coalesce(*target_exprs, lit(None).cast("string")).alias("target_table"),
        )
        .agg(
            count_if(~col("is_landed")).alias("received"),
            count_if("is_landed").alias("landed"),
        )
        .withColumn("skipped", col("received") - col("landed"))
    )
