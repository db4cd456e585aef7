"""Streaming CDC jobs that maintain the medallion layers, finalized daily statistics and the current-state table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, unix_date, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from airledger import schemas
from airledger.functions.instants import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_start,
)
from airledger.operators import changelog, envelopes, medallion
from airledger.plans.lake import GOLD_SCHEMA, SILVER_SCHEMA, Lake, landing_to_bronze
from airledger.plans.layers import add_to_gold, catch_up
from airledger.sources.files import ProgressLog
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.scratch import cached
from airledger.sources.tables import Table, UpsertTable
from airledger.sources.topics import Batching, Source
from airledger.streaming.batches import iter_triggers, start_batch_stream


def start_medallion(source: Source, lake: Lake, checkpoint_path: str) -> StreamingQuery:
    """Append each CDC micro-batch to landing, bronze and silver, and update the affected gold partitions."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        lake.landed.append(
            envelopes.records_to_landing(envelopes.messages_to_records(batch_df)), token
        )
        catch_up(lake)

    lake.gold.create()
    changes_df = source.stream(lake.spark, schemas.CHANGE_MESSAGES, checkpoint_path)
    return start_batch_stream(
        changes_df, process_batch, checkpoint_path, source.batching
    )


class CurrentState:
    """Maintains the latest change per reading from the CDC topic. Deleted readings are kept as tombstones."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"event_id bigint, is_deleted boolean, {schemas.ROW_IMAGE_SCHEMA}, {schemas.KAFKA_POSITION_SCHEMA}"
        self.table = UpsertTable(
            spark, path, schema, changelog.last_changes, changelog.id_bucket("event_id")
        ).create()

    def start(self, source: Source, checkpoint_path: str) -> StreamingQuery:
        """Start consuming the CDC topic."""
        changes_df = source.stream(
            self.table.spark, schemas.CHANGE_MESSAGES, checkpoint_path
        )
        return start_batch_stream(
            changes_df, self.apply, checkpoint_path, source.batching
        )

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Upsert a micro-batch of CDC messages. Idempotent per token."""
        self.table.upsert(
            changelog.to_upserts(
                envelopes.changes(
                    envelopes.messages_to_records(repartition_small_scan(batch_df))
                )
            ),
            token,
        )


class FinalizedDailyStatistics:
    """Streams the landing table and publishes each day's statistics once that day closes.

    A day closes when the latest Kafka ingestion time reaches the end of the day plus `grace_period`; device
    timestamps never close a day. Readings that arrive after this cutoff go to the `late` table. Publishing
    waits until the backlog is processed, so read order does not matter. Published days are immutable:
    readings for them in a later backlog are also treated as late.
    """

    def __init__(
        self, spark: SparkSession, path: str, grace_period: timedelta = 2 * HOUR
    ):
        self.table = Table(
            spark, f"{path}/closed_days", GOLD_SCHEMA, partition_by="event_date"
        ).create()
        self.late = Table(spark, f"{path}/late_readings", SILVER_SCHEMA).create()
        self._open_days = Table(
            spark, f"{path}/open_days", GOLD_SCHEMA, partition_by="event_date"
        ).create()
        self._clock = ProgressLog(spark, f"{path}/clock")
        self._open_for = to_micros(DAY + grace_period)

    def run(self, source: Source, checkpoint_path: str) -> None:
        """Stream the landing table, publishing closed days after each backlog."""
        landing_df = source.stream(self.table.spark, schemas.LANDING, checkpoint_path)
        for _ in iter_triggers(source.batching):
            start_batch_stream(
                landing_df, self.apply, checkpoint_path, Batching()
            ).awaitTermination()
            self.publish()

    def apply(self, batch_df: DataFrame, token: str) -> None:
        """Process a micro-batch of landing rows. Idempotent per token."""
        silver_df = medallion.silver(landing_to_bronze(batch_df)).dropna(
            subset=["event_date", "kafka_ingest_at"]
        )
        is_late = (
            micros_between(period_start("event_timestamp", DAY), "kafka_ingest_at")
            >= self._open_for
        )
        with cached(silver_df) as readings_df:
            max_arrival_micros, affected_days = readings_df.agg(
                unix_micros(F.max("kafka_ingest_at")),
                collect_set(when(~is_late, unix_date("event_date"))),
            ).first()
            if max_arrival_micros is None:
                return
            published_days = self.table.days() & set(affected_days)
            is_late |= unix_date("event_date").isin(sorted(published_days))
            self.late.append(readings_df.filter(is_late).hint("rebalance"), token)
            if open_days := set(affected_days) - published_days:
                add_to_gold(
                    self._open_days, readings_df.filter(~is_late), open_days, token
                )
        progress = self._clock.last()
        if not progress or progress["epoch_micros"] < max_arrival_micros:
            self._clock.add({"epoch_micros": max_arrival_micros})

    def publish(self) -> None:
        """Append the statistics for days that have closed since the last call."""
        if progress := self._clock.last():
            last_closed_day = (progress["epoch_micros"] - self._open_for) // to_micros(
                DAY
            )
            if days_to_publish := {
                day
                for day in self._open_days.days() - self.table.days()
                if day <= last_closed_day
            }:
                self.table.append(
                    self._open_days.read_days(days_to_publish),
                    f"day-{max(days_to_publish)}",
                )
