"""Ingest the telemetry topic into the operational table, the quarantine table and the hourly backup."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airledger import schemas
from airledger.functions.instants import HOUR, period_start
from airledger.operators.messages import validate_messages
from airledger.operators.ordering import row_index_in_partition
from airledger.schemas import DELIVERY_KEY, READING_FIELDS
from airledger.sources.backup import (
    HOUR_PARTITION_COLUMNS,
    LINES_PER_FILE,
    backup_lines,
    read_backup,
)
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.scratch import cached
from airledger.sources.tables import Table
from airledger.sources.topics import Source
from airledger.streaming.batches import start_batch_stream

_MAX_TASKS = 2**20


def operational_table(spark: SparkSession, path: str) -> Table:
    """Return the table of accepted readings and their source message metadata."""
    return Table(spark, path, f"{schemas.SENSOR_READINGS}, {schemas.ARRIVAL_SCHEMA}")


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected messages."""
    return Table(
        spark, path, f"{schemas.ARRIVAL_SCHEMA}, reason string, message_value string"
    )


def _get_max_id(readings: Table) -> int:
    """Return the maximum ID, or 0 if there is none. IDs increase across commits, so it is in the latest non-empty one."""
    for commit in reversed(readings.commits()):
        max_id = readings.read_commits([commit]).agg(F.max("id")).first()[0]
        if max_id is not None:
            return max(max_id, 0)
    return 0


def _with_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign unique IDs above `last_id` without a shuffle by interleaving per-partition row indexes."""
    return df.withColumn(
        "id", last_id + 1 + row_index_in_partition() * _MAX_TASKS + spark_partition_id()
    )


def start_ingest(
    spark: SparkSession, source: Source, target: str, quarantine: str, restart: str
) -> StreamingQuery:
    """Append valid messages to the operational table, which must exist, and quarantine invalid ones."""
    readings_table = operational_table(spark, target).require()
    rejects_table = quarantine_table(spark, quarantine).create()

    def process_batch(batch_df: DataFrame, token: str) -> None:
        is_invalid = isnotnull("reason")
        invalid_payload = when(is_invalid, col("message_value")).alias("message_value")
        validated_df = validate_messages(repartition_small_scan(batch_df)).select(
            *DELIVERY_KEY, "created_at", *READING_FIELDS, "reason", invalid_payload
        )
        with cached(validated_df):
            readings_table.append(
                _with_ids(
                    validated_df.filter(~is_invalid), _get_max_id(readings_table)
                ),
                token,
            )
            rejects_table.append(
                validated_df.filter(is_invalid).hint("rebalance"), token
            )

    return start_batch_stream(
        source.stream(spark, schemas.TELEMETRY_MESSAGES, restart),
        process_batch,
        restart,
        source.batching,
    )


def start_backup(
    spark: SparkSession, source: Source, backup: str, restart: str
) -> StreamingQuery:
    """Back up every message value, partitioned by arrival hour. Spark's file sink guarantees exactly-once writes."""
    lines_df = backup_lines(source.stream(spark, schemas.TELEMETRY_MESSAGES, restart))
    if source.is_small_backlog(spark, schemas.TELEMETRY_MESSAGES):
        # File creation dominates the cost for small backlogs, so distribute the hourly partitions across cores.
        lines_df = lines_df.repartition(
            spark.sparkContext.defaultParallelism, *HOUR_PARTITION_COLUMNS
        )
    return (
        lines_df.writeStream.format("text")
        .partitionBy(*HOUR_PARTITION_COLUMNS)
        .options(maxRecordsPerFile=LINES_PER_FILE, checkpointLocation=str(restart))
        .trigger(**source.batching.trigger)
        .start(str(backup))
    )


def run_fanout(
    spark: SparkSession,
    source: Source,
    target: str,
    quarantine: str,
    backup: str,
    restart: str,
) -> None:
    """Fan out one topic to all three sinks until the backlog is processed or the job is stopped.

    Ingestion and backup run as independent queries, so neither blocks the other. If one fails,
    the other is stopped and the error is raised; a rerun resumes each from its own checkpoint.
    """
    queries = [start_ingest(spark, source, target, quarantine, f"{restart}/ingest")]
    try:
        queries.append(start_backup(spark, source, backup, f"{restart}/backup"))
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def reconcile_hourly_counts(
    messages_df: DataFrame, target: str, quarantine: str, backup: str
) -> DataFrame:
    """Count the messages received and the rows written to each sink, per arrival hour."""
    spark = messages_df.sparkSession
    datasets = {
        "received": messages_df,
        "inserted": operational_table(spark, target).read(),
        "quarantined": quarantine_table(spark, quarantine).read(),
        "backed_up": read_backup(spark, backup).withColumnRenamed(
            "backup_hour", "created_at"
        ),
    }
    arrival_hour = period_start("created_at", HOUR).alias("arrival_hour")
    tagged_dfs = (
        df.select(arrival_hour, lit(name).alias("place"))
        for name, df in datasets.items()
    )
    count_exprs = (count_if(col("place") == name).alias(name) for name in datasets)
    return reduce(DataFrame.union, tagged_dfs).groupBy("arrival_hour").agg(*count_exprs)
