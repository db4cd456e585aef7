"""Jobs that restore readings from the hourly backup and compact it into a daily archive."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    make_date,
    unix_date,
    when,
)

from airledger.functions.instants import epoch_day
from airledger.operators.messages import validate_messages
from airledger.schemas import READING_FIELDS
from airledger.sources.backup import read_backup
from airledger.sources.scratch import cached
from airledger.sources.tables import Table, TableError, replace_table


def restore(
    spark: SparkSession,
    backup_path: str,
    since: datetime,
    until: datetime,
    target_path: str,
) -> DataFrame:
    """Restore the backup hours in [since, until) to the `readings` table under `target_path` and return it.

    Lines that fail ingestion validation are quarantined in the sibling `bad_lines` table. A missing
    timestamp defaults to the backup hour, the best available estimate of the reading's arrival time.
    """
    lines = read_backup(spark, backup_path, since, until).selectExpr(
        "line AS message_value", "backup_hour AS created_at"
    )
    bad_line = when(isnotnull("reason"), col("message_value")).alias("line")
    validated = validate_messages(lines).select(
        col("created_at").alias("backup_hour"), *READING_FIELDS, "reason", bad_line
    )
    with cached(validated):
        replace_table(
            validated.filter(isnotnull("reason")).drop(*READING_FIELDS),
            f"{target_path}/bad_lines",
        )
        return replace_table(
            validated.filter(isnull("reason")).drop("reason", "line"),
            f"{target_path}/readings",
        )


def _count_lines_per_day(lines: DataFrame) -> dict:
    return dict(lines.groupBy("archive_date").count().collect())


def compact(
    spark: SparkSession,
    backup_path: str,
    archive_path: str,
    since: datetime | None = None,
) -> DataFrame:
    """Compact backup days that are new or have additional lines into a Parquet archive and return the archive.

    Written line counts are verified before a partition is committed. The backup is not modified.
    Dates before the date of `since` are skipped, so the cost of a daily run does not grow with the history.
    """
    schema = "archive_date date, hour int, line string"
    archive = Table(spark, archive_path, schema, partition_by="archive_date").create()
    lines = read_backup(spark, backup_path).withColumn(
        "archive_date", make_date("year", "month", "day")
    )
    date_filter = unix_date("archive_date") >= epoch_day(since) if since else lit(True)
    lines, archived_counts = lines.filter(date_filter), _count_lines_per_day(
        archive.read().filter(date_filter)
    )
    pending_counts = {
        day: count
        for day, count in _count_lines_per_day(lines).items()
        if count > archived_counts.get(day, 0)
    }

    def validate_line_counts(written: DataFrame) -> None:
        if _count_lines_per_day(written) != pending_counts:
            raise TableError(
                f"the line counts of {archive_path} differ from those of {backup_path}; is it still growing?"
            )

    if pending_counts:
        archive.replace_days(
            lines.filter(col("archive_date").isin(*pending_counts)),
            uuid4().hex,
            validate_line_counts,
        )
    return archive.read()


def build_archive_manifest(archive: DataFrame) -> DataFrame:
    """Count the hours, lines, distinct lines and characters for each archived date."""
    per_line = archive.groupBy("archive_date", "line").agg(
        F.count("*").alias("copies"), expr("bit_or(shiftleft(1, hour)) AS hour_bits")
    )
    return per_line.groupBy("archive_date").agg(
        bit_count(bit_or("hour_bits")).alias("hours"),
        F.sum("copies").alias("line_count"),
        F.count("*").alias("distinct_lines"),
        F.sum(length("line") * col("copies")).alias("total_chars"),
    )
