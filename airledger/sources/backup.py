"""Hourly backup of raw messages as text lines, partitioned as year=YYYY/month=MM/day=DD/hour=HH."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    expr,
    left,
    length,
    lpad,
    month,
    pmod,
    split,
    year,
)

from airledger.functions.instants import (
    HOUR,
    timestamp_literal,
    period_number,
    utc_date,
)
from airledger.sources.files import HadoopDirectory
from airledger.sources.inputs import create_empty_df

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")
LINES_PER_FILE = 1000


def backup_lines(messages_df: DataFrame) -> DataFrame:
    """Format each non-null message value as one unparsed line, with zero-padded arrival-hour partition columns."""
    arrival_date = utc_date("created_at")
    return messages_df.filter(col("message_value").isNotNull()).select(
        expr(r"replace(replace(message_value, '\r', ' '), '\n', ' ') AS line"),
        lpad(year(arrival_date), 4, "0").alias("year"),
        lpad(month(arrival_date), 2, "0").alias("month"),
        lpad(dayofmonth(arrival_date), 2, "0").alias("day"),
        lpad(pmod(period_number("created_at", HOUR), 24), 2, "0").alias("hour"),
    )


def read_backup(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read lines from the hourly partitions that start in [since, until), pruning all others.

    Files hold at most LINES_PER_FILE lines. They are read whole and split here because Spark's line
    reader would strip a byte-order mark from the first message in each file.
    """
    schema = ", ".join(f"{name} string" for name in ("text", *HOUR_PARTITION_COLUMNS))
    has_partitions = any(
        name.startswith("year=") for name in HadoopDirectory(spark, path).names()
    )
    files_df = spark.read.schema(schema).text(str(path), wholetext=True)
    if not has_partitions:
        # Without partition directories, the text reader would look for all five columns in the files.
        files_df = create_empty_df(spark, files_df.schema)
    files_df = files_df.withColumns(
        {name: col(name).cast("int") for name in HOUR_PARTITION_COLUMNS}
    )
    files_df = files_df.withColumn(
        "backup_hour", expr("make_timestamp_ltz(year, month, day, hour, 0, 0, 'UTC')")
    )
    if since:
        files_df = files_df.filter(col("backup_hour") >= timestamp_literal(since))
    if until:
        files_df = files_df.filter(col("backup_hour") < timestamp_literal(until))
    lines = split(left("text", length("text") - 1), "\n")
    return files_df.select(
        *HOUR_PARTITION_COLUMNS, "backup_hour", explode(lines).alias("line")
    )
