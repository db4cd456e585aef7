"""Table definitions for the medallion layers.

The token of each bronze, silver and gold commit is its high-water mark: the number of the last landing
commit it includes. A layer that has fallen behind for any reason uses it to find its unprocessed commits.
"""

from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.functions.instants import epoch_day
from airledger.operators import envelopes, medallion
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.tables import Table, TableError

LAYERS = ("bronze", "silver", "gold")

BRONZE_SCHEMA = (
    "event_id bigint, device_id string, latitude double, longitude double, aqi int, temperature double, "
    "event_timestamp_raw string, op_type string, cdc_timestamp_ms bigint, kafka_partition int, "
    "kafka_offset bigint, kafka_ingest_timestamp_ms bigint"
)
TAGGED_READING_SCHEMA = f"event_id bigint, {schemas.ROW_IMAGE_SCHEMA}, event_date date, aqi_severity string, temp_severity string, op_type string"
SILVER_SCHEMA = f"{TAGGED_READING_SCHEMA}, cdc_processed_at timestamp, kafka_ingest_at timestamp, processed_at timestamp"
GOLD_SCHEMA = (
    "device_id string, event_date date, total_readings bigint, avg_aqi double, max_aqi int, min_aqi int, "
    "avg_temperature double, max_temperature double, min_temperature double, center_latitude double, "
    f"center_longitude double, last_aggregated_at timestamp, {medallion.RUNNING_TOTALS_SCHEMA}"
)
TEST_REPORT_SCHEMA = (
    "layer string, column_name string, rule string, failures bigint, status string"
)


class Lake:
    """The tables of the raw, clean and analytics layers.

    The landing relation is the union of the raw layer's `landing_name` table, which jobs append to,
    and `history`: read-only Parquet files of records that were landed elsewhere.
    If `store_bronze` is False, bronze is a view that parses the landing table on every read.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str,
        clean: str,
        analytics: str,
        landing_name: str = "change_landing",
        history: str | None = None,
        store_bronze: bool = True,
    ):
        self.spark = spark
        self.raw = raw
        self.clean = clean
        self.analytics = analytics
        self.landing_name = landing_name
        self.history = history
        self.landed = Table(spark, f"{raw}/{landing_name}", schemas.LANDING)
        self.bronze = (
            Table(spark, f"{raw}/bronze_changes", BRONZE_SCHEMA)
            if store_bronze
            else None
        )
        self.silver = Table(
            spark, f"{clean}/silver_events", SILVER_SCHEMA, partition_by="event_date"
        )
        self.gold = Table(
            spark,
            f"{analytics}/gold_daily_aggregates",
            GOLD_SCHEMA,
            partition_by="event_date",
        )
        self.test_report = Table(
            spark, f"{analytics}/data_tests_report", TEST_REPORT_SCHEMA
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str, **options) -> Self:
        """Create a lake whose three layers are subdirectories of `root`."""
        return cls(
            spark, f"{root}/raw", f"{root}/clean", f"{root}/analytics", **options
        )

    def landing(self, as_of_commit: int | None = None) -> DataFrame:
        """Read the landing relation, optionally as of a commit. Raises if it or either of its columns is missing."""
        commits = [
            commit
            for commit in self.landed.live_commits()
            if as_of_commit is None or commit.number <= as_of_commit
        ]
        if not self.history:
            return self.landed.require().read_commits(commits)
        history_df = self.spark.read.parquet(self.history)
        landed_df = self.landed.read_commits(commits)
        if not set(landed_df.dtypes) <= set(history_df.dtypes):
            raise TableError(
                f"{self.history} is no landing table: it needs the columns {schemas.LANDING}"
            )
        return history_df.select(*landed_df.columns).union(landed_df)

    def bronze_rows(self) -> tuple[DataFrame, int]:
        """Return the bronze DataFrame and its high-water mark."""
        if self.bronze:
            return self.bronze.read(), get_high_water_mark(self.bronze)
        high_water_mark = self.landed.last_commit_number()
        return landing_to_bronze(self.landing(high_water_mark)), high_water_mark

    def silver_since(self, since: datetime) -> DataFrame:
        """Read silver from the date of `since` onward, pruning older partitions without listing them."""
        return self.silver.read_days(
            day for day in self.silver.days() - {None} if day >= epoch_day(since)
        )

    def layers(self) -> dict[str, DataFrame]:
        """Return the bronze, silver and gold DataFrames, keyed by layer name."""
        return dict(
            zip(LAYERS, (self.bronze_rows()[0], self.silver.read(), self.gold.read()))
        )

    def create_views(self) -> None:
        """Register the temp views `bronze`, `silver` and `gold`, excluding gold's running totals."""
        running_total_columns = StructType.fromDDL(
            medallion.RUNNING_TOTALS_SCHEMA
        ).names
        for name, df in self.layers().items():
            df.drop(*running_total_columns).createOrReplaceTempView(name)


def landing_to_bronze(landing: DataFrame) -> DataFrame:
    """Parse a scan of the landing table into bronze rows."""
    return envelopes.bronze(
        envelopes.landing_to_records(repartition_small_scan(landing))
    )


def get_high_water_mark(layer: Table) -> int | None:
    """Return the number of the last landing commit included in a layer, or None if it was never built."""
    commits = layer.commits()
    return int(commits[-1].token) if commits else None
