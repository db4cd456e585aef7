"""Time-series store queries: four sync strategies and two reports on the stored records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from airledger.functions.instants import as_utc
from airledger.operators import measures
from airledger.plans import sync
from airledger.queries import common, timeline
from airledger.sources.inputs import read_input
from airledger.sources.scratch import checkpoint_df, new_scratch_path


def timeseries_sync(
    spark: SparkSession, data_dir: str, as_of: datetime = timeline.LANDED_UNTIL
) -> DataFrame:
    """Sync the last five minutes of silver to a new store and return one row per measure written."""
    store = sync.get_record_store(spark, new_scratch_path(spark, "store"))
    sync.sync_recent(
        common.silver_since(spark, data_dir, as_utc(as_of) - sync.LOOKBACK),
        store,
        as_of,
    )
    return measures.explode_measures(store.read())


def sync_incremental(
    spark: SparkSession,
    data_dir: str,
    marks: Sequence[datetime] = timeline.SYNC_WATERMARKS,
) -> DataFrame:
    """Incrementally sync silver to a new store up to each watermark and return the stored points."""
    silver_df = common.create_lake_with_silver(spark, data_dir).silver.read()
    job = sync.IncrementalSync(spark, new_scratch_path(spark, "store"))
    for watermark in marks:
        job.run(silver_df, watermark)
    return job.store.read().select(
        "device_id",
        unix_millis("event_timestamp").alias("time_ms"),
        *(
            col(name).cast(data_type)
            for name, data_type in measures.MEASURE_TYPES.items()
        ),
        "run_no",
    )


def sync_backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all of silver into a new store in time-ordered batches and return the batch manifest."""
    # Sorting scans its input twice, so checkpoint to parse the envelopes only once.
    points_df = checkpoint_df(measures.points(common.silver(spark, data_dir)))
    return sync.backfill(
        points_df, sync.get_record_store(spark, new_scratch_path(spark, "store"))
    )


def sync_gap_audit(
    spark: SparkSession,
    data_dir: str,
    since: datetime = timeline.SYNC_RAN_SINCE,
    until: datetime = timeline.SYNC_RAN_UNTIL,
) -> DataFrame:
    """Reconcile earlier sync runs with silver, counting missed, orphaned and resent points per hour."""
    sent_df = read_input(spark, data_dir, "measure_records")
    return measures.find_sync_gaps(
        common.silver_since(spark, data_dir, since), sent_df, since, until
    )


def sync_missed_points(
    spark: SparkSession,
    data_dir: str,
    since: datetime = timeline.SYNC_RAN_SINCE,
    until: datetime = timeline.SYNC_RAN_UNTIL,
) -> DataFrame:
    """Sync the points missed by earlier runs to a new store and return one row per measure written."""
    store = sync.get_record_store(spark, new_scratch_path(spark, "store"))
    sent_df = read_input(spark, data_dir, "measure_records")
    sync.sync_missed(
        common.silver_since(spark, data_dir, since), sent_df, store, since, until
    )
    return measures.explode_measures(store.read())


def measure_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per device and measure from the sent records."""
    return measures.compute_hourly_rollup(
        read_input(spark, data_dir, "measure_records")
    )
