"""Spark session setup."""

from pyspark.sql import SparkSession

# Spark only supports these settings at the session level, not per call.
REQUIRED_SETTINGS = {
    # A duplicate JSON key must not cause the whole record to fail parsing.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default encoding has no min/max statistics, which timestamp filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Processing one micro-batch through all layers overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every key seen, so use RocksDB to let it grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. The master defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("airledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map=RECOMMENDED_SETTINGS | REQUIRED_SETTINGS | (settings or {})
    ).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the library's required settings to an externally created session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
