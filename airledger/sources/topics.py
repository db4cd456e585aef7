"""Streaming sources that expose Parquet directories and Kafka topics with the same schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airledger.sources.inputs import has_few_partitions
from airledger.sources.tables import resolve_stream_path

_DEFAULT_BYTES_PER_CORE = 256 * 2**20
_DEFAULT_RECORDS = 100_000_000


@dataclass(frozen=True)
class Batching:
    """Micro-batch size limits and trigger settings.

    `max_records` limits Kafka batches. `max_files`, or `max_bytes` if it is unset, limits file batches;
    a file is never split across batches. With an `interval`, the job runs until stopped; otherwise it
    processes the available data and exits.
    """

    max_records: int | None = None
    max_bytes: int | None = None
    max_files: int | None = None
    interval: str | None = None

    @property
    def trigger(self) -> dict:
        """Keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


# Small, frequent batches for a small fleet.
LOW_LATENCY = Batching(max_records=10_000, max_bytes=5_000_000, interval="10 seconds")


@dataclass(frozen=True)
class FileSource:
    """A Parquet source: a single file, or a directory or table that may keep growing."""

    path: str
    batching: Batching = Batching()

    def __post_init__(self) -> None:
        if self.batching.max_records and not (
            self.batching.max_bytes or self.batching.max_files
        ):
            raise ValueError(
                "files are never split, so bound their batches by bytes or files instead of records"
            )

    def stream(
        self, spark: SparkSession, schema: str, checkpoint_path: str
    ) -> DataFrame:
        """Stream all files, oldest first, for the job checkpointed at `checkpoint_path`."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        # By default, Spark ignores files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if self.batching.max_files:
            reader = reader.option("maxFilesPerTrigger", self.batching.max_files)
        else:
            default_bytes = (
                _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            )
            reader = reader.option(
                "maxBytesPerTrigger", self.batching.max_bytes or default_bytes
            )
        return reader.parquet(resolve_stream_path(spark, self.path, checkpoint_path))

    def is_small_backlog(self, spark: SparkSession, schema: str) -> bool:
        """Return whether this is a one-off run with too little input to use all cores."""
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return not self.batching.interval and has_few_partitions(
            reader.parquet(str(self.path))
        )


@dataclass(frozen=True)
class KafkaSource:
    """A source for one or more Kafka topics. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topics: tuple[str, ...]
    batching: Batching = Batching()

    def stream(
        self, spark: SparkSession, schema: str, checkpoint_path: str
    ) -> DataFrame:
        """Stream the topics from their earliest offsets, or resume from the job's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.batching.max_records or _DEFAULT_RECORDS,
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return from_kafka(
            spark.readStream.format("kafka").options(**options).load(), schema
        )

    def is_small_backlog(self, spark: SparkSession, schema: str) -> bool:
        """Return False, since a topic's size is not known in advance."""
        return False


Source = FileSource | KafkaSource


def create_source(location: str, batch_config: Batching = Batching()) -> Source:
    """Create a Kafka source for `kafka://host:port,host:port/topic,topic`, or a file source for any other path."""
    if not location.startswith("kafka://"):
        return FileSource(location, batch_config)
    servers, _, topics = location.removeprefix("kafka://").partition("/")
    return KafkaSource(servers, tuple(topics.split(",")), batch_config)


def from_kafka(kafka_df: DataFrame, schema: str) -> DataFrame:
    """Map the Kafka connector's columns to either of the two message schemas."""
    return kafka_df.select(
        col("offset").alias("kafka_offset"),
        col("partition").alias("kafka_partition"),
        "topic",
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("message_value"),
        col("timestamp").alias("created_at"),
    ).select(*StructType.fromDDL(schema).names)
