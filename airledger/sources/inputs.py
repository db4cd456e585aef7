"""Read input tables from a data directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from airledger import schemas


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from `schemas.INPUT_TABLES`."""
    return spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize out of unions and joins."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def has_few_partitions(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing. Large scans are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_partitions(df)
        else df
    )
