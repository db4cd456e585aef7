"""Read corpus tables from a data directory and split documents into training and held-out folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from airledger.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~label_is_held_out())


def label_is_held_out() -> Column:
    """Return a predicate for the third of documents held out for classifier evaluation."""
    return _in_fold(1, 3)


def text_is_held_out() -> Column:
    """Return a predicate for the 10% of documents held out for language model evaluation."""
    return _in_fold(0, 10)


def _in_fold(fold_index: int, n_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` as a string, modulo `n_folds`, is `fold_index`. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % n_folds == fold_index, lit(False))
