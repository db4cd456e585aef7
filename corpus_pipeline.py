"""Pipeline from raw documents to packed training sequences.

The stages are toxicity filtering, line-level quality filtering, near-deduplication, benchmark decontamination and
sequence packing. Each takes the previous stage's output and the data directory, which also contains the `labels` and
`benchmark` tables. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from airledger.llm import (
    decontamination,
    line_rules,
    near_duplicates,
    packing,
    toxicity,
)
from airledger.llm.queries import PACKING_TOKENIZER
from airledger.llm.tables import read_table, read_training_labels
from airledger.llm.tokens import resolve_tokenizer_path
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring >= 0.7. Null texts are kept."""
    return toxicity.drop_toxic(
        repartition_small_scan(docs),
        toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir)),
    )


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short, repetitive or lose most of their text."""
    return line_rules.keep_clean(repartition_small_scan(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (similarity threshold 0.8 over 5-word shingles)."""
    return near_duplicates.drop_near_duplicates(repartition_small_scan(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or re-parameterised."""
    return decontamination.drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk with its token ids and position."""
    chunks_df = packing.pack_documents(
        repartition_small_scan(docs), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_line_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    Edge-case rows are handled as documented by each stage's operator. If a stage drops every row, the result is empty.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
