"""Toxicity scoring: fit a recurrent network on a bounded labelled sample, then score every document in full."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from airledger.llm import samples
from airledger.llm.batches import (
    SLICE_BYTES,
    chunk_bounds,
    shared,
    text_or_empty,
    utf8_buffers,
)
from airledger.llm.toxicity_network import ToxicityModel
from airledger.sources.scratch import materialize_as_parquet

THRESHOLD = 0.7
MAX_EXAMPLES_PER_LABEL = 3_000
MAX_BYTES_PER_LABEL = 16 << 20
TRAINING_STEPS = 120


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES_PER_LABEL,
    max_bytes: int = MAX_BYTES_PER_LABEL,
    steps: int = TRAINING_STEPS,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `toxic` value in `labels` is 0 or 1.

    Each class is capped at `max_examples` distinct, untruncated texts and `max_bytes`. Labels that are null or match
    no document are ignored, and a text with conflicting labels counts as toxic. If either class has no examples, the
    model scores everything 0.
    """
    texts_df = documents.select("doc_id", text_or_empty("text")).withColumn(
        "content", xxhash64("text")
    )
    label = col("toxic").cast("int")
    doc_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    candidates = (
        texts_df.select("doc_id", "content", octet_length("text").alias("size"))
        .distinct()
        .join(doc_labels_df, "doc_id")
        .groupBy("content", "size")
        .agg(F.max("label").alias("label"))
    )
    candidates = materialize_as_parquet(candidates)
    class_samples = [
        samples.select_sample(
            candidates.filter(col("label") == value), max_examples, max_bytes
        )
        for value in (0, 1)
    ]
    examples = samples.collect_sampled_rows(
        texts_df.drop("doc_id"), pa.concat_tables(class_samples)
    )
    return ToxicityModel().fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), steps
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` in [0, 1], and `predicted` label (1 if score >= threshold).

    The text is the only model input and is never truncated. Texts that are null or have no words score 0. Rows are
    scored independently, so duplicates and null ids pass through. Other columns are ignored, and empty input produces
    an empty result.
    """
    scored_df = documents.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(_score_column(documents.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = shared(spark, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_scores = [
                broadcast_model.value.score(texts[start:end])
                for start, end in chunk_bounds(utf8_buffers(texts)[1], SLICE_BYTES)
            ]
            yield pa.array(np.concatenate([[], *chunk_scores]))

    return score(text_or_empty("text"))
