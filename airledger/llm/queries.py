"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from airledger.llm import (
    class_model,
    decontamination,
    extraction,
    line_rules,
    near_duplicates,
    packing,
    token_shards,
    toxicity,
    warc,
)
from airledger.llm.minhash import SimilarityConfig
from airledger.llm.tables import (
    label_is_held_out,
    read_table,
    text_is_held_out,
    read_training_labels,
)
from airledger.llm.tokens import resolve_tokenizer_path
from airledger.sources.inputs import repartition_small_scan
from airledger.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
SHARD_TOKENIZER = "word_bpe_49k.json"


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(
        repartition_small_scan(pages), extraction.fit_labeller(pages)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's placement and token id checksum."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    pieces = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.summarize_placements(pieces)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule, and whether it is kept."""
    cleaned = line_rules.clean_lines(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    removed_counts = {
        f"n_{rule}_lines": col("removed")[rule]
        for rule in line_rules.LINE_RULES
        if rule != "repeated"
    }
    return cleaned.withColumns(
        removed_counts | {"clean_chars": length("clean_text")}
    ).drop("removed", "clean_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based trigram model trained on 90% of them; the rest are held out."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    model = class_model.fit_class_model(documents.filter(~text_is_held_out()))
    return class_model.score_documents(documents, model).select(
        "doc_id",
        text_is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by a similarity of at least 0.85 over 3-word shingles."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return near_duplicates.find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def token_shard_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as wavelet-matrix shards, then read them back to report each one's offset and checksum."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-shards")
    shards = token_shards.write_shards(
        documents, output_dir, resolve_tokenizer_path(SHARD_TOKENIZER, tokenizer_dir)
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return decontamination.flag_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity. Labels for a third of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    scores = toxicity.score_toxicity(repartition_small_scan(documents), model)
    return scores.select(
        "doc_id", label_is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, then read the records back with the fault-tolerant reader."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = warc.filter_captures(warc.read_archives(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
