"""Benchmark decontamination that also catches questions whose numbers, names or units were changed.

Documents and benchmark items are split into template windows, which are hash-joined. Matches between a document and
an item at the same relative offset form an *alignment*. An alignment counts in full if its slot substitutions are
consistent, as in a re-parameterised question where each name, unit or number is replaced the same way throughout.
Otherwise only its verbatim windows count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from airledger.llm.batches import (
    long_id,
    shared,
    split_batches_by_size,
    text_or_empty,
    row_struct,
)
from airledger.llm.templates import FIXED, NAME, NUMBER, UNIT, Canonicaliser
from airledger.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small, salted_join
from airledger.sources.scratch import materialize_as_parquet

MAX_FILTER_WORDS = 1 << 22
WINDOW_SCHEMA = "template bigint, place bigint, n_words bigint, words array<bigint>, slots array<tinyint>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for leak detection.

    A document leaks an item if matching windows of `window_words` cover at least `min_words` or `min_share` of the
    item's words. Items shorter than a window must match in full, and those below `min_item_words` are skipped as too
    generic. Equal numbers in a question may be unrelated, so up to `number_conflicts` conflicting number
    substitutions are allowed.
    """

    window_words: int = 8
    min_words: int = 13
    min_share: float = 0.5
    min_item_words: int = 5
    number_conflicts: int = 1


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per (document, leaked item) pair.

    The columns are `doc_id`, `item_id`, the item's `matched_words` and `coverage`, `reparameterised` (a slot value
    differs), and `document` (a hash of the document's id and text).

    Matching ignores case and punctuation and searches the full text. Windows are pre-filtered during the scan by a
    bounded-size Bloom filter of the benchmark.
    """
    item_windows = materialize_as_parquet(_build_benchmark_windows(benchmark, config))
    counts_by_width = dict(item_windows.groupBy(size("item_words")).count().collect())
    n_item_windows = sum(counts_by_width.values())
    texts = documents.select(
        _row_fingerprint("doc_id").alias("document"),
        long_id("doc_id"),
        text_or_empty("text"),
    )
    doc_windows = _build_template_windows(
        texts,
        sorted(counts_by_width),
        _build_bloom_filter(item_windows, n_item_windows),
    ).drop("n_words", "slots")
    if n_item_windows <= MAX_BROADCAST_ROWS:
        matches = doc_windows.join(broadcast(item_windows), "template")
    else:
        matches = salted_join(
            materialize_as_parquet(doc_windows),
            item_windows,
            "template",
            struct("document", "place"),
        )

    matched_words = size(array_distinct(flatten(collect_set("covered")))).cast("bigint")
    alignments_by_pair = _aggregate_alignments(matches, config).groupBy(
        "document", "doc_id", "item", "item_id", "n_words"
    )
    return (
        alignments_by_pair.agg(
            matched_words.alias("matched_words"),
            F.max("changed").alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("n_words"))
        .filter(
            (col("matched_words") >= config.min_words)
            | (col("coverage") >= config.min_share)
        )
        .select(
            "doc_id",
            "item_id",
            "matched_words",
            "coverage",
            "reparameterised",
            "document",
        )
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked item count and `find_leaks` details for its worst leak.

    The worst leak has the highest coverage, with ties broken by lowest item id. Null and empty texts never match on
    either side. Duplicate documents and documents with null ids each get a result, while benchmark items are
    deduplicated. Other columns are ignored. An empty benchmark flags nothing, and empty `documents` gives no rows.
    """
    details = struct("item_id", "matched_words", "coverage", "reparameterised")
    worst_leak = min_by(details, struct(-col("coverage"), details))
    leaks = find_leaks(documents, benchmark, config)
    summary = leaks.groupBy("document").agg(
        F.count("*").alias("n_items"), worst_leak.alias("worst")
    )
    joined = documents.select(
        "doc_id", _row_fingerprint("doc_id").alias("document")
    ).join(summary, "document", "left")
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "worst.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        find_leaks(documents, benchmark, config).select("document").distinct()
    )
    keyed_docs = documents.select(
        row_struct(documents).alias("row"), _row_fingerprint("doc_id").alias("document")
    )
    return keyed_docs.join(contaminated_keys, "document", "anti").select("row.*")


def _row_fingerprint(id_column: str) -> Column:
    return xxhash64(long_id(id_column), text_or_empty("text"))


def _build_template_windows(
    texts: DataFrame, widths: Sequence[int], template_filter: Callable | None = None
) -> DataFrame:
    """Explode `text` into one row per template window, passing the other columns through."""
    shared_state = shared(texts.sparkSession, (Canonicaliser(), template_filter))
    passthrough_schema = texts.drop("text").schema
    passthrough_columns = passthrough_schema.names

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            canonicaliser, predicate = shared_state.value
            for row_indices, window_columns in canonicaliser.windows(
                batch["text"], widths, predicate
            ):
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_indices)
                        for name in passthrough_columns
                    }
                    | window_columns
                )

    return texts.mapInArrow(
        extract_windows, f"{passthrough_schema.toDDL()}, {WINDOW_SCHEMA}"
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    texts = benchmark.select(
        _row_fingerprint("item_id").alias("item"),
        long_id("item_id"),
        text_or_empty("text"),
    ).distinct()
    widths = range(
        min(config.min_item_words, config.window_words), config.window_words + 1
    )
    windows = _build_template_windows(texts, widths).filter(
        size("words") == least("n_words", lit(config.window_words))
    )
    return windows.withColumnsRenamed({"place": "item_place", "words": "item_words"})


def _build_bloom_filter(
    item_windows: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a blocked Bloom filter predicate for the item templates. Each sets two bits in one 64-bit word."""
    n_blocks = min(MAX_FILTER_WORDS, 4 << count.bit_length())
    template = col("template")
    bitmask = expr(
        "shiftleft(1L, int(template & 63)) | shiftleft(1L, int(shiftright(template, 6) & 63))"
    )
    block_masks = (
        item_windows.groupBy(shiftright(template, 12).bitwiseAND(n_blocks - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()

    def may_contain(hashes: np.ndarray) -> np.ndarray:
        signed = hashes.view(np.int64)
        block = blocks.take(signed >> 12 & n_blocks - 1)
        return (block >> (signed & 63)) & (block >> (signed >> 6 & 63)) & 1 == 1

    return may_contain


def _aggregate_alignments(matches: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each alignment's `covered` item word positions and whether its slots were consistently `changed`."""
    positions = sequence("item_place", col("item_place") + size("words") - 1)
    substitutions = F.filter(
        arrays_zip("slots", "item_words", "words"),
        lambda substitution: substitution["slots"] != FIXED,
    )

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def count_conflicts(slot_type: int, field: str) -> Column:
        """Return the number of distinct substitutions for `slot_type` minus the number of distinct `field` values."""
        slot_substitutions = F.filter(
            "fillings", lambda substitution: substitution["slots"] == slot_type
        )
        return size(slot_substitutions) - size(
            array_distinct(slot_substitutions[field])
        )

    pair_keys = ["document", "doc_id", "item", "item_id", "n_words"]
    alignments = matches.groupBy(*pair_keys, col("place") - col("item_place")).agg(
        collect_union(positions).alias("matched"),
        collect_union(when(col("words") == col("item_words"), positions)).alias(
            "verbatim"
        ),
        collect_union(substitutions).alias("fillings"),
    )
    name_unit_conflicts = (
        count_conflicts(NAME, "item_words")
        + count_conflicts(NAME, "words")
        + count_conflicts(UNIT, "item_words")
    )
    is_consistent = (name_unit_conflicts == 0) & (
        count_conflicts(NUMBER, "item_words") <= config.number_conflicts
    )
    is_changed = exists(
        "fillings",
        lambda substitution: substitution["words"] != substitution["item_words"],
    )
    covered_positions = when(is_consistent, col("matched")).otherwise(col("verbatim"))
    return alignments.select(
        *pair_keys,
        covered_positions.alias("covered"),
        (is_consistent & is_changed).alias("changed"),
    )
