"""A class-based n-gram language model: P(word | history) = P(class | previous classes) * P(word | class).

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Words that meet a minimum count
are assigned a class based on their contexts: exchange clustering of the most frequent words (the *head*) defines the
classes, and one more exchange step assigns the rest (the *tail*). Words below the minimum count and out-of-vocabulary
(OOV) words fall back to suffix pools, which are classes keyed by suffix hash. Counts are exact for every corpus word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from airledger.llm import exchange
from airledger.llm.batches import (
    ragged_to_binary,
    long_id,
    lengths_to_offsets,
    offsets_to_segment_ids,
    shared,
    split_batches_by_size,
    text_or_empty,
    align_batches_to_groups,
    utf8_buffers,
)
from airledger.llm.words import SpanHasher, split_on_whitespace
from airledger.operators.skew import salted_join
from airledger.sources.scratch import materialize_as_parquet

END = 0
# The low bits of a token hash identify its suffix pool.
NUM_POOLS = 16
# A word is frequent if its count exceeds the total token count divided by this value. This caps the number of frequent
# words so they can be broadcast, and ensures that no other word can be a hot key.
FREQUENT_WORD_DIVISOR = 1 << 22
KEYS_PER_BATCH = 1 << 22
BASE_PSEUDO_COUNT = 0.1
# Smoothing: the count discounted from each pooled word and reserved for OOV words, and the count at which a history
# has the same weight as its lower-order history.
DISCOUNT = 0.7
HISTORY_PRIOR = 200


@dataclass(frozen=True)
class ClassModelConfig:
    """Model hyperparameters. Words with at least `min_count` occurrences are grouped into `classes` classes.

    The top `clustered_words` by frequency are clustered in `sweeps` passes; the rest are assigned to those classes.
    """

    order: int = 3
    classes: int = 48
    clustered_words: int = 16_000
    min_count: int = 10
    sweeps: int = 10
    frequent_one_in: int = FREQUENT_WORD_DIVISOR


class Vocabulary(NamedTuple):
    """Frequent tokens, END first and then by descending count. The first `clustered` each have their own unit id."""

    tokens: pd.Index
    counts: np.ndarray
    clustered: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit id and count (-1 if not in the vocabulary). Suffix pools use the last unit ids."""
        indices = self.tokens.get_indexer(tokens)
        units = np.where(
            (indices >= 0) & (indices < self.clustered),
            indices,
            self.clustered + (tokens & NUM_POOLS - 1),
        )
        return units, np.where(indices >= 0, self.counts.take(indices), -1)


class ClassModel(NamedTuple):
    """A fitted model. Class ids cover the movable classes, then the END class, then the suffix pools."""

    lexicon: Vocabulary
    unit_classes: np.ndarray
    # log10 P(last class | previous classes), with one axis per n-gram position.
    transitions: np.ndarray
    # The emission probability denominator per class, and the OOV pseudo-count per suffix pool.
    class_totals: np.ndarray
    unknown_counts: np.ndarray
    n_tokens: int
    n_types: int
    # The `token`, count `n` and `word_class` of every word not in `lexicon`. The class is null for pooled words.
    rare_words: DataFrame


def fit_class_model(
    documents: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit the model on the full `text` of every row. Null text is treated as empty, and rows are not deduplicated.

    Spark counts words, bigrams and class n-grams over all rows. Only tables whose size is bounded by `config` are
    collected to the driver; the counts and classes of all other words stay in a DataFrame.
    """
    texts = documents.select(text_or_empty("text"))
    token_counts = materialize_as_parquet(
        _count(texts, "text", lambda batch: hash_tokens(batch["text"])[0]).toDF(
            "token", "n"
        )
    )
    word_counts = token_counts.where(col("token") != END)
    pool = when(col("token") != END, col("token").bitwiseAND(NUM_POOLS - 1)).otherwise(
        NUM_POOLS
    )
    pool_stats = np.zeros((NUM_POOLS + 1, 3), np.int64)
    is_pooled = col("n") < config.min_count
    for pool_id, *stats in (
        token_counts.groupBy(pool)
        .agg(F.sum("n"), count("*"), count_if(is_pooled))
        .collect()
    ):
        pool_stats[pool_id] = stats
    n_tokens, n_types, _ = pool_stats.sum(axis=0).tolist()
    unknown_counts = 1 + DISCOUNT * pool_stats[:NUM_POOLS, 2]

    is_frequent = col("n") > n_tokens // config.frequent_one_in
    vocab = _build_vocabulary(
        word_counts.where(is_frequent).toArrow(), pool_stats[NUM_POOLS, 0], config
    )
    head_vocab = vocab._replace(
        clustered=min(vocab.clustered, 1 + config.clustered_words)
    )
    head_classes, pair_counts = _cluster_head_words(texts, head_vocab, config)
    tail_words = materialize_as_parquet(
        _assign_tail_classes(
            _build_tail_contexts(texts, head_vocab, head_classes, config),
            pair_counts,
            config,
        )
    )
    unit_classes = np.insert(
        head_classes,
        head_vocab.clustered,
        _sort_by_frequency(tail_words.where(is_frequent).toArrow())["word_class"],
    )
    rare_words = tail_words.where(~is_frequent)

    encoded_docs = _look_up_tokens(
        texts.withColumn("doc_id", lit(None)),
        vocab,
        unit_classes,
        rare_words,
        unknown_counts,
    )
    ngram_counts = _count_class_ngrams(encoded_docs, len(pair_counts), config.order)
    class_totals = ngram_counts.reshape(-1, ngram_counts.shape[-1]).sum(axis=0)
    class_totals[-NUM_POOLS:] += 1
    return ClassModel(
        lexicon=vocab,
        unit_classes=unit_classes,
        transitions=np.log10(_smoothed_probabilities(ngram_counts)),
        class_totals=np.maximum(class_totals, 1),
        unknown_counts=unknown_counts,
        n_tokens=n_tokens,
        n_types=n_types,
        rare_words=rare_words,
    )


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score`, `score` and `perplexity` for each row.

    `score` is the model's log10 probability of the full text, and `base_score` is that of a unigram baseline with
    additive smoothing. Null or empty text is scored as just the end token. Rows are scored independently, so
    duplicates and null ids are preserved. Other columns are ignored, and empty input gives empty output. A model
    fitted on an empty corpus treats every token as OOV and still returns finite scores.
    """
    shared_log_weights = shared(
        documents.sparkSession, model.transitions - np.log10(model.class_totals)
    )
    base_log_total = float(
        np.log10(model.n_tokens + BASE_PSEUDO_COUNT * (model.n_types + 1))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "classes"):
            classes, offsets = _resolve_token_classes(
                batch, len(shared_log_weights.value)
            )
            log_weights = shared_log_weights.value.take(
                _encode_ngrams(
                    classes,
                    offsets,
                    shared_log_weights.value.ndim,
                    len(shared_log_weights.value),
                )
            )
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "n_tokens", "n_known")}
                | {
                    "base_score": batch["base"].to_numpy()
                    - np.diff(offsets) * base_log_total,
                    "score": batch["emitted"].to_numpy()
                    + np.add.reduceat(log_weights, offsets[:-1]),
                }
            )

    return (
        _look_up_tokens(
            documents,
            model.lexicon,
            model.unit_classes,
            model.rare_words,
            model.unknown_counts,
        )
        .mapInArrow(
            score_partition,
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the texts and return a flat array of 64-bit token hashes with per-text offsets."""
    words = split_on_whitespace(texts)
    hasher = SpanHasher(words.characters)
    word_hashes = hasher(words.starts, words.ends).view(np.int64)
    suffix_hashes = hasher(np.maximum(words.starts, words.ends - 2), words.ends).view(
        np.int64
    )
    tokens = np.insert(
        word_hashes & -NUM_POOLS | suffix_hashes & NUM_POOLS - 1, words.offsets[1:], END
    )
    return tokens, words.offsets + np.arange(len(words.offsets))


def _count(
    df: DataFrame, size_column: str, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the count `n` of each `key` produced by `key_fn`, pre-aggregating before the shuffle.

    `key_fn` receives batches split by the size of `size_column`.
    """
    shared_key_fn = shared(df.sparkSession, key_fn)

    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["key", "n"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches_by_size(batches, size_column):
            buffer.append(shared_key_fn.value(batch))
            if sum(map(len, buffer)) >= KEYS_PER_BATCH:
                yield count_keys(buffer)
                buffer = []
        if buffer:
            yield count_keys(buffer)

    return (
        df.mapInArrow(count_partition, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _sort_by_frequency(words: pa.Table) -> pa.Table:
    return words.sort_by([("n", "descending"), ("token", "ascending")])


def _build_vocabulary(
    frequent_words: pa.Table, n_end_tokens: int, config: ClassModelConfig
) -> Vocabulary:
    sorted_words = _sort_by_frequency(frequent_words)
    tokens = np.append(END, sorted_words["token"].to_numpy())
    counts = np.append(n_end_tokens, sorted_words["n"].to_numpy())
    return Vocabulary(
        pd.Index(tokens), counts, 1 + int((counts[1:] >= config.min_count).sum())
    )


def _cluster_head_words(
    texts: DataFrame, head_vocab: Vocabulary, config: ClassModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class pair counts. Word classes are initialised round-robin."""
    n_units = head_vocab.clustered + NUM_POOLS

    def encode_unit_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = hash_tokens(batch["text"])
        return _encode_ngrams(head_vocab.look_up(tokens)[0], offsets, 2, n_units)

    encoded_bigrams = _count(texts, "text", encode_unit_bigrams)
    bigrams = encoded_bigrams.selectExpr(
        f"int(key div {n_units}) AS first", f"int(key % {n_units}) AS second", "n"
    )
    word_classes = np.arange(head_vocab.clustered - 1) % config.classes
    fixed_classes = config.classes + np.arange(1 + NUM_POOLS)
    initial_classes = np.concatenate(
        [fixed_classes[:1], word_classes, fixed_classes[1:]]
    )
    return exchange.cluster_units(
        bigrams,
        initial_classes,
        config.classes,
        config.sweeps if len(word_classes) else 0,
    )


def _build_tail_contexts(
    texts: DataFrame,
    head_vocab: Vocabulary,
    head_classes: np.ndarray,
    config: ClassModelConfig,
) -> DataFrame:
    """Count the neighbouring classes of each tail `token`, skipping vocabulary words below `min_count`.

    `cells` holds packed (column index, count) pairs for the `contexts` matrix of `exchange.find_best_classes`.
    Counts are pre-aggregated before the shuffle.
    """
    shared_lookups = shared(texts.sparkSession, (head_vocab, head_classes))
    n_classes = int(head_classes.max()) + 1
    n_columns = 2 * n_classes + 1

    def extract_contexts(tokens: np.ndarray) -> np.ndarray:
        vocab, classes = shared_lookups.value
        units, counts = vocab.look_up(tokens)
        positions = np.flatnonzero(
            (units >= vocab.clustered) & ((counts < 0) | (counts >= config.min_count))
        )
        # Every text ends with END, so END also precedes every text (index -1 wraps around for the first).
        neighbour_positions = np.stack([positions + 1, positions - 1])
        cells = np.where(
            tokens[neighbour_positions] == tokens[positions],
            n_columns - 1,
            classes[units[neighbour_positions]] + [[0], [n_classes]],
        )
        return np.vstack([tokens[positions], cells])

    def count_contexts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        occurrences = np.hstack(buffer)
        token_indices, tokens = pd.factorize(occurrences[0])
        keys, counts = np.unique(
            token_indices * n_columns + occurrences[1:], return_counts=True
        )
        cells = np.column_stack([keys % n_columns, counts]).astype(np.int32).ravel()
        offsets = 2 * lengths_to_offsets(np.bincount(keys // n_columns))
        return pa.record_batch(
            {"token": tokens, "cells": ragged_to_binary(cells, offsets)}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches_by_size(batches, "text"):
            buffer.append(extract_contexts(hash_tokens(batch["text"])[0]))
            if sum(chunk.size for chunk in buffer) >= KEYS_PER_BATCH:
                yield count_contexts(buffer)
                buffer = []
        if buffer:
            yield count_contexts(buffer)

    return texts.mapInArrow(count_partition, "token bigint, cells binary")


def _assign_tail_classes(
    contexts: DataFrame, pair_counts: np.ndarray, config: ClassModelConfig
) -> DataFrame:
    """Return each `token` with its count `n` and best-fitting `word_class`, which is null below `min_count`."""
    n_columns = 2 * len(pair_counts) + 1

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "token"):
            tokens, token_indices = np.unique(
                batch["token"].to_numpy(), return_inverse=True
            )
            raw, offsets = utf8_buffers(batch["cells"])
            cells, counts = raw.view(np.int32).reshape(-1, 2).T
            keys = (
                token_indices[offsets_to_segment_ids(offsets // (2 * cells.itemsize))]
                * n_columns
                + cells
            )
            context_counts = np.bincount(keys, counts, len(tokens) * n_columns).reshape(
                -1, n_columns
            )
            token_counts = context_counts.sum(axis=1).astype(np.int64) // 2
            classes = len(pair_counts) - NUM_POOLS + (tokens & NUM_POOLS - 1)
            meets_min_count = token_counts >= config.min_count
            classes[meets_min_count] = exchange.find_best_classes(
                context_counts[meets_min_count],
                classes[meets_min_count],
                pair_counts,
                config.classes,
            )
            yield pa.record_batch(
                {
                    "token": tokens,
                    "n": token_counts,
                    "word_class": pa.array(classes, mask=~meets_min_count),
                }
            )

    contexts_by_token = contexts.repartition("token").sortWithinPartitions("token")
    return contexts_by_token.mapInArrow(
        assign_classes, "token bigint, n bigint, word_class bigint"
    )


def _count_class_ngrams(
    encoded_docs: DataFrame, n_classes: int, order: int
) -> np.ndarray:
    sequences = encoded_docs.select("classes", "placed")
    counts = _count(
        sequences,
        "classes",
        lambda batch: _encode_ngrams(
            *_resolve_token_classes(batch, n_classes), order, n_classes
        ),
    ).toArrow()
    return np.bincount(
        counts["key"].to_numpy(), counts["n"].to_numpy(), n_classes**order
    ).reshape([n_classes] * order)


def _encode_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, order: int, base: int
) -> np.ndarray:
    """Encode the n-gram ending at each token as an integer in radix `base`. Texts are left-padded with end symbols."""
    keys, shifted = symbols.astype(np.int64), symbols
    for lag in range(1, order):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = symbols[-1]
        keys += shifted * base**lag
    return keys


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return probabilities along the last axis, interpolated with the lower-order distribution."""
    lower_order_probs = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + HISTORY_PRIOR * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + HISTORY_PRIOR
    )


def _look_up_tokens(
    documents: DataFrame,
    vocab: Vocabulary,
    unit_classes: np.ndarray,
    rare_words: DataFrame,
    unknown_counts: np.ndarray,
) -> DataFrame:
    """Return each text's log10 word count sums (`base`, `emitted`) and the columns `_resolve_token_classes` reads."""
    partial_results = _look_up_frequent_tokens(documents, vocab, unit_classes)
    partial_results = materialize_as_parquet(
        partial_results.withColumn("key", monotonically_increasing_id())
    )
    rare_occurrences = partial_results.select("key", inline("rare"))
    unknown_count = lit(unknown_counts)[
        col("token").bitwiseAND(NUM_POOLS - 1).cast("int")
    ]
    has_class = isnotnull("word_class")
    emission_count = when(has_class, col("n")).otherwise(col("n") - DISCOUNT)
    rare_stats = (
        salted_join(
            rare_occurrences,
            rare_words.hint("shuffle_hash"),
            "token",
            col("key"),
            "left",
        )
        .groupBy("key")
        .agg(
            count("n").alias("rare_known"),
            F.sum(log10(coalesce("n", lit(0)) + BASE_PSEUDO_COUNT)).alias("rare_base"),
            F.sum(log10(coalesce(emission_count, unknown_count))).alias("rare_emitted"),
            collect_list(when(has_class, struct("place", "word_class"))).alias(
                "placed"
            ),
        )
    )
    return partial_results.join(rare_stats, "key", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("base") + zeroifnull("rare_base")).alias("base"),
        (col("emitted") + zeroifnull("rare_emitted")).alias("emitted"),
        "classes",
        "placed",
    )


def _resolve_token_classes(
    batch: pa.RecordBatch, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's class, applying the rare-word overrides in `placed`, and the per-text offsets."""
    raw, offsets = utf8_buffers(batch["classes"])
    packed = raw.view(np.min_scalar_type(n_classes - 1))
    classes = packed.astype(np.int64)
    offsets = offsets // packed.itemsize
    positions, word_classes = (
        field.to_numpy() for field in batch["placed"].flatten().flatten()
    )
    starts = np.repeat(
        offsets[:-1], batch["placed"].value_lengths().fill_null(0).to_numpy()
    )
    classes[starts + positions] = word_classes
    return classes, offsets


def _look_up_frequent_tokens(
    documents: DataFrame, vocab: Vocabulary, unit_classes: np.ndarray
) -> DataFrame:
    """Return each text's partial sums over frequent tokens and its packed `classes`.

    Tokens in `rare` default to their suffix pool's class; a later join must add their contributions.
    """
    shared_lookups = shared(
        documents.sparkSession,
        (vocab, unit_classes.astype(np.min_scalar_type(unit_classes.max()))),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            local_vocab, classes = shared_lookups.value
            tokens, offsets = hash_tokens(batch["text"])
            units, counts = local_vocab.look_up(tokens)
            emission_counts = np.where(
                counts > 0, counts - DISCOUNT * (units >= local_vocab.clustered), 1
            )
            is_rare = counts < 0
            row_indices = offsets_to_segment_ids(offsets)[is_rare]
            positions = np.flatnonzero(is_rare) - offsets[row_indices]
            rare_tokens = pa.StructArray.from_arrays(
                [tokens[is_rare], positions], ["token", "place"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(
                        counts > 0, offsets[:-1], dtype=np.int64
                    ),
                    "base": np.add.reduceat(
                        np.log10(np.where(is_rare, 1, counts + BASE_PSEUDO_COUNT)),
                        offsets[:-1],
                    ),
                    "emitted": np.add.reduceat(np.log10(emission_counts), offsets[:-1]),
                    "classes": ragged_to_binary(classes[units], offsets),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(
                            np.bincount(row_indices, minlength=len(batch))
                        ),
                        rare_tokens,
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, base double, emitted double, classes binary, "
        "rare array<struct<token bigint, place bigint>>"
    )
    return documents.select(long_id("doc_id"), text_or_empty("text")).mapInArrow(
        encode_partition, schema
    )
