"""Tests for the class-based language model: reference counts, likelihood optimisation and held-out scoring."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import class_model, exchange, queries
from airledger.llm.class_model import ClassModelConfig, fit_class_model, score_documents
from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    split_words,
)

# Synthetic grammar: every sentence has one word from each class, in this order.
WORD_CLASSES = [
    [f"{pos_tag}{n}" for n in range(8)] for pos_tag in ("det", "noun", "verb")
]


def expected_base_scores(
    train_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    return expected


def assert_base_scores(scores, expected: list[tuple]) -> None:
    actual = collect_rows(
        scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    )
    sorted_results = [
        sorted(rows, key=lambda row: (str(row[:3]), row[3]))
        for rows in (actual, expected)
    ]
    assert sorted_results[0] == [
        (*row[:3], pytest.approx(row[3], abs=1e-7, rel=1e-10))
        for row in sorted_results[1]
    ]


def test_move_to_best_class_maximises_likelihood():
    rng = np.random.default_rng(0)
    bigrams = rng.poisson(2, (12, 12)) ** 2
    classes = np.arange(12) % 4

    def count_class_bigrams(assignments: np.ndarray) -> np.ndarray:
        return np.eye(4)[assignments].T @ bigrams @ np.eye(4)[assignments]

    class_bigrams = count_class_bigrams(classes)
    for unit in np.flatnonzero(classes < 3):
        likelihoods = [
            exchange.class_log_likelihood(
                count_class_bigrams(np.where(np.arange(12) == unit, k, classes))
            )
            for k in range(3)
        ]
        counts = np.concatenate([bigrams[unit], bigrams[:, unit]])
        context = {
            "side": np.repeat([0, 1], 12),
            "neighbour": np.tile(np.arange(12), 2),
            "n": counts,
        }
        exchange.move_to_best_class(unit, context, classes, class_bigrams, movable=3)
        assert (
            class_bigrams == count_class_bigrams(classes)
        ).all() and exchange.class_log_likelihood(class_bigrams) == pytest.approx(
            max(likelihoods)
        )


def test_model_recovers_word_classes_and_is_sensitive_to_word_order(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(class_words) for class_words in WORD_CLASSES * 10)
        for _ in range(101)
    ]
    model = fit_class_model(
        documents(spark, list(enumerate(texts[1:]))), ClassModelConfig(classes=3)
    )
    for class_words in WORD_CLASSES:
        tokens = class_model.hash_tokens(pa.array([" ".join(class_words)]))[0][:-1]
        assert len(set(model.unit_classes[model.lexicon.look_up(tokens)[0]])) == 1
    held_out_df = documents(
        spark, [(0, texts[0]), (1, " ".join(reversed(texts[0].split())))]
    )
    forward_ppl, reversed_ppl = (
        row.perplexity for row in sorted(score_documents(held_out_df, model).collect())
    )
    assert forward_ppl < 10 and reversed_ppl > 5 * forward_ppl


def test_find_best_classes_maximises_likelihood_for_words_in_fixed_classes():
    bigrams = np.random.default_rng(0).poisson(1, (40, 40)) ** 3
    classes = np.arange(40) % 5
    words = np.flatnonzero(classes >= 3)
    membership = np.eye(5)[classes]

    def score_move(word: int, target: int) -> float:
        new_membership = np.eye(5)[np.where(np.arange(40) == word, target, classes)]
        return exchange.class_log_likelihood(
            new_membership.T @ bigrams @ new_membership
        )

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    contexts = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, 2 * bigrams.diagonal()]
    )
    actual = exchange.find_best_classes(
        contexts[words], classes[words], membership.T @ bigrams @ membership, movable=3
    )
    assert actual.tolist() == [
        np.argmax([score_move(word, target) for target in range(3)]) for word in words
    ]


def test_tail_words_get_correct_class_with_broadcast_or_join(spark):
    rng, scores = random.Random(0), []
    texts = [
        " ".join(rng.choice(class_words) for class_words in WORD_CLASSES * 10)
        for _ in range(100)
    ]
    # Each tail word occurs exactly `min_count` times; "scarce" occurs `min_count - 1` times.
    tail_by_class = [
        [f"{class_words[0]}x{n}" for n in range(6)] for class_words in WORD_CLASSES
    ]
    for slot, word in [
        (slot, word) for slot in range(3) for word in tail_by_class[slot]
    ] * 10 + [(1, "scarce")] * 9:
        texts.append(
            " ".join(
                word if n == 3 + slot else rng.choice(class_words)
                for n, class_words in enumerate(WORD_CLASSES * 3)
            )
        )
    held_out_words = [word for sentence in zip(*tail_by_class) for word in sentence]
    held_out_df = documents(
        spark, [(0, " ".join(held_out_words)), (1, " ".join(reversed(held_out_words)))]
    )

    for frequent_one_in, n_joined in ((10**9, 0), (100, 19)):
        config = ClassModelConfig(
            classes=3, clustered_words=24, frequent_one_in=frequent_one_in
        )
        model = fit_class_model(documents(spark, list(enumerate(texts))), config)
        forward_ppl, reversed_ppl = (
            row.perplexity
            for row in sorted(score_documents(held_out_df, model).collect())
        )
        assert reversed_ppl > 5 * forward_ppl
        scores.append((forward_ppl, reversed_ppl))

        rare_word_classes = {
            row.token: row.word_class for row in model.rare_words.collect()
        }
        assert len(rare_word_classes) == n_joined
        for head_words, tail_words in zip(WORD_CLASSES, tail_by_class):
            tokens = class_model.hash_tokens(
                pa.array([" ".join(head_words + tail_words)])
            )[0][:-1]
            assert (
                len(
                    set(
                        map(
                            rare_word_classes.get,
                            tokens,
                            model.unit_classes[model.lexicon.look_up(tokens)[0]],
                        )
                    )
                )
                == 1
            )
        assert (
            model.class_totals[-class_model.NUM_POOLS :].sum()
            == class_model.NUM_POOLS + 9
        )
    assert scores[0] == pytest.approx(scores[1])


def test_edge_case_documents_get_exact_counts_with_broadcast_or_join(spark):
    rows = make_edge_case_rows() + [(20, "never seen, BA de")]
    scores = []
    for frequent_one_in in (300, 10**9):
        config = ClassModelConfig(
            classes=4, clustered_words=10, sweeps=1, frequent_one_in=frequent_one_in
        )
        model = fit_class_model(documents(spark, rows[:-1]), config)
        result = score_documents(documents(spark, rows), model).toArrow()
        assert_base_scores(
            result, expected_base_scores([text for _, text in rows[:-1]], rows)
        )
        scores.append(sorted(result["score"].to_pylist()))
    assert scores[0] == pytest.approx(scores[1]) and max(scores[0]) < 0

    # Transition probabilities sum to 1 for each history, and word probabilities sum to 1 for each class.
    units, counts = model.lexicon.look_up(model.lexicon.tokens.to_numpy())
    discounted_counts = counts - class_model.DISCOUNT * (
        units >= model.lexicon.clustered
    )
    class_mass = np.bincount(
        model.unit_classes[units], discounted_counts, len(model.class_totals)
    )
    class_mass[-class_model.NUM_POOLS :] += model.unknown_counts
    assert np.maximum(class_mass, 1) == pytest.approx(model.class_totals)
    assert (10**model.transitions).sum(axis=-1) == pytest.approx(1)


def test_model_trained_on_empty_corpus_still_scores_documents(spark):
    model = fit_class_model(documents(spark, []))
    rows = [(1, "some words"), (2, None)]
    result = score_documents(documents(spark, rows), model).toArrow()
    assert_base_scores(result, expected_base_scores([], rows))
    assert all(-10 < score < 0 for score in result["score"].to_pylist())
    assert score_documents(documents(spark, []), model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    result = queries.language_model_scores(spark, sample_dir).toArrow()
    train_texts = [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 10]
    assert_base_scores(result, expected_base_scores(train_texts, rows))
    scores = result.to_pandas()
    assert set(scores.train_tokens) == {scores.query("not held_out").n_tokens.sum()}
    assert scores.query("held_out").eval("score > base_score").mean() > 0.95
