"""The toxicity model: a bidirectional GRU with attention pooling over overlapping windows of words.

Each word is represented by its own hash and by its prefix and suffix character n-grams, which generalise to inflected
and unseen forms. Each feature has a learned embedding and a target encoding that measures how much more often it occurs
in toxic examples. Target encoding makes a few hundred labels sufficient, and is computed leave-one-out in training.
A text's score is the maximum over its windows, so surrounding clean text cannot dilute a toxic passage.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airledger.llm.batches import (
    SLICE_BYTES,
    chunk_bounds,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    utf8_buffers,
)
from airledger.llm.networks import Adam, BidirectionalRnn, GruCell, Weights, sigmoid
from airledger.llm.words import UnicodeWordSplitter, SpanHasher

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
WINDOWS_PER_BATCH = 1024
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (4, 6)
FEATURE_BITS = 22
VECTOR_BUCKETS = 1 << 13
VECTOR_SIZE = 4
# Embeddings are scaled down because, unlike the target encodings, they can memorise training texts.
VECTOR_SCALE = 0.1
HIDDEN_SIZE = 12
# Target encoding compares this toxic rate with the base rate, and smooths rates with a pseudocount of PRIOR_TEXTS.
INDICATIVE_TOXIC_RATE = 0.9
PRIOR_TEXTS = 6
TOXIC_PER_STEP, CLEAN_PER_STEP = 6, 12
LEARNING_RATE = 0.02
CALIBRATION_STEPS = 25


class EncodedTexts(NamedTuple):
    """Featurised texts. `words` holds column indices into `features`, whose first row is the whole-word feature."""

    features: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


class ToxicityModel:
    """Scores texts from 0 to 1. Until it has been fitted on both toxic and clean texts, every score is 0."""

    def __init__(self, seed: int = 0):
        self._rng = np.random.default_rng(seed)
        self._alphabet = UnicodeWordSplitter()
        # Per class (clean, toxic): the number of examples and the document frequency of each feature.
        self._examples = np.zeros(2, np.int64)
        self._counts = np.zeros((1 << FEATURE_BITS, 2), np.uint16)
        self._layer = BidirectionalRnn(
            GruCell, 4 + 2 * VECTOR_SIZE, HIDDEN_SIZE, 2, self._rng
        )
        self.weights = self._layer.weights
        self.weights["vectors"] = np.zeros((VECTOR_SIZE, VECTOR_BUCKETS), np.float32)
        self._slope, self._shift = 1.0, 0.0

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> "ToxicityModel":
        """Drop near-duplicates, count document frequencies, train on random mini-batches, and calibrate."""
        is_usable = self._first_of_their_kind(texts)
        texts_by_class = [
            texts.filter(is_usable & (labels == label)) for label in (0, 1)
        ]
        self._examples = np.array([len(examples) for examples in texts_by_class])
        if not self._examples.all():
            return self
        self._counts = np.zeros(
            self._counts.shape, np.min_scalar_type(self._examples.max())
        )
        for label, examples in enumerate(texts_by_class):
            self._count(examples, label)
        optimiser = Adam(self.weights, LEARNING_RATE, steps)
        for _ in range(steps):
            strata = zip(texts_by_class, (CLEAN_PER_STEP, TOXIC_PER_STEP))
            batch = [
                examples.take(self._rng.integers(len(examples), size=count))
                for examples, count in strata
            ]
            optimiser.update(self.loss_and_gradients(*batch)[1])
        self._calibrate(*texts_by_class)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability from its highest-scoring window. Texts with no words score 0."""
        scores = np.zeros(len(texts))
        encoded = self._read(texts)
        if not len(encoded.words) or not self._examples.all():
            return scores
        scores[np.diff(encoded.offsets) > 0] = sigmoid(
            self._slope * self._worst_logits(encoded, own=0) + self._shift
        )
        return scores

    def loss_and_gradients(
        self, clean_texts: pa.Array, toxic_texts: pa.Array
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy loss and its gradients for examples already included in the feature counts.

        Max pooling backpropagates to only one window per text, so a log-mean-exp loss over all windows is added.
        """
        clean = self._read(clean_texts)
        toxic = self._read(toxic_texts)
        features = np.hstack([clean.features, toxic.features])
        inputs = np.hstack(
            [
                self._inputs(clean.features, own=(1, 0)),
                self._inputs(toxic.features, own=(0, 1)),
            ]
        )
        words = np.concatenate([clean.words, toxic.words + clean.features.shape[1]])
        starts, lengths, text_offsets = _sliding_windows(
            np.concatenate([clean.offsets, toxic.offsets[1:] + len(clean.words)])
        )
        words = words[concat_ranges(starts, lengths)]
        labels = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])

        window_logits, backward = self._window_logits(
            inputs.take(words, axis=1), lengths_to_offsets(lengths), learn=True
        )
        loss, d_logits = 0.0, np.zeros(len(window_logits))
        for logits, pool_weights in (
            _segment_max(window_logits, text_offsets),
            _segment_log_mean_exp(window_logits, text_offsets),
        ):
            loss += float(np.mean(np.logaddexp(0, logits) - labels * logits))
            d_logits += (
                pool_weights
                * ((sigmoid(logits) - labels) / len(labels))[
                    offsets_to_segment_ids(text_offsets)
                ]
            )
        gradients, d_inputs = backward(d_logits)
        d_embeddings = (
            np.stack(
                [np.bincount(words, row, features.shape[1]) for row in d_inputs[4:]]
            )
            * VECTOR_SCALE
        )
        buckets = (features % VECTOR_BUCKETS).ravel()
        n_affixes = len(features) - 1
        gradients["vectors"] = np.stack(
            [
                np.bincount(
                    buckets,
                    np.concatenate([d_word, np.tile(d_affix / n_affixes, n_affixes)]),
                    VECTOR_BUCKETS,
                )
                for d_word, d_affix in zip(*np.split(d_embeddings, 2))
            ]
        )
        return loss, gradients

    def _calibrate(self, clean_texts: pa.Array, toxic_texts: pa.Array) -> None:
        """Fit Platt scaling (Platt, 1999) from each text's maximum window logit to its log-odds, by Newton's method.

        Taking the maximum over many windows inflates the logits of clean texts too. With few examples, regularisation
        keeps the mapping close to the identity.
        """
        logits = [
            self._worst_logits(self._read(texts[start:end]), own)
            for texts, own in ((clean_texts, (1, 0)), (toxic_texts, (0, 1)))
            for start, end in chunk_bounds(utf8_buffers(texts)[1], SLICE_BYTES)
        ]
        labels = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])
        design_matrix = np.stack([np.concatenate(logits), np.ones(len(labels))])
        coefs = np.zeros(2)
        for _ in range(CALIBRATION_STEPS):
            scores = sigmoid(coefs @ design_matrix)
            hessian = (
                design_matrix * scores * (1 - scores)
            ) @ design_matrix.T + np.eye(2)
            coefs -= np.linalg.solve(
                hessian, design_matrix @ (scores - labels) + coefs - [1, 0]
            )
        self._slope, self._shift = coefs

    def _worst_logits(
        self, encoded: EncodedTexts, own: int | tuple[int, int]
    ) -> np.ndarray:
        """Return the maximum window logit of each text that has at least one word."""
        inputs = self._inputs(encoded.features, own)
        starts, lengths, text_offsets = _sliding_windows(encoded.offsets)
        logits = []
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            words = encoded.words[concat_ranges(starts[batch], lengths[batch])]
            logits.append(
                self._window_logits(
                    inputs.take(words, axis=1), lengths_to_offsets(lengths[batch])
                )[0]
            )
        return _segment_max(np.concatenate(logits), np.unique(text_offsets))[0]

    def _window_logits(
        self, inputs: np.ndarray, offsets: np.ndarray, learn: bool = False
    ) -> tuple[np.ndarray, Callable]:
        """Return each window's logit, pooled over its words with softmax attention, and the backward function."""
        (attention, values), layer_backward = self._layer.run(inputs, offsets, learn)
        attention_weights = _segment_log_mean_exp(attention, offsets)[1]
        window_idx = offsets_to_segment_ids(offsets)
        logits = np.add.reduceat(attention_weights * values, offsets[:-1])

        def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
            d_values = d_logits[window_idx] * attention_weights
            return layer_backward(
                np.stack([d_values * (values - logits[window_idx]), d_values]).astype(
                    inputs.dtype
                )
            )

        return logits.astype(float), backward

    def _read(self, texts: pa.Array) -> EncodedTexts:
        words = self._alphabet.words(texts)[0]
        hasher = SpanHasher(words.characters)
        dict_array = pa.array(hasher(words.starts, words.ends)).dictionary_encode()
        word_idx = dict_array.indices.to_numpy()
        occurrence_idx = np.zeros(len(dict_array.dictionary), np.int64)
        occurrence_idx[word_idx] = np.arange(len(word_idx))
        starts = words.starts[occurrence_idx]
        ends = words.ends[occurrence_idx]
        spans = [
            (starts, ends),
            *((starts, np.minimum(starts + length, ends)) for length in PREFIX_LENGTHS),
        ]
        spans += [
            (np.maximum(ends - length, starts), ends) for length in SUFFIX_LENGTHS
        ]
        # A distinct odd multiplier per feature type makes the same characters hash differently in each type.
        hashes = np.stack(
            [hasher(*span) * np.uint64(2 * i + 1) for i, span in enumerate(spans)]
        )
        return EncodedTexts(
            (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64),
            word_idx,
            words.offsets,
        )

    def _inputs(self, features: np.ndarray, own: int | tuple[int, int]) -> np.ndarray:
        """Build each word's inputs: two target encodings, their maxima over n-grams, and word and n-gram embeddings.

        `own` is the example's contribution to the (clean, toxic) counts, subtracted for leave-one-out encoding.
        """
        counts = self._counts.take(features, axis=0) - np.array(own, np.float32)
        clean, toxic = counts[..., 0], counts[..., 1]
        prior = float(self._examples[1] / self._examples.sum())
        log_odds = np.log(
            (toxic / prior + PRIOR_TEXTS) / (clean / (1 - prior) + PRIOR_TEXTS)
        )
        indicative_rate = max(INDICATIVE_TOXIC_RATE, (1 + prior) / 2)
        log_likelihood_ratio = toxic * float(
            np.log(indicative_rate / prior)
        ) + clean * float(np.log((1 - indicative_rate) / (1 - prior)))
        encodings = np.stack(
            [
                np.maximum(log_odds, 0),
                np.log1p(np.maximum(log_likelihood_ratio, 0) / PRIOR_TEXTS),
            ]
        )
        embeds = (
            self.weights["vectors"].take(features % VECTOR_BUCKETS, axis=1)
            * VECTOR_SCALE
        )
        return np.vstack(
            [
                encodings[:, 0],
                encodings[:, 1:].max(axis=1),
                embeds[:, 0],
                embeds[:, 1:].mean(axis=1),
            ]
        )

    def _count(self, texts: pa.Array, label: int) -> None:
        for start, end in chunk_bounds(utf8_buffers(texts)[1], SLICE_BYTES):
            encoded = self._read(texts[start:end])
            for words in np.split(encoded.words, encoded.offsets[1:-1]):
                # NumPy increments a repeated index only once, so this counts document frequency, not term frequency.
                self._counts[encoded.features[:, words], label] += 1

    def _first_of_their_kind(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that contain words and are not near-duplicates of earlier texts.

        A near-duplicate shares more than half of its sketch (the eight smallest trigram hashes) with earlier sketches.
        """
        seen, is_new = set(), []
        for start, end in chunk_bounds(utf8_buffers(texts)[1], SLICE_BYTES):
            words = self._alphabet.words(texts[start:end])[0]
            starts = np.arange(len(words.starts))
            ends = np.minimum(
                starts + 3, words.offsets[offsets_to_segment_ids(words.offsets) + 1]
            )
            for trigrams in np.split(
                SpanHasher(words.hashes())(starts, ends), words.offsets[1:-1]
            ):
                sketch = set(np.sort(trigrams)[:8].tolist())
                is_new.append(bool(sketch) and 2 * len(sketch & seen) <= len(sketch))
                seen |= sketch
        return np.array(is_new, bool)


def _sliding_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of overlapping windows covering every word, and the per-text offsets into them."""
    word_counts = np.diff(offsets)
    last_start = np.maximum(word_counts - WINDOW_WORDS, 0)
    text_offsets = lengths_to_offsets(
        -(-last_start // WINDOW_STRIDE) + (word_counts > 0)
    )
    text_idx = offsets_to_segment_ids(text_offsets)
    starts = np.minimum(
        (np.arange(len(text_idx)) - text_offsets[text_idx]) * WINDOW_STRIDE,
        last_start[text_idx],
    )
    return (
        offsets[text_idx] + starts,
        np.minimum(word_counts, WINDOW_WORDS)[text_idx],
        text_offsets,
    )


def _segment_max(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum of each non-empty segment and each value's gradient weight, split evenly among ties."""
    segment_ids = offsets_to_segment_ids(offsets)
    maxima = np.maximum.reduceat(values, offsets[:-1])
    is_max = values == maxima[segment_ids]
    return maxima, is_max / np.bincount(segment_ids, is_max)[segment_ids]


def _segment_log_mean_exp(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-mean-exp of each non-empty segment and each value's softmax weight within its segment."""
    segment_ids = offsets_to_segment_ids(offsets)
    maxima = np.maximum.reduceat(values, offsets[:-1])
    weights = np.exp(values - maxima[segment_ids])
    totals = np.add.reduceat(weights, offsets[:-1])
    return maxima + np.log(totals / np.diff(offsets)), weights / totals[segment_ids]
