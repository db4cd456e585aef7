"""Main-text extraction with a recurrent block labeller, based on Leonhardt et al. (2020).

A page is a sequence of text blocks, each encoded as its hashed tag path, hashed bag of words and a few numeric
features. A bidirectional LSTM reads the full sequence and classifies each block as main text or boilerplate.
"""

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, octet_length, xxhash64

from airledger.llm import samples
from airledger.llm.batches import (
    long_id,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    shared,
    split_batches_by_size,
    text_or_empty,
)
from airledger.llm.html_blocks import parse_html
from airledger.llm.networks import Adam, BidirectionalRnn, LstmCell, sigmoid
from airledger.llm.page_layout import PATH_BITS, TAG_BITS, PageLayout
from airledger.llm.words import split_on_whitespace

WORD_BUCKETS = 64
HASHED_INPUTS = TAG_BITS + PATH_BITS + WORD_BUCKETS
# Hashed features are high-dimensional and site-specific, so scale them down and apply dropout during training.
HASHED_SCALE = 0.25
DROPOUT = 0.2
HIDDEN_SIZE = 24
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BYTES = 32 << 20
TRAINING_STEPS = 300
PAGES_PER_STEP = 32
LEARNING_RATE = 0.02


def fit_labeller(
    pages: DataFrame,
    ground_truth_column: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
) -> BidirectionalRnn:
    """Train on a sample of distinct, untruncated pages, limited to `max_pages` pages and `max_bytes` of `html`.

    `ground_truth_column` optionally holds the expected main text, one block per line. Pages without ground truth fall
    back to `PageLayout.weak_labels`. If the sample has no blocks, the labeller classifies every block as main text.
    """
    ground_truth = (
        col(ground_truth_column) if ground_truth_column else lit(None).cast("string")
    )
    candidates = pages.select(
        text_or_empty("html"), ground_truth.alias("truth")
    ).withColumn("content", xxhash64("html", "truth"))
    sample = samples.select_sample(
        candidates.select("content", octet_length("html").alias("size")),
        max_pages,
        max_bytes,
    )
    features, labels = [], []
    for batch in split_batches_by_size(
        samples.collect_sampled_rows(candidates, sample).to_batches(), "html"
    ):
        layouts = _parse_layouts(batch["html"].to_pylist())
        if any(layout.blocks for layout in layouts):
            features.append(_inputs(layouts))
            labels += [
                _label_blocks(*example)
                for example in zip(layouts, batch["truth"].to_pylist())
                if example[0].blocks
            ]
    return (
        _train(np.hstack(features), labels, steps)
        if labels
        else _build_accept_all_labeller()
    )


def extract_main_text(pages: DataFrame, labeller: BidirectionalRnn) -> DataFrame:
    """Return `page_id`, `url`, `text` (the main-text blocks joined by newlines) and `n_chars` for each row.

    The full `html` is parsed regardless of length or nesting depth. Null pages and pages without main text give empty
    text. Rows are processed independently, so duplicates and null ids or URLs are preserved. Other columns are
    ignored, and empty input gives empty output.
    """
    shared_labeller = shared(pages.sparkSession, labeller)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html", 1 << 20):
            texts = predict_main_texts(batch["html"].to_pylist(), shared_labeller.value)
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    normalised_pages = pages.select(
        long_id("page_id"), col("url").cast("string"), text_or_empty("html")
    )
    extracted = normalised_pages.mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def predict_main_texts(html_pages: list[str], labeller: BidirectionalRnn) -> list[str]:
    """Return the predicted main text of each HTML page."""
    layouts = _parse_layouts(html_pages)
    offsets = lengths_to_offsets([len(layout.blocks) for layout in layouts])
    if not offsets[-1]:
        return [""] * len(html_pages)
    main_text_masks = np.split(
        labeller.run(_inputs(layouts), offsets)[0][0] > 0, offsets[1:-1]
    )
    return [
        "\n".join(block.text for block in compress(layout.blocks, mask))
        for layout, mask in zip(layouts, main_text_masks)
    ]


def _parse_layouts(html_pages: Iterable[str]) -> list[PageLayout]:
    cue_cache = {}
    return [PageLayout(parse_html(html), cue_cache) for html in html_pages]


def _inputs(layouts: list[PageLayout]) -> np.ndarray:
    """Build the feature matrix, with one column per block. Requires at least one block across all pages."""
    words = split_on_whitespace(
        pa.array(
            [block.text for layout in layouts for block in layout.blocks],
            pa.large_string(),
        )
    )
    n_blocks = len(words.offsets) - 1
    cells = offsets_to_segment_ids(words.offsets) * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).astype(np.int64)
    term_frequencies = (
        np.bincount(cells, minlength=n_blocks * WORD_BUCKETS).reshape(n_blocks, -1)
        / np.diff(words.offsets)[:, None]
    )
    path_features = np.unpackbits(
        np.frombuffer(
            b"".join(path for layout in layouts for path in layout.paths()), np.uint8
        )
    )
    numeric_features = np.array(
        [row for layout in layouts for row in layout.measures()], np.float32
    )
    features = np.vstack(
        [
            path_features.reshape(n_blocks, -1).T,
            term_frequencies.T,
            2 * numeric_features.T - 1,
        ],
        dtype=np.float32,
    )
    features[:HASHED_INPUTS] *= HASHED_SCALE
    return np.ascontiguousarray(features)


def _label_blocks(layout: PageLayout, ground_truth: str | None) -> np.ndarray:
    if ground_truth is None:
        return layout.weak_labels()
    lines = {" ".join(line.split()) for line in ground_truth.split("\n")}
    return np.array([block.text in lines for block in layout.blocks])


def _train(
    features: np.ndarray, labels: list[np.ndarray], steps: int
) -> BidirectionalRnn:
    """Minimise per-block cross-entropy. Pages are batched by similar length, since the longest determines step time."""
    rng = np.random.default_rng(0)
    lengths = np.array([len(page_labels) for page_labels in labels])
    targets = np.concatenate(labels)
    offsets = lengths_to_offsets(lengths)
    labeller = BidirectionalRnn(LstmCell, len(features), HIDDEN_SIZE, 1, rng)
    optimiser = Adam(labeller.weights, LEARNING_RATE, steps)
    for _ in range(steps):
        jittered_length_order = np.argsort(lengths * rng.uniform(1, 2, len(lengths)))
        page_indices = jittered_length_order.take(
            rng.integers(len(lengths)) + np.arange(len(lengths))[:PAGES_PER_STEP],
            mode="wrap",
        )
        block_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
        batch_features = features.take(block_indices, axis=1)
        batch_features[:HASHED_INPUTS] *= np.repeat(
            rng.random((HASHED_INPUTS, len(page_indices))) >= DROPOUT,
            lengths[page_indices],
            axis=1,
        )
        logits, backward = labeller.run(
            batch_features, lengths_to_offsets(lengths[page_indices]), learn=True
        )
        optimiser.update(
            backward((sigmoid(logits) - targets[block_indices]) / len(block_indices))[0]
        )
    return labeller


def _build_accept_all_labeller() -> BidirectionalRnn:
    labeller = BidirectionalRnn(
        LstmCell,
        len(_inputs(_parse_layouts(["text"]))),
        HIDDEN_SIZE,
        1,
        np.random.default_rng(0),
    )
    labeller.weights["output"][:], labeller.weights["output_bias"][:] = 0, 1
    return labeller
