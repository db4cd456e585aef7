"""Exchange clustering of words (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

The objective is that of Brown et al. (1992): maximise the corpus likelihood under a class bigram model.
The items being clustered are *units*, indexed from 0. Only units in the first `movable` classes are reassigned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.llm.batches import split_batches_by_key
from airledger.sources.scratch import materialize_as_parquet

UNITS_PER_BLOCK = 64
# `n` is the number of times `neighbour` follows (side 0) or precedes (side 1) `unit`.
CONTEXT_COLUMNS = {
    "unit": np.int32,
    "side": np.int8,
    "neighbour": np.int32,
    "n": np.int64,
}


def cluster_units(
    bigrams: DataFrame, classes: np.ndarray, movable: int, n_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the class assignments, given the count `n` of each unit bigram (`first`, `second`).

    In each sweep, every block sequentially reassigns a random sample of its units (initially half), independently of
    other blocks. If the combined moves lower the likelihood, the sweep is discarded and the sample fraction is halved.
    Return each unit's class and the matrix of class pair counts.
    """
    contexts = materialize_as_parquet(_build_context_blocks(bigrams))
    rng = np.random.default_rng(0)
    sample_fraction = 0.5
    pair_counts = _count_class_pairs(contexts, classes)
    for _ in range(n_sweeps):
        candidate_classes = _run_sweep(
            contexts,
            classes,
            pair_counts,
            movable,
            (classes < movable) & (rng.random(len(classes)) < sample_fraction),
        )
        candidate_counts = (
            pair_counts
            if (candidate_classes == classes).all()
            else _count_class_pairs(contexts, candidate_classes)
        )
        if class_log_likelihood(candidate_counts) >= class_log_likelihood(pair_counts):
            classes = candidate_classes
            pair_counts = candidate_counts
        else:
            sample_fraction /= 2
    return classes, pair_counts


def class_log_likelihood(pair_counts: np.ndarray) -> float:
    """Compute the class-dependent term of the corpus log-likelihood from the class pair counts."""
    return float(
        _x_log_x(pair_counts).sum()
        - _x_log_x(pair_counts.sum(axis=0)).sum()
        - _x_log_x(pair_counts.sum(axis=1)).sum()
    )


def move_to_best_class(
    unit: int, context: dict, classes: np.ndarray, pair_counts: np.ndarray, movable: int
) -> None:
    """Move a unit to the class with the highest likelihood gain, updating `classes` and `pair_counts` in place."""
    is_self_loop = context["neighbour"] == unit
    current_class = classes[unit]
    cells = (
        context["side"].astype(int) * len(pair_counts) + classes[context["neighbour"]]
    )
    next_counts, prev_counts = np.bincount(
        cells, context["n"] * ~is_self_loop, 2 * len(pair_counts)
    ).reshape(2, -1)
    self_loops = context["n"][is_self_loop].sum() / 2

    def update_pair_counts(class_id: int, sign: int) -> None:
        pair_counts[class_id] += sign * next_counts
        pair_counts[:, class_id] += sign * prev_counts
        pair_counts[class_id, class_id] += sign * self_loops

    update_pair_counts(current_class, -1)
    rows = pair_counts[:movable]
    columns = pair_counts.T[:movable]
    diagonal = pair_counts.diagonal()
    # The diagonal cell is in both the row and the column, but is incremented only once, by the combined count.
    diagonal_correction = (
        _x_log_x_delta(diagonal, next_counts + prev_counts + self_loops)
        - _x_log_x_delta(diagonal, next_counts)
        - _x_log_x_delta(diagonal, prev_counts)
    )
    gains = diagonal_correction[:movable]
    for class_counts, increments, reverse_counts in (
        (rows, next_counts, prev_counts),
        (columns, prev_counts, next_counts),
    ):
        gains += _x_log_x_delta(
            class_counts[:, increments > 0], increments[increments > 0]
        ).sum(axis=1)
        # A class's marginal count includes its pairs with the unit, regardless of the unit's new class.
        gains -= _x_log_x_delta(
            class_counts.sum(axis=1) + reverse_counts[:movable],
            increments.sum() + self_loops,
        )
    classes[unit] = (
        gains.argmax() if gains.max() > gains[current_class] else current_class
    )
    update_pair_counts(classes[unit], 1)


def find_best_classes(
    contexts: np.ndarray,
    current_classes: np.ndarray,
    pair_counts: np.ndarray,
    movable: int,
) -> np.ndarray:
    """Return the movable class with the highest likelihood gain for each word, assuming no other word moves.

    `pair_counts` counts each word under its entry in `current_classes`, which is a fixed class. Each row of `contexts`
    holds the word's next-class counts, previous-class counts and, separately, its self-loop count over both sides.
    """
    (next_counts, prev_counts), self_loops = (
        np.hsplit(contexts[:, :-1], 2),
        contexts[:, -1:] / 2,
    )
    diagonal = pair_counts.diagonal()[:movable]
    next_movable = next_counts[:, :movable]
    prev_movable = prev_counts[:, :movable]
    gains = (
        _x_log_x_delta(diagonal, next_movable + prev_movable + self_loops)
        - _x_log_x_delta(diagonal, next_movable)
        - _x_log_x_delta(diagonal, prev_movable)
    )
    for class_counts, increments, reverse_counts in (
        (pair_counts[:movable], next_counts, prev_movable),
        (pair_counts.T[:movable], prev_counts, next_movable),
    ):
        gains -= _x_log_x_delta(
            class_counts.sum(axis=1), increments.sum(axis=1, keepdims=True) + self_loops
        )
        for neighbour_class, counts in enumerate(increments.T):
            word_indices = np.flatnonzero(counts)
            # Subtract the word's own pair counts from its current class.
            cells = class_counts[:, neighbour_class] - reverse_counts[word_indices] * (
                current_classes[word_indices, None] == neighbour_class
            )
            gains[word_indices] += _x_log_x_delta(cells, counts[word_indices, None])
    return gains.argmax(axis=1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _build_context_blocks(bigrams: DataFrame) -> DataFrame:
    """Pack the context arrays into one binary row per block of units. Row size is bounded by the number of units."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_key(batches, "block"):
            order = np.argsort(block["unit"].to_numpy(), kind="stable")
            yield pa.record_batch(
                {
                    name: [block[name].to_numpy()[order].tobytes()]
                    for name in CONTEXT_COLUMNS
                }
            )

    return (
        bigrams.selectExpr(
            "stack(2, first, 0Y, second, second, 1Y, first) AS (unit, side, neighbour)",
            "n",
        )
        .withColumn("block", expr(f"unit div {UNITS_PER_BLOCK}"))
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            pack_blocks, ", ".join(f"{name} binary" for name in CONTEXT_COLUMNS)
        )
    )


def _iter_context_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in CONTEXT_COLUMNS.items()
            }


def _count_class_pairs(contexts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry (i, j) counts how often class i is followed by class j."""
    n_classes = int(classes.max()) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes * n_classes)
        for block in _iter_context_blocks(batches):
            cells = classes.take(block["unit"]) * n_classes + classes.take(
                block["neighbour"]
            )
            totals += np.bincount(cells, block["n"] * (block["side"] == 0), len(totals))
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cell_counts = (
        contexts.mapInArrow(count_partition, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return (
        np.bincount(
            cell_counts[0].to_numpy(), cell_counts[1].to_numpy(), n_classes * n_classes
        )
        .astype(float)
        .reshape(n_classes, n_classes)
    )


def _run_sweep(
    contexts: DataFrame,
    classes: np.ndarray,
    pair_counts: np.ndarray,
    movable: int,
    is_sampled: np.ndarray,
) -> np.ndarray:
    def reassign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_context_blocks(batches):
            local_classes = classes.copy()
            local_pair_counts = pair_counts.copy()
            units = np.arange(block["unit"][0], block["unit"][-1] + 2, dtype=np.int32)
            offsets = np.searchsorted(block["unit"], units)
            for unit, start, end in zip(units, offsets, offsets[1:]):
                if is_sampled[unit] and start < end:
                    context = {
                        name: values[start:end] for name, values in block.items()
                    }
                    move_to_best_class(
                        unit, context, local_classes, local_pair_counts, movable
                    )
            moved_units = np.flatnonzero(local_classes != classes)
            yield pa.record_batch(
                {"unit": moved_units, "target": local_classes[moved_units]}
            )

    moves = contexts.mapInArrow(reassign_units, "unit bigint, target bigint").toArrow()
    updated_classes = classes.copy()
    updated_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
    return updated_classes
