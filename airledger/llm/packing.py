"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from airledger.llm.batches import (
    ragged_to_binary,
    long_id,
    lengths_to_offsets,
    offsets_to_segment_ids,
    shared,
    split_batches_by_size,
    text_or_empty,
    split_batches_by_key,
)
from airledger.llm.tokens import ENCODING_SLICE_BYTES, END_ID, Encoder
from airledger.sources.scratch import materialize_as_parquet

SEQUENCE_LENGTH = 1024
# Target number of pieces per packing group. Larger groups waste less space; at this size the waste is negligible.
PIECES_PER_GROUP = 32_768
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_ID,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenise `text`, split only documents longer than `sequence_length`, and assign each piece to a sequence.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids` (little-endian 32-bit integers), `sequence_id` and `offset` (pieces are contiguous from 0). When a document
    is split, its first piece holds the remainder and each later piece fills a sequence. Short pieces are
    hash-partitioned into independently packed groups, so no task holds more than about `group_pieces` lengths.

    A null or empty text produces one piece containing only the EOS token. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    tokenized = _tokenize_into_pieces(
        documents,
        shared(documents.sparkSession, Encoder(tokenizer_path, eos_token_id)),
        sequence_length,
    )
    pieces = materialize_as_parquet(
        tokenized.withColumn("key", monotonically_increasing_id())
    )
    is_full = col("length") == sequence_length
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": col("key"), "offset": lit(0).cast("bigint")}
    )
    short_pieces = pieces.filter(~is_full)
    placements = _assign_placements(
        short_pieces.select("key", "length"), sequence_length, group_pieces
    )
    return full_pieces.unionByName(
        short_pieces.join(placements.hint("shuffle_hash"), "key")
    ).drop("key")


def summarize_placements(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their checksum, `ids_crc32`."""
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per sequence, with concatenated `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, prefer_open_bins: bool = False
) -> np.ndarray:
    """Return a bin id for each item, greedily minimising the sum over gaps of (open bins with that gap)^2.

    A gap is a bin's remaining capacity, and ties go to the smallest gap. Empty and full bins are not open, so they
    are excluded from the sum. With `prefer_open_bins`, a new bin is opened only if the item fits in no open bin.
    """
    infeasible_cost = np.iinfo(np.int32).max
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Indexed by gap: the change in the sum of squares from removing or adding a bin with that gap.
    remove_cost = np.full(capacity + 1, infeasible_cost)
    add_cost = np.ones(capacity + 1, int)
    remove_cost[capacity], add_cost[0] = (
        infeasible_cost // 2 if prefer_open_bins else 0
    ), 0
    bin_ids, n_bins = [], 0
    for length in lengths.tolist():
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        is_new_bin = new_gap + length == capacity
        bin_ids.append(n_bins if is_new_bin else open_bins[new_gap + length].pop())
        n_bins += is_new_bin
        open_bins[new_gap].append(bin_ids[-1])
        for gap in (new_gap, new_gap + length):
            if 0 < gap < capacity:
                count = len(open_bins[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else infeasible_cost
                ), 2 * count + 1
    return np.array(bin_ids, np.int64)


def pack_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a bin id for each item, packing longest first and repacking underfilled bins while that saves a bin.

    The sum-of-squares algorithm keeps bins with many different gaps open for future items, which wastes space once
    the input ends. Bins that remain underfilled are therefore repacked in final passes that prefer open bins.
    """
    bin_ids = np.arange(len(lengths))
    pending = np.argsort(-lengths, kind="stable")
    for prefer_open_bins in (False, True):
        while len(pending):
            new_bin_ids = pack_by_sum_of_squares(
                lengths[pending], capacity, prefer_open_bins
            )
            if new_bin_ids.max() + 1 >= len(np.unique(bin_ids[pending])):
                break
            bin_ids[pending] = bin_ids.max() + 1 + new_bin_ids
            pending = pending[
                np.bincount(new_bin_ids, lengths[pending])[new_bin_ids] < capacity
            ]
    return bin_ids


def _tokenize_into_pieces(
    documents: DataFrame, encoder: Broadcast, capacity: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", ENCODING_SLICE_BYTES):
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            first_piece_indices = lengths_to_offsets(
                -(-np.diff(doc_offsets) // capacity)
            )
            doc_indices = offsets_to_segment_ids(first_piece_indices)
            piece_indices = np.arange(len(doc_indices))
            remaining_pieces = first_piece_indices[doc_indices + 1] - 1 - piece_indices
            piece_offsets = np.concatenate(
                [[0], doc_offsets[doc_indices + 1] - capacity * remaining_pieces]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": (piece_indices - first_piece_indices[doc_indices]).astype(
                        np.int32
                    ),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(piece_offsets),
                    "ids": ragged_to_binary(token_ids, piece_offsets),
                }
            )

    return documents.select(long_id("doc_id"), text_or_empty("text")).mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def _assign_placements(
    pieces: DataFrame, capacity: int, group_pieces: int
) -> DataFrame:
    """Assign each piece an `offset` and a `sequence_id` (the key of the sequence's first piece)."""

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in split_batches_by_key(batches, "group"):
            bin_ids = pack_bins(group["length"].to_numpy(), capacity)
            order = np.argsort(bin_ids, kind="stable")
            keys = group["key"].to_numpy()[order]
            offsets = lengths_to_offsets(group["length"].to_numpy()[order])[:-1]
            bin_starts = np.searchsorted(bin_ids[order], bin_ids[order])
            yield pa.record_batch(
                {
                    "key": keys,
                    "sequence_id": keys[bin_starts],
                    "offset": offsets - offsets[bin_starts],
                }
            )

    n_groups = max(1, math.ceil(pieces.count() / group_pieces))
    return (
        pieces.withColumn("group", pmod(xxhash64("key"), lit(n_groups)))
        .repartition(n_groups, "group")
        .sortWithinPartitions("group", "key")
        .mapInArrow(pack_groups, "key bigint, sequence_id bigint, offset bigint")
    )
