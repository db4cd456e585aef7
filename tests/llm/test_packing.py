"""Test sum-of-squares bin packing against its definition and packed sequences against tokenizer output."""

import math
from collections import Counter

import numpy as np
import pytest

from airledger.llm import packing, queries
from airledger.llm.tokens import resolve_tokenizer_path
from tests.comparing import collect_rows
from tests.llm.corpus import (
    checksum,
    documents,
    encode_texts,
    unpack_token_ids,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)


@pytest.mark.parametrize("seed", range(5))
def test_each_bin_assignment_minimizes_sum_of_squares(seed):
    capacity = 20
    lengths = np.random.default_rng(seed).integers(1, 21, 150)
    gaps = {}

    def compute_cost(bin_id: int, length: int) -> int:
        updated_gaps = gaps | {bin_id: gaps.get(bin_id, capacity) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    for length, assigned_bin in zip(
        lengths, packing.pack_by_sum_of_squares(lengths, capacity)
    ):
        candidate_bins = [bin_id for bin_id, gap in gaps.items() if gap >= length] + [
            len(gaps)
        ]
        assert assigned_bin in candidate_bins
        assert compute_cost(assigned_bin, length) == min(
            compute_cost(bin_id, length) for bin_id in candidate_bins
        )
        gaps[assigned_bin] = gaps.get(assigned_bin, capacity) - length


def test_packing_preserves_tokens_of_edge_case_documents(spark):
    rows = (
        make_edge_case_rows()
        + [(100 + n, prose(n, n)) for n in range(1, 90)]
        + [(200, " a" * 63), (201, " a" * 64)]
    )
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = packing.pack_documents(
        documents(spark, rows), tokenizer_path, sequence_length=64, group_pieces=20
    )
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, encode_texts([text for _, text in rows], queries.PACKING_TOKENIZER)
    ):
        boundaries = sorted({0, *range(len(ids), 0, -64)})
        expected.update(
            (doc_id, n, a, b - a, *ids[a:b])
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        )

    sequences = {
        sequence_id: unpack_token_ids(ids)
        for sequence_id, ids, _, _ in collect_rows(
            packing.assemble_sequences(pieces_df)
        )
    }
    actual = Counter(
        (
            doc_id,
            piece,
            start,
            length,
            *sequences[sequence_id][offset : offset + length],
        )
        for doc_id, piece, start, length, _, sequence_id, offset in collect_rows(
            pieces_df
        )
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        piece[3] * count for piece, count in expected.items()
    )


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(
        documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).isEmpty()


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir))
    tokens_by_doc = dict(zip(doc_ids, encode_texts(texts, queries.PACKING_TOKENIZER)))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        p.ids_crc32 == checksum(tokens_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == (
        total_tokens := sum(map(len, tokens_by_doc.values()))
    )
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * math.ceil(
        total_tokens / 1024
    )
