"""Test wavelet matrices against NumPy arrays and token shards against tokenizer output."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from airledger.llm import queries
from airledger.llm.token_shards import Shard, write_shards
from airledger.llm.tokens import resolve_tokenizer_path
from airledger.llm.wavelet import WaveletMatrix
from tests.comparing import collect_rows
from tests.llm.corpus import (
    checksum,
    documents,
    encode_texts,
    unpack_token_ids,
    make_edge_case_rows,
    read_sample_rows,
)


@pytest.mark.parametrize(
    ("length", "tokens"), [(1, 1), (64, 2), (129, 5), (5000, 256), (200_000, 100_000)]
)
def test_access_rank_and_select_match_numpy(length, tokens):
    ids = np.random.default_rng(length).integers(tokens, size=length).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.decode() == ids).all() and (
        matrix.access(np.arange(length)) == ids
    ).all()
    for token in [*ids[:10], tokens + 1]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )


def test_shard_compresses_skewed_tokens_and_detects_corruption():
    ids = (np.random.default_rng(0).zipf(1.3, 100_000) % 50_000).astype(np.uint32)
    shard_bytes = Shard(
        pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.of(ids)
    ).to_bytes()
    assert len(shard_bytes) < 1.5 * len(ids)
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(
            shard_bytes[:-9] + bytes([shard_bytes[-9] ^ 1]) + shard_bytes[-8:]
        )


def test_edge_case_documents_are_stored_in_order_and_searchable(spark, tmp_path):
    rows = make_edge_case_rows()
    shards = write_shards(
        documents(spark, rows),
        tmp_path,
        resolve_tokenizer_path(queries.SHARD_TOKENIZER),
        shard_tokens=50,
    )
    stored_rows = sorted(collect_rows(shards.documents()), key=lambda row: row[1])
    expected = zip(
        rows, encode_texts([text for _, text in rows], queries.SHARD_TOKENIZER)
    )
    assert Counter(
        (row[0], *unpack_token_ids(row[3])) for row in stored_rows
    ) == Counter((row[0], *ids) for row, ids in expected)
    assert [row[0] for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row[1] for row in stored_rows] == list(
        accumulate((row[2] for row in stored_rows[:-1]), initial=0)
    )

    corpus_tokens = [token for row in stored_rows for token in unpack_token_ids(row[3])]
    assert (
        sorted(collect_rows(shards.tokens_between(100, 900)))
        == list(enumerate(corpus_tokens))[100:900]
    )
    query_tokens = [2, corpus_tokens[5], 49_999]
    assert dict(collect_rows(shards.counts(query_tokens))) == {
        token: corpus_tokens.count(token) for token in query_tokens
    }
    assert sorted(collect_rows(shards.occurrences(2))) == [
        (start + n - 1, doc_id, n - 1) for doc_id, start, n, _ in stored_rows
    ]


def test_write_shards_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    args = (
        documents(spark, []),
        tmp_path,
        resolve_tokenizer_path(queries.SHARD_TOKENIZER),
    )
    assert write_shards(*args).documents().isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(*args)


def test_sample_corpus_round_trip(spark, sample_dir):
    doc_ids, texts = zip(*sorted(read_sample_rows(sample_dir)))
    ids = encode_texts(texts, queries.SHARD_TOKENIZER)
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(checksum, ids),
        )
    )
    assert (
        sorted(collect_rows(queries.token_shard_contents(spark, sample_dir)))
        == expected
    )
