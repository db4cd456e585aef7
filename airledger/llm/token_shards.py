"""Store a tokenised corpus as searchable shards, each a compressed file containing a wavelet matrix.

A shard file consists of `MAGIC`, three little-endian int64 counts (documents, tokens, sections), the compressed size of
each section in the same encoding, and the sections as checksummed Zstandard frames: document ids, their null mask,
document lengths in tokens, the alphabet, and the bit planes, most significant first. Rank directories are rebuilt on
load. The folder's `manifest` table lists the shards in order and is written last to commit them.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from airledger.llm.batches import (
    ragged_to_binary,
    long_id,
    lengths_to_offsets,
    shared,
    split_batches_by_size,
    text_or_empty,
)
from airledger.llm.stores import open_input_file, published
from airledger.llm.tokens import ENCODING_SLICE_BYTES, END_ID, Encoder
from airledger.llm.wavelet import BitPlane, WaveletMatrix
from airledger.session import get_shuffle_partitions
from airledger.sources.files import require_empty_dir
from airledger.sources.scratch import materialize_as_parquet

MAGIC = b"WAVELET1"
SHARD_TOKENS = 1 << 21
MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_documents bigint, n_bytes bigint"
)


class Shard(NamedTuple):
    """The ids, token offsets and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            np.diff(self.offsets).astype("<i8").tobytes(),
            self.tokens.alphabet.tobytes(),
            *(plane.packed for plane in self.tokens.planes),
        ]
        frames = list(
            map(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress,
                sections,
            )
        )
        header = [len(self.doc_ids), len(self.tokens), len(frames), *map(len, frames)]
        return b"".join([MAGIC, struct.pack(f"<{len(header)}q", *header), *frames])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialise a shard, raising an error if the content is corrupt or not in the shard format."""
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        _, n_tokens, n_sections = struct.unpack_from("<3q", content, len(MAGIC))
        frame_sizes = struct.unpack_from(f"<{n_sections}q", content, len(MAGIC) + 24)
        frame_offsets = list(
            accumulate(frame_sizes, initial=len(MAGIC) + 24 + 8 * n_sections)
        )
        sections = (
            zstandard.decompress(content[start:end])
            for start, end in zip(frame_offsets, frame_offsets[1:])
        )
        doc_ids, is_null, lengths, alphabet, *planes = sections
        return cls(
            pa.array(np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(is_null, bool)),
            lengths_to_offsets(np.frombuffer(lengths, "<i8")),
            WaveletMatrix(
                np.frombuffer(alphabet, "<u4"),
                [BitPlane(plane, n_tokens) for plane in planes],
            ),
        )


def write_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenise the `text` column and write the token ids to a new folder in ascending `doc_id` order.

    A shard is closed after the document that brings it to `shard_tokens`, so documents never span shards. A null or
    empty text encodes to just `end_id`. Null ids sort first, ties are broken by text hash, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces a folder with no shards.
    """
    spark = documents.sparkSession
    folder = require_empty_dir(spark, folder)
    encoder = shared(spark, Encoder(tokenizer_path, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_idx, shard in enumerate(
            _build_shards(batches, encoder.value, shard_tokens)
        ):
            filename = f"shard-{partition_id:06d}-{shard_idx:06d}.wavelet"
            content = shard.to_bytes()
            with published(f"{folder}/{filename}") as file:
                file.write(content)
            stats = {
                "n_tokens": len(shard.tokens),
                "n_documents": len(shard.doc_ids),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist(
                [{"file": filename, "start": start, **stats, "part": partition_id}]
            )
            start += len(shard.tokens)

    # Adding the text hash and source partition id lets range partitioning split rows that share a doc_id.
    input_df = documents.select(
        long_id("doc_id"), text_or_empty("text"), spark_partition_id().alias("origin")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    shards_df = materialize_as_parquet(
        input_df.repartitionByRange(get_shuffle_partitions(spark), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, f"{MANIFEST_SCHEMA}, part bigint")
    )
    token_counts = dict(shards_df.groupBy("part").sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        [token_counts.get(part, 0) for part in range(max(token_counts, default=0))]
    )
    manifest = shards_df.withColumn(
        "start", col("start") + lit(offsets)[col("part").cast("int")]
    ).drop("part")
    manifest.write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


class TokenShards:
    """Queries a folder of shards. Each task loads one shard at a time; positions are global across the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""

        def read_documents(shard: Shard, shard_start: int) -> dict:
            spans = {
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
            }
            return {
                "doc_id": shard.doc_ids,
                **spans,
                "ids": ragged_to_binary(shard.tokens.decode(), shard.offsets),
            }

        return self._ask(
            self.manifest,
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in [start, end), reading only the shards that overlap the range."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            )
            return {
                "position": shard_start + positions,
                "token": shard.tokens.access(positions).astype(np.int64),
            }

        overlapping_df = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._ask(overlapping_df, read_range, "position bigint, token bigint")

    def counts(self, tokens: Iterable[int]) -> DataFrame:
        """Return the occurrence count `n` of each requested `token` without decoding the token sequence."""
        token_ids = np.unique(np.fromiter(tokens, np.int64))

        def count(shard: Shard, _: int) -> dict:
            return {
                "token": token_ids,
                "n": np.fromiter(map(shard.tokens.count, token_ids), np.int64),
            }

        return (
            self._ask(self.manifest, count, "token bigint, n bigint")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and its `offset` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_idx = np.searchsorted(shard.offsets, positions, side="right") - 1
            offsets = positions - shard.offsets[doc_idx]
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": offsets,
            }

        return self._ask(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _ask(
        self, shards_df: DataFrame, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        folder = self.folder

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_input_file(f"{folder}/{entry['file']}") as file:
                    yield pa.record_batch(
                        query_fn(Shard.from_bytes(file.read()), entry["start"])
                    )

        repartitioned_df = shards_df.select("file", "start").repartition(
            get_shuffle_partitions(shards_df.sparkSession)
        )
        return repartitioned_df.mapInArrow(query_partition, schema)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    token_ids = np.zeros(0, "<u4")
    for batch in split_batches_by_size(batches, "text", ENCODING_SLICE_BYTES):
        batch_token_ids, offsets = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        lengths = np.concatenate([lengths, np.diff(offsets)])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        while len(token_ids) >= shard_tokens:
            offsets = lengths_to_offsets(lengths)
            n_docs = int(np.searchsorted(offsets, shard_tokens))
            yield Shard(
                doc_ids[:n_docs],
                offsets[: n_docs + 1],
                WaveletMatrix.of(token_ids[: offsets[n_docs]]),
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if len(token_ids):
        yield Shard(doc_ids, lengths_to_offsets(lengths), WaveletMatrix.of(token_ids))
