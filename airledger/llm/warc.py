"""Write web pages to deduplicated WARC archives, and read archives back into rows, tolerating corruption."""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.batches import (
    SLICE_BYTES,
    long_id,
    split_batches_by_size,
    text_or_empty,
)
from airledger.llm.groups import SALT_COLUMN, aggregate_salted_groups, with_salt
from airledger.llm.stores import open_input_file, published
from airledger.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from airledger.session import get_shuffle_partitions
from airledger.sources.files import require_empty_dir

ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})\r\n", re.IGNORECASE)
UNKNOWN_URL = "about:blank"
ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder and return each archive's `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits of it. The result is also saved as the folder's `manifest` table, committed last.

    Null html is written as an empty payload and a null url as about:blank. Null ids sort lowest. Rows that tie for the
    largest id are all written as responses, and duplicate rows each get their own record. Other columns are ignored.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    folder = require_empty_dir(spark, folder)
    timestamp = captured_at or datetime.now(UTC)
    date = (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (
            row
            for batch in split_batches_by_size(batches, "payload")
            for row in batch.to_pylist()
        )
        for archive_idx, first_row in enumerate(rows):
            path = f"{folder}/pages-{partition_id:06d}-{archive_idx:04d}.warc{'.gz' * compress}"
            n_pages = 0
            with published(path) as file:
                n_bytes = file.write(_build_info_record(path, date, compress))
                for n_pages, row in enumerate(chain([first_row], rows), start=1):
                    n_bytes += file.write(
                        _build_page_record(
                            row, _record_id(path, n_pages), date, compress
                        )
                    )
                    if n_bytes >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "n_pages": n_pages, "n_bytes": n_bytes}]
            )

    manifest = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, n_pages long, n_bytes long"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every WARC file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives in the `path` column, returning one row per valid record and one per corrupt byte range.

    Every row has `archive`, `offset` and `length`. Corrupt ranges report the failed check in `damage`, and records
    populate the other ENTRY_SCHEMA columns where available. A revisit has no payload, only the digest and size of the
    original. An empty file produces no rows, and a completely unreadable file produces a single corrupt range.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["path"].drop_null().to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with open_input_file(path) as file:
                for entry in recover_records(file, file.size()):
                    rows.append(
                        {
                            "archive": path,
                            "offset": entry.offset,
                            "length": entry.length,
                            **_entry_to_columns(entry),
                        }
                    )
                    buffered_bytes += entry.length + len(rows[-1].get("payload") or b"")
                    if buffered_bytes >= 8 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    repartitioned_df = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return repartitioned_df.mapInArrow(read_partition, from_arrow_schema(ENTRY_SCHEMA))


def filter_captures(entries: DataFrame) -> DataFrame:
    """Filter the output of `read_archives` to response and revisit records."""
    return entries.where(col("record_type").isin("response", "revisit")).drop("damage")


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges in the output of `read_archives`, with the reason each was skipped."""
    return entries.where(col("damage").isNotNull()).select(
        "archive", "offset", "length", "damage"
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its digest, its size, and either its `payload` or the `original` page it duplicates."""
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages.select(
        long_id("page_id"),
        make_valid_utf8(coalesce("url", lit(UNKNOWN_URL))).alias("url"),
        payload.alias("payload"),
        length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    payloads_df = with_salt(payloads_df, "page_id", "url")
    eligible_df = payloads_df.where(col("size") >= min_revisit_bytes)
    canonical_df = aggregate_salted_groups(
        eligible_df, "digest", struct("page_id", "url"), F.max
    )
    is_revisit = col("chosen").isNotNull() & ~col("chosen.page_id").eqNullSafe(
        col("page_id")
    )
    return (
        payloads_df.join(
            canonical_df.hint("shuffle_hash"), ["digest", SALT_COLUMN], "left"
        )
        .withColumns({"original": when(is_revisit, col("chosen"))})
        .withColumn("payload", when(is_revisit, lit(b"")).otherwise(col("payload")))
        .drop("chosen", SALT_COLUMN)
    )


def _record_id(path: str, record_idx: int) -> str:
    return f"<urn:uuid:{UUID(bytes=hashlib.sha1(f'{path}#{record_idx}'.encode()).digest()[:16], version=5)}>"


def _build_info_record(path: str, date: str, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(path, 0),
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        fields, b"software: airledger\r\nformat: WARC File Format 1.1\r\n", compress
    )


def _build_page_record(page: dict, record_id: str, date: str, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"]:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": page["original"]["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["original"]["page_id"],
        }
    return serialize_record(
        fields, HTTP_HEADER % page["size"] + page["payload"], compress
    )


def _entry_to_columns(entry: WarcRecord | CorruptRange) -> dict:
    if isinstance(entry, CorruptRange):
        return {"damage": entry.reason}
    fields = entry.fields
    if fields["warc-type"] == "revisit":
        length_match = HTTP_LENGTH.search(entry.block)
        payload = None
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest")
    else:
        payload = entry.payload()
        size = len(payload)
        digest = format_sha1_digest(hashlib.sha1(payload).digest())
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "payload_digest": digest and digest.rpartition(":")[2],
        "payload_bytes": size,
        "payload": payload,
    }


def _parse_int64(text: str | None) -> int | None:
    is_number = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None
