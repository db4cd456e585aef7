"""WARC (ISO 28500) record serialization and a fault-tolerant reader that resynchronizes after corruption."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FIELD_NAME = re.compile(r"[a-z0-9!#$%&'*+.^_`|~-]+")
START_BYTES = len(b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MAX_HEADER_BYTES = 1 << 22
MAX_RECORD_BYTES = 1 << 30
READ_BYTES = 1 << 20
STEP_BYTES = 1 << 13


class CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


class WarcRecord(NamedTuple):
    """A valid record: its byte range (or its gzip member's), header fields by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the headers if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range outside any valid record, with the first validation error found in it."""

    offset: int
    length: int
    reason: str


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its content length and block digest, optionally gzipped. None fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, 3, GZIP_WINDOW) if compress else record


def recover_records(file: BinaryIO, size: int) -> Iterator[WarcRecord | CorruptRange]:
    """Yield valid records and corrupt ranges covering every byte of an uncompressed or per-record gzipped archive.

    After a validation error, scanning resumes at the next byte rather than at the record's declared end, because the
    length itself may be corrupt. Only one record or gzip member is held in memory at a time.
    """
    source = _BufferedSource(file, size)
    offset = 0
    corrupt_range = None
    while offset < size:
        try:
            records = _read_records_at(source, offset)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = source.next_start(offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from records
        offset = offset + records[0].length
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


class _BufferedSource:
    """A buffered file wrapper that supports bytes-style slicing."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._size = size
        self._start = 0
        self._buffer = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start = min(span.start, self._size)
        end = min(span.stop, self._size)
        if start < self._start or end > self._start + len(self._buffer):
            self._file.seek(start)
            self._start, self._buffer = start, self._file.read(
                max(end - start, READ_BYTES)
            )
        return self._buffer[start - self._start : end - self._start]

    def next_start(self, offset: int) -> int:
        """Return the offset of the next gzip header or WARC version line, or the file size if there is none."""
        for start in range(offset, self._size, STEP_BYTES):
            if match := RECORD_START.search(
                self[start : start + STEP_BYTES + START_BYTES]
            ):
                return start + match.start()
        return self._size


def _read_records_at(source: _BufferedSource, offset: int) -> list[WarcRecord]:
    """Read the uncompressed record at `offset`, or all records in the gzip member that starts there."""
    if source[offset : offset + len(GZIP_MAGIC)] != GZIP_MAGIC:
        return [_parse_record(source, offset)]
    content, member_length = _inflate(source, offset)
    records, content_offset = [], 0
    while content_offset < len(content) or not records:
        record = _parse_record(content, content_offset)
        records.append(record._replace(offset=offset, length=member_length))
        content_offset += record.length
    return records


def _inflate(source: _BufferedSource, offset: int) -> tuple[bytes, int]:
    """Decompress a gzip member and return its content and compressed length. zlib verifies the checksum."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    chunks = []
    size = 0
    end = offset
    while not decompressor.eof:
        compressed = source[end : end + STEP_BYTES]
        if not compressed:
            raise CorruptRecordError("truncated gzip member")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        size = size + len(chunks[-1])
        end = end + len(compressed)
        if size > MAX_RECORD_BYTES:
            raise CorruptRecordError("oversized record")
    return b"".join(chunks), end - len(decompressor.unused_data) - offset


def _parse_record(data: _BufferedSource | bytes, offset: int) -> WarcRecord:
    fields, start = _parse_header(data, offset)
    end = start + int(fields["content-length"])
    if end + len(BLANK_LINE) > len(data):
        raise CorruptRecordError("truncated record")
    if end - start > MAX_RECORD_BYTES:
        raise CorruptRecordError("oversized record")
    if data[end : end + len(BLANK_LINE)] != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    record = WarcRecord(offset, end + len(BLANK_LINE) - offset, fields, data[start:end])
    if not _digest_matches(fields.get("warc-block-digest"), record.block):
        raise CorruptRecordError("block digest mismatch")
    is_complete_response = (
        fields["warc-type"] == "response" and "warc-truncated" not in fields
    )
    needs_payload_check = is_complete_response and "warc-block-digest" not in fields
    if needs_payload_check and not _digest_matches(
        fields.get("warc-payload-digest"), record.payload()
    ):
        raise CorruptRecordError("payload digest mismatch")
    return record


def _parse_header(
    data: _BufferedSource | bytes, offset: int
) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields and the offset of the content block."""
    header = data[offset : offset + STEP_BYTES]
    if not VERSION_LINE.match(header):
        raise CorruptRecordError("no record start")
    if BLANK_LINE not in header:
        header = data[offset : offset + MAX_HEADER_BYTES]
    header, blank_line, _ = header.partition(BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    names = [name.lower() for name, _, _ in lines]
    fields = dict(zip(names, (value.strip(" \t") for _, _, value in lines)))
    # A truncated header runs into the next record's header, producing a duplicate field or a malformed line.
    has_valid_syntax = all(colon for _, colon, _ in lines) and all(
        map(FIELD_NAME.fullmatch, names)
    )
    is_complete = (
        blank_line
        and has_valid_syntax
        and all(names.count(n) == 1 for n in REQUIRED_FIELDS)
    )
    if not is_complete or not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed header")
    return fields, offset + len(header) + len(BLANK_LINE)


def _digest_matches(digest_field: str | None, content: bytes) -> bool:
    """Check content against a base32 or hex digest field. Missing digests and unknown algorithms pass unverified."""
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
