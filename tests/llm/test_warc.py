"""Test WARC round trips and record recovery from deliberately corrupted archives, using synthetic pages."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from airledger.llm import queries, warc
from airledger.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    recover_records,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import prose, read_sample_table, with_conflicting_columns

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
BLOCKS = [prose(n, 40 + 900 * n).encode() for n in range(6)]
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def salvaged(archive: bytes) -> tuple[list[bytes], list[CorruptRange]]:
    entries = list(recover_records(io.BytesIO(archive), len(archive)))
    spans = list(
        dict.fromkeys((entry.offset, entry.offset + entry.length) for entry in entries)
    )
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(archive),
    ]
    return [e.block for e in entries if isinstance(e, WarcRecord)], [
        e for e in entries if isinstance(e, CorruptRange)
    ]


def expected_report(rows: list[tuple], min_bytes: int = 0) -> Counter:
    max_id_by_html, report = {}, Counter()
    for page_id, _, html in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        max_id_by_html[html or ""] = page_id
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max_id_by_html.get(html or "")
        type_and_ref = (
            ("revisit", canonical_id)
            if canonical_id != page_id and len(payload) >= min_bytes
            else ("response", None)
        )
        report[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return report


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize(
    "damage",
    [
        lambda record: record[: len(record) // 2],
        lambda record: record[:40],
        lambda record: record[7:],
        lambda record: record[:-30] + bytes([record[-30] ^ 1]) + record[-29:],
        lambda record: b"\x1f\x8b\x08 WARC/1.1\r\n"
        + random.Random(0).randbytes(20_000),
    ],
    ids=[
        "cut in the block",
        "cut in the header",
        "start lost",
        "bit flipped",
        "overwritten",
    ],
)
def test_recovery_skips_only_corrupt_record_and_reports_its_byte_range(
    compress, damage
):
    records = [serialize_record(WARC_HEADERS, block, compress) for block in BLOCKS]
    for index in (0, 2, 5):
        blocks, corrupt_ranges = salvaged(
            b"".join([*records[:index], damage(records[index]), *records[index + 1 :]])
        )
        assert blocks == BLOCKS[:index] + BLOCKS[index + 1 :]
        assert [entry[:2] for entry in corrupt_ranges] == [
            (sum(map(len, records[:index])), len(damage(records[index])))
        ]


def test_recovers_records_after_incorrect_content_length():
    first, second = (
        serialize_record(WARC_HEADERS, block, compress=False)
        for block in (b"12345", b"later")
    )
    blocks, corrupt_ranges = salvaged(
        first.replace(b"Length: 5", b"Length: %d" % (5 + len(second))) + second
    )
    assert blocks == [b"later"] and [entry.reason for entry in corrupt_ranges] == [
        "block digest mismatch"
    ]


def test_valid_archives_have_no_corrupt_ranges_regardless_of_compression_or_nesting():
    uncompressed = b"".join(
        serialize_record(WARC_HEADERS, block, compress=False) for block in BLOCKS
    )
    assert (
        salvaged(uncompressed) == salvaged(gzip.compress(uncompressed)) == (BLOCKS, [])
    )
    assert salvaged(serialize_record(WARC_HEADERS, uncompressed, compress=False)) == (
        [uncompressed],
        [],
    )
    assert salvaged(b"") == ([], [])


@pytest.mark.parametrize(("min_bytes", "compress"), [(0, True), (5, False)])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, compress):
    rows = [(n, f"http://example.com/{n}", "<p>süß</p>") for n in range(30)] + [
        (29, None, "<p>süß</p>")
    ]
    rows += [
        (40, "a\r\nb", None),
        (41, "", ""),
        (None, None, "<p>süß</p>"),
        (None, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    rows += [(-(2**63), "long", prose(0, 400_000))]
    archives_df = warc.write_archives(
        pages(spark, rows), tmp_path, min_bytes, archive_bytes=3000, compress=compress
    )
    records_df = warc.filter_captures(warc.read_archives(archives_df))
    assert Counter(collect_rows(records_df.select(*REPORT_COLUMNS))) == expected_report(
        rows, min_bytes
    )
    payloads = {
        payload
        for (payload,) in collect_rows(
            records_df.filter("record_type = 'response'").select("payload")
        )
    }
    assert payloads == {(html or "").encode() for _, _, html in rows}
    assert warc.list_archives(spark, str(tmp_path)).count() == archives_df.count() > 3


def test_corrupt_ranges_appear_in_quarantine_log(spark, tmp_path):
    record = serialize_record(WARC_HEADERS | {"WARC-Type": "response"}, b"text")
    (tmp_path / "torn.warc.gz").write_bytes(record + b"rubbish" + record)
    entries_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert collect_rows(warc.quarantine_log(entries_df).drop("archive")) == [
        (len(record), 7, "no record start")
    ]
    assert (
        collect_rows(warc.filter_captures(entries_df).select("payload"))
        == [(b"text",)] * 2
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.read_archives(warc.write_archives(pages(spark, []), tmp_path)).isEmpty()


def test_sample_pages_round_trip(spark, sample_dir):
    rows = list(
        read_sample_table(sample_dir, "pages").itertuples(index=False, name=None)
    )
    assert Counter(
        collect_rows(queries.archived_pages(spark, sample_dir))
    ) == expected_report(rows)
