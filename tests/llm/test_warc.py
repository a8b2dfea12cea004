"""Tests for writing and reading WARC files and resolving revisits. The pages and the corrupt file are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from shelfledger.llm.warc import (
    REVISIT_PROFILE,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.builders import values
from tests.llm.rows import table, with_clashing_columns

LARGE_PAYLOAD = "é" * 500
EDGE_CASE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"


def pages(spark, rows):
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_only_large_duplicate_payloads_become_revisit_records(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_payload = "x" * 999
    rows = [
        (1, "u", LARGE_PAYLOAD),
        (3, "u", LARGE_PAYLOAD),
        (2, "u", LARGE_PAYLOAD),
        (4, "u", small_payload),
        (5, "u", small_payload),
        (6, "u", LARGE_PAYLOAD + "!"),
    ]
    assert write_archives(pages(spark, rows), str(tmp_path)) == 6
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert values(
        resolved_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (1, 1000, "revisit", 3),
        (2, 1000, "revisit", 3),
        (3, 1000, "response", None),
        (4, 999, "response", None),
        (5, 999, "response", None),
        (6, 1001, "response", None),
    ]
    assert values(resolved_df.filter("page_id = 1"), "payload_digest") == [
        hashlib.sha1(LARGE_PAYLOAD.encode()).hexdigest()
    ]


def test_each_record_is_a_well_formed_gzip_member(spark, tmp_path):
    rows = [
        (1, "http://a.example/", LARGE_PAYLOAD),
        (2, "http://b.example/", LARGE_PAYLOAD),
    ]
    write_archives(
        pages(spark, rows), str(tmp_path), captured_at=datetime(2025, 5, 1, tzinfo=UTC)
    )
    headers_by_type = {}
    for member in members(tmp_path):
        raw_headers, _, block = member.partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (LARGE_PAYLOAD.encode() in block) == (headers["WARC-Type"] == "response")
        headers_by_type[headers["WARC-Type"]] = headers
    revisit = headers_by_type["revisit"]
    response = headers_by_type["response"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert (revisit["WARC-Profile"], revisit["WARC-Date"]) == (
        REVISIT_PROFILE,
        "2025-05-01T00:00:00Z",
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_payload = EDGE_CASE_PAYLOAD * 200_000
    archive_dir = str(tmp_path / "a folder + 100%")
    rows = [(1, None, None), (2, "a\r\nWARC-Type: revisit", ""), (3, "ü", long_payload)]
    rows += [(None, "u", LARGE_PAYLOAD), *[(4, "u", LARGE_PAYLOAD)] * 2]
    write_archives(
        with_clashing_columns(
            pages(spark, rows), ["payload", "digest", "original", "record"]
        ),
        archive_dir,
    )
    records_df = read_archives(spark, archive_dir)
    assert values(records_df, "page_id", "url", "payload") == [
        (None, "u", None),
        (1, "about:blank", b""),
        (2, "a%0D%0AWARC-Type: revisit", b""),
        (3, "ü", long_payload.encode()),
        *[(4, "u", LARGE_PAYLOAD.encode())] * 2,
    ]
    assert values(
        resolve_revisits(records_df).filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
    ) == [(None, 4)]


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)) == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))


def test_reads_third_party_archives_and_rejects_truncated_records(spark, tmp_path):
    orphan_revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:X\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(
        orphan_revisit.replace(b"revisit", b"warcinfo") + orphan_revisit
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert values(resolved_df, "record_type", "payload_bytes") == [("revisit", None)]
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(orphan_revisit.replace(b"Length: 0", b"Length: 9"))
    )
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).count()
