"""Tests for WARC round trips and for detecting and recovering from corrupt records. All test data is synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark.errors import PySparkException

from forecourt.llm.jobs import archive_pages
from forecourt.llm.warc import (
    list_archives,
    parse_page_id,
    read_archives,
    write_archives,
)
from forecourt.llm.warc_format import compress_record, read_records
from forecourt.runtime import literal_frame
from tests.llm.support import NO_BROADCASTS, random_text, run_job_sql, write_tables
from tests.support import (
    assert_same_rows,
    sample_tables_path,
    session_options,
    sorted_tuples,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_BODY = b"5\r\none\r\n\r\nA;note=1\r\n0123456789\r\n0\r\n\r\n"


def make_warc_record(block, *fields, length=None):
    """Build a gzipped WARC record independently of the writer under test."""
    header = [
        "WARC/1.0",
        "WARC-Type: resource",
        *fields,
        f"content-length: {length or len(block)}",
        "",
        "",
    ]
    return gzip.compress("\r\n".join(header).encode() + block + b"\r\n\r\n")


def read(archive, limit=1 << 30):
    return list(read_records(io.BytesIO(archive), limit))


def test_sample_pages_round_trip(spark):
    folder = sample_tables_path("sf0.01")
    assert_same_rows(archive_pages(spark, folder), run_job_sql(folder, "archive_pages"))


@pytest.mark.parametrize("options", [{}, NO_BROADCASTS])
def test_duplicates_of_at_least_1000_bytes_become_revisits_of_last_page(
    spark, tmp_path, options
):
    html = ["é" * 500, "x" * 999, None, "", random_text(1, 300_000)] * 2 + [
        "y" * 1000
    ] * 100
    pages = {
        "page_id": range(-5, len(html) - 5),
        "url": ["https://example.org/"] * len(html),
        "html": html,
    }
    folder = write_tables(tmp_path, pages=pages)
    with session_options(spark, options):
        assert_same_rows(
            archive_pages(spark, folder), run_job_sql(folder, "archive_pages")
        )


def test_edge_case_pages_round_trip_and_unrelated_files_are_preserved(spark, tmp_path):
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀"
    rows = [
        (1, "https://example.org/a b\r\nWARC-Type: x", injected_html),
        (2, None, None),
        (2, None, None),
        (None, "u", "h"),
    ]
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "notes.txt").write_text("not ours")
    write_archives(
        literal_frame(spark, rows, PAGES_SCHEMA).selectExpr(
            "*", "0 AS payload", "0 AS original"
        ),
        folder,
    )
    records = read_archives(list_archives(spark, str(folder)))
    assert sorted_tuples(
        records.select(parse_page_id("record_id"), "record_type", "url", "payload")
    ) == [
        (None, "response", "u", b"h"),
        (
            1,
            "response",
            "https://example.org/a%20b%0D%0AWARC-Type:%20x",
            injected_html.encode(),
        ),
        *[(2, "response", "about:blank", b"")] * 2,
    ]
    assert (folder / "notes.txt").exists()
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in folder.glob("*.warc.gz")
    )


def test_empty_input_produces_no_records(spark):
    assert (
        sorted_tuples(
            read_archives(write_archives(literal_frame(spark, [], PAGES_SCHEMA)))
        )
        == []
    )


def test_reports_gzip_member_offsets_and_parses_header_variants():
    block = random.Random(0).randbytes(300_000)
    first_member = make_warc_record(
        block,
        f"WARC-Block-Digest: SHA-256:{hashlib.sha256(block).hexdigest()}",
        "Note: two",
        "\tlines",
    )
    records = read(first_member + make_warc_record(b"second"))
    assert [(record.offset, record.payload, record.problem) for record in records] == [
        (0, block, None),
        (len(first_member), b"second", None),
    ]
    assert records[0].fields["note"] == "two lines" and read(b"") == []


@pytest.mark.parametrize(
    ("body", "digested", "payload", "problem"),
    [
        (CHUNKED_BODY, b"one\r\n0123456789", b"one\r\n0123456789", None),
        (CHUNKED_BODY, CHUNKED_BODY, b"one\r\n0123456789", None),
        (
            CHUNKED_BODY,
            b"other",
            b"one\r\n0123456789",
            "warc-payload-digest does not match",
        ),
        (CHUNKED_BODY[:12], CHUNKED_BODY[:12], CHUNKED_BODY[:12], None),
        (b"add\r\nno chunks", b"add\r\nno chunks", b"add\r\nno chunks", None),
    ],
    ids=["joined", "as sent", "neither", "cut short", "already joined"],
)
def test_chunked_body_is_decoded_and_verified(body, digested, payload, problem):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(digested).hexdigest()}"
    (record,) = read(make_warc_record(block, "Content-Type: application/http", digest))
    assert (record.payload, record.problem) == (payload, problem)


def test_first_segment_is_not_checked_against_full_payload_digest():
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'first second').hexdigest()}"
    (record,) = read(make_warc_record(b"first", "WARC-Segment-Number: 1", digest))
    assert (record.payload, record.problem) == (b"first", None)


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            make_warc_record(b"abc", "WARC-Block-Digest: sha1:" + "A" * 32),
            "warc-block-digest does not match",
        ),
        (
            make_warc_record(b"abc", "WARC-Payload-Digest: nonsense"),
            "warc-payload-digest does not match",
        ),
        (make_warc_record(b"abcdef", length=2), "does not end where"),
        (make_warc_record(b"abc", length=99), "does not end where"),
        (make_warc_record(b"abc", length="-1"), "no valid Content-Length"),
        (make_warc_record(b"a" * 200), "over the limit"),
        (make_warc_record(b"abc")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"hello"), "no WARC version line"),
        (b"stray \x1f\x8b\x08 bytes", "incorrect header check"),
    ],
    ids=range(9),
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    before, corrupt, after = read(
        make_warc_record(b"before") + damaged + make_warc_record(b"after"), limit=100
    )
    assert (before.payload, before.problem, after.payload, after.problem) == (
        b"before",
        None,
        b"after",
        None,
    )
    assert problem in corrupt.problem


def test_truncated_archive_fails_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut off")[:-3]
    )
    archives = list_archives(spark, str(tmp_path))
    problems = sorted_tuples(read_archives(archives, strict=False).select("problem"))
    assert problems == [(None,), ("the archive ends inside a gzip member",)]
    with pytest.raises(PySparkException, match="ends inside"):
        read_archives(archives).count()


def test_peak_memory_depends_on_record_size_not_archive_size():
    stream = io.BytesIO(
        compress_record({"WARC-Type": "resource"}, bytes(100_000), 1) * 500
    )
    tracemalloc.start()
    valid_count = sum(
        record.problem is None for record in read_records(stream, 1 << 30)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert valid_count == 500 and peak_bytes < 1_000_000
