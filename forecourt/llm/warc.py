"""Read WARC files into a DataFrame and write pages as WARC files, one file per task.

Tasks use Arrow filesystems for I/O, so paths can point to a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.warc_format import (
    Record,
    parse_content_length,
    compress_record,
    format_digest,
    parse_digest,
    read_records,
)
from forecourt.operators.skew import lookup_join, shuffle_partitions
from forecourt.runtime import materialize_as_table, resolve_output_folder

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under a directory."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def read_archives(
    archives: DataFrame, *, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the files in the ``path`` column, returning one ``RECORD_SCHEMA`` row per WARC record.

    Checksums, framing and digests are verified. In ``strict`` mode a corrupt record fails the job; otherwise its row
    has ``problem`` set and reading continues. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the
    full payload, even for revisit records, whose own payload is empty. Null paths and empty files produce no rows,
    and paths are deduplicated.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, fs_path = _resolve_filesystem(path)
            with filesystem.open_input_file(fs_path) as stream:
                for record in read_records(stream, max_record_bytes):
                    if strict and record.problem:
                        raise ValueError(
                            f"{path} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = (
        archives.select("path")
        .dropna()
        .repartition(shuffle_partitions(archives.sparkSession), "path")
        .distinct()
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def write_archives(
    pages: DataFrame,
    output: str | None = None,
    *,
    min_revisit_bytes: int = 1000,
    level: int = 3,
) -> DataFrame:
    """Write a WARC record per ``(page_id, url, html)`` row and return each new file's ``path`` and ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as
    a response and the rest as revisits of it. Null html becomes an empty payload and a null url ``about:blank``.
    Duplicate rows each produce a record, pages with a null id are always responses, and other columns are ignored.
    Files are written to a temporary path and renamed when complete. A retried task overwrites only its own file.
    """
    output_dir = resolve_output_folder(pages.sparkSession, output, "archives")
    run_id = uuid.uuid4().hex[:16]
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if (first_row := next(rows, None)) is None:
            return
        filesystem, fs_path = _resolve_filesystem(output_dir)
        filename = f"{run_id}-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{fs_path}/.draft-{uuid.uuid4().hex}"
        filesystem.create_dir(fs_path)
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            for page in chain([first_row], rows):
                stream.write(
                    compress_record(*_build_page_record(page, run_id, warc_date), level)
                )
                record_count += 1
        filesystem.move(temp_path, f"{fs_path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{filename}"], "records": [record_count]}
        )

    pages_with_original = _with_revisit_original(pages, min_revisit_bytes)
    return materialize_as_table(
        pages_with_original.mapInArrow(write_partition, "path string, records long")
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Return null for any other id."""
    return F.regexp_extract(
        record_id, r"^<urn:forecourt:[0-9a-f]+:page:(-?\d+)>$", 1
    ).try_cast("long")


def _with_revisit_original(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page id that a revisit refers to. The aggregation shuffles digests, never payloads."""
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1, which the WARC digests use, has known collisions.
    hashed_pages = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicate_digests = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("earliest"))
        .where("earliest < original")
        .drop("earliest")
    )
    pages_with_original = lookup_join(
        hashed_pages, materialize_as_table(duplicate_digests), "content", how="left"
    )
    return pages_with_original.selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id < original, original, NULL) AS original",
    )


def _build_page_record(
    page: dict[str, Any], run_id: str, warc_date: str
) -> tuple[dict[str, str], bytes]:
    def build_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<urn:forecourt:{run_id}:page:{page_id}>"
        )

    http_header = _HTTP_HEAD % len(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": format_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["original"]),
    }
    return fields | revisit_fields, http_header


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    fields, size, digest = record.fields, None, None
    if fields.get("warc-type") == "revisit":
        size = parse_content_length(record.http.get("content-length"))
        with suppress(ValueError):
            algorithm, value = parse_digest(fields.get("warc-payload-digest", ""))
            digest = value.hex() if algorithm == "sha1" else None
    elif record.payload is not None:
        size = len(record.payload)
        digest = hashlib.sha1(record.payload).hexdigest()
    return {
        "path": path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "content_type": record.http.get("content-type", fields.get("content-type")),
        "payload": record.payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "problem": record.problem,
    }


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path. Spark's ``file:/path`` locations are unescaped, so skip URI parsing."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*|[^:]*)", location)
    return (
        (fs.LocalFileSystem(), local_match[1])
        if local_match
        else fs.FileSystem.from_uri(location.replace("s3a://", "s3://"))
    )
