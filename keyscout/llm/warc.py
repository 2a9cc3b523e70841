"""Writing pages as WARC archives and reading archives into DataFrames.

Each task streams whole files through PyArrow's file systems (a shared mount, HDFS, S3 or GCS), so neither file
size nor record count is limited by memory.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, length, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyscout.llm.batches import MAX_CHUNK_BYTES, null_to_empty
from keyscout.llm.groups import join_groups
from keyscout.llm.warc_records import (
    Record,
    encode_record,
    labelled_digest,
    read_records,
)
from keyscout.sources.scratch import delete_scratch_files, spill

ARCHIVE_BYTES = 2**28
ARCHIVE_SCHEMA = "path STRING, records BIGINT, bytes BIGINT"
RECORD_SCHEMA = (
    "path STRING, offset BIGINT, record_type STRING, record_id STRING, refers_to_record STRING, page_id BIGINT, "
    "url STRING, payload_digest STRING, fields MAP<STRING, STRING>, http_fields MAP<STRING, STRING>, payload BINARY"
)

# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# An extension field, which other readers ignore.
PAGE_ID_FIELD = "WARC-Page-ID"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return the archives as (`path`, `records`, `bytes`).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response record
    and the rest become revisits. Null ids sort last and ties are broken by URL. Exact duplicate rows are the same
    capture, written again with the same record id. Null html becomes an empty payload, and a null URL `about:blank`.

    A task rolls over to a new file after `archive_bytes`. Output is staged in hidden files until all tasks succeed,
    and only files from the attempts that Spark accepted are committed. Executor loss therefore causes no partial or
    duplicate records. Files from other runs are untouched.
    """
    run_id = uuid.uuid4()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    capture = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    # Deduplicate on SHA-256, since files with SHA-1 collisions exist on the web.
    content_hash = unhex(sha2(payload, 256))
    rows = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    duplicate_groups = spill(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("capture").alias("original"), count("*").alias("group_size"))
        .where("group_size > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(run_id, date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        for file_idx, first_member in enumerate(members):
            path = f"{output_dir.rstrip('/')}/{run_id.hex}-{TaskContext.get().partitionId():06}-{file_idx:04}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_archive(path, chain([first_member], members), archive_bytes)]
            )

    rows_to_write = join_groups(rows, duplicate_groups, "content").select(
        "capture", "original", "payload"
    )
    staged = spill(
        rows_to_write.mapInArrow(write_partition, f"{ARCHIVE_SCHEMA}, hidden STRING")
    )
    archives = spill(staged.mapInArrow(_commit_archives, ARCHIVE_SCHEMA))
    delete_scratch_files(duplicate_groups, staged)
    return archives


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `*.warc.gz` files in a directory as (`path`, `bytes`), without opening them."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path", "length AS bytes")


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the files in the `path` column into `RECORD_SCHEMA` rows. Each file is read sequentially by one task.

    `payload` is the stored HTTP body (empty for a revisit), or the whole block for non-HTTP records. A corrupt
    record fails the job with its file and offset. Null paths and empty files produce no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in _read_archive(path):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload) + sum(
                    map(len, record.fields.values())
                )
                if buffered_bytes >= MAX_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").dropna()
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit record from `read_warc` to its original response, dropping the payloads.

    Returns `page_id`, `url`, `record_type`, `payload_digest`, `payload_bytes` (of the full payload) and `refers_to`
    (the response's page id) per response and revisit. The last two are null for a revisit whose response is missing.
    """
    captures = spill(
        records.where("record_type IN ('response', 'revisit')")
        .withColumn("payload_bytes", length("payload").cast("bigint"))
        .drop("path", "offset", "fields", "http_fields", "payload")
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").withColumn(
        "target", struct("refers_to_record")
    )
    targets = revisits.groupBy("target").agg(count("*").alias("group_size"))
    originals = responses.groupBy(
        expr("struct(record_id AS refers_to_record) AS target")
    ).agg(
        F.min("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved = join_groups(
        revisits.drop("payload_bytes"),
        spill(targets.join(originals, "target", "left")),
        "target",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to"
    )


def _encode_page_record(
    run_id: uuid.UUID, date: str, capture: dict, original: dict | None, payload: bytes
) -> bytes:
    digest = labelled_digest(payload)

    def make_record_id(page: dict) -> str:
        return (
            f"<{uuid.uuid5(run_id, repr((page['page_id'], page['url'], digest))).urn}>"
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, capture):
        return encode_record(fields, header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, header)


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_to_row(path: str, record: Record) -> dict:
    page_id = record.fields.get(PAGE_ID_FIELD.lower(), "")
    return record._asdict() | {
        "path": path,
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        "url": record.fields.get("warc-target-uri"),
        "payload_digest": record.fields.get("warc-payload-digest"),
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(), unquote(parts.path) if parts.scheme else path
    return FileSystem.from_uri(path)


def _write_archive(path: str, members: Iterator[bytes], target_bytes: int) -> dict:
    """Write gzip members to a hidden staging file until it reaches `target_bytes`, leaving the rest in the iterator."""
    fs, final_path = _resolve_filesystem(path)
    output_dir = posixpath.dirname(final_path)
    staging_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
    fs.create_dir(output_dir)
    record_count = bytes_written = 0
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=2**20
    ) as stream:
        for member in members:
            record_count, bytes_written = (
                record_count + 1,
                bytes_written + stream.write(member),
            )
            if bytes_written >= target_bytes:
                break
    return {
        "path": path,
        "records": record_count,
        "bytes": bytes_written,
        "hidden": staging_path,
    }


def _commit_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move staged archives to their final paths, skipping any that an earlier attempt already committed."""
    for batch in batches:
        for archive in batch.to_pylist():
            fs, final_path = _resolve_filesystem(archive["path"])
            if fs.get_file_info(final_path).type == FileType.NotFound:
                fs.move(archive["hidden"], final_path)
        yield batch.drop_columns("hidden")


def _read_archive(path: str) -> Iterator[Record]:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None, buffer_size=2**20) as stream:
        try:
            yield from read_records(stream)
        except ValueError as exc:
            raise ValueError(f"damaged archive {path}, {exc}") from exc
