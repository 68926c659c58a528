"""Streaming reads and writes of WARC web archives, with each file handled by a single task.

Executors access files through Arrow file systems, so a folder can be local, on HDFS or in an object store.
"""

import io
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    octet_length,
    raise_error,
    sha2,
    unhex,
    when,
)

from patchmine.llm import warc_records
from patchmine.llm.documents import arrow_schema
from patchmine.llm.joins import NARROW_ROW_BYTES, skew_aware_join
from patchmine.sources.filesystem import FileSystem
from patchmine.sources.json_tree import resolve_arrow_path
from patchmine.sources.scratch import Scratch

ARCHIVE_COLUMNS = "path string, records long, bytes long"
RECORD_COLUMNS = (
    "path string, offset long, stored_bytes long, record_id string, record_type string, date string, url string, "
    "page_id long, refers_to long, payload_digest string, payload_bytes long, payload binary, error string"
)

# The WARC 1.1 profile for revisit records whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder and return the file manifest.

    Payloads are deduplicated: the page with the smallest id becomes a response record and its duplicates become revisit
    records. Files roll over once they reach ``file_bytes``. The manifest is also saved to ``_archives`` in the folder.
    Use it instead of listing the folder, because failed tasks may leave orphaned files.

    A null ``html`` is written as empty and a null ``url`` as ``about:blank``. Spaces and control characters in URLs are
    percent-encoded. Rows that share the smallest id are all responses. A page with a null id is a revisit if a
    duplicate has an id, and a response otherwise. Other columns are ignored, and empty input writes no archives.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    folder_uri = fs.qualified(folder)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        members = (
            _encode_page(page, timestamp, compression_level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_member in members:
            manifest_entry = _write_file(
                folder_uri, itertools.chain([first_member], members), file_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    _mark_duplicate_payloads(pages).mapInArrow(
        write_partition, ARCHIVE_COLUMNS
    ).write.parquet(f"{folder}/_archives")
    return spark.read.schema(ARCHIVE_COLUMNS).parquet(f"{folder}/_archives")


def read_archives(archives: DataFrame, max_record_bytes: float = math.inf) -> DataFrame:
    """Read the file URIs in the ``path`` column, returning one row per gzip member with schema ``RECORD_COLUMNS``.

    Revisit records have a null ``payload``; their digest and ``payload_bytes`` describe the original payload. A member
    that fails checksum, framing or digest validation yields a row with only its location and ``error``, without
    affecting other members. Record size is unlimited by default; for untrusted archives, set ``max_record_bytes`` to
    report larger records as errors. Null paths are skipped, duplicates are read once, and empty input gives no rows.
    """
    schema = arrow_schema(RECORD_COLUMNS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path, max_record_bytes):
                rows.append(row)
                buffered_bytes += row["stored_bytes"] + len(row.get("payload") or b"")
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths, num_files = Scratch(archives.sparkSession).stage_and_count(
        archives.select("path").dropna().distinct()
    )
    return paths.repartition(max(num_files, 1)).mapInArrow(
        read_partition, RECORD_COLUMNS
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for all responses and revisits. Unmatched revisits have null ``html``.

    A corrupt record fails the job because it may have held a page; filter such records out first to skip them. Other
    record types and columns are ignored, ids may be null or duplicated, and empty input gives empty output.
    """
    scratch = Scratch(records.sparkSession)
    join_keys = ["refers_to", "payload_digest"]
    records = scratch.stage(
        records.select(
            "page_id", "url", "payload", *join_keys, fail_if_corrupt("record_type")
        )
    )
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    referenced = originals.join(
        revisits.groupBy(join_keys).count(), join_keys
    ).distinct()
    referenced, stats = scratch.stage_and_measure(
        referenced, weight=F.sum(1 + octet_length("payload") / NARROW_ROW_BYTES)
    )
    restored = skew_aware_join(
        revisits.drop("payload"),
        referenced,
        stats["weight"] or 0,
        join_keys,
        "count",
        "left",
    )
    pages = responses.unionByName(restored.drop("count"))
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def fail_if_corrupt(column: str) -> Column:
    """Return ``column``, but fail the job on a corrupt record, reporting its path, offset and error."""
    failure = raise_error(format_string("%s at byte %d: %s", "path", "offset", "error"))
    return when(col("error").isNull(), col(column)).otherwise(failure).alias(column)


def _mark_duplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return pages with their ``payload`` and, for duplicates, the smallest id with that payload in ``refers_to``."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    hashed = payloads.withColumn("sha256", unhex(sha2("payload", 256)))
    groups = hashed.groupBy("sha256").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = Scratch(pages.sparkSession).stage_and_count(
        groups.filter(col("copies") > 1)
    )
    refers_to = when(
        ~col("original").eqNullSafe(col("page_id")), col("original")
    ).alias("refers_to")
    return skew_aware_join(hashed, *duplicates, "sha256", "copies", "left").select(
        "page_id", "url", "payload", refers_to
    )


def _encode_page(page: dict, timestamp: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    payload_digest = warc_records.digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{timestamp} {page_id} {payload_digest}').urn}>"

    warc_headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: f"%{ord(match[0]):02X}",
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original_id is not None:
        warc_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = make_record_id(original_id)
        warc_headers["Refers-To-Page-ID"] = original_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.message(
        "HTTP/1.1 200 OK", http_headers, payload if original_id is None else b""
    )
    return warc_records.encode_record(warc_headers, block, compression_level)


def _write_file(folder_uri: str, members: Iterator[bytes], file_bytes: int) -> dict:
    """Write ``members`` to one file until it reaches ``file_bytes``. A unique name keeps task attempts from colliding."""
    uri = f"{folder_uri}/{uuid.uuid4().hex}.warc.gz"
    num_records = 0
    bytes_written = 0
    fs, path = resolve_arrow_path(uri)
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for member in members:
            num_records, bytes_written = num_records + 1, bytes_written + stream.write(
                member
            )
            if bytes_written >= file_bytes:
                break
    return {"path": uri, "records": num_records, "bytes": bytes_written}


def _read_file(uri: str, max_record_bytes: float) -> Iterator[dict]:
    fs, path = resolve_arrow_path(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
        for offset, stored_bytes, content in warc_records.iter_gzip_members(
            stream, max_record_bytes
        ):
            yield {
                "path": uri,
                "offset": offset,
                "stored_bytes": stored_bytes,
                **_parse_record_columns(content),
            }


def _parse_record_columns(content: bytes | warc_records.CorruptRecordError) -> dict:
    if isinstance(content, warc_records.CorruptRecordError):
        return {"error": str(content)}
    try:
        warc_headers, http_headers, payload = warc_records.parse_record(content)
    except warc_records.CorruptRecordError as error:
        return {"error": str(error)}
    is_revisit = warc_headers.get("warc-type") == "revisit"
    return {
        "record_id": warc_headers.get("warc-record-id"),
        "record_type": warc_headers.get("warc-type"),
        "date": warc_headers.get("warc-date"),
        "url": warc_headers.get("warc-target-uri"),
        "page_id": warc_records.parse_int64(warc_headers.get("page-id")),
        "refers_to": warc_records.parse_int64(warc_headers.get("refers-to-page-id")),
        "payload_digest": warc_headers.get("warc-payload-digest"),
        "payload_bytes": (
            warc_records.parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }
