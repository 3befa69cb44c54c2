"""Write pages to WARC 1.1 archives with payload deduplication, and read them back."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arrcast.functions import named
from arrcast.llm.batches import slice_by_bytes
from arrcast.llm.columns import join_lookup_table, text_or_empty
from arrcast.llm.shared_files import (
    new_attempt_file_name,
    create_file,
    resolve_folder_url,
    create_empty_folder,
    open_file,
    read_manifest,
    write_manifest,
)

ARCHIVE_BYTES = 10**9
BATCH_BYTES = 4 * 2**20
READ_BYTES = 2**14
GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"

# Placeholders for missing values: WARC requires a target URI and a date in every record.
UNKNOWN_URL = "about:invalid"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

ARCHIVE_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    page_id is stored as a response record and the others as revisit records that refer to it. Each
    record is a separate gzip member, so it can be read directly from its offset. Pages are never
    split across records. `captured_at` is a timestamp column, truncated to seconds.

    Null html is written as an empty payload, and a missing timestamp defaults to the Unix epoch.
    Spaces and control characters in URLs are percent-encoded. Rows tied for the largest page_id are
    all stored as responses; a null page_id sorts lowest. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    folder_url = create_empty_folder(pages.sparkSession, folder)
    capture_time = F.lit(None) if captured_at is None else captured_at
    utc_time = F.timestamp_add(
        "SECOND",
        F.unix_seconds(capture_time.cast("timestamp")),
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit(UNKNOWN_URL))).alias("url"),
        F.coalesce(
            F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_TIME)
        ).alias("time"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).select("*", *named(size="length(payload)", digest="unhex(sha1(payload))"))

    originals = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*named(original="max(struct(page_id, url, time))", pages="count(*)"))
        .where("pages > 1")
    )
    is_revisit = "original.page_id IS NOT NULL AND NOT page_id <=> original.page_id"
    records = join_lookup_table(captures, originals, "digest").select(
        *("page_id", "url", "time", "size", "digest"),
        *named(
            original=f"if({is_revisit}, original, NULL)",
            payload=f"if({is_revisit}, X'', payload)",
        ),
    )
    manifest = records.mapInArrow(
        lambda batches: _write_files(batches, folder_url, archive_bytes),
        from_arrow_schema(ARCHIVE_SCHEMA),
    )
    write_manifest(manifest, folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records written by `write_archives`, streaming each archive in a separate task.

    Returns page_id, url, captured_at, record_type, payload_digest (base32 SHA-1) and payload_bytes
    of the full payload, refers_to (the original page_id of a revisit), and the record's file, offset
    and length. If `payloads` is true, the payload of each response is included. The read fails on a
    payload digest mismatch or a truncated archive.
    """
    folder_url = resolve_folder_url(spark, folder)
    archives = read_manifest(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_file(
                folder_url, archive["file"], archive["n_bytes"], payloads
            )

    partitioned_archives = archives.repartitionByRange(max(archives.count(), 1), "file")
    records = partitioned_archives.mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
    records = records.withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    return records if payloads else records.drop("payload")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder_url: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch[row_slice].to_pylist()
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"], BATCH_BYTES)
    )
    for first_page in pages:
        archive = {
            "file": new_attempt_file_name(".warc.gz"),
            "n_records": 0,
            "n_bytes": 0,
        }
        with create_file(folder_url, archive["file"]) as file:
            for page in chain([first_page], pages):
                archive["n_bytes"] += file.write(
                    zlib.compress(
                        _serialize_record(page), COMPRESSION_LEVEL, GZIP_WBITS
                    )
                )
                archive["n_records"] += 1
                if archive["n_bytes"] >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist([archive], ARCHIVE_SCHEMA)


def _serialize_record(page: dict) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    original = page["original"]
    content_block = HTTP_HEADER_TEMPLATE.format(page["size"]).encode() + page["payload"]
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["time"],
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["time"],
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content_block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in warc_headers.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header_text.encode(), BLANK_LINE, content_block, BLANK_LINE])


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a record written by another task."""
    capture_key = f"{page['page_id']} {page['time']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_file(
    folder_url: str, file_name: str, expected_bytes: int, payloads: bool
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes, offset = [], 0, 0
    with open_file(folder_url, file_name) as file:
        for member, length in _iter_gzip_members(
            pa.BufferedInputStream(file, BATCH_BYTES)
        ):
            record = _parse_record(member) | {
                "file": file_name,
                "offset": offset,
                "length": length,
            }
            records.append(record if payloads else record | {"payload": None})
            buffered_bytes, offset = buffered_bytes + len(member), offset + length
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    if offset != expected_bytes:
        raise ValueError(
            f"{file_name} holds {offset} bytes of whole records instead of {expected_bytes}."
        )
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each complete gzip member."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    chunks = []
    length = 0
    while compressed := file.read(READ_BYTES):
        while compressed:
            chunks.append(decompressor.decompress(compressed))
            length += len(compressed) - len(decompressor.unused_data)
            compressed = decompressor.unused_data
            if decompressor.eof:
                yield b"".join(chunks), length
                decompressor = zlib.decompressobj(GZIP_WBITS)
                chunks = []
                length = 0


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _fields(record)
    http_headers, payload = _fields(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"The payload of record {warc_headers['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if warc_headers["WARC-Target-URI"] == UNKNOWN_URL
            else warc_headers["WARC-Target-URI"]
        ),
        "captured_at": warc_headers["WARC-Date"],
        "record_type": warc_headers["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "refers_to": refers_to,
        "payload": payload if is_response else None,
    }


def _fields(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and body, skipping the start line."""
    header_bytes, _, body = message.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
