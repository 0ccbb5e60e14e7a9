"""Read and write web pages as WARC archives. I/O uses Spark's built-in data sources, so any Hadoop URI works."""

import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemap.llm.text import to_valid_utf8, slice_by_bytes
from tastemap.llm.warc_records import (
    CorruptRange,
    Record,
    format_sha1_digest,
    serialize_record,
    recover_records,
)
from tastemap.operators.skew import skew_aware_join
from tastemap.sources import files
from tastemap.sources.scratch import materialize

# Revisit records have their own overhead, so smaller payloads are not worth deduplicating.
MIN_REVISIT_BYTES = 1_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MEGABYTE = 1 << 20

_ITEM_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class ArchiveReadResult(NamedTuple):
    """Valid ``records``, plus all remaining (corrupt) byte ranges as ``gaps``: file, offset, length, damage."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_megabytes: int = 64,
) -> None:
    """Write one gzipped record per row of ``pages`` (page_id, url, html) to ``*.warc.gz`` files in a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the rest as revisit records. Rows tied for that id are all responses, and null ids sort lowest.
    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        to_valid_utf8("url"),
        to_valid_utf8("html").cast("binary"),
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "digest", F.sha1("payload")
    )
    large_pages_by_digest = pages.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    originals = large_pages_by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    pages = skew_aware_join(
        pages, materialize(originals.where("n > 1").drop("n")), ["digest"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # The text writer copies bytes verbatim, and its line separator restores the NUL byte stripped from each chunk.
    chunks = pages.mapInArrow(partial(_build_gzip_chunks, date), "run binary").select(
        F.col("run").cast("string")
    )
    chunks.write.option("maxRecordsPerFile", file_megabytes).text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in files.list_names(pages.sparkSession, output_dir):
        if name.startswith("part-"):
            fs, part_path = files.resolve_hadoop_path(
                pages.sparkSession, f"{output_dir}/{name}"
            )
            _, archive_path = files.resolve_hadoop_path(
                pages.sparkSession, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )
            if not fs.rename(part_path, archive_path):
                raise OSError(f"Could not name the archive {archive_path}")


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_member_bytes: int = 1 << 30,
) -> ArchiveReadResult:
    """Recover every valid record from the plain or gzipped archives at ``path``, and quarantine the rest.

    Each archive is read by a single task and is limited to 2 GB. ``payload`` holds the record payload or the corrupt
    bytes, unless ``payloads`` is false; ``payload_digest`` is the hex SHA-1. A gzip member that decompresses to more
    than ``max_member_bytes`` is reported in ``gaps``. Corrupt data inside a valid member is reported with that member's
    byte range. Empty archives produce no rows, and records written by other tools have no ``page_id``.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = archives.mapInArrow(
        partial(_parse_archives, payloads, max_member_bytes),
        from_arrow_schema(_ITEM_SCHEMA),
    )
    parsed = materialize(
        parsed.withColumn("page_id", F.col("page_id").try_cast("bigint"))
    )
    corrupt_ranges = parsed.where("damage IS NOT NULL").select(
        "file", "offset", "length", "damage", "payload"
    )
    return ArchiveReadResult(
        parsed.where("damage IS NULL").drop("damage"), corrupt_ranges
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, adding its ``page_id`` as ``refers_to``.

    These columns are null if the response is missing.
    """
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    non_revisits = records.where("record_type != 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_columns
    )
    resolved = skew_aware_join(
        revisits, originals.dropDuplicates(["original_id"]), ["original_id"], "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _build_gzip_chunks(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield roughly 1 MB chunks of concatenated gzip members, each with its trailing NUL byte stripped."""
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"], _MEGABYTE)
    )
    members = (
        gzip.compress(_serialize_page(page, date), 6, mtime=0)
        for sub_batch in sub_batches
        for page in sub_batch.to_pylist()
    )
    for chunk in map(b"".join, _batch_items(members, len)):
        # A gzip member ends with the high byte of its uncompressed size. If that is nonzero, append an empty member.
        terminated_chunk = (
            chunk if chunk.endswith(b"\0") else chunk + gzip.compress(b"", mtime=0)
        )
        yield pa.record_batch({"run": [terminated_chunk[:-1]]})


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(capture: dict) -> str:
        name = f"{capture['page_id']} {page['digest']} {date} {capture['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def encode_target_uri(capture: dict) -> str:
        return quote(capture["url"], safe="%:/?#[]@!$&'()*+,;=") or "about:blank"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    original = page["original"]
    if not original or original["page_id"] == page["page_id"]:
        return serialize_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": encode_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_header)


def _parse_archives(
    payloads: bool, max_member_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_py()
            rows = (
                _item_to_row(path, data, item)
                for item in recover_records(data, max_member_bytes)
            )
            for row_batch in _batch_items(
                rows, lambda row: row["length"] + len(row["payload"])
            ):
                output_rows = (
                    row_batch
                    if payloads
                    else [row | {"payload": None} for row in row_batch]
                )
                yield pa.RecordBatch.from_pylist(output_rows, _ITEM_SCHEMA)


def _item_to_row(path: str, data: bytes, item: Record | CorruptRange) -> dict:
    location = {"file": path, "offset": item.start, "length": item.end - item.start}
    if isinstance(item, CorruptRange):
        return location | {
            "damage": item.damage,
            "payload": data[item.start : item.end],
        }
    return location | {
        "record_type": item.headers["warc-type"],
        "record_id": item.headers["warc-record-id"],
        "original_id": item.headers.get("warc-refers-to"),
        "page_id": item.headers.get("warc-page-id"),
        "url": item.headers.get("warc-target-uri"),
        "date": item.headers["warc-date"],
        "payload_bytes": len(item.payload),
        "payload_digest": hashlib.sha1(item.payload).hexdigest(),
        "payload": item.payload,
    }


def _batch_items(items: Iterable, get_size: Callable[..., int]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= _MEGABYTE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
