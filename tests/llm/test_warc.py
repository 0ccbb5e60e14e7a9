"""The archive corruption in these tests is injected deliberately."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import queries_sql
from tastemap.llm.queries import warc_round_trip
from tastemap.llm.warc import read_archives, resolve_revisits, write_archives
from tastemap.llm.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    write_tables,
)

PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((page_id, None, "é" * 500) for page_id in (20, 22, 22, 21, 21, None)),
    *(
        (page_id, "http://example.org/a b\r\nWARC-Type: revisit", "x" * 999)
        for page_id in (30, 31)
    ),
    *((None, "", "y" * 2_000) for _ in range(2)),
    *((page_id, "http://example.org/hot", "z" * 1_000) for page_id in range(100, 300)),
    (
        40,
        "http://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
]
PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: int) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize_record(headers, generate_text(record_id, 30).encode())


def extract_payloads(items) -> list[bytes]:
    return [item.payload for item in items if isinstance(item, Record)]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 700), st.binary(max_size=30))
def test_recovers_all_intact_records(
    compressed, relative_offset, num_deleted_bytes, garbage
):
    serialized_records = [
        gzip.compress(record(i), mtime=0) if compressed else record(i) for i in range(8)
    ]
    archive = b"".join(serialized_records)
    start = int(relative_offset * len(archive))
    corrupted = archive[:start] + garbage + archive[start + num_deleted_bytes :]
    items = list(recover_records(corrupted, 1 << 20))

    bounds = pairwise(accumulate(map(len, serialized_records), initial=0))
    intact_ids = {
        i
        for i, (record_start, record_end) in enumerate(bounds)
        if record_end <= start or record_start >= start + num_deleted_bytes
    }
    original_payloads = [generate_text(i, 30).encode() for i in range(8)]
    assert intact_ids <= {
        original_payloads.index(payload) for payload in extract_payloads(items)
    }
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(corrupted),
    ]


@pytest.mark.parametrize(
    ("broken", "damage"),
    [
        (
            record(1).replace(
                generate_text(1, 30)[:9].encode(),
                b"?" * len(generate_text(1, 30)[:9].encode()),
            ),
            "wrong block digest",
        ),
        (
            record(1).replace(b"Content-Length: ", b"Content-Length: 9999"),
            "wrong content length",
        ),
        (record(1).replace(b"WARC-Date", b"WARC-Fate"), "bad mandatory field"),
        (record(1)[:60], "no record header"),
        (b"junk WARC/1.0\r\n \x1f\x8b\x08 junk", "no record header"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(bytes(5_000)), "oversized gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_range_reports_failure_reason(broken, damage):
    _, corrupt_range, last_record = recover_records(
        record(0) + broken + gzip.compress(record(2)), 4_000
    )
    assert corrupt_range == CorruptRange(
        len(record(0)), len(record(0) + broken), damage
    )
    assert last_record.payload == generate_text(2, 30).encode()


def test_reads_archive_compressed_as_single_gzip_member():
    items = list(
        recover_records(gzip.compress(record(0) + b"junk" + record(1)), 1 << 20)
    )
    assert [type(item) for item in items] == [Record, CorruptRange, Record]


def test_round_trip_report_matches_reference_sql(spark, tmp_path, any_limits):
    data_dir = write_tables(tmp_path, pages=PAGES)
    assert_matches_sql(
        warc_round_trip(spark, data_dir), data_dir, queries_sql.WARC_ROUND_TRIP
    )


def test_payloads_round_trip_through_standard_gzip_files(spark, tmp_path):
    pages = [*PAGES, (50, "huge", "h" * (17 << 20))]
    pages += [
        (60 + i, "dense", random.Random(i).randbytes(600_000).hex()) for i in range(4)
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1)
    archive_dir = tmp_path / "warc"
    write_archives(
        pages_df, str(archive_dir), datetime(2024, 5, 6, tzinfo=UTC), file_megabytes=1
    )

    archives = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(archives) > 1 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )
    assert b"".join(archives).count(b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n") == len(
        pages
    )
    records_df, corrupt_ranges_df = read_archives(spark, str(archive_dir))
    assert corrupt_ranges_df.isEmpty()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert_same_rows(
        resolve_revisits(records_df).select("page_id", "payload"), expected
    )


def test_corrupt_ranges_are_quarantined_and_their_revisits_stay_unresolved(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(2, "a", "s" * 1_000), (1, "b", "s" * 1_000), (3, "c", "other")], PAGE_SCHEMA
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "sound"))
    [archive_path] = (tmp_path / "sound").glob("*.warc.gz")
    corrupted = bytearray(archive_path.read_bytes())
    corrupted[100] ^= 1
    (tmp_path / "damaged.warc.gz").write_bytes(corrupted)

    records_df, corrupt_ranges_df = read_archives(
        spark, str(tmp_path / "damaged.warc.gz")
    )
    [corrupt_range] = corrupt_ranges_df.collect()
    assert (corrupt_range.offset, corrupt_range.damage, corrupt_range.payload) == (
        0,
        "corrupt gzip member",
        corrupted[: corrupt_range.length],
    )
    recovered_df = resolve_revisits(records_df).select(
        "page_id", "record_type", "refers_to", "payload"
    )
    assert_same_rows(
        recovered_df, [(1, "revisit", None, None), (3, "response", None, b"other")]
    )
