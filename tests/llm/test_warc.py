"""Tests for WARC round trips and recovery of intact records. All corruption is synthetic."""

import gzip
import zlib
from base64 import b32encode
from contextlib import suppress
from hashlib import sha1, sha256
from io import BytesIO

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm.queries import archived_pages
from macropanel.llm.salvage import read_archives
from macropanel.llm.sql import ARCHIVED_PAGES
from macropanel.llm.warc import write_archives
from macropanel.llm.warc_members import recover_members
from tests.llm.corpus import generate_text, with_conflicting_columns, write_table
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(payload: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Date: 2021-01-01T00:00:00Z\r\n"
        b"warc-record-id:\r\n <urn:test:1>\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (b32encode(sha1(payload).digest()), len(payload), payload)


def test_round_trip_matches_reference_sql(spark, tmp_path):
    rows = [
        (i, f"https://example.org/{i}", generate_text(i % 4, 50, "cc"))
        for i in range(30, 0, -1)
    ]
    rows += [(40, None, None), (41, "", "")]
    rows += [(42, "http://x/a b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n")]
    rows += [(i, "u", "é" * 49 + "x" * (1 + i % 2)) for i in range(50, 54)]
    data_dir = write_table(tmp_path, "pages", PAGES_SCHEMA, rows + rows[-8:])
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            archived_pages(spark, data_dir), connection.sql(ARCHIVED_PAGES).fetchall()
        )


def test_long_urls_are_readable_and_index_matches_reference(spark, tmp_path):
    rows = [
        (i, "é" * 200_000 * (i < 3), generate_text(i % 3, 5 + 20 * (i % 3)))
        for i in range(9)
    ]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference)
        )
    assert_same_rows(
        archived_pages(spark, write_table(tmp_path, "pages", PAGES_SCHEMA, rows)),
        expected,
    )


def test_archives_are_standard_gzip_even_with_large_page(spark, frame, tmp_path):
    rows = [(1, "u", "x" * 2**24), (None, None, "y" * 200), (2, "v", "y" * 200)]
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, rows), "text", "digest", "original"
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 3
    records_df, gaps_df = read_archives(spark, str(tmp_path / "out"))
    digests = [(sha256(html.encode()).hexdigest(),) for _, _, html in rows]
    assert_same_rows(records_df.selectExpr("sha2(payload, 256)"), digests)
    assert gaps_df.count() == 0


def test_empty_pages_table_produces_no_records(spark, tmp_path):
    assert (
        archived_pages(spark, write_table(tmp_path, "pages", PAGES_SCHEMA, [])).count()
        == 0
    )


@pytest.mark.parametrize("range_bytes", [97, 2**20])
def test_records_and_reported_gaps_cover_every_byte(spark, tmp_path, range_bytes):
    valid_member = gzip.compress(record(b"good"))
    record_to_corrupt = record(b"lost" * 20)
    nested_payload = b"quoted: " + record(b"inner") + record(b"inner too")[:-4]
    segments = [
        (b"junk before \x1f\x8b\x08 the first", "no_version_line"),
        (valid_member, b"good"),
        (gzip.compress(record_to_corrupt)[:-8] + bytes(8), "bad_gzip"),
        (record(nested_payload), nested_payload),
        (record_to_corrupt.replace(b"lostlost", b"lostlust", 1), "bad_digest"),
        (record(b""), b""),
        (record_to_corrupt.replace(b"Length: 80", b"Length: 95"), "bad_length"),
        (valid_member, b"good"),
        (record_to_corrupt[:50], "bad_header"),
        (record(b"after"), b"after"),
        (gzip.compress(record(bytes(20_000))), "too_large"),
        (valid_member, b"good"),
        (valid_member[:-20], "truncated"),
    ]
    (tmp_path / "crawl 100% +é.warc").write_bytes(
        b"".join(content for content, _ in segments)
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "other.txt").write_bytes(b"no archive")
    expected_records = []
    expected_gaps = [(0, 10, "no_version_line")]
    start = 0
    for content, outcome in segments:
        if isinstance(outcome, bytes):
            expected_records.append((start, outcome))
        else:
            expected_gaps.append((start, start + len(content), outcome))
        start += len(content)
    records_df, gaps_df = read_archives(
        spark, str(tmp_path), range_bytes, max_member_bytes=10_000
    )
    assert_same_rows(records_df.select("offset", "payload"), expected_records)
    assert_same_rows(gaps_df.drop("path"), expected_gaps)


@pytest.mark.parametrize("range_bytes", [997, 2**20])
def test_recovers_all_valid_records_from_multi_record_gzip_stream(
    spark, tmp_path, range_bytes
):
    payloads = [generate_text(i, 100).encode() for i in range(60)]
    valid = [record(payload) for payload in payloads]
    bad_digest = record(b"lost").replace(b"lost", b"lust")
    bad_length = record(b"lost").replace(b"Length: 4", b"Length: 999")
    mixed = [
        valid[0],
        bad_digest,
        valid[1],
        bad_length,
        valid[2],
        record(bytes(20_000)),
        valid[3],
    ]
    missing_digest = record(b"unsure").replace(b"Block-Digest", b"Other")
    segments = [
        (gzip.compress(b"".join(valid)), payloads, None),
        (gzip.compress(b"".join(mixed)), payloads[:4], "bad_digest"),
        (
            gzip.compress(missing_digest + b"".join(valid), 0)[:-8] + bytes(8),
            payloads,
            "bad_gzip",
        ),
        (gzip.compress(valid[0]), payloads[:1], None),
        (gzip.compress(b"".join(valid))[:-40], payloads[:-1], "truncated"),
    ]
    (tmp_path / "streams.warc.gz").write_bytes(
        b"".join(segment[0] for segment in segments)
    )
    expected_records, expected_gaps, start = [], [], 0
    for content, expected_payloads, reason in segments:
        expected_records += [(start, payload) for payload in expected_payloads]
        expected_gaps += [(start, start + len(content), reason)] if reason else []
        start += len(content)
    records_df, gaps_df = read_archives(
        spark, str(tmp_path), range_bytes, max_member_bytes=10_000
    )
    assert_same_rows(records_df.select("offset", "payload"), expected_records)
    assert_same_rows(gaps_df.drop("path"), expected_gaps)


@pytest.mark.parametrize("level", [0, 9])
def test_recovers_complete_records_and_next_member_after_truncation(level):
    payloads = [generate_text(i, 20).encode() for i in range(6)]
    archive = gzip.compress(b"".join(map(record, payloads)), level)
    for truncate_at in range(len(archive) // 2, len(archive)):
        corrupted = archive[:truncate_at] + gzip.compress(record(b"next"), mtime=0)
        decompressor, content = zlib.decompressobj(zlib.MAX_WBITS | 16), b""
        with suppress(zlib.error):
            for byte in corrupted:
                content += decompressor.decompress(bytes([byte]))
        recovered_members = recover_members(
            BytesIO(corrupted), 0, len(corrupted), 10_000
        )
        recovered = [
            entry.block for member in recovered_members for entry in member.records
        ]
        assert recovered == [
            payload for payload in payloads if record(payload) in content
        ] + [b"next"]


@settings(deadline=None)
@given(st.booleans(), st.integers(0, 1500), st.integers(0, 400), st.binary(max_size=30))
def test_recovers_intact_records_after_arbitrary_splice(
    compressed, start, length, replacement
):
    payloads = [generate_text(i, 20).encode() for i in range(6)]
    members = [
        gzip.compress(record(payload)) if compressed else record(payload)
        for payload in payloads
    ]
    archive = b"".join(members)
    corrupted = archive[:start] + replacement + archive[start + length :]
    recovered_members = recover_members(BytesIO(corrupted), 0, len(corrupted), 10_000)
    recovered = {
        entry.block for member in recovered_members for entry in member.records
    }
    assert {
        payload for payload, member in zip(payloads, members) if member in corrupted
    } <= recovered
