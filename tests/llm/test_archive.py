"""Round-trip tests for WARC files and the content store."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.content_store import ContentStore, build_page_index
from ledgerloom.llm.definitions import WEB_ARCHIVE_SQL
from ledgerloom.llm.warc import RECORD_SCHEMA, parse_records, read_warc, write_warc
from tests.llm.samples import PAGE_SCHEMA, run_reference_sql, with_conflicting_columns
from tests.support import sort_rows, get_executed_plan, collect_sorted_rows, table

LARGE_TEXT = "é" * 500
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 30_000


def make_warc_record(header_fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip_and_large_duplicates_become_revisits_of_highest_id(
    spark, tmp_path
):
    pages = [
        (1, LARGE_TEXT),
        (9, LARGE_TEXT),
        (4, LARGE_TEXT),
        (None, LARGE_TEXT),
        (2, "x" * 999),
        (3, "x" * 999),
        (5, None),
        (6, ""),
    ]
    pages += (
        [(7, WARC_LIKE_PAYLOAD)] * 2
        + [(n, "small") for n in range(100, 300)]
        + [(n, LARGE_TEXT * 2) for n in range(300, 500)]
    )
    urls = [None, "", "http://a.example/é x\r\nWARC-Type: forged"]
    store = ContentStore(spark, str(tmp_path / "a store"))
    rows = [(page_id, urls[(page_id or 0) % 3], html) for page_id, html in pages]
    store.store_pages(
        with_conflicting_columns(table(PAGE_SCHEMA, rows)),
        datetime(2024, 5, 6, tzinfo=UTC),
    )
    write_warc(store.records(), str(tmp_path / "warc files"))
    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = {LARGE_TEXT: 9, LARGE_TEXT * 2: 499}.get(html, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_sorted_rows(
        build_page_index(read_warc(spark, str(tmp_path / "warc files"))).drop("url")
    ) == sort_rows(expected)
    assert store.payloads().count() == 5


def test_external_records_round_trip_byte_for_byte_as_separate_gzip_members(
    spark, tmp_path
):
    http_content_type = b"Content-Type: application/http;msgtype=response"
    body = bytes(range(256))
    originals = [
        make_warc_record(
            b"WARC-Type: warcinfo\r\nX-Folded: a\r\n\tb\xff", b"software: none\r\n\r\n"
        ),
        *[
            make_warc_record(
                http_content_type, b"HTTP/1.0 200 OK\nServer:  odd\n\n" + body
            )
        ]
        * 2,
        make_warc_record(b"WARC-Type: resource", body),
        make_warc_record(b"WARC-Type: metadata", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(originals[2:])))
    store = ContentStore(spark, str(tmp_path / "store"))
    store.store_records(read_warc(spark, str(tmp_path)))
    write_warc(
        ContentStore(spark, str(tmp_path / "store")).records(), str(tmp_path / "out")
    )
    members = []
    for remaining in (path.read_bytes() for path in (tmp_path / "out").iterdir()):
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            remaining = decompressor.unused_data
    assert sorted(members) == sorted(originals) and store.payloads().count() == 2
    with pytest.raises(FileExistsError):
        write_warc(store.records(), str(tmp_path / "out"))


@pytest.mark.usefixtures("as_if_large")
def test_payload_join_uses_bucketing_and_detects_corruption(spark, tmp_path):
    store = ContentStore(spark, str(tmp_path))
    store.store_records(table(RECORD_SCHEMA, [(b"header", b"payload")]))
    assert "Bucketed: true" in get_executed_plan(store.records())
    (path,) = tmp_path.glob("payloads/*.parquet")
    # Simulate corruption, and delete the .crc file so the file system's checksum does not catch it first.
    pq.write_table(
        pq.read_table(path).set_column(1, "payload", pa.array([b"tampered"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="Missing or damaged payload"):
        store.records().collect()


@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.0\r\n\r\n", make_warc_record(b"A: b", b"block")[:-6]],
)
def test_rejects_malformed_warc_file(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(content)))


def test_web_archive_matches_reference_sql(spark, data_dir):
    assert collect_sorted_rows(
        queries.web_archive(spark, data_dir)
    ) == run_reference_sql(data_dir, "pages", WEB_ARCHIVE_SQL)


def test_web_archive_handles_empty_input(spark, tmp_path):
    table(PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.web_archive(spark, str(tmp_path)).collect() == []
