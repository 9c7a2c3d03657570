"""All pages, URLs and corrupt archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from itertools import repeat

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dimflow.llm import queries, queries_sql, warc, warc_format
from tests.llm.support import (
    assert_matches_sql,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    injected_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        ((3, "http://a.example/", "x" * 100), -1),
        ((-1, None, "x" * 100), None),
        ((None, "http://a.example/\r\nWARC-Type: revisit", "x" * 100), -1),
        ((4, "", "y" * 99), None),
        ((5, "http://b.example/ü b", "y" * 99), None),
        ((6, "u", None), None),
        ((6, "v", ""), None),
        ((7, "u", injected_header), None),
        ((8, "u", generate_text(0, 60_000)), None),
    ]
    location = str(tmp_path / "with blank")
    pages = with_conflicting_columns(
        table(spark, [page for page, _ in cases] * 2, PAGES_SCHEMA)
    )
    manifest = warc.write_pages(pages, location, chunk_bytes=37)
    assert sum(row.n_records for row in manifest.collect()) == 2 * len(cases)

    def make_expected_record(page_id, payload, refers_to):
        return (
            page_id,
            len(payload),
            sha256(payload),
            "revisit" if refers_to else "response",
            refers_to,
            True,
        )

    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    ]
    expected = [
        make_expected_record(page_id, (html or "").encode(), refers_to)
        for (page_id, _, html), refers_to in cases
    ]
    expected += [
        make_expected_record(
            page_id,
            (html or "").encode(),
            refers_to or (page_id if len(html or "") >= 100 else None),
        )
        for (page_id, _, html), refers_to in cases
    ]
    assert to_multiset(
        warc.read_records(spark, location).select(columns).collect()
    ) == to_multiset(expected)

    chunks = warc.read_chunks(spark, location, 50_000).filter(
        "page_id = 8 AND record_type = 'response'"
    )
    chunks = chunks.orderBy("chunk_no").collect()
    payload = cases[-1][0][2].encode()
    assert [chunk.data for chunk in chunks] == [
        payload[offset : offset + 50_000] for offset in range(0, len(payload), 50_000)
    ]
    assert all(
        chunk.running_digest == sha256(payload[: chunk.running_bytes])
        for chunk in chunks
    )

    written = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "with blank").iterdir()
    )
    assert (written.count(b"x" * 100), written.count(b"\nWARC-Type: revisit")) == (1, 6)
    with pytest.raises(FileExistsError):
        warc.write_pages(pages, location)


def test_duplicate_rows_get_unique_ids_and_do_not_skew_archives(
    spark, tmp_path, no_broadcast
):
    rows = [(1, "u", "x" * 500), (2, "v", "tiny")] * 1500 + [
        (i, "w", generate_text(i, 40)) for i in range(3, 103)
    ]
    manifest = warc.write_pages(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path), archive_bytes=100_000
    ).collect()
    assert len(manifest) >= 8 and max(row.n_records for row in manifest) < 2 * len(
        rows
    ) / len(manifest)

    records = warc.read_records(spark, str(tmp_path)).collect()
    assert len({row.record_id for row in records}) == len(rows) and all(
        row.intact for row in records
    )
    expected = [
        (1, "response", None, 500),
        *[(1, "revisit", 1, 500)] * 1499,
        *[(2, "response", None, 4)] * 1500,
    ]
    duplicates = (row for row in records if row.page_id < 3)
    assert to_multiset(
        (row.page_id, row.record_type, row.refers_to, row.payload_bytes)
        for row in duplicates
    ) == to_multiset(expected)


def test_archives_chunked_payload_and_detects_missing_chunk(spark, tmp_path):
    chunks = spark.range(300).selectExpr(
        "'urn:a' AS record_id", "id AS chunk_no", "binary(repeat(id, 9999)) AS data"
    )
    records = warc.measure_payloads(chunks).withColumns(
        {"page_id": F.lit(1), "url": F.lit("http://a.example/")}
    )
    warc.write_records(records, chunks, str(tmp_path / "whole"))
    payload = b"".join(str(chunk_no).encode() * 9999 for chunk_no in range(300))
    (record,) = warc.read_records(spark, str(tmp_path / "whole")).collect()
    assert (record.payload_bytes, record.payload_digest) == (
        len(payload),
        sha256(payload),
    )

    with pytest.raises(PySparkException, match="do not add up"):
        warc.write_records(
            records, chunks.filter("chunk_no != 7"), str(tmp_path / "holed")
        )


def test_large_record_is_written_and_read_with_bounded_memory():
    chunk = bytes(1 << 16)
    n_chunks = 1000
    archive = io.BytesIO()
    tracemalloc.start()
    warc_format.write_record(
        archive,
        {"Content-Length": len(chunk) * n_chunks},
        b"",
        repeat(chunk, n_chunks),
        1,
    )
    archive.seek(0)
    n_read = sum(1 for _ in warc_format.read_chunks(gzip.open(archive), len(chunk)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_read == n_chunks and peak_bytes < len(chunk) * n_chunks / 20


def make_third_party_record(payload):
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    return (
        b"WARC/1.0\r\nwarc-payload-digest:\r\n sha1:"
        + digest
        + b"\r\nContent-Length: 5\r\n\r\n"
        + payload
    )


def test_verifies_third_party_payload_digest():
    archive = io.BytesIO(
        make_third_party_record(b"hello\r\n\r\n")
        + make_third_party_record(b"hellO\r\n\r\n")
    )
    assert [chunk.intact for chunk in warc_format.read_chunks(archive, 3)] == [
        None,
        True,
        None,
        False,
    ]


@pytest.mark.parametrize(
    "archive",
    [
        make_third_party_record(b"hel"),
        b"<html>",
        b"WARC/1.1\r\nContent-Length: x\r\n\r\n",
    ],
)
def test_rejects_malformed_archive(archive):
    with pytest.raises(ValueError):
        list(warc_format.read_chunks(io.BytesIO(archive), 3))


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert (
        warc.write_pages(
            table(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert warc.read_records(spark, str(tmp_path / "new")).collect() == []


def test_round_trip_matches_sql_on_sample_pages(spark, small_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, small_dir), queries_sql.ARCHIVED_PAGES, small_dir
    )
