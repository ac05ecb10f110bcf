"""Tests for WARC archives: round trips, corrupted files and task retries."""

import gzip
import hashlib
from collections import Counter
from io import BytesIO
from random import Random

import pytest
from pyspark.errors import PythonException

from motorlake.llm import sql
from motorlake.llm.queries import archived_pages
from motorlake.llm.warc import (
    extract_page_id,
    read_archives,
    resolve_revisits,
    write_archives,
)
from motorlake.llm.warc_format import build_gzip_member, labelled_digest, read_records
from tests.llm.texts import count_rows_by, table, with_conflicting_columns
from tests.support import force_shuffle_joins, assert_matches_sql

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    *((page_id, f"http://example.com/{page_id}", "é" * 500) for page_id in (1, 7, 3)),
    *((page_id, "http://example.com/short", "x" * 999) for page_id in (4, 5)),
    (6, None, None),
    (-8, "http://example.com/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (9, "http://example.com/long", Random(1).randbytes(1_500_000).hex()),
]


def member(body=b"body"):
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(body)}
    return build_gzip_member(headers, body)


def make_corrupted_record(old, new):
    """Build a valid gzip member containing a deliberately corrupted WARC record."""
    return gzip.compress(gzip.decompress(member()).replace(old, new))


def read_record_errors(archive, max_record_bytes=10**6):
    return [
        record.problem for record in read_records(BytesIO(archive), max_record_bytes)
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_corrupted_record(b"body", b"b0dy"), "bad block digest"),
        (
            make_corrupted_record(
                b"Payload-Digest: sha1:", b"Payload-Digest: sha1:AAAAAAAA"
            ),
            "bad payload digest",
        ),
        (make_corrupted_record(b"Length: 4", b"Length: 3"), "bad length"),
        (make_corrupted_record(b"Length: 4", b"Length: x"), "bad header"),
        (member()[:40] + b"\xff" * 9 + member()[49:], "bad gzip"),
        (b"no gzip" * 9000, "bad gzip"),
        (member(b"x" * 10**6), "too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupted_record_and_reads_adjacent_records(damaged, problem):
    assert read_record_errors(member() + damaged + member()) == [None, problem, None]


def test_handles_truncated_and_empty_files():
    assert read_record_errors(member() + member()[:-5]) == [None, "cut off"]
    assert read_record_errors(b"") == []


def test_record_offsets_point_to_gzip_members():
    bodies = [Random(size).randbytes(size) for size in (0, 16_200, 70_000, 5)]
    archive = b"".join(map(member, bodies))
    offsets = [record.offset for record in read_records(BytesIO(archive), 10**6)]
    assert [
        next(read_records(BytesIO(archive[offset:]), 10**6)).payload
        for offset in offsets
    ] == bodies


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n metadata\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    archive = gzip.compress(f"{header}content-length: 2\r\n\r\nhi\r\n\r\n".encode())
    (record,) = read_records(BytesIO(archive), 1000)
    assert (record.problem, record.record_type, record.payload) == (
        None,
        "metadata",
        b"hi",
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[1], (None, "", PAGES[0][2])]
    archive_dir = tmp_path / "an archive [1]"
    with force_shuffle_joins(spark):
        pages_df = with_conflicting_columns(table(spark, SCHEMA, rows))
        num_archives = write_archives(pages_df, str(archive_dir), archive_bytes=900)
    assert num_archives == len(list(archive_dir.iterdir())) > 2
    records_df = read_archives(spark, str(archive_dir)).withColumn(
        "page_id", extract_page_id("record_id")
    )
    resolved_df = resolve_revisits(records_df).selectExpr(
        "page_id", "string(payload) AS html"
    )
    assert count_rows_by(resolved_df, "*") == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", extract_page_id("refers_to")
    )
    assert count_rows_by(revisits_df, "*") == {(1, 7): 2, (3, 7): 1, (None, 7): 1}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    pages_df = table(spark, SCHEMA, PAGES[:5])
    collect = type(pages_df).collect
    with monkeypatch.context() as patch:
        patch.setattr(type(pages_df), "collect", lambda df: collect(df) and collect(df))
        write_archives(pages_df, str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path)).count() == 5


def test_corrupted_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        member() + make_corrupted_record(b"body", b"b0dy")
    )
    records_df = read_archives(spark, str(tmp_path), strict=False)
    assert [row.problem for row in records_df.collect()] == [None, "bad block digest"]
    with pytest.raises(PythonException, match="bad block digest"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [PAGES, []], ids=["pages", "no pages"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    table(spark, SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), sql.ARCHIVED_PAGES, str(tmp_path)
    )
