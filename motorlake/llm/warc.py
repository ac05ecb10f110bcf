"""Write web pages as WARC archives, and read archives as a DataFrame.

Tasks stream their files through pyarrow, so archives can be on any shared file system that both
Spark and pyarrow can open: a mounted disk, HDFS, S3 or Google Cloud Storage.
"""

import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorlake.llm.columns import fingerprint, null_to_empty
from motorlake.llm.warc_format import build_gzip_member, labelled_digest, read_records
from motorlake.operators.joins import find_hot_keys, lookup_join, salted_join
from motorlake.sources.storage import StagingArea, escape_glob_path

RECORD_SCHEMA = (
    "archive string, offset bigint, problem string, record_type string, record_id string,"
    " refers_to string, url string, date string, payload_bytes bigint, payload_digest string,"
    " payload binary"
)

# The WARC profile URI for revisit records whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 27,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one record per page to a new ``output_dir`` and return the number of archives.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the one with the largest integer id is written as a
    response and the rest as revisits that refer to it. Null ids rank lowest, and all rows sharing
    the largest id are responses. A missing URL becomes ``about:blank``; other columns are ignored.

    Each task attempt writes its own files of up to roughly ``archive_bytes``. Only files from
    attempts that Spark accepts are published, so executor loss does not create duplicate records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        col(id_col).cast("bigint"), col(url_col), null_to_empty(html_col)
    )
    records = _with_revisit_targets(pages.toDF("id", "url", "html"), min_revisit_bytes)
    parent, _, name = output_dir.rstrip("/").rpartition("/")
    with StagingArea(pages.sparkSession, parent or ".") as staging:
        if staging.exists(output_dir):
            raise FileExistsError(output_dir)
        attempts_dir = staging.path(f"{name}.attempts")
        committed_dir = staging.path(name)
        staging.make_folder(attempts_dir)
        staging.make_folder(committed_dir)
        attempts_uri = staging.uri(attempts_dir)
        written_files = records.mapInArrow(
            lambda batches: _write_files(batches, attempts_uri, date, archive_bytes),
            "file string",
        ).collect()
        for part_number, (file,) in enumerate(written_files):
            staging.move(
                f"{attempts_dir}/{file}",
                f"{committed_dir}/part-{part_number:05d}.warc.gz",
            )
        staging.publish(name)
    return len(written_files)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read all ``*.warc.gz`` files under ``input_dir`` as one ``RECORD_SCHEMA`` row per record.

    Spark assigns files to tasks by size. Every record's length and digests are verified. A corrupt
    record, or one that decompresses to more than ``max_record_bytes``, fails the job if ``strict``;
    otherwise the error is reported in ``problem``. ``payload_digest`` is the hex-encoded SHA-1.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            fs, path = _resolve_file_system(uri)
            with fs.open_input_file(path) as raw, BufferedReader(
                raw, _BUFFER_BYTES
            ) as file:
                for record in read_records(file, max_record_bytes):
                    if strict and record.problem:
                        raise ValueError(
                            f"{uri} at byte {record.offset}: {record.problem}"
                        )
                    rows.append({"archive": uri, **record._asdict()})
                    buffered_bytes += len(record.payload or b"") + 512
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archive_files = spark.read.load(
        escape_glob_path(input_dir),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return archive_files.select("_metadata.file_path").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the record it refers to, or null if that record is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS refers_to", "payload"
    ).dropDuplicates(["refers_to"])
    hot_keys = find_hot_keys(revisits, ["refers_to"])
    resolved = salted_join(
        revisits, originals, ["refers_to"], hot_keys, "left", nulls_match=False
    )
    return non_revisits.unionByName(resolved)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``; other ids yield null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page id a revisit refers to. Counting duplicates shuffles only digests."""
    pages = pages.withColumn("content", fingerprint("html"))
    duplicates = (
        pages.where(octet_length("html") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(
        pages, duplicates, ["content"], "left", uses="copies"
    ).selectExpr(
        "id", "url", "binary(html) AS payload", "nullif(original, id) AS original"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], output_uri: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _build_page_member(page, date)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for page in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    fs, path = _resolve_file_system(output_uri)
    for first_member in members:
        name = uuid.uuid4().hex
        with fs.open_output_stream(f"{path}/{name}", buffer_size=_BUFFER_BYTES) as file:
            bytes_written = file.write(first_member)
            while bytes_written < archive_bytes and (member := next(members, None)):
                bytes_written += file.write(member)
        yield pa.record_batch({"file": [name]})


def _build_page_member(page: dict, date: str) -> bytes:
    digest = labelled_digest(page["payload"])
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['id'] is None else page['id']}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] is None:
        return build_gzip_member(headers, http_header + page["payload"])
    headers["WARC-Type"] = "revisit"
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<urn:page:{page['original']}:{digest}>"
    return build_gzip_member(headers, http_header)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path, mapping Hadoop's ``s3a`` and ``s3n`` to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
