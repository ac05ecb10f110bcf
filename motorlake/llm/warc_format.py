"""Read and write WARC 1.1 records (ISO 28500) as a sequence of gzip members, one per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CHUNK_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# The magic number and compression method at the start of every gzip member.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. ``problem`` is None only if its framing and digests are valid.

    ``offset`` is the byte offset of its gzip member. ``payload`` is the block without any HTTP
    headers. A revisit record has no payload, but reports the length and digest of the original.
    """

    offset: int
    problem: str | None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_gzip_member(
    headers: Mapping[str, str], block: bytes, level: int = 4
) -> bytes:
    """Serialize a record as a gzip member, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream records from a seekable file, holding only one in memory at a time.

    A member that fails to decompress is reported once, and reading resumes at the next valid one.
    """
    offset, pending, resyncing = 0, b"", False
    while pending := pending or file.read(_CHUNK_BYTES):
        try:
            content, pending = _inflate(file, pending, max_record_bytes)
        except (zlib.error, EOFError) as error:
            if not resyncing:
                yield Record(
                    offset, "cut off" if isinstance(error, EOFError) else "bad gzip"
                )
            offset, pending, resyncing = _seek_member(file, offset + 1), b"", True
        else:
            yield (
                Record(offset, "too large")
                if content is None
                else _parse_record(offset, content)
            )
            offset, resyncing = file.tell() - len(pending), False


def _inflate(
    file: BinaryIO, chunk: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the member starting at ``chunk``; return it (None if too large) and unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts, size = [], 0
    while chunk:
        part = decompressor.decompress(chunk)
        size += len(part)
        if size <= max_bytes:
            parts.append(part)
        if decompressor.eof:
            return (
                b"".join(parts) if size <= max_bytes else None
            ), decompressor.unused_data
        chunk = file.read(_CHUNK_BYTES)
    raise EOFError


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to the end of the file, and return the position."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES + len(_GZIP_MAGIC))
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return file.seek(offset + magic_index)
        if len(chunk) <= _CHUNK_BYTES:
            return file.tell()
        offset += _CHUNK_BYTES


def _parse_record(offset: int, content: bytes) -> Record:
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_headers)
    length = _parse_int(headers.get("content-length"))
    if not raw_headers.startswith(b"WARC/1.") or length is None:
        return Record(offset, "bad header")
    payload = block = rest[:length]
    raw_http_headers = b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)

    record_type = headers.get("warc-type")
    declared_digest = headers.get("warc-payload-digest")
    problem = None
    if rest[length:] != _BLANK_LINE:
        problem = "bad length"
    elif not _is_digest_valid(headers.get("warc-block-digest"), block):
        problem = "bad block digest"
    elif record_type != "revisit" and not _is_digest_valid(declared_digest, payload):
        problem = "bad payload digest"

    if record_type == "revisit":
        algorithm, value = _parse_digest(declared_digest or "")
        size = _parse_int(_parse_header_fields(raw_http_headers).get("content-length"))
        payload_fields = (size, value.hex() if algorithm == "sha1" else None, None)
    else:
        payload_fields = (len(payload), hashlib.sha1(payload).hexdigest(), payload)
    header_names = ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date")
    return Record(
        offset, problem, record_type, *map(headers.get, header_names), *payload_fields
    )


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the fields after the first line, lowercasing names and joining folded lines."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def _is_digest_valid(declared_digest: str | None, data: bytes) -> bool:
    """Verify ``data`` against an optional digest. A missing digest or unknown algorithm passes."""
    algorithm, value = _parse_digest(declared_digest or "")
    return (
        algorithm not in _DIGEST_ALGORITHMS
        or hashlib.new(algorithm, data).digest() == value
    )


def _parse_digest(declared_digest: str) -> tuple[str, bytes]:
    """Return the algorithm and decoded value of a digest. Writers use either base32 or hex."""
    algorithm, _, value = declared_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(value) in (40, 64, 128) or (algorithm, len(value.rstrip("="))) == (
            "md5",
            32,
        ):
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""
