"""Read and write WARC 1.1 records (ISO 28500) as chunk streams, without buffering whole payloads."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# WARC profile for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
MAX_LINE_BYTES = 1 << 24

_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative size and SHA-256 of the payload up to and including it.

    On a record's last chunk, `intact` indicates whether the payload matches the record's declared digest.
    It is None on other chunks, and when there is no payload or no supported digest to compare.
    """

    fields: dict[str, str]
    chunk_no: int
    data: bytes
    running_bytes: int
    running_digest: str
    is_last: bool
    intact: bool | None


def write_record(
    sink: BinaryIO,
    fields: Mapping[str, object],
    http_head: bytes,
    payload: Iterable[bytes],
    compression_level: int,
) -> None:
    """Write one record as a separate gzip member, omitting fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(compression_level, zlib.DEFLATED, _GZIP_WINDOW)
    sink.write(
        compressor.compress(f"WARC/1.1\r\n{header_lines}\r\n".encode() + http_head)
    )
    for data in payload:
        sink.write(compressor.compress(data))
    sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def verify_payload(
    payload: Iterable[bytes], n_bytes: int, expected_digest: str
) -> Iterator[bytes]:
    """Yield the chunks of `payload`, then raise ValueError if its size or SHA-256 is not as expected."""
    hasher = hashlib.sha256()
    for data in payload:
        hasher.update(data)
        n_bytes -= len(data)
        yield data
    if n_bytes or hasher.hexdigest() != expected_digest:
        raise ValueError(
            f"The chunks of the payload with digest {expected_digest} do not add up to it."
        )


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of all records in an uncompressed stream. Each record has at least one, possibly empty."""
    while version := source.readline(MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        fields = _read_fields(source)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(f"Record {fields.get('warc-record-id')} states no length.")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining -= _skip_http_head(source, remaining)
        yield from _payload_chunks(source, fields, remaining, chunk_bytes)


def _read_fields(source: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := source.readline(MAX_LINE_BYTES).decode(errors="replace")).strip(
        "\r\n"
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _skip_http_head(source: BinaryIO, limit: int) -> int:
    skipped = 0
    while line := source.readline(min(limit - skipped, MAX_LINE_BYTES)):
        skipped += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return skipped


def _payload_chunks(
    source: BinaryIO, fields: dict[str, str], n_bytes: int, chunk_bytes: int
) -> Iterator[Chunk]:
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    can_verify = (
        algorithm in ("md5", "sha1", "sha256", "sha512")
        and fields.get("warc-type") != "revisit"
    )
    hashers = {
        name: hashlib.new(name)
        for name in {"sha256", algorithm if can_verify else "sha256"}
    }

    for chunk_no, start in enumerate(range(0, max(n_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, n_bytes)
        if len(data := source.read(stop - start)) < stop - start:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut short.")
        for hasher in hashers.values():
            hasher.update(data)
        intact = (
            _matches_digest(expected, hashers[algorithm].digest())
            if can_verify and stop == n_bytes
            else None
        )
        yield Chunk(
            fields,
            chunk_no,
            data,
            stop,
            hashers["sha256"].hexdigest(),
            stop == n_bytes,
            intact,
        )


def _matches_digest(expected: str, digest: bytes) -> bool:
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
