"""Parse and serialize WARC 1.1 records, uncompressed or with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from http.client import responses
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]

_END_OF_RECORD = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_MEMBER_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_SIZES_BYTES = 8

# Decompressors to try for each content encoding. Servers may send gzip with multiple members or
# trailing bytes, and deflate with or without the zlib wrapper.
_FRAMED = partial(zlib.decompress, wbits=47)
_BARE = partial(zlib.decompress, wbits=-15)
_DECOMPRESSORS = {
    "gzip": (gzip.decompress, _FRAMED),
    "x-gzip": (gzip.decompress, _FRAMED),
    "deflate": (_FRAMED, _BARE),
}


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    head = _format_head("WARC/1.1", {**headers, "Content-Length": str(len(block))})
    return head + block + _END_OF_RECORD


def format_http(status: int, headers: Mapping[str, str | None]) -> bytes:
    """Serialize an HTTP response head for a decoded body, dropping length and encoding headers."""
    stale_headers = ("content-length", "content-encoding", "transfer-encoding")
    filtered_headers = {
        name: value
        for name, value in headers.items()
        if name.lower() not in stale_headers
    }
    return _format_head(
        f"HTTP/1.1 {status} {responses.get(status, '')}", filtered_headers
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that declares its size, so that readers can skip it."""
    compressed = zlib.compress(record, level, wbits=-15)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = len(_MEMBER_HEADER) + _MEMBER_SIZES_BYTES + len(compressed) + len(trailer)
    return _MEMBER_HEADER + struct.pack("<II", size, len(record)) + compressed + trailer


def read_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, with lowercase names, and a function that reads its block.

    Unread blocks are skipped. This needs no decompression in an uncompressed file or a gzip member
    that declares its size. A corrupt or truncated record raises an error.
    """
    while size := _declared_member_size(file):
        end = file.tell() + size
        member = io.BufferedReader(_GzipMemberReader(file), 512)
        if (headers := _read_headers(member)) is not None:
            yield headers, partial(
                _read_member_block, member, int(headers["content-length"])
            )
        file.seek(end)

    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if _peek(file, 2) == b"\x1f\x8b"
        else file
    )
    while (headers := _read_headers(stream)) is not None:
        size = int(headers["content-length"])
        end = stream.tell() + size
        yield headers, partial(_read_exactly, stream, size)
        stream.seek(end)
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError("A record does not end where its length says")


def split_http(block: bytes) -> tuple[int | None, Headers, bytes]:
    """Split an HTTP message into status, headers and raw body. The status is None for requests."""
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    start_line, *lines = head.split(b"\n")
    status_match = re.match(rb"HTTP/\S+ (\d{3})\b", start_line)
    return status_match and int(status_match[1]), _parse_fields(lines), b"".join(body)


def decode_body(headers: Headers, body: bytes) -> bytes:
    """Decode chunked, gzip and deflate encodings, skipping any that do not match the body."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    for decompress in _DECOMPRESSORS.get(
        headers.get("content-encoding", "").lower(), ()
    ):
        with suppress(zlib.error, gzip.BadGzipFile, EOFError):
            return decompress(body)
    return body


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the current file position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            if (
                not (data := self._inflater.decompress(compressed, len(buffer)))
                and not compressed
            ):
                raise EOFError("The file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _format_head(start_line: str, fields: Mapping[str, str | None]) -> bytes:
    """Serialize a header block, percent-encoding control characters to prevent header injection."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [_CONTROL.sub(lambda match: quote(match[0]), line) for line in lines]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _peek(file: BinaryIO, size: int, offset: int = 0) -> bytes:
    start = file.tell()
    file.seek(start + offset)
    data = file.read(size)
    file.seek(start)
    return data


def _declared_member_size(file: BinaryIO) -> int | None:
    header = _peek(file, len(_MEMBER_HEADER) + _MEMBER_SIZES_BYTES)
    if (
        header[:4] != _MEMBER_HEADER[:4]
        or header[10:-_MEMBER_SIZES_BYTES] != _MEMBER_HEADER[10:]
    ):
        return None
    size, _ = struct.unpack_from("<II", header, len(_MEMBER_HEADER))
    # Validate the declared size by checking that the member ends with its uncompressed size.
    return (
        size if size > len(header) and _peek(file, 4, size - 4) == header[-4:] else None
    )


def _read_headers(stream: BinaryIO) -> Headers | None:
    lines = iter(partial(stream.readline, _MAX_LINE_BYTES), b"")
    if (version := next(filter(bytes.strip, lines), None)) is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {version[:20]!r}")
    headers = _parse_fields(iter(lambda: next(lines, b"").rstrip(b"\r\n"), b""))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record does not state its length")
    return headers


def _parse_fields(lines: Iterator[bytes]) -> Headers:
    """Parse header fields, unfolding continuation lines and joining repeated fields with commas."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text[:1] in (" ", "\t"):
            fields[name] += " " + text.strip(" \t\r")
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise EOFError("The file ends inside a record")
    return data


def _read_member_block(member: BinaryIO, size: int) -> bytes:
    """Read the record block from a gzip member, decompressing to the end to verify the checksum."""
    block = _read_exactly(member, size)
    if member.read() != _END_OF_RECORD:
        raise ValueError("A record does not end where its length says")
    return block


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(;.*)?\r?\n", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return body
