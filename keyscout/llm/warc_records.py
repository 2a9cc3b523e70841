"""Encoding and parsing of WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 31
CHUNK_BYTES = 2**14
MAX_HEADER_BYTES = 2**24
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A verified record. `offset` is the start of its gzip member. WARC and HTTP header names are lowercased."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as one gzip member, adding its length and block digest and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]),
        level,
        GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time.

    Raises ValueError, with the gzip member's offset, at the first record that is truncated, is malformed, or fails
    gzip checksum, block digest or payload digest verification.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.start_next()) is not None:
        try:
            version, fields = _parse_header(reader.read_header())
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError("not a WARC record with a Content-Length")
            block = reader.read(int(fields["content-length"]))
            if reader.read(len(BLANK_LINE) + 1) != BLANK_LINE:
                raise ValueError(
                    "the gzip member does not end where Content-Length says"
                )
            record = Record(offset, fields, *_parse_and_verify_block(fields, block))
        except (ValueError, zlib.error) as exc:
            raise ValueError(f"record at byte {offset}: {exc}") from exc
        yield record


class _GzipMemberReader:
    """Decompresses a stream of gzip members in chunks, never reading past the end of the current member."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._bytes_read = 0
        self._compressed = b""
        self._inflated = bytearray()
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def start_next(self) -> int | None:
        """Advance to the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        return self._bytes_read - len(self._compressed) if self._has_input() else None

    def read_header(self) -> bytes:
        """Read up to and including the first blank line."""
        search_start = 0
        while (end := self._inflated.find(BLANK_LINE, search_start)) < 0:
            search_start = max(0, len(self._inflated) - len(BLANK_LINE))
            if search_start > MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the header has no end")
        return self.read(end + len(BLANK_LINE))

    def read(self, size: int) -> bytes:
        """Read the next `size` bytes, or fewer if the member ends first."""
        while len(self._inflated) < size and self._inflate():
            pass
        content = bytes(self._inflated[:size])
        del self._inflated[:size]
        return content

    def _has_input(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(CHUNK_BYTES)
            self._bytes_read += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        if not self._has_input():
            raise ValueError("the archive is cut off")
        self._inflated += self._inflater.decompress(self._compressed, 4 * CHUNK_BYTES)
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a header into its start line and fields. Lines starting with a space or tab are continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    field_pairs = (line.split(":", 1) for line in lines if ":" in line)
    return start_line, {
        name.strip().lower(): value.strip(" \t") for name, value in field_pairs
    }


def _parse_and_verify_block(
    fields: dict[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    """Verify a block's digests and return its HTTP fields and payload.

    A revisit's payload digest is not checked, because it describes another record's payload.
    """
    http_fields, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        header, _, payload = block.partition(BLANK_LINE)
        _, http_fields = _parse_header(header)
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return http_fields, payload


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    """Verify a digest field if present. Supports any hashlib algorithm, encoded as base32 or hex."""
    if name in fields:
        algorithm, _, expected = fields[name].partition(":")
        actual = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise ValueError(f"{name} does not match")
