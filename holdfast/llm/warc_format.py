"""Serialize WARC records as gzip members (ISO 28500), and parse the records that start within a byte range."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_MAX_HEADER_BYTES = 1 << 24
_INFLATE_BYTES = 1 << 13
_SCAN_BYTES = 1 << 18
# Maximum size in bytes of a stored (uncompressed) deflate block, after which a new block header is inserted.
_MAX_STORED_BLOCK = 65_535


class Record(NamedTuple):
    """A WARC record spanning bytes `offset` to `end` of its file. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped and no decoding applied."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class Archive:
    """Reader for a seekable `.warc.gz` file of `size` bytes with one gzip member per record."""

    def __init__(self, stream: BinaryIO, size: int, name: str):
        self.stream = stream
        self.size = size
        self.name = name

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in `[start, end)`, reading past `end` if needed to finish the last one.

        Splits that cover the file yield every record exactly once. If the file is corrupt, one of the splits raises.
        """
        offset = (
            next(filter(self._starts_records, self._magic_offsets(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < min(end, self.size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # The next split runs the same check on this offset and would silently skip it on failure, so raise here.
        if not self._starts_records(offset):
            raise ValueError(
                f"{self.name} is damaged at or soon after byte {offset}, or is not compressed per record"
            )

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _SCAN_BYTES):
            self.stream.seek(chunk_start)
            chunk = self.stream.read(
                min(_SCAN_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            pos = chunk.find(GZIP_MAGIC)
            while pos >= 0:
                yield chunk_start + pos
                pos = chunk.find(GZIP_MAGIC, pos + 1)

    def _starts_records(self, offset: int) -> bool:
        """Return whether consecutive valid records run from `offset` to EOF, or past the maximum stored block size.

        A payload can itself be a compressed archive whose gzip members deflate stores verbatim. These nested members
        parse as valid records, but the enclosing member's framing interrupts them within one stored block.
        """
        lookahead_end = min(self.size, offset + _MAX_STORED_BLOCK + 1)
        while offset < lookahead_end:
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at `offset`. Return None unless its checksum, WARC header and length are valid."""
        self.stream.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        buffer = bytearray()

        def decompress_chunk() -> None:
            compressed = b"" if decompressor.eof else self.stream.read(_INFLATE_BYTES)
            if not compressed:
                raise EOFError
            buffer.extend(decompressor.decompress(compressed))

        try:
            while (header_size := buffer.find(_BLANK_LINE)) < 0:
                decompress_chunk()
                if (
                    not _VERSION_PREFIX.startswith(buffer[: len(_VERSION_PREFIX)])
                    or len(buffer) > _MAX_HEADER_BYTES
                ):
                    return None
            headers = _parse_headers(buffer[:header_size].decode(errors="replace"))
            block_start = header_size + len(_BLANK_LINE)
            block_end = block_start + int(headers.get("content-length", ""))
            while not decompressor.eof and len(buffer) <= block_end + len(_BLANK_LINE):
                decompress_chunk()
        except (EOFError, ValueError, zlib.error):
            return None
        if not decompressor.eof or buffer[block_end:] != _BLANK_LINE:
            return None
        end = self.stream.tell() - len(decompressor.unused_data)
        return Record(
            offset, end, headers, bytes(memoryview(buffer)[block_start:block_end])
        )


def _parse_headers(header_text: str) -> dict[str, str]:
    unfolded = header_text.replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
