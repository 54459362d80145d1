"""Encode and lazily parse plain or gzipped WARC records, skipping unneeded content blocks."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# Gzip header whose "sl" extra field stores the member's compressed and uncompressed lengths. Any
# gzip reader accepts it, and it lets this one seek past a record without decompressing it.
GZIP_START = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
PAIR, PAIR_BYTES = "<II", 8
LINE_STEP_BYTES = 1024
READ_BYTES = 2**14
MAX_LINE_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or contains data that is not a valid WARC record."""


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("a header must not hold a line break")
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), RECORD_END, block, RECORD_END])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with skip lengths in its header."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack(
        PAIR, len(GZIP_START) + len(deflated) + 2 * PAIR_BYTES, len(record)
    )
    return (
        GZIP_START
        + lengths
        + deflated
        + struct.pack(PAIR, zlib.crc32(record), len(record))
    )


class _PlainReader:
    """Reader for uncompressed files."""

    def __init__(self, file: BinaryIO):
        self.read = file.read
        self.readline = file.readline
        self._seek = file.seek

    def skip(self, num_bytes: int) -> bool:
        """Skip ``num_bytes`` bytes. Return False if the file ends first."""
        self._seek(num_bytes - 1, io.SEEK_CUR)
        return bool(self.read(1))


class _GzipReader:
    """Reader for multi-member gzip files that decompresses on demand."""

    def __init__(self, file: BinaryIO):
        self._file, self._inflater = file, None
        self._input = self._output = b""
        self._member_end, self._member_left = None, 0

    def read(self, num_bytes: int) -> bytes:
        """Read ``num_bytes`` bytes, or fewer at EOF."""
        chunks, size = [self._output], len(self._output)
        while size < num_bytes and (chunk := self._inflate(num_bytes - size)):
            chunks.append(chunk)
            size += len(chunk)
        data = b"".join(chunks)
        self._output = data[num_bytes:]
        return data[:num_bytes]

    def readline(self, limit: int) -> bytes:
        """Read one line, including its line feed, up to ``limit`` bytes."""
        while (
            not (end := self._output.find(b"\n", 0, limit) + 1)
            and len(self._output) < limit
        ):
            if not (chunk := self._inflate(max(LINE_STEP_BYTES, len(self._output)))):
                break
            self._output += chunk
        line, self._output = self._output[: end or limit], self._output[end or limit :]
        return line

    def skip(self, num_bytes: int) -> bool:
        """Skip ``num_bytes`` uncompressed bytes. Return False if the file ends first."""
        num_bytes -= len(self.read(min(num_bytes, len(self._output))))
        while num_bytes:
            if self._member_end and 0 < self._member_left <= num_bytes:
                self._file.seek(self._member_end - 1)
                if not self._file.read(1):
                    return False
                num_bytes -= self._member_left
                self._inflater, self._input, self._member_end = None, b"", None
            elif skipped := len(self._inflate(min(num_bytes, READ_BYTES))):
                num_bytes -= skipped
            else:
                return False
        return True

    def _inflate(self, limit: int) -> bytes:
        """Return up to ``limit`` more decompressed bytes. The result is empty only at EOF."""
        while self._inflater or self._open_member():
            compressed = self._input or self._file.read(READ_BYTES)
            data = self._inflater.decompress(compressed, limit)
            self._input = self._inflater.unconsumed_tail
            self._member_left -= len(data)
            if self._inflater.eof:
                self._input, self._inflater = self._inflater.unused_data, None
            elif not (data or compressed):
                raise CorruptArchiveError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def _open_member(self) -> bool:
        if len(self._input) < len(GZIP_START) + PAIR_BYTES:
            self._input += self._file.read(READ_BYTES)
        if not self._input:
            return False
        self._inflater, self._member_end = zlib.decompressobj(zlib.MAX_WBITS | 16), None
        if self._input.startswith(GZIP_START):
            compressed_size, self._member_left = struct.unpack_from(
                PAIR, self._input, len(GZIP_START)
            )
            self._member_end = self._file.tell() - len(self._input) + compressed_size
        return True


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read block."""

    def __init__(self, stream: _PlainReader | _GzipReader):
        self._stream = stream
        self.headers = _fields(iter(lambda: stream.readline(MAX_LINE_BYTES), b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        self._unread = int(self.headers["content-length"])

    def read_http_head(self) -> tuple[int | None, dict[str, str] | None]:
        """Read the HTTP status and headers, or return ``(None, None)`` for a non-HTTP block."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        if not (is_http and self._unread):
            return None, None
        _, status, *_ = *self._line().split(), b"", b""
        is_status = len(status) == 3 and status.isdigit()
        return int(status) if is_status else None, _fields(iter(self._line, b""))

    def read_rest(self) -> bytes:
        """Read the remainder of the content block."""
        data, self._unread = self._stream.read(self._unread), 0
        return data

    def close(self) -> None:
        """Advance the stream to the end of the record."""
        if not self._stream.skip(self._unread + len(RECORD_END)):
            raise CorruptArchiveError("the file ends inside a record")

    def _line(self) -> bytes:
        line = self._stream.readline(min(self._unread, MAX_LINE_BYTES))
        self._unread -= len(line)
        return line


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records in a file. Advancing the iterator skips a record's unread content."""
    stream = (
        _GzipReader(file) if file.peek(2).startswith(GZIP_MAGIC) else _PlainReader(file)
    )
    while line := stream.readline(MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            yield (record := Record(stream))
            record.close()
        elif line.strip():
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line, merging folded lines and repeated fields."""
    fields, name = {}, None
    for raw in lines:
        if not (line := raw.decode(errors="replace").rstrip("\r\n")):
            break
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
