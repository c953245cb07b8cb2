"""Shared helpers for ARC and WARC files: gzip members, HTTP messages and file I/O.

Files are listed and written through Spark's built-in data sources, so any storage that Spark
supports will work, and retried tasks leave no partial output.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from market_signals.sources.files import Files
from market_signals.sources.zip_members import RANGE_READ_SCHEMES

_BATCH_BYTES = 4 << 20
_MAX_MEMBER_BYTES = (1 << 24) - 1
_GZIP_MAGIC = b"\x1f\x8b\x08"
_INFLATE_BYTES = 1 << 14
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_archive_files(
    spark: SparkSession, directory: str, extension: str
) -> DataFrame:
    """Read a directory's plain or gzipped archives as ``path``, ``length`` and ``content``."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": "true",
    }
    return spark.read.load(directory, "binaryFile", **options)


def is_executor_readable(files_df: DataFrame) -> bool:
    """Return whether the files are on storage that executors can read directly by path."""
    first_row = files_df.select("path").first()
    return not first_row or urlsplit(first_row.path).scheme in RANGE_READ_SCHEMES


def read_file_bytes(path: str) -> bytes:
    filesystem, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
    with filesystem.open_input_file(fs_path) as file:
        return file.read()


def iter_valid_segments(content: bytes, is_gzipped: bool) -> Iterator[BinaryIO | None]:
    """Yield a stream for each run of valid gzip members, and None for each corrupt region."""
    if not is_gzipped and not content.startswith(_GZIP_MAGIC):
        yield io.BytesIO(content)
        return
    for is_corrupt, chunks in groupby(
        _iter_verified_chunks(content), lambda chunk: chunk is None
    ):
        yield None if is_corrupt else io.BufferedReader(_ChunkStream(chunks))


def _iter_verified_chunks(content: bytes) -> Iterator[bytes | None]:
    """Yield each member's decompressed chunks once its checksum passes, or None if it is corrupt.

    Large members are decompressed twice instead of being buffered. If the file ends mid-member and
    no valid member follows, that member is treated as truncated and its partial data is yielded.
    """
    start, truncated_start = 0, None
    while 0 <= start < len(content):
        buffered, size, end = [], 0, start
        try:
            for chunk, end in _decompress_member(content, start):
                size += len(chunk)
                buffered += [chunk] if size <= _MAX_MEMBER_BYTES else []
        except (zlib.error, EOFError) as error:
            truncated_start = (
                start
                if truncated_start is None and isinstance(error, EOFError)
                else truncated_start
            )
            start = content.find(_GZIP_MAGIC, start + 1)
            yield None
            continue
        yield from (
            buffered
            if size <= _MAX_MEMBER_BYTES
            else (c for c, _ in _decompress_member(content, start))
        )
        start, truncated_start = end, None
    if truncated_start is not None:
        with suppress(EOFError):
            yield from (
                chunk for chunk, _ in _decompress_member(content, truncated_start)
            )


def _decompress_member(content: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """Yield one gzip member's decompressed chunks, each with the input offset reached so far."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (compressed := content[start : start + _INFLATE_BYTES]):
            raise EOFError
        start += len(compressed)
        yield decompressor.decompress(compressed), start - len(decompressor.unused_data)


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def open_archive(content: bytes) -> BinaryIO:
    """Open an archive as a stream, decompressing lazily if it is gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def gzip_record(record: bytes) -> bytes:
    """Compress a record as its own gzip member.

    Records of 16 MB or more are split into several members so that the last byte is always 0.
    """
    chunks = (
        record[offset : offset + _MAX_MEMBER_BYTES]
        for offset in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, 1, wbits=31) for chunk in chunks)


def write_gzip_members(members_df: DataFrame, directory: str, extension: str) -> None:
    """Write the ``member`` column (from ``gzip_record``) to a new directory, a file per partition.

    Spark's text writer appends a separator to every row. Each member's trailing zero byte is
    stripped and written back as that separator, so the file contains exactly the members.
    """
    trimmed_df = members_df.selectExpr(
        "string(substring(member, 1, length(member) - 1))"
    )
    trimmed_df.write.text(directory, compression="none", lineSep="\0")
    output_dir = Files(members_df.sparkSession, directory)
    for name in output_dir.names("part-*.txt"):
        output_dir.rename(name, f"{name.removesuffix('.txt')}.{extension}.gz")


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header (including the blank line) and its payload.

    Non-HTTP data is returned with an empty header.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes, sized by bytes instead of row count."""
    buffered, size = [], 0
    for row in rows:
        buffered.append(row)
        size += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in row
        )
        if size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered)), schema=schema)
            buffered, size = [], 0
    if buffered:
        yield pa.record_batch(list(zip(*buffered)), schema=schema)
