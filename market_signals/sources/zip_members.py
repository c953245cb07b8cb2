"""Read ZIP archives as one row per member, so that an archive can be processed in parallel.

The central directory at the end of an archive records each member's location. One task reads only
the directory and emits a row per member with its byte range. Any task can then read and decompress
that range independently.
"""

import io
import lzma
import math
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlsplit
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions that reading a corrupt archive can raise.
CORRUPT_ZIP_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# URI schemes for which tasks can read a byte range of a file.
RANGE_READ_SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")

# Target number of compressed bytes per task.
_TASK_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20

# A row with a ``fault`` reports an archive-level error. Other rows describe a member, stored either
# at ``offset`` in the file at ``path`` or inline in ``content``.
_MEMBER_SCHEMA = """fault STRING, member STRING, member_no INT, is_superseded BOOLEAN, method INT,
    crc BIGINT, packed_size BIGINT, size BIGINT, offset BIGINT, length BIGINT, path STRING,
    content BINARY"""

# Local file header fields used here: signature, flags, file name length and extra field length.
_HEADER, _HEADER_BYTES = "<4s2xH18xHH", 30
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_TAIL_BYTES = 1 << 17


class StorageReadError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task is retried."""


def read_zip_files(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """Return one row per ZIP file under ``path``, using the file path as its ID and sort key.

    For ``RANGE_READ_SCHEMES``, rows only reference the files, so there is no size limit. For other
    schemes, Spark loads each file in full, which limits it to 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
    )
    first_file = files.select("path").first()
    if first_file and urlsplit(first_file.path).scheme in RANGE_READ_SCHEMES:
        return files.selectExpr("path AS archive_id", "path AS zip_path", "length")
    return files.selectExpr("path AS archive_id", "content AS zip_bytes")


def list_archive_members(archives: DataFrame) -> DataFrame:
    """Return one row per archive member, distributed evenly across partitions.

    ``archives`` must have ``archive_id`` and either ``zip_bytes`` or ``zip_path`` and ``length``.
    A missing or corrupt archive yields a single row with ``fault`` set. ``member_no`` orders an
    archive's members by name. For duplicate names, all but the last central directory entry are
    marked as superseded.
    """
    schema = schema_with_archive_id(archives, _MEMBER_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    has_zip_path = "zip_path" in archives.columns

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"archive_id": archive_id.as_py(), **member}
            for batch in batches
            for archive_id, source in zip(*batch.columns)
            for member in _iter_member_metadata(source.as_py())
        )
        return _iter_record_batches(rows, arrow_schema)

    sources = archives.select("archive_id", "zip_path" if has_zip_path else "zip_bytes")
    members = sources.mapInArrow(list_members, schema)
    if not has_zip_path:
        return members.hint("rebalance")
    [total_bytes] = archives.selectExpr("coalesce(sum(length), 0)").first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    return members.repartition(max(parallelism, math.ceil(total_bytes / _TASK_BYTES)))


def schema_with_archive_id(archives: DataFrame, columns_ddl: str) -> StructType:
    """Build a nullable schema of the input's ``archive_id`` field followed by ``columns_ddl``."""
    return StructType(
        [archives.schema["archive_id"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()


@contextmanager
def inflated(member: Mapping) -> Iterator[BinaryIO]:
    """Open a member as a decompressed stream. The CRC is verified once it is fully read."""
    source = member["path"] or member["content"]
    with _open_archive(source) as stream:
        stream.seek(member["offset"] if member["path"] else 0)
        header = stream.read(_HEADER_BYTES)
        signature, flags, name_length, extra_length = struct.unpack(_HEADER, header)
        name = stream.read(name_length).decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        end = (
            _HEADER_BYTES
            + name_length
            + len(stream.read(extra_length))
            + member["packed_size"]
        )
        matches_directory = name == member["member"] and end <= member["length"]
        if signature != b"PK\x03\x04" or flags & _ENCRYPTED or not matches_directory:
            raise BadZipFile(
                f"The header of {member['member']} disagrees with the directory"
            )
        entry = ZipInfo(name)
        entry.compress_type, entry.CRC = member["method"], member["crc"]
        entry.compress_size, entry.file_size = member["packed_size"], member["size"]
        yield ZipExtFile(stream, "r", entry)


def _iter_member_metadata(source: str | bytes | None) -> Iterator[dict]:
    if source is None:
        yield {"fault": "missing"}
        return
    try:
        with _open_archive(source) as stream:
            archive = ZipFile(stream)
            entries = sorted(archive.infolist(), key=lambda entry: entry.orig_filename)
            offsets = sorted({entry.header_offset for entry in entries})
            if not len(entries) == len(offsets) == _read_declared_entry_count(stream):
                raise BadZipFile("The directory hides or repeats members")
            if not all(0 <= start < archive.start_dir for start in offsets):
                raise BadZipFile("The directory points outside the archive")
    except CORRUPT_ZIP_ERRORS:
        yield {"fault": "damaged"}
        return
    if not entries:
        yield {}
    end_offsets = dict(zip(offsets, [*offsets[1:], archive.start_dir]))
    last_entry_by_name = {entry.orig_filename: entry for entry in entries}
    for member_no, entry in enumerate(entries):
        start, end = entry.header_offset, end_offsets[entry.header_offset]
        yield {
            "member": entry.orig_filename,
            "member_no": member_no,
            "is_superseded": entry is not last_entry_by_name[entry.orig_filename],
            "method": entry.compress_type,
            "crc": entry.CRC,
            "packed_size": min(entry.compress_size, sys.maxsize),
            "size": min(entry.file_size, sys.maxsize),
            "offset": start,
            "length": end - start,
            **(
                {"path": source}
                if isinstance(source, str)
                else {"content": source[start:end]}
            ),
        }


def _read_declared_entry_count(stream: BinaryIO) -> int:
    """Read the entry count from the end of central directory record, or its ZIP64 equivalent.

    Used to detect entries missing from a corrupt central directory.
    """
    stream.seek(max(0, stream.seek(0, io.SEEK_END) - _MAX_TAIL_BYTES))
    tail = stream.read()
    [count] = struct.unpack_from("<H", tail, tail.rindex(b"PK\x05\x06") + 10)
    if count == 0xFFFF and (zip64_offset := tail.rfind(b"PK\x06\x06")) >= 0:
        [count] = struct.unpack_from("<Q", tail, zip64_offset + 32)
    return count


def _open_archive(source: str | bytes) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    return io.BufferedReader(_StorageFile(source), 1 << 18)


class _StorageFile(io.RawIOBase):
    """A seekable file on shared storage.

    I/O failures raise ``StorageReadError`` so that they are not mistaken for corrupt content.
    """

    def __init__(self, path: str):
        self._file, self._position = None, 0
        with _wrap_storage_errors():
            filesystem, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
            self._file = filesystem.open_input_file(fs_path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("There is nothing before the start of a file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors():
            content = self._file.read_at(len(buffer), min(self._position, self._size))
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        if self._file:
            self._file.close()
        super().close()


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageReadError(str(error)) from error


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sys.getsizeof(row) + len(row.get("content", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
