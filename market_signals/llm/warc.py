"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC archives.

Conversion reads each ARC file twice. The first pass extracts capture metadata and payload digests,
from which Spark selects one response per digest. The second pass writes the records, storing the
duplicates as revisits. Only the metadata is grouped: each second-pass task receives a path and its
revisits, and reads the file directly.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import astuple, fields
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_signals.llm import arc
from market_signals.llm.archive_files import (
    read_archive_files,
    ddl_to_arrow_schema,
    read_file_bytes,
    gzip_record,
    rows_to_batches,
    open_archive,
    iter_batch_rows,
    split_http_response,
    is_executor_readable,
    write_gzip_members,
)
from market_signals.llm.joins import join_side, skew_safe_join, with_group_summary
from market_signals.session import materialize

# WARC 1.1 profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = f"""path STRING, number BIGINT, record_id STRING, url STRING, captured_at TIMESTAMP,
    http_head STRING, payload_digest STRING, payload_bytes BIGINT,
    tally STRUCT<{", ".join(f"{field.name}: BIGINT" for field in fields(arc.ReadStats))}>"""
_RECORD_SCHEMA = """path STRING, record_id STRING, record_type STRING, url STRING, captured_at STRING,
    refers_to STRING, http_head STRING, payload_digest STRING, payload_bytes BIGINT,
    is_intact BOOLEAN, payload BINARY"""
_BYTES_PER_TASK = 128 << 20
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    preference: Column | None = None,
) -> DataFrame:
    """Convert all ARC files in ``arc_folder`` to gzipped WARC files in a new ``warc_folder``.

    File descriptions become ``warcinfo`` records, HTTP captures ``response``, and anything else
    ``resource``. HTTP captures with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the one with the highest ``preference`` is the response and the rest become
    ``revisit`` records. ``preference`` may reference ``url``, ``captured_at`` and ``http_head``,
    and favours the earliest capture by default. Ties, such as duplicate records, go to the last by
    file and position.

    Empty payloads are deduplicated like any others. A record cut off by the end of its file is
    marked as truncated and excluded from deduplication. Record IDs are derived from file and
    position, so they are stable across runs. A folder with no archives produces no records. A
    payload may be as large as its file, which is loaded into memory and limited to 2 GB.

    Corruption affects only the records it overlaps. Returns record counts and corruption statistics
    per ``path``. If executors cannot read the storage directly, Spark joins the file contents to
    their revisits, which shuffles the files when the revisits are too large to broadcast.
    """
    capture_schema = ddl_to_arrow_schema(_CAPTURE_SCHEMA)
    member_schema = ddl_to_arrow_schema("member BINARY")

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                row
                for file in iter_batch_rows(batches)
                for row in _extract_captures(*file)
            ),
            capture_schema,
        )

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for file in iter_batch_rows(batches)
            for record in _convert_arc_file(*file)
        )
        return rows_to_batches(
            ((gzip_record(record),) for record in records), member_schema
        )

    files = read_archive_files(spark, arc_folder, "arc")
    preference = -F.unix_seconds("captured_at") if preference is None else preference
    captures = files.select("path", "content").mapInArrow(
        list_captures, _CAPTURE_SCHEMA
    )
    capture_index = materialize(
        captures.withColumn("preference", preference).drop("http_head"), "arc"
    )
    file_stats = capture_index.filter("tally IS NOT NULL").select("path", "tally.*")
    dedup_candidates = capture_index.filter(
        F.col("payload_bytes") >= min_revisit_bytes
    ).drop("tally")
    rank_key = F.struct(
        "preference", "path", "number", "record_id", "url", "captured_at"
    )
    ranked = with_group_summary(
        dedup_candidates, "payload_digest", "record_id", rank_key
    )
    revisit = F.struct(
        "number",
        *(f"group_best.{name}" for name in ("record_id", "url", "captured_at")),
    )
    revisits = (
        ranked.filter("record_id != group_best.record_id")
        .groupBy("path")
        .agg(F.collect_list(revisit).alias("revisits"))
    )
    if is_executor_readable(files):
        n_files, n_bytes = files.selectExpr("count(*)", "nvl(sum(length), 0)").first()
        n_partitions = min(
            n_files,
            max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK),
        )
        files_to_convert = (
            file_stats.select("path")
            .join(revisits, "path", "left")
            .repartition(max(1, n_partitions))
        )
    else:
        joined = files.join(join_side(revisits), "path", "left")
        files_to_convert = joined.select("path", "revisits", "content")
    write_gzip_members(
        files_to_convert.mapInArrow(convert_partition, "member BINARY"),
        warc_folder,
        "warc",
    )
    return file_stats


def read_warc(
    spark: SparkSession, folder: str, include_payloads: bool = True
) -> DataFrame:
    """Read a folder of WARC files into one row per record, with its main headers and payload.

    ``payload_digest`` is computed from the payload, except for revisits, which use the declared
    digest. ``is_intact`` is true if the block matches its declared length and SHA-1 digests. If
    ``include_payloads`` is false, ``payload`` is null, which avoids transferring it. A file that is
    not in WARC format raises an error.
    """
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _record_to_row(path, headers, block, include_payloads)
            for path, content in iter_batch_rows(batches)
            for headers, block in _read_records(open_archive(content), path)
        )
        return rows_to_batches(rows, schema)

    files = read_archive_files(spark, folder, "warc").select("path", "content")
    records = files.mapInArrow(parse_partition, _RECORD_SCHEMA)
    return records.withColumn("captured_at", F.try_to_timestamp("captured_at"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null."""
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    return skew_safe_join(records, originals, "refers_to", "record_id", "left")


def build_payload_report(records: DataFrame, page_id: Column) -> DataFrame:
    """Report the payload size, unprefixed digest and record type of each ``read_warc`` capture.

    For a revisit, the size is that of the original payload and ``refers_to`` is the ``page_id`` of
    the original record. Other columns are ignored.
    """
    required_cols = (
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "is_intact",
    )
    captures = records.filter("record_type != 'warcinfo'").select(
        page_id.alias("page_id"), *required_cols
    )
    return resolve_revisits(
        materialize(captures, "records"), "page_id", "payload_bytes"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "is_intact",
    )


def _extract_captures(path: str, content: bytes) -> Iterator[tuple]:
    """Yield one row per complete HTTP capture, then a final row with only the file's read stats."""
    stats = arc.ReadStats()
    for record in arc.read_records(content, path, stats):
        http_head, payload = split_http_response(record.content)
        if http_head and not record.is_truncated:
            metadata = (
                path,
                record.number,
                _make_record_id(path, record),
                record.url,
                record.captured_at,
            )
            yield *metadata, http_head.decode("latin-1"), _sha1_digest(payload), len(
                payload
            ), None
    yield path, *[None] * 7, astuple(stats)


def _convert_arc_file(
    path: str, revisits: list[dict] | None, content: bytes | None = None
) -> Iterator[bytes]:
    originals = {revisit["number"]: revisit for revisit in revisits or []}
    warcinfo_id = None
    for record in arc.read_records(
        read_file_bytes(path) if content is None else content, path
    ):
        record_id = _make_record_id(path, record)
        headers = {
            "WARC-Record-ID": record_id,
            "WARC-Date": _format_warc_date(record.captured_at),
        }
        if record.url.startswith(arc.FILEDESC_PREFIX):
            warcinfo_id = record_id
            type_headers = {
                "WARC-Type": "warcinfo",
                "Content-Type": "application/warc-fields",
            }
            block = _encode_fields(
                {
                    "format": "WARC File Format 1.1",
                    "description": _escape_uri(record.url),
                }
            )
        else:
            headers["WARC-Warcinfo-ID"] = warcinfo_id
            type_headers, block = _build_capture_record(
                record, originals.get(record.number)
            )
        block_headers = {
            "WARC-Block-Digest": _sha1_digest(block),
            "Content-Length": len(block),
        }
        yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
            _encode_fields(headers | type_headers | block_headers),
            block,
        )


def _build_capture_record(
    record: arc.ArcRecord, original: Mapping | None
) -> tuple[dict, bytes]:
    """Return a capture's type-specific WARC headers and its content block."""
    http_head, payload = split_http_response(record.content)
    headers = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Target-URI": _escape_uri(record.url),
        "WARC-IP-Address": (
            None if record.address in ("", "-", "0") else _escape_uri(record.address)
        ),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            "application/http;msgtype=response"
            if http_head
            else _escape_uri(record.content_type)
        ),
    }
    if not original:
        return headers, record.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
    }
    return headers | revisit_headers, http_head


def _read_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {line[:40]!r} where a WARC record should begin"
            )
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip(" \t")
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _record_to_row(
    path: str, headers: dict[str, str], block: bytes, include_payloads: bool
) -> tuple:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    is_revisit = headers.get("warc-type") == "revisit"
    digest = headers.get("warc-payload-digest") if is_revisit else _sha1_digest(payload)
    actual_digests = {
        "warc-block-digest": _sha1_digest(block),
        "warc-payload-digest": digest,
    }
    is_intact = str(len(block)) == headers.get("content-length") and all(
        headers[name] == value
        for name, value in actual_digests.items()
        if headers.get(name, "").startswith("sha1:")
    )
    header_names = (
        "warc-record-id",
        "warc-type",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    payload_fields = (
        digest,
        len(payload),
        is_intact,
        payload if include_payloads else None,
    )
    return (
        path,
        *map(headers.get, header_names),
        http_head.decode("latin-1"),
        *payload_fields,
    )


def _encode_fields(values: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in values.items() if value is not None
    )
    return "".join(lines).encode()


def _make_record_id(path: str, record: arc.ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.number}').urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _escape_uri(url: str) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"
