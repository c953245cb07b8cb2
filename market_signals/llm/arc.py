"""Parse ARC files, the web archive format that preceded WARC.

A record consists of a header line followed by the number of bytes declared in that header. The
first record is the file descriptor. It specifies the format version, which determines the fields
of all subsequent headers.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import BinaryIO, NamedTuple

from market_signals.llm.archive_files import iter_valid_segments

# Header fields by ARC format version.
HEADER_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: (
        "URL",
        "IP-address",
        "Archive-date",
        "Content-type",
        "Result-code",
        "Checksum",
        "Location",
        "Offset",
        "Filename",
        "Archive-length",
    ),
}
FILEDESC_PREFIX = "filedesc:"

_DATE_PATTERN = re.compile(r"[0-9]{8}([0-9]{2})*")
_LENGTH_PATTERN = re.compile(r"[0-9]+")
_READ_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    """An ARC record, numbered from 0 within its file. May be truncated by corruption or EOF."""

    number: int
    url: str
    address: str
    captured_at: datetime
    content_type: str
    content: bytes
    is_truncated: bool


@dataclass
class ReadStats:
    """Per-file counts of records, truncated records, corrupt segments and unparseable lines."""

    n_records: int = 0
    truncated_records: int = 0
    damaged_stretches: int = 0
    stray_lines: int = 0


def read_records(
    content: bytes, path: str, stats: ReadStats | None = None
) -> Iterator[ArcRecord]:
    """Yield every record in a file, including the file descriptor, updating ``stats`` in place.

    Malformed header lines are skipped until the next valid header, and corrupt gzip members until
    the next valid member, so corruption only affects the records that it overlaps.
    """
    versions, stats = (2, 1), stats or ReadStats()
    is_gzipped = path.endswith(".gz") and not content.startswith(
        FILEDESC_PREFIX.encode()
    )
    for stream in iter_valid_segments(content, is_gzipped):
        stats.damaged_stretches += stream is None
        while stream and (line := stream.readline()):
            text = line.decode(errors="replace").strip()
            is_filedesc = text.startswith(FILEDESC_PREFIX)
            header = _parse_header(text, (2, 1) if is_filedesc else versions)
            if not header:
                stats.stray_lines += bool(text)
                continue
            *metadata, length = header
            payload = b"".join(_pieces(stream, length))
            if is_filedesc and payload[:2] in (b"1 ", b"2 "):
                versions = (int(payload[:1]),)
            yield ArcRecord(stats.n_records, *metadata, payload, len(payload) < length)
            stats.n_records += 1
            stats.truncated_records += len(payload) < length


def _pieces(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield up to ``length`` bytes in chunks, to avoid preallocating for a length far past EOF."""
    while chunk := stream.read(min(length, _READ_BYTES)):
        length -= len(chunk)
        yield chunk


def _parse_header(
    line: str, versions: tuple[int, ...]
) -> tuple[str, str, datetime, str, int] | None:
    """Parse a header line, splitting from the right because early crawlers left spaces in URLs."""
    for version in versions:
        field_names = HEADER_FIELDS[version]
        fields = dict(zip(field_names, line.rsplit(" ", len(field_names) - 1)))
        date = fields.get("Archive-date", "")
        length = fields.get("Archive-length", "")
        if not (_DATE_PATTERN.fullmatch(date) and _LENGTH_PATTERN.fullmatch(length)):
            continue
        try:
            captured_at = datetime.fromisoformat(f"{date[:8]}T{date[8:14]:0<6}Z")
        except ValueError:
            continue
        capture_info = fields["URL"], fields["IP-address"], captured_at
        return *capture_info, fields["Content-type"], int(Decimal(length))
    return None
