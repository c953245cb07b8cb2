"""Feature extraction for the two views used by the quality classifiers.

The content view uses only the text: its characters, words, layout and redundancy. The metadata view
excludes the text and uses only other columns that describe the document, such as its source.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from market_signals.functions import quoted
from market_signals.llm.texts import drop_null_ids, coalesce_to_empty

METADATA_COLUMNS = ("source", "lang", "n_chars")

_BIGRAM_BUCKETS = 128
_TAG_BUCKETS = 64

# Measure lexical diversity per passage of this many words, so long texts do not appear repetitive.
_PASSAGE_WORDS = 100

# L2 penalty for each feature of each view. Most hashed byte bigrams carry no quality signal, so
# they are regularised far more strongly than the text statistics that precede them.
VIEW_PENALTIES = {
    "content": np.repeat([1.0, 100.0], [16, _BIGRAM_BUCKETS]),
    "metadata": np.full(_TAG_BUCKETS, 10.0),
}

# Byte masks for uppercase letters, lowercase letters, digits, punctuation and other symbols.
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(members))
        for members in (
            b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            b"abcdefghijklmnopqrstuvwxyz",
            b"0123456789",
            b".,;:?'\"",
            b"!#$%&()*+-/<=>@[\\]^_`{|}~",
        )
    ],
    np.float64,
)


def extract_view_features(
    documents: DataFrame, metadata_cols: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return ``doc_id``, ``is_blank`` and each view's features, packed as float16 bytes.

    Each column in ``metadata_cols`` yields one tag: the sign and order of magnitude of a number, or
    any other value as a string. Nulls and missing columns yield none. Invalid UTF-8 is accepted.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch["tags"].to_pylist())
            views = [_encode_views(text.as_py(), tags) for text, tags in rows]
            columns = [batch["doc_id"], *map(pa.array, zip(*views))]
            yield pa.record_batch(columns, ["doc_id", "is_blank", *VIEW_PENALTIES])

    tags = []
    for name in (name for name in metadata_cols if name in documents.columns):
        value = F.col(quoted(name))
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log1p(F.abs(value.cast("double"))))
        tags.append(F.concat(F.lit(f"{name}="), value.cast("string")).cast("binary"))
    inputs = drop_null_ids(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        coalesce_to_empty("text").cast("binary").alias("text"),
        F.array(*tags).cast("ARRAY<BINARY>").alias("tags"),
    )
    schema = "doc_id BIGINT, is_blank BOOLEAN, content BINARY, metadata BINARY"
    return inputs.mapInArrow(featurize_batches, schema)


def unpack_features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Decode a view's features into a matrix with one row per document."""
    values = np.frombuffer(b"".join(rows[view].to_pylist()), np.float16)
    return values.reshape(-1, len(VIEW_PENALTIES[view]))


def _encode_views(
    text: bytes, tags: Iterable[bytes | None]
) -> tuple[bool, bytes, bytes]:
    words = text.lower().split()
    lines = text.split(b"\n")
    content = np.append(
        _layout_features(text, len(words), lines), _content_features(text, words, lines)
    )
    return (
        not words,
        np.float16(content).tobytes(),
        np.float16(_hash_tag_counts(tags)).tobytes(),
    )


def _content_features(
    text: bytes, words: list[bytes], lines: list[bytes]
) -> np.ndarray:
    """Return square roots of the repetition, character class and hashed byte bigram ratios."""
    n_words = max(len(words), 1)
    repetition = [
        sum(map(len, map(set, batched(words, _PASSAGE_WORDS)))) / n_words,
        (max(Counter(words).values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    data = np.frombuffer(text, np.uint8)
    class_counts = _BYTE_CLASSES @ np.bincount(data, minlength=256)
    bigram_counts = np.bincount(
        (data[:-1] * 37 + data[1:]) % _BIGRAM_BUCKETS, minlength=_BIGRAM_BUCKETS
    )
    return np.sqrt(
        np.append(
            repetition, np.append(class_counts, bigram_counts) / max(len(data), 1)
        )
    )


def _layout_features(text: bytes, n_words: int, lines: list[bytes]) -> list[float]:
    size = len(text) + 1
    compressed_size = len(zlib.compress(text, 1))
    stats = [
        size,
        len(lines),
        max(map(len, lines)),
        n_words / len(lines),
        size / (n_words + 1),
        size / compressed_size,
        lines.count(b"") / len(lines),
    ]
    return list(map(math.log1p, stats))


def _hash_tag_counts(tags: Iterable[bytes | None]) -> list[float]:
    buckets = [0.0] * _TAG_BUCKETS
    for tag in filter(None, tags):
        buckets[zlib.crc32(tag) % _TAG_BUCKETS] += 1
    return buckets
