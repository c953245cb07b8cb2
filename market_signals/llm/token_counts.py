"""Count tokens exactly, while running the tokenizer's merges on only a small part of the text.

Text is split into pre-tokens. Tokens never cross a pre-token boundary, and most pre-tokens encode
to a single token. Vocabulary membership does not guarantee that, because the merge rules may never
produce the entry, so every entry is verified by encoding it on its own before the job starts. Tasks
count a verified pre-token as 1. They run the merges on the rest and cache the results, since
out-of-vocabulary words also tend to recur in a corpus.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from market_signals.llm.texts import select_id_and_text
from market_signals.session import SelfContainedBroadcast

CONTEXT_TOKENS = 4096

# Approximate amount of text a task processes at a time.
_CHUNK_BYTES = 1 << 21

# Per-task token count cache: maximum entries before it is cleared, and maximum pre-token length.
_REMEMBERED = 1 << 18
_MAX_CACHED_CHARS = 32

# A model file is a protobuf message, in which later fields override earlier ones. Appending this
# normaliser spec (field 3) disables the character map (2), dummy prefix (3) and space removal (4).
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")

_COUNT_COLUMNS = ("n_tokens", "n_shortcut")


class SentencePieceSplitter:
    """Pre-tokenizer for SentencePiece models with byte fallback, which have none built in.

    Every merge produces a vocabulary piece, so two characters are never merged if the byte pair at
    their boundary appears in no piece. The normalised text can be split at any such boundary.
    """

    def __init__(self, model: bytes):
        self._normaliser = SentencePieceProcessor(model_proto=model)
        self._merger = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        if not self._merger.is_byte(self._merger.piece_to_id("<0x00>")):
            raise ValueError(
                "Without byte fallback, one unknown token can reach across any cut"
            )
        # 0xFF never occurs in UTF-8, so byte pairs that include the separator are harmless.
        pieces = np.frombuffer(b"\xff".join(map(str.encode, self.strings())), np.uint8)
        is_char_boundary = np.arange(1 << 16) & 0xC0 != 0x80
        self._is_cut = is_char_boundary & (
            np.bincount(_encode_byte_pairs(pieces), minlength=1 << 16) == 0
        )

    def strings(self) -> list[str]:
        return self._merger.id_to_piece(list(range(self._merger.vocab_size())))

    def merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        return (
            list(map(len, self._merger.encode(pre_tokens, num_threads=1)))
            if pre_tokens
            else []
        )

    def split(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield ``(text_indices, pre_tokens)`` per chunk, with one text index per pre-token."""
        normalised = [self._normaliser.normalize(text).encode() for text in texts]
        ends = np.cumsum(list(map(len, normalised)))
        buffer = pa.py_buffer(b"".join([*normalised, b"\0"]))
        data = np.frombuffer(buffer, np.uint8)
        last_offset = 0
        for start in range(0, ends[-1], _CHUNK_BYTES):
            split_after = self._is_cut[
                _encode_byte_pairs(data[start : start + _CHUNK_BYTES + 1])
            ]
            split_after[
                ends[(ends > start) & (ends <= start + _CHUNK_BYTES)] - start - 1
            ] = True
            offsets = np.append(last_offset, np.flatnonzero(split_after) + start + 1)
            pre_tokens = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), buffer
            )
            counts_per_text = np.diff(
                np.searchsorted(offsets[1:], ends, side="right"), prepend=0
            )
            yield np.repeat(np.arange(len(texts)), counts_per_text), pre_tokens
            last_offset = offsets[-1]


class HuggingFaceSplitter:
    """Splits text with the normaliser and pre-tokenizer defined in a ``tokenizers`` file."""

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = {*added_tokens, *map(self._normalised, added_tokens)}

    def strings(self) -> list[str]:
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        return sorted(
            {entry.removesuffix(word_suffix) for entry in self._tokenizer.get_vocab()}
        )

    def merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, map(self._tokenizer.model.tokenize, pre_tokens)))

    def split(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield ``(text_indices, pre_tokens)``, with one text index per pre-token."""
        pre_token_lists = pa.array(
            map(self._pre_tokens, texts), pa.large_list(pa.large_string())
        )
        yield pc.list_parent_indices(
            pre_token_lists
        ).to_numpy(), pre_token_lists.flatten()

    def _pre_tokens(self, text: str) -> list[str | None]:
        """Return the text's pre-tokens, or one ``None`` per token if it contains special tokens.

        Special tokens follow rules internal to the library, so such texts are encoded in full.
        """
        normalised = self._normalised(text)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if any(special in text or special in normalised for special in self._special):
            return [None] * len(self._tokenizer.encode(text, add_special_tokens=False))
        if pre_tokenizer is None:
            return [normalised]
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def _normalised(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)


_SPLITTERS_BY_EXTENSION = {
    ".model": SentencePieceSplitter,
    ".json": HuggingFaceSplitter,
}


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer and the vocabulary entries verified to encode as a single token."""

    suffix: str
    model: bytes
    whole_tokens: pa.Array

    @classmethod
    def prove(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``.model`` or ``.json`` tokenizer and find its single-token entries.

        ``folder`` defaults to $TOKENIZER_DIR.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _SPLITTERS_BY_EXTENSION:
            raise ValueError(
                f"{name} is none of the tokenizer formats {list(_SPLITTERS_BY_EXTENSION)}"
            )
        model = path.read_bytes()
        splitter = _SPLITTERS_BY_EXTENSION[path.suffix](model)
        entries = splitter.strings()
        single_tokens = [
            entry
            for entry, n in zip(entries, splitter.merged_lengths(entries))
            if n == 1
        ]
        return cls(path.suffix, model, pa.array(single_tokens, pa.large_string()))


class TokenCounter:
    """Counts tokens within a single task, caching merge results."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = _SPLITTERS_BY_EXTENSION[vocabulary.suffix](vocabulary.model)
        self._whole_tokens = vocabulary.whole_tokens
        self._remembered: dict[str, int] = {}

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return per-text counts of all tokens (row 0) and those that needed no merging (row 1)."""
        counts = np.zeros((len(_COUNT_COLUMNS), len(texts)), np.int64)
        for text_indices, pre_tokens in self._splitter.split(texts):
            encoded = pre_tokens.dictionary_encode(null_encoding="encode")
            distinct = encoded.dictionary
            codes = encoded.indices.to_numpy()
            is_single_token = np.array(pc.is_in(distinct, self._whole_tokens))
            needs_merging = ~is_single_token & np.array(distinct.is_valid())
            lengths = np.ones(len(distinct), np.int64)
            to_merge = distinct.filter(needs_merging).to_pylist()
            lengths[needs_merging] = self._merged_lengths(to_merge)
            for totals, counts_by_code in zip(
                counts, (lengths, is_single_token.astype(np.int64))
            ):
                np.add.at(totals, text_indices, counts_by_code[codes])
        return counts

    def _merged_lengths(self, pre_tokens: list[str]) -> np.ndarray:
        if len(self._remembered) >= _REMEMBERED:
            self._remembered.clear()
        lengths = np.fromiter(
            map(self._remembered.get, pre_tokens, repeat(-1)), np.int64
        )
        cache_misses = list(compress(pre_tokens, (lengths < 0).tolist()))
        lengths[lengths < 0] = new_lengths = self._splitter.merged_lengths(cache_misses)
        self._remembered |= {
            k: n
            for k, n in zip(cache_misses, new_lengths)
            if len(k) <= _MAX_CACHED_CHARS
        }
        return lengths


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``n_shortcut`` per row.

    Counts match the tokenizer library's for the full text, without truncation or added special
    tokens. ``n_shortcut`` is the number of tokens counted without merging. Null text has zero
    tokens, and invalid UTF-8 bytes count as replacement characters. Duplicate rows are counted
    separately. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input
    returns no rows. There is no shuffle, and only the vocabulary is broadcast.
    """
    fetch_vocabulary = SelfContainedBroadcast(
        documents.sparkSession, vocabulary
    ).fetcher()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(fetch_vocabulary())
        for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
            counts = counter.count(chunk["text"].to_pylist())
            yield pa.record_batch(
                [*chunk.columns[:2], *counts], ["doc_id", "n_bytes", *_COUNT_COLUMNS]
            )

    texts = select_id_and_text(documents).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.make_valid_utf8("text").alias("text"),
    )
    token_counts = texts.mapInArrow(
        count_partition, "doc_id LONG, n_bytes LONG, n_tokens LONG, n_shortcut LONG"
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_shortcut"
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // _CHUNK_BYTES
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]
