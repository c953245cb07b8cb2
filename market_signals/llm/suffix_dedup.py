"""Deduplicate passages across documents using a distributed suffix array.

The suffix array is partitioned into buckets by signature: the minimum n-gram hash (minimizer)
within a suffix's first ``min_bytes`` bytes. Suffixes that share that prefix have the same signature
and land in the same bucket, which is then ordered by deep-shallow sorting. Adjacent suffixes
usually share a signature, so they are shuffled together as a single run of text.

Documents are shuffled once, into blocks of a few megabytes, and each block is read in three passes:

1. Send signature counts to the buckets to find the signatures that repeat in the corpus.
2. Send the runs with those signatures. The buckets sort the suffixes and flag those whose prefix
   occurs in an earlier document.
3. Remove the flagged prefixes from the block's texts.

Each block deduplicates its runs before sending them, so exact copies do not skew a bucket. Runs
with a hot signature, such as a common phrase in many different contexts, are split into single
suffixes, each partitioned by a hash of its own prefix.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.llm.deep_shallow import (
    WORD_BYTES,
    SuffixArray,
    group_start_mask,
    non_singleton_mask,
    as_uint64_windows,
)
from market_signals.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Network,
    decode_replies,
    split_to_bytes,
)
from market_signals.llm.texts import select_id_and_text

MIN_MATCH_BYTES = 50
BLOCK_BYTES = 4 << 20
HOT_KEY_THRESHOLD = 20_000

# Maximum suffixes per run, so that one flag per suffix fits in a 32-bit mask.
_SUFFIXES_PER_RUN = 31

# Compute signatures in slices of this size so the working set stays in the CPU cache.
_SLICE_BYTES = 1 << 15

_MIN_BLOCKS = 16
_UNIQUE, _REPEATED, _CROWDED = range(3)
_KEY_COUNT_DTYPE = np.dtype([("key", np.uint64), ("runs", np.uint32)])
_RESULT_SCHEMA = """doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT,
    spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"""


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = HOT_KEY_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a lower ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    half-open byte ranges, and the ``kept`` bytes, in which a removal may have split a multi-byte
    character. Matches are found in the original input and never cross document boundaries. Null,
    empty and shorter texts have nothing removed, and rows with the same ``doc_id`` are not
    deduplicated against each other. Rows with a null ``doc_id`` are dropped, other columns are
    ignored, and empty input returns no rows.

    ``block_bytes`` and ``crowded_runs`` (the hot key threshold) bound memory per task, and
    ``fan_out`` bounds the rows each block emits. With more than ``fan_out`` blocks, runs are routed
    in multiple hops, adding one shuffle for each further factor of ``fan_out``. None of these three
    settings affects the result.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    texts = select_id_and_text(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + WORD_BYTES)).first()[0] or 0
    network = Network.of(
        max(_MIN_BLOCKS, math.ceil(total_bytes / block_bytes)), fan_out
    )
    layout = _PartitionLayout(min_bytes, network)
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(network.size))
    blocks = network.by_station(texts.withColumn("home", block_id), "home")

    def emit_key_counts(rows):
        return _TextBlock(rows, layout).tallies()

    def classify_signatures(key_counts):
        key_indices = np.unique(key_counts["key"], return_inverse=True)[1]
        run_counts = np.bincount(key_indices, key_counts["runs"])[key_indices]
        return np.select(
            [run_counts == 1, run_counts <= crowded_runs],
            [_UNIQUE, _REPEATED],
            _CROWDED,
        )

    def emit_runs(rows, key_states):
        return _RunRequest(_TextBlock(rows, layout), key_states).mail()

    def flag_bucket_duplicates(runs):
        return _flag_duplicate_suffixes(runs, min_bytes)

    def remove_duplicates(rows, replies):
        block = _TextBlock(rows, layout)
        request = _RunRequest(block, replies.filter(~pc.field("is_verdict")))
        return block.without(request.repeats(replies.filter(pc.field("is_verdict"))))

    key_counts = blocks.applyInArrow(emit_key_counts, MESSAGE_SCHEMA)
    key_states = network.ask(
        key_counts, classify_signatures, _KEY_COUNT_DTYPE, np.uint8
    )
    runs = blocks.cogroup(network.by_station(key_states, "sender")).applyInArrow(
        emit_runs, MESSAGE_SCHEMA
    )
    duplicate_masks = network.ask(runs, flag_bucket_duplicates, layout.run, np.uint32)
    replies = key_states.withColumn("is_verdict", F.lit(False)).unionByName(
        duplicate_masks.withColumn("is_verdict", F.lit(True))
    )
    return blocks.cogroup(network.by_station(replies, "sender")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning and run format shared by all tasks. The bucket count equals the block count."""

    min_bytes: int
    network: Network

    @property
    def width(self) -> int:
        """Width of a run's zero-padded text, whose last byte stores the suffix count."""
        return self.min_bytes + _SUFFIXES_PER_RUN

    @cached_property
    def run(self) -> np.dtype:
        return np.dtype(
            [("text", np.uint8, self.width), ("key", np.uint64), ("doc_id", np.int64)]
        )

    def signatures(self, data: np.ndarray) -> np.ndarray:
        """Compute the signature of every suffix of ``data`` with at least ``min_bytes`` bytes."""
        ngram_bytes = WORD_BYTES * max(1, self.min_bytes // (2 * WORD_BYTES))
        words = as_uint64_windows(data).astype(np.uint64)
        n_ngrams = len(data) - ngram_bytes + 1
        hashes = np.zeros(n_ngrams, np.uint64)
        for offset in range(0, ngram_bytes, WORD_BYTES):
            hashes = _mix_hash(hashes ^ words[offset : offset + n_ngrams])
        window = 1
        target_window = self.min_bytes - ngram_bytes + 1
        while window < target_window:
            step = min(window, target_window - window)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window = window + step
        return hashes

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket ID in the high 32 bits and a fingerprint in the low 32."""
        mixed = _mix_hash(hashes)
        return ((mixed >> 32) % self.network.size << 32) | (mixed & 0xFFFFFFFF)

    def runs(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Build runs of ``sizes`` suffixes at ``starts``, leaving ``key`` and ``doc_id`` unset."""
        runs = np.zeros(len(starts), self.run)
        if len(runs):
            text_mask = np.arange(self.width) < sizes[:, None] + self.min_bytes - 1
            runs["text"] = sliding_window_view(data, self.width)[starts] * text_mask
            runs["text"][:, -1] = sizes
        return runs


class _TextBlock:
    """A block's concatenated texts and their runs, in the same deterministic order on each pass."""

    def __init__(self, rows: pa.Table, layout: _PartitionLayout):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = rows["text"].to_pylist()
        self.layout = layout
        self.number = rows["home"][0].as_py()
        self.ids = rows["doc_id"].to_numpy()
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join([*texts, bytes(layout.width)]), np.uint8)
        self.starts, self.sizes, self.keys = self._find_runs()

    def _find_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total_bytes = self.bounds[-1]
        min_bytes = self.layout.min_bytes
        tail_starts = np.maximum(self.bounds[:-1], self.bounds[1:] - min_bytes + 1)
        is_run_start = np.zeros(total_bytes + 1, bool)
        is_run_start[self.bounds] = is_run_start[tail_starts] = True
        signatures = [np.zeros(0, np.uint64)]
        for slice_start in range(0, total_bytes, _SLICE_BYTES):
            slice_end = min(slice_start + _SLICE_BYTES, total_bytes)
            slice_signatures = self.layout.signatures(
                self.data[slice_start : slice_end + min_bytes]
            )
            is_run_start[slice_start + 1 : slice_end + 1] |= (
                slice_signatures[1:] != slice_signatures[:-1]
            )
            signatures.append(
                slice_signatures[np.flatnonzero(is_run_start[slice_start:slice_end])]
            )
        run_bounds = np.flatnonzero(is_run_start)
        starts = run_bounds[:-1]
        sizes = np.diff(run_bounds)
        sizes[starts >= tail_starts[self.row_at(starts)]] = 0
        run_indices, chunk_indices = _expand_counts(-(-sizes // _SUFFIXES_PER_RUN))
        offsets = chunk_indices * _SUFFIXES_PER_RUN
        keys = self.layout.keys(np.concatenate(signatures)[run_indices])
        return (
            starts[run_indices] + offsets,
            np.minimum(sizes[run_indices] - offsets, _SUFFIXES_PER_RUN),
            keys,
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def tallies(self) -> pa.Table:
        keys, counts = np.unique(self.keys, return_counts=True)
        return self.mail(np.rec.fromarrays([keys, counts], dtype=_KEY_COUNT_DTYPE))

    def mail(self, items: np.ndarray) -> pa.Table:
        return self.layout.network.post(self.number, items)

    def without(self, positions: np.ndarray) -> pa.Table:
        """Remove the duplicates starting at the sorted ``positions`` and return the result rows."""
        min_bytes = self.layout.min_bytes
        rows = self.row_at(positions)
        is_span_start = group_start_mask(rows)
        is_span_start[1:] |= np.diff(positions) > min_bytes
        starts = positions[is_span_start]
        ends = positions[np.roll(is_span_start, -1)] + min_bytes
        rows = rows[is_span_start]
        span_offsets = np.searchsorted(rows, np.arange(len(self.bounds))).astype(
            np.int32
        )
        cumulative_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
        kept_ranges = zip([0, *ends], [*starts, self.bounds[-1]])
        kept_bytes = np.concatenate(
            [self.data[start:end] for start, end in kept_ranges]
        )
        doc_starts = self.bounds[rows]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "n_bytes": np.diff(self.bounds),
                "n_removed": np.diff(cumulative_removed),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.array(
                    split_to_bytes(kept_bytes, self.bounds - cumulative_removed),
                    pa.binary(),
                ),
            }
        )


class _DistinctRuns:
    """Deduplicated, sorted runs, each assigned the lowest ``doc_id`` that contains it."""

    def __init__(self, runs: np.ndarray):
        starts = np.arange(len(runs)) * runs.itemsize
        suffix_array = SuffixArray(
            runs.view(np.uint8), starts, runs["key"], runs["text"].shape[1]
        )
        self.runs = runs[suffix_array.order[suffix_array.differs]]
        self.runs["doc_id"] = suffix_array.least(runs["doc_id"])
        self._ranks = suffix_array.ranks()
        is_duplicate = runs["doc_id"] > self.runs["doc_id"][self._ranks]
        self._known = (((1 << _run_sizes(runs)) - 1) * is_duplicate).astype(np.uint32)

    def spread(self, duplicate_masks: np.ndarray) -> np.ndarray:
        """Map distinct runs' masks back to all runs, fully flagging copies in later documents."""
        return duplicate_masks[self._ranks] | self._known


class _RunRequest:
    """Builds the runs a block sends to the buckets and maps the replies back to block positions."""

    def __init__(self, block: _TextBlock, replies: pa.Table):
        keys, key_indices = np.unique(block.keys, return_inverse=True)
        key_states = decode_replies(replies, np.uint8)
        is_candidate = key_states[key_indices] != _UNIQUE
        self._block = block
        self._starts = block.starts[is_candidate]
        runs = block.layout.runs(block.data, self._starts, block.sizes[is_candidate])
        runs["key"], runs["doc_id"] = (
            block.keys[is_candidate],
            block.ids[block.row_at(self._starts)],
        )
        self._whole = _DistinctRuns(runs)
        is_hot = key_states[np.searchsorted(keys, self._whole.runs["key"])] == _CROWDED
        self._sent = _DistinctRuns(self._taken_apart(self._whole.runs, is_hot))

    def _taken_apart(self, runs: np.ndarray, is_hot: np.ndarray) -> np.ndarray:
        layout = self._block.layout
        run_indices, self._shifts = _expand_counts(
            np.where(is_hot, _run_sizes(runs), 1)
        )
        subruns = runs[run_indices]
        is_split = is_hot[run_indices]
        starts = (run_indices * runs.itemsize + self._shifts)[is_split]
        data = np.pad(runs.view(np.uint8), (0, layout.width))
        texts = layout.runs(data, starts, np.ones(len(starts), np.int64))["text"]
        hashes = np.zeros(len(texts), np.uint64)
        for column in texts.T[: layout.min_bytes]:
            hashes = _mix_hash(hashes ^ column)
        subruns["text"][is_split], subruns["key"][is_split] = texts, layout.keys(hashes)
        return subruns

    def mail(self) -> pa.Table:
        return self._block.mail(self._sent.runs)

    def repeats(self, replies: pa.Table) -> np.ndarray:
        """Return the start positions of the block's substrings found in an earlier document."""
        subrun_masks = self._sent.spread(decode_replies(replies, np.uint32))
        merged_masks = np.bitwise_or.reduceat(
            subrun_masks << self._shifts, np.flatnonzero(self._shifts == 0)
        )
        duplicate_masks = self._whole.spread(merged_masks)
        is_duplicate = np.zeros(len(self._block.data), bool)
        for shift in range(_SUFFIXES_PER_RUN):
            is_duplicate[self._starts[duplicate_masks >> shift & 1 == 1] + shift] = True
        return np.flatnonzero(is_duplicate)


def _flag_duplicate_suffixes(bucket_runs: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a bitmask per run of the suffixes whose prefix also occurs in a lower ``doc_id``."""
    distinct = _DistinctRuns(bucket_runs)
    runs = distinct.runs
    # Skip runs with a unique key, since they cannot match another run.
    run_indices, shifts = _expand_counts(
        _run_sizes(runs) * non_singleton_mask(group_start_mask(runs["key"]))
    )
    starts = run_indices * runs.itemsize + shifts
    doc_ids = runs["doc_id"][run_indices]
    suffix_array = SuffixArray(
        runs.view(np.uint8), starts, runs["key"][run_indices], min_bytes
    )
    is_duplicate = doc_ids > suffix_array.least(doc_ids)[suffix_array.ranks()]
    duplicate_masks = np.zeros(len(runs), np.uint32)
    np.bitwise_or.at(
        duplicate_masks,
        run_indices[is_duplicate],
        (1 << shifts[is_duplicate]).astype(np.uint32),
    )
    return distinct.spread(duplicate_masks)


def _run_sizes(runs: np.ndarray) -> np.ndarray:
    return runs["text"][:, -1].astype(np.int64)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each copy's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> 32)
