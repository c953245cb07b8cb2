"""Find documents that contain benchmark items, even with their passages reordered.

Documents and items are joined on seeds: word n-grams of the minimum tile length. Pairs whose seeds
could cover enough of the item are then tiled (Wise, "Running Karp-Rabin Matching and Greedy String
Tiling", 1993): the longest common passage is marked, then the longest among the unmarked words,
and so on. A pair matches if its tiles cover a large enough fraction of the item's words.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.llm.joins import (
    join_document_attributes,
    skew_safe_join,
    with_group_summary,
    without,
)
from market_signals.llm.texts import select_id_and_text, coalesce_to_empty
from market_signals.session import materialize

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

# Seeds that occur more often than this in the benchmark are treated as template text.
TEMPLATE_FREQUENCY_THRESHOLD = 16

# Maximum size (32 MB) of the bitmap that tasks use to filter out seeds absent from the benchmark.
_MAX_PREFILTER_BITS = 1 << 28

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer,
# Hiragana and Katakana, and the Han ideographs.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)

_WORD_PATTERN = re.compile(r"\w+")
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_TILE_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_TILES_DDL = "ARRAY<STRUCT<item_start: INT, doc_start: INT, length: INT>>"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for pairs meeting ``min_coverage``.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. Tile positions are 0-based word offsets. Texts that are null or shorter than
    ``min_tile`` never match, since such short overlaps occur by chance. Items are deduplicated by
    text, keeping the smallest ``item_id``, which may be null. Duplicate document rows produce
    duplicate matches. Rows with a null ``doc_id`` are dropped and other columns are ignored. Either
    input may be empty. Invalid UTF-8 bytes act as word separators, like punctuation.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs a word, and the coverage must be above 0 and at most 1"
        )

    def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_seed_index = lru_cache(maxsize=1)(
            lambda text: SeedIndex(tokenize_words(text), min_tile)
        )
        for batch in batches:
            tiles = [
                get_seed_index(text.as_py()).tiles(tokenize_words(item_text.as_py()))
                for item_text, text in zip(batch["item_text"], batch["text"])
            ]
            pairs = batch.select(["doc_id", "item_id", "n_words"])
            yield pairs.append_column(
                "tiles", pa.array(tiles, pa.list_(_TILE_ARROW_TYPE))
            )

    texts_df = select_id_and_text(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    items_df = (
        benchmark.groupBy(
            F.make_valid_utf8(coalesce_to_empty("text")).alias("item_text")
        )
        .agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    items_df = materialize(items_df, "benchmark-items")
    candidates_df = _find_candidate_pairs(
        texts_df, _build_item_seeds(items_df, min_tile, min_coverage), min_tile
    )
    pruned_df = candidates_df.filter(F.col("reach") / F.col("n_words") >= min_coverage)
    pairs_df = skew_safe_join(
        join_document_attributes(texts_df, pruned_df), items_df, "item", "doc_id"
    )
    tiled_df = pairs_df.mapInArrow(
        tile_pairs, f"doc_id LONG, item_id LONG, n_words LONG, tiles {_TILES_DDL}"
    )
    coverage = F.expr(
        "aggregate(tiles, 0, (words, tile) -> words + tile.length) / n_words"
    )
    matches_df = tiled_df.select(
        "doc_id", "item_id", coverage.alias("coverage"), "tiles"
    )
    return matches_df.filter(F.col("coverage") >= min_coverage)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``contaminated`` flag and best match from ``find_benchmark_matches``.

    The match's ``item_id``, ``coverage`` and ``n_tiles`` are null for clean documents. Ties in
    coverage are broken by the smallest ``item_id``.
    """
    matches_df = find_benchmark_matches(documents, benchmark, min_tile, min_coverage)
    sortable_match = F.struct(
        -F.col("coverage"), "item_id", "coverage", F.size("tiles").alias("n_tiles")
    )
    best_matches_df = matches_df.groupBy("doc_id").agg(
        F.min(sortable_match).alias("best")
    )
    joined_df = select_id_and_text(documents).join(best_matches_df, "doc_id", "left")
    return joined_df.selectExpr(
        "doc_id",
        "best IS NOT NULL contaminated",
        "best.item_id",
        "best.coverage",
        "best.n_tiles",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop all rows whose ``doc_id`` matches a benchmark item, preserving all columns."""
    return without(
        documents, find_benchmark_matches(documents, benchmark, min_tile, min_coverage)
    )


def tokenize_words(text: str) -> list[str]:
    spaced_text = (
        text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
    )
    return _WORD_PATTERN.findall(spaced_text.lower())


class SeedIndex:
    """A sorted index of a text's seeds, for tiling items without rescanning the whole text.

    Every word of a tile is covered by a seed that both sides share. Tiling only the spans covered
    by shared seeds therefore gives the same tiles as tiling the whole text, which matters for pages
    that contain an entire benchmark.
    """

    def __init__(self, words: list[str], min_tile: int):
        seeds = _KarpRabin(words).windows(min_tile)
        self._words, self._min_tile = words, min_tile
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item_words: list[str]) -> list[tuple[int, int, int]]:
        """Return the ``greedy_string_tiling`` of an item against the indexed text."""
        item_seeds = np.unique(_KarpRabin(item_words).windows(self._min_tile))
        match_slices = map(
            slice,
            *(self._seeds.searchsorted(item_seeds, side) for side in ("left", "right")),
        )
        starts = np.concatenate(
            [
                self._starts[:0],
                *(self._starts[match_slice] for match_slice in match_slices),
            ]
        )
        shared_positions = np.unique(starts[:, None] + np.arange(self._min_tile))
        # End each span with an empty-string sentinel, which no item has, so tiles cannot cross spans.
        positions = np.union1d(shared_positions, shared_positions + 1)
        span_words = [
            self._words[position] if is_shared else ""
            for position, is_shared in zip(
                positions, np.isin(positions, shared_positions)
            )
        ]
        tiles = greedy_string_tiling(item_words, span_words, self._min_tile)
        return [
            (item_start, int(positions[offset]), length)
            for item_start, offset, length in tiles
        ]


def greedy_string_tiling(
    item_words: list[str], text_words: list[str], min_tile: int
) -> list[tuple[int, int, int]]:
    """Return the item start, text start and length of each tile, in the order they were marked.

    Ties in length are broken by the earliest position in the item, then in the text.
    """
    item_hasher = _KarpRabin(item_words)
    text_hasher = _KarpRabin(text_words)

    def has_match(length: int) -> bool:
        return np.isin(
            item_hasher.unmarked(length)[1], text_hasher.unmarked(length)[1]
        ).any()

    tiles = []
    max_length = min(len(item_words), len(text_words))
    while max_length >= min_tile and has_match(min_tile):
        length = min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_match(mid) else (length, mid - 1)
            )
        text_starts, text_hashes = text_hasher.unmarked(length)
        for item_start, item_hash in zip(*item_hasher.unmarked(length)):
            for text_start in text_starts[text_hashes == item_hash]:
                if not item_hasher.is_unmarked(item_start, length):
                    break
                is_match = (
                    item_words[item_start : item_start + length]
                    == text_words[text_start : text_start + length]
                )
                if is_match and text_hasher.is_unmarked(text_start, length):
                    item_hasher.marks[item_start : item_start + length] = True
                    text_hasher.marks[text_start : text_start + length] = True
                    tiles.append((int(item_start), int(text_start), length))
        max_length = length - 1
    return tiles


class _KarpRabin:
    """Rolling hashes over a word list for windows of any length, with a mask of marked words."""

    def __init__(self, words: list[str]):
        word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(str.encode, words)), np.uint64
        )
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
        self._inverse_powers = np.cumprod(
            np.full(len(words), _HASH_BASE_INVERSE, np.uint64)
        )
        self.marks = np.zeros(len(words), bool)

    def windows(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverse_powers[: len(sums)]

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that overlap no tile."""
        marked_prefix_sums = np.append(0, np.cumsum(self.marks))
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self.windows(length)[starts]

    def is_unmarked(self, start: int, length: int) -> bool:
        return not self.marks[start : start + length].any()


def _build_item_seeds(
    items_df: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return the seeds used as join keys for each item, with their ``start`` offset in the item.

    Template seeds would join every document containing the template to every item containing it.
    They are dropped unless they alone can reach ``min_coverage``, and the words they cover are
    counted in ``granted`` instead.
    """

    def compute_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_lists = [
                tokenize_words(text) for text in batch["item_text"].to_pylist()
            ]
            seeds = [
                _KarpRabin(words).windows(min_tile).view(np.int64)
                for words in word_lists
            ]
            columns = [
                batch["item"],
                list(map(len, word_lists)),
                pa.array(seeds, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["item", "n_words", "seeds"])

    seed_arrays_df = items_df.mapInArrow(
        compute_seeds, "item LONG, n_words LONG, seeds ARRAY<LONG>"
    )
    seeds_df = seed_arrays_df.selectExpr(
        "item", "n_words", "posexplode(seeds) AS (start, seed)"
    )
    seeds_df = materialize(
        with_group_summary(seeds_df, "seed", "item", F.lit(0)), "benchmark-seeds"
    )
    is_template = F.col("group_size") > TEMPLATE_FREQUENCY_THRESHOLD
    template_coverage_df = (
        seeds_df.filter(is_template)
        .groupBy("item", "n_words")
        .agg(F.expr(_seed_coverage_expr(min_tile)).alias("granted"))
        .filter(F.col("granted") / F.col("n_words") < min_coverage)
    )
    required_seeds_df = seeds_df.join(
        template_coverage_df, ["item", "n_words"], "left"
    ).filter(~is_template | F.isnull("granted"))
    item_seeds_df = required_seeds_df.selectExpr(
        "seed", "item", "n_words", "start", "coalesce(granted, 0) granted"
    )
    return materialize(item_seeds_df, "benchmark-seeds")


def _find_candidate_pairs(
    texts_df: DataFrame, item_seeds_df: DataFrame, min_tile: int
) -> DataFrame:
    """Return pairs that share a seed, with ``reach``, an upper bound on the item words tiled."""
    bitmap = _build_seed_bitmap(item_seeds_df)
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(bitmap)
    bit_mask = 64 * len(bitmap) - 1

    def prefilter_seeds(text: str) -> np.ndarray:
        seeds = _KarpRabin(tokenize_words(text)).windows(min_tile)
        bit_indices = seeds & bit_mask
        return np.unique(
            seeds[
                broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            ]
        ).view(np.int64)

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = [prefilter_seeds(text.as_py()) for text in batch["text"]]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, seeds)))
            yield pa.record_batch({"doc_id": doc_ids, "seed": np.concatenate(seeds)})

    doc_seeds_df = texts_df.mapInArrow(prefilter_batches, "doc_id LONG, seed LONG")
    shared_seeds_df = skew_safe_join(doc_seeds_df, item_seeds_df, "seed", "doc_id")
    max_covered_words = F.expr(f"granted + {_seed_coverage_expr(min_tile)}").alias(
        "reach"
    )
    return shared_seeds_df.groupBy("doc_id", "item", "n_words", "granted").agg(
        max_covered_words
    )


def _seed_coverage_expr(min_tile: int) -> str:
    """Return a SQL aggregate that counts the words covered by one item's seeds.

    The aggregation state is bounded by the length of that item.
    """
    positions_expr = (
        f"transform(collect_set(start), at -> sequence(at, at + {min_tile - 1}))"
    )
    return f"size(array_distinct(flatten({positions_expr})))"


def _build_seed_bitmap(item_seeds_df: DataFrame) -> np.ndarray:
    n_bits = min(1024 << item_seeds_df.count().bit_length(), _MAX_PREFILTER_BITS)
    seeds_by_word = item_seeds_df.groupBy(
        F.expr(f"shiftright(seed & {n_bits - 1}, 6) AS at")
    )
    nonzero_words = seeds_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.uint64)
    bitmap[nonzero_words["at"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bitmap
