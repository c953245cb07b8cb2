"""Mine hard negatives for contrastive training, by exact scores of every anchor against all rows.

Anchors are hashed into blocks and candidates into shards, both of bounded size, and each task
scores one block against one shard by the Four Russians method. It passes on only its best few rows
per anchor, from which a window takes the overall best. One such search finds the positives, and a
second the negatives within each positive's band of scores. Nothing is grouped by label or vector,
so a label or a vector that holds most of the rows is spread like any other.

Shards are searched in waves that just keep the cluster busy, and the best rows so far are stored
after each. So only one wave's shuffle is needed at a time, and later waves pass on nothing that is
worse than what an anchor already has.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from market_signals.functions import constant_rows
from market_signals.llm.four_russians import BitPlanes, SubsetSumTables
from market_signals.llm.vectors import (
    as_matrix,
    quantise_embeddings,
    materialize_valid_vectors,
)
from market_signals.session import materialize

log = logging.getLogger(__name__)

TRIPLE_SCHEMA = """anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT,
    positive_score BIGINT, negative_score BIGINT"""

# About how many bytes of anchors, and of candidates, one task holds.
BLOCK_BYTES = 2 << 20
SHARD_BYTES = 64 << 20

# A wave has the fewest shards that give each core so many tasks.
WAVE_TASKS_PER_CORE = 4

# Scores stay below this, so that a percentage of one fits in 64 bits.
_MAX_SCORE = 1 << 56

# The tables and scores of so many anchors and candidates stay in the processor's cache.
_ANCHOR_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024

_ROW_OVERHEAD_BYTES = 24
_MATCH_COLUMNS = ("anchor_id", "band", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Entries are multiplied by ``scale`` and rounded down before they are scored.

    An anchor has up to so many ``positives``, and each of those up to so many ``negatives``, whose
    scores lie from ``min_percent`` to ``max_percent`` of the positive's. The upper bound keeps out
    rows that are so close that their label is probably wrong.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError("At least one positive and one negative must be wanted")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must be in order between 0 and 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Triples of an anchor, a positive and a negative, with its ``rank`` from 1 and both scores.

    ``is_anchor`` is a condition on ``vec_id``. A row's score is its inner product with the anchor;
    higher scores come first, and ties go to the smaller id. Positives are the first other rows of
    the anchor's ``label``, and negatives the first of any other label within the positive's band.
    A positive with a score below 0 has an empty band, and an anchor without positives no triples.

    Rows take no part if their id, label or ``embedding`` is null, or if the embedding is empty,
    differs from the most common length, or has an entry that is null, not finite or too large for
    exact scores. Rows that share an id count once, as the one with the greatest label and packed
    vector. Other columns are ignored, and an empty table gives no rows.
    """
    search = _Search.over(quantise_embeddings(embeddings, mining.scale, "label"))
    if not search:
        return constant_rows(embeddings.sparkSession, [], TRIPLE_SCHEMA)
    anchors = search.rows.filter(is_anchor)
    n_anchors = anchors.count()

    unbounded = anchors.withColumns(
        {"lows": F.lit([-_MAX_SCORE]), "highs": F.lit([_MAX_SCORE])}
    )
    nearest = search.best(unbounded, n_anchors, mining.positives, _pair_same_label)
    columns = (
        "anchor_id",
        "rank - 1L AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    positives = materialize(
        nearest.filter("score >= 0").selectExpr(*columns), "positives"
    )

    scores = F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores")
    bands = (
        positives.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(scores)
        .selectExpr(
            "vec_id",
            f"transform(scores, score -> ({mining.min_percent} * score + 99) div 100) AS lows",
            f"transform(scores, score -> {mining.max_percent} * score div 100) AS highs",
        )
    )
    banded = anchors.join(bands, "vec_id")
    negatives = search.best(banded, n_anchors, mining.negatives, _pair_different_labels)
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _Rows(NamedTuple):
    """Ids, numbers that stand for labels within one task, and packed vectors."""

    ids: np.ndarray
    labels: np.ndarray
    packed: np.ndarray

    def at(self, chosen: np.ndarray | slice) -> "_Rows":
        return _Rows(*(column[chosen] for column in self))


# Says which anchors meet which candidates, and in which of their fields a pair must differ.
_PairingStrategy = Callable[[_Rows, _Rows], Iterator[tuple[np.ndarray, _Rows, str]]]


@dataclass(frozen=True)
class _Search:
    """All rows that take part, stored as ``vec_id``, ``label`` and bit ``planes``."""

    rows: DataFrame
    n_rows: int
    packing: BitPlanes

    @classmethod
    def over(cls, vectors: DataFrame) -> "_Search | None":
        given = vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "string(label) AS label", "vector"
        )
        stored = materialize_valid_vectors(given.dropna(), "mining-vectors")
        limit = math.isqrt(_MAX_SCORE // max(1, stored.dimensions))
        usable = stored.rows.filter(
            f"greatest(array_max(vector), -array_min(vector)) < {limit}"
        )
        extremes = "count(*)", "min(array_min(vector))", "max(array_max(vector))"
        n_rows, low, high = usable.selectExpr(*extremes).first()
        if n_rows < stored.n_rows:
            log.warning(
                "Left out %d vectors that are too large to score",
                stored.n_rows - n_rows,
            )
        if not n_rows:
            return None
        packing = BitPlanes(stored.dimensions, low, high)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                planes = map(bytes, packing.pack(as_matrix(batch, packing.dimensions)))
                yield batch.drop_columns("vector").append_column(
                    "planes", pa.array(planes)
                )

        packed = usable.mapInArrow(pack, "vec_id BIGINT, label STRING, planes BINARY")
        once = packed.groupBy("vec_id").agg(
            F.max(F.struct("label", "planes")).alias("row")
        )
        return cls(
            materialize(once.select("vec_id", "row.*"), "bit-planes"), n_rows, packing
        )

    def best(
        self, anchors: DataFrame, n_anchors: int, count: int, pairing: _PairingStrategy
    ) -> DataFrame:
        """Per anchor and ``band`` of its ``lows`` and ``highs``, its first rows with their rank."""
        row_bytes = math.prod(self.packing.shape) + _ROW_OVERHEAD_BYTES
        cores = anchors.sparkSession.sparkContext.defaultParallelism
        blocks = max(1, math.ceil(n_anchors * row_bytes / BLOCK_BYTES))
        shards = max(math.ceil(self.n_rows * row_bytes / SHARD_BYTES), cores // blocks)
        together = math.ceil(WAVE_TASKS_PER_CORE * cores / blocks)
        order = Window.partitionBy("anchor_id", "band").orderBy(
            F.desc("score"), "vec_id"
        )

        def offers(asking: DataFrame, first: int) -> DataFrame:
            wave = range(first, min(first + together, shards))
            return self._offers(asking, blocks, shards, wave, count, pairing)

        def ranked(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(order)).filter(
                f"rank <= {count}"
            )

        leaders = ranked(offers(anchors, 0))
        for first in range(together, shards, together):
            so_far = materialize(leaders, "leaders")
            asking = _tighten_lower_bounds(anchors, so_far.filter(f"rank = {count}"))
            leaders = ranked(offers(asking, first).unionByName(so_far.drop("rank")))
        return leaders

    def _offers(
        self,
        anchors: DataFrame,
        blocks: int,
        shards: int,
        wave: range,
        count: int,
        pairing: _PairingStrategy,
    ) -> DataFrame:
        """The best rows per anchor and band within each shard of a wave."""
        packing = self.packing
        sizes = {"block": blocks, "shard": shards}
        taken = {"block": range(blocks), "shard": wave}

        def in_cells(rows: DataFrame, own: str, other: str) -> GroupedData:
            places = {
                own: F.pmod(F.xxhash64("vec_id"), F.lit(sizes[own])),
                other: F.explode(
                    F.expr(f"sequence({taken[other][0]}L, {taken[other][-1]}L)")
                ),
            }
            in_wave = F.col(own).between(taken[own][0], taken[own][-1])
            cell = (F.col("block") * shards + F.col("shard")).alias("cell")
            # Both sides come from one table, and new names for its columns tell them apart.
            renewed = (F.col(name).alias(name) for name in rows.columns)
            placed = rows.withColumns(places).filter(in_wave).select(cell, *renewed)
            return placed.repartition(2 * blocks * len(wave), "cell").groupBy("cell")

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            found = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
            if len(block) and len(shard):
                found += _top_k_in_shard(
                    block, shard.sort_by("vec_id"), packing, count, pairing
                )
            return pa.table(list(np.hstack(found)), _MATCH_COLUMNS)

        cells = in_cells(anchors, "block", "shard").cogroup(
            in_cells(self.rows, "shard", "block")
        )
        return cells.applyInArrow(
            search_cell, ", ".join(f"{name} BIGINT" for name in _MATCH_COLUMNS)
        )


def _tighten_lower_bounds(anchors: DataFrame, last_places: DataFrame) -> DataFrame:
    """Let every full band begin at its last score, which a smaller id can still take by a tie."""
    floors = last_places.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias("floors")
    )
    lows = F.expr(
        "transform(lows, (low, band) -> nvl(try_element_at(floors, bigint(band)), low))"
    )
    return (
        anchors.join(floors, "vec_id", "left").withColumn("lows", lows).drop("floors")
    )


def _pair_same_label(
    anchors: _Rows, candidates: _Rows
) -> Iterator[tuple[np.ndarray, _Rows, str]]:
    by_label = candidates.at(np.argsort(candidates.labels, kind="stable"))
    for label in np.unique(anchors.labels):
        same = slice(*np.searchsorted(by_label.labels, [label, label + 1]))
        yield np.flatnonzero(anchors.labels == label), by_label.at(same), "ids"


def _pair_different_labels(
    anchors: _Rows, candidates: _Rows
) -> Iterator[tuple[np.ndarray, _Rows, str]]:
    yield np.arange(len(anchors.ids)), candidates, "labels"


def _top_k_in_shard(
    block: pa.Table,
    shard: pa.Table,
    packing: BitPlanes,
    count: int,
    pairing: _PairingStrategy,
) -> Iterator[np.ndarray]:
    """The ``_FOUND`` columns for a block of anchors in a shard that is ordered by id."""

    def rows_of(table: pa.Table) -> _Rows:
        labels = pc.index_in(table["label"], block["label"].unique()).fill_null(-1)
        planes = np.frombuffer(b"".join(table["planes"].to_pylist()), np.uint8)
        packed = planes.reshape(-1, *packing.shape)
        return _Rows(table["vec_id"].to_numpy(), labels.to_numpy(), packed)

    anchors = rows_of(block)
    lows = _pad_to_matrix(block["lows"], 1)
    highs = _pad_to_matrix(block["highs"], 0)
    for members, candidates, differing in pairing(anchors, rows_of(shard)):
        for chosen in np.array_split(
            members, math.ceil(len(members) / _ANCHOR_BATCH_SIZE)
        ):
            own = anchors.at(chosen)
            leaders = _TopKTracker(lows[chosen], highs[chosen], count)
            tables = SubsetSumTables(packing.unpack(own.packed), packing)
            for chunk in map(candidates.at, _iter_growing_slices(len(candidates.ids))):
                eligible = getattr(chunk, differing)[:, None] != getattr(own, differing)
                leaders.offer(chunk.ids, tables.scores(chunk.packed), eligible)
            yield np.vstack([own.ids[leaders.found[0]], leaders.found[1:]])


class _TopKTracker:
    """Per anchor and band, the best candidates so far. Candidates must come in order of their ids.

    A full band raises its lower bound above its last score, which soon lets very few through.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, count: int):
        self._lows = lows.T.copy()
        self._highs = highs.T
        self._count = count
        self.found = np.empty((len(_MATCH_COLUMNS), 0), np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray) -> None:
        parts = [self.found]
        scores = scores.astype(np.int64)
        for band, (low, high) in enumerate(zip(self._lows, self._highs)):
            hits = np.flatnonzero((scores >= low) & (scores <= high) & eligible)
            rows, anchors = np.divmod(hits, len(low))
            parts.append(
                [anchors, np.full(len(hits), band), ids[rows], scores.take(hits)]
            )
        anchors, bands, _, values = found = np.hstack(parts)
        keys = anchors * len(self._lows) + bands
        order = np.lexsort([-values, keys])
        places = np.arange(len(order)) - np.searchsorted(keys[order], keys[order])
        last = order[places == self._count - 1]
        self._lows[bands[last], anchors[last]] = values[last] + 1
        self.found = found[:, order[places < self._count]]


def _iter_growing_slices(length: int) -> Iterator[slice]:
    """The first are short, since nearly all of their rows pass until the bands have filled up."""
    start = 0
    while start < length:
        end = start + min(max(start, 64), _CANDIDATE_BATCH_SIZE)
        yield slice(start, end)
        start = end


def _pad_to_matrix(lists: pa.ChunkedArray, filler: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), filler)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
