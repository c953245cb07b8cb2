"""Train many models in shared passes over their sharded training data.

MLlib runs a Spark job for every level of every boosted tree of every model, which adds up to
150,000 jobs per backtest. Here one job serves all models and all their growing trees: each task
aggregates its shard, a shuffle merges the partial sums per cohort and selects the splits, and only
the splits are collected.

Binned rows are stored as Parquet in the shared folder, so a lost executor's shards can be restored.
The task code is broadcast once for all passes, and each pass sends only the learner state.
"""

import gc
import io
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    nullcontext,
)
from itertools import count, groupby
from operator import itemgetter
from threading import Event
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_signals.columns import BAR_KEY, FEATURES
from market_signals.models import compiled
from market_signals.models.bins import DateRange, binned, covering, dated
from market_signals.models.families import Settings
from market_signals.models.learners import (
    BLOCK_ROWS,
    Block,
    Boosting,
    Cohort,
    Forest,
    Learner,
)
from market_signals.models.trees import Trees
from market_signals.session import (
    SelfContainedBroadcast,
    make_scratch_path,
    clone_session,
)
from market_signals.sources.files import Files

# Maximum total nodes across the models of one run, at 10 bytes each. This bounds the broadcast
# size during both training and scoring.
MAX_NODES = 1 << 24

# Maximum shards whose partial sums one task merges. More shards take several shuffle stages.
FAN_IN = 128

# Number of passes that run concurrently, each over a separate group of fits.
_NUM_FIT_GROUPS = 2

# Maximum number of shards that each batch of rows is split across.
_PIECES = 16

# Tasks recompute the newest trees' margins on every pass, until that costs more than storing them.
_MAX_UNAPPLIED_TREES = 50

# Updating margins cached on the executors is this many times cheaper than rewriting files.
_CACHED_COST_DISCOUNT = 3

# Blocks are rewritten after this many in-cache updates to truncate their lineage.
_MAX_UPDATES = 32

# A fresh interpreter has fewer frozen objects than this.
_FROZEN_AT_START = 10_000

_BLOCK_DTYPES = {
    "bins": np.uint8,
    "labels": np.int8,
    "keys": np.uint64,
    "margins": np.float64,
}
_BLOCK_SCHEMA = f"fit INT, {', '.join(f'{name} BINARY' for name in _BLOCK_DTYPES)}"
_MESSAGE_SCHEMA = "fit INT, cohort INT, shard INT, content BINARY"

# The classes that appear in a pickled learner's state.
_STATE_CLASSES = {
    (cls.__module__, cls.__name__): cls
    for cls in (Boosting, Cohort, Forest, Settings, Trees)
}

# Read one file per task, skip adaptive execution for these simple jobs, and clean up shuffle files.
# Disabling artifact isolation lets a training run reuse the previous one's Python workers and
# compiled code.
_PASS_SPARK_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.inMemoryColumnarStorage.batchSize": "16",
}

# Compression, dictionaries and statistics do not pay off: blocks are dense, unique, always read in
# full, and may be rewritten every few passes.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

Batches = Iterator[pa.RecordBatch]
_TaskClassLoader = Callable[[], type["_Task"]]


class ModelTooLargeError(ValueError):
    """The trees exceed ``MAX_NODES``, as happens with unlimited depth on large datasets."""


class Subject(NamedTuple):
    """A model's training data: the date range, the label column and the feature bin edges."""

    dates: DateRange
    horizon: str
    edges: np.ndarray


def train_learners(
    features: DataFrame,
    specs: Sequence[Subject],
    learners: Sequence[Learner],
    num_shards: int,
) -> None:
    """Run passes until every learner is fully trained, with each spec's rows in ``num_shards``.

    Fits are assigned round-robin to groups that run their passes concurrently, so the cores can
    aggregate one group's rows while the other's splits are selected and broadcast. A failure or
    interruption stops both groups.
    """
    spark = features.sparkSession
    n_groups = min(_NUM_FIT_GROUPS, len(learners))
    pass_session = clone_session(spark, _PASS_SPARK_CONF)
    node_counts = [0] * n_groups
    stop_event = Event()
    learners_by_group = [
        dict(enumerate(learners[group::n_groups])) for group in range(n_groups)
    ]
    ordered_specs = [
        spec for group in range(n_groups) for spec in specs[group::n_groups]
    ]

    def train_group(group: int) -> None:
        group_learners = learners_by_group[group]
        cache = caches[group]
        while not stop_event.is_set() and (
            active := {
                f: group_learners[f]
                for f in group_learners
                if group_learners[f].growing
            }
        ):
            if any(
                len(learner.unapplied.roots) >= cache.most_unapplied
                for learner in active.values()
            ):
                cache.apply_trees(active, code_broadcast.fetcher())
            decisions = _run_training_pass(
                cache.blocks, active, num_shards, code_broadcast.fetcher()
            )
            for fit_id, learner in active.items():
                learner.advance(decisions[fit_id])
            node_counts[group] = sum(
                learner.n_nodes for learner in group_learners.values()
            )
            if sum(node_counts) > MAX_NODES:
                raise ModelTooLargeError(
                    f"The trees have {sum(node_counts)} nodes; limit their depth"
                )

    with (
        closing(
            _BlockStore(
                pass_session, _build_blocks(features, ordered_specs, num_shards)
            )
        ) as shared_store,
        ExitStack() as stack,
        SelfContainedBroadcast(spark, _Task) as code_broadcast,
        ThreadPoolExecutor(n_groups) as pool,
    ):
        # A shard's tasks run where it was first cached, so cache before any pass starts, while the
        # shards can still spread across all cores.
        caches, fit_offset = [], 0
        for group_learners in learners_by_group:
            blocks = shared_store.blocks.withColumn("fit", F.col("fit") - fit_offset)
            caches.append(
                stack.enter_context(
                    closing(_FitGroupBlockCache(blocks, len(group_learners)))
                )
            )
            caches[-1].load(group_learners)
            fit_offset += len(group_learners)
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(train_group), group)
                for group in range(n_groups)
            ]
            for future in as_completed(futures):
                future.result()
        finally:
            stop_event.set()


def _build_blocks(
    features: DataFrame, specs: Sequence[Subject], num_shards: int
) -> DataFrame:
    """Build all fits' blocks in one scan. With more cores than shards, fits also run in parallel.

    Rows are binned before the shuffle, once for all fits that share a date range and bin edges,
    and then distributed round-robin to the shards. Each feature value is therefore shuffled as one
    byte instead of eight.
    """
    horizons = sorted({spec.horizon for spec in specs})
    training_df = covering(features, [spec.dates for spec in specs]).select(
        "date", *FEATURES, *horizons, F.xxhash64(*BAR_KEY).alias("key")
    )

    def to_blocks(batches: Batches) -> Batches:
        chunks = (
            b.slice(start, BLOCK_ROWS)
            for b in batches
            for start in range(0, len(b), BLOCK_ROWS)
        )
        shard_counters = [count() for _ in specs]
        for chunk in chunks:
            # Sort by hash: adjacent days share bins, and consecutive updates to one histogram cell
            # have to wait for each other.
            shuffled, binned_cache = chunk.sort_by("key"), {}
            for fit_id, (dates, horizon, edges) in enumerate(specs):
                if (cache_key := (dates, edges.tobytes())) not in binned_cache:
                    period_rows = dated(shuffled, *dates)
                    binned_cache[cache_key] = period_rows, binned(period_rows, edges)
                period_rows, bins = binned_cache[cache_key]
                labelled_indices = np.flatnonzero(
                    period_rows[horizon].is_valid().to_numpy(zero_copy_only=False)
                )
                labels = period_rows[horizon].fill_null(0).to_numpy()
                keys = period_rows["key"].to_numpy()
                for indices in filter(
                    len, np.array_split(labelled_indices, min(num_shards, _PIECES))
                ):
                    block = Block(
                        bins[indices],
                        labels[indices],
                        keys[indices],
                        np.zeros(len(indices)),
                    )
                    shard_offset = pa.array(
                        [next(shard_counters[fit_id]) % num_shards], pa.int32()
                    )
                    yield _serialize_block(fit_id, block).append_column(
                        "turn", shard_offset
                    )

    num_cores = features.sparkSession.sparkContext.defaultParallelism
    fit_buckets = max(1, min(len(specs), num_cores // num_shards))
    shard_expr = f"(turn + spark_partition_id() * {_PIECES}) % {num_shards}"
    serialized = training_df.mapInArrow(to_blocks, f"{_BLOCK_SCHEMA}, turn INT")
    blocks = serialized.selectExpr(
        "fit",
        *_BLOCK_DTYPES,
        f"fit % {fit_buckets} * {num_shards} + {shard_expr} AS task",
    )
    return (
        blocks.repartitionById(fit_buckets * num_shards, "task")
        .sortWithinPartitions("fit")
        .drop("task")
    )


class _BlockStore:
    """Stores blocks as Parquet in a new scratch folder and deletes them on close."""

    def __init__(self, spark: SparkSession, blocks: DataFrame):
        folder = make_scratch_path(spark, "training-blocks")
        self._files = Files(spark, folder)
        blocks.write.options(**_PLAIN_PARQUET_OPTIONS).parquet(f"{folder}/blocks")
        self.blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")

    def close(self) -> None:
        self._files.remove("blocks")


class _FitGroupBlockCache:
    """Caches the blocks of the first ``n_fits`` fits, with their accumulated margins.

    The compiled backend updates margins in the executor cache, while the NumPy backend rewrites the
    blocks. Each rewrite replaces the previous rewrite's folder.
    """

    def __init__(self, stored: DataFrame, n_fits: int):
        self._spark = stored.sparkSession
        self._is_held = compiled.is_available(self._spark)
        self._held: compiled.HeldBlocks | None = None
        self._resources = ExitStack()
        self.most_unapplied = _MAX_UNAPPLIED_TREES / (
            _CACHED_COST_DISCOUNT if self._is_held else 1
        )
        self.blocks = stored.filter(f"fit >= 0 AND fit < {n_fits}")

    def load(self, learners: Mapping[int, Learner]) -> None:
        """Cache the stored blocks, whose margins must include all trees of these learners."""
        if self._is_held:
            self._held = compiled.HeldBlocks(self.blocks, _BLOCK_SCHEMA)
            self._resources.callback(self._held.close)
            self.blocks = self._held.updated(learners)
        else:
            self._resources.callback(self.blocks.persist().unpersist)
            self.blocks.count()

    def apply_trees(
        self, learners: Mapping[int, Learner], fetch_code: _TaskClassLoader
    ) -> None:
        """Persist these learners' current margins and drop the blocks of all other fits."""
        update_in_cache = self._is_held and self._held.n_updates < _MAX_UPDATES
        if update_in_cache:
            self.blocks = self._held.updated(learners)
        else:
            self._rewrite(learners, fetch_code)
        for learner in learners.values():
            learner.unapplied = Trees.seedlings(0)
        if not update_in_cache:
            self.load(learners)

    def close(self) -> None:
        self._resources.close()

    def _rewrite(
        self, learners: Mapping[int, Learner], fetch_code: _TaskClassLoader
    ) -> None:
        with (
            _broadcast_task_methods(self._spark, learners, fetch_code) as get_task_fn,
            _run_row_step(
                self.blocks, learners, get_task_fn("updated"), _BLOCK_SCHEMA
            ) as updated_blocks,
        ):
            new_store = _BlockStore(self._spark, updated_blocks)
        self.close()
        self._resources.callback(new_store.close)
        self.blocks = new_store.blocks


def _run_training_pass(
    blocks: DataFrame,
    learners: Mapping[int, Learner],
    num_shards: int,
    fetch_code: _TaskClassLoader,
) -> dict[int, dict[int, tuple]]:
    """Aggregate each fit's rows and return the split decisions, keyed by fit and cohort."""
    spark = blocks.sparkSession
    sort_key = ("fit", "cohort", "shard")
    num_cohorts = sum(len(learner.growing) for learner in learners.values())
    num_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_cohorts * num_shards / 16)
    )
    # Limit how many tasks receive a fit's sums, since each one has to deserialize its learner.
    tasks_per_fit = math.ceil(num_tasks / len(learners))
    partition_id = F.expr(
        f"fit * {tasks_per_fit} + pmod(hash(cohort, shard), {tasks_per_fit})"
    )
    with (
        _broadcast_task_methods(spark, learners, fetch_code) as get_task_fn,
        _run_row_step(
            blocks, learners, get_task_fn("measured"), _MESSAGE_SCHEMA
        ) as sums,
    ):

        def shuffle_and_reduce(
            sums: DataFrame, method_name: str, num_output_shards: int
        ) -> DataFrame:
            resharded = sums.withColumn(
                "shard", F.spark_partition_id() % num_output_shards
            )
            sorted_sums = resharded.repartitionById(
                num_tasks, partition_id
            ).sortWithinPartitions(*sort_key)
            return sorted_sums.mapInArrow(get_task_fn(method_name), _MESSAGE_SCHEMA)

        remaining_shards = num_shards
        while (remaining_shards := math.ceil(remaining_shards / FAN_IN)) > 1:
            sums = shuffle_and_reduce(sums, "added", remaining_shards)
        decisions: dict[int, dict[int, tuple]] = {}
        for fit_id, cohort, _, payload in shuffle_and_reduce(
            sums, "decided", 1
        ).collect():
            decisions.setdefault(fit_id, {})[cohort] = pickle.loads(payload)
    return decisions


def _run_row_step(
    blocks: DataFrame,
    learners: Mapping[int, Learner],
    numpy_fallback: Callable[[Batches], Batches],
    schema: str,
) -> AbstractContextManager[DataFrame]:
    """Run a step that scans all rows, using the compiled backend if available and NumPy otherwise."""
    if compiled.is_available(blocks.sparkSession):
        return compiled.mapped(
            blocks, learners, schema, gives_blocks=schema == _BLOCK_SCHEMA
        )
    return nullcontext(blocks.mapInArrow(numpy_fallback, schema))


@contextmanager
def _broadcast_task_methods(
    spark: SparkSession, learners: Mapping[int, Learner], fetch_code: _TaskClassLoader
) -> Iterator[Callable[[str], Callable[[Batches], Batches]]]:
    """Broadcast the learners and yield a lookup from ``_Task`` method name to batch function.

    The functions fetch the task code from its broadcast, so it is not serialized with them.
    """
    with SelfContainedBroadcast(
        spark, {fit_id: pickle.dumps(learner) for fit_id, learner in learners.items()}
    ) as states:
        fetch_states = states.fetcher()
        yield lambda name: lambda batches: getattr(fetch_code()(fetch_states()), name)(
            batches
        )


class _Task:
    """Executor-side training steps. Each task deserializes only the learners it has rows for."""

    _is_first = True

    def __init__(self, states: Mapping[int, bytes]):
        self._states = states
        if _Task._is_first:
            _Task._is_first = False
            _freeze_imports()

    def measured(self, batches: Batches) -> Batches:
        for fit_id, learner, blocks in self._by_learner(_deserialize_blocks(batches)):
            for cohort, sums in learner.measure(
                _coalesce_blocks(block for _, block in blocks)
            ):
                yield _build_message_batch({(fit_id, cohort, 0): _encode_sparse(sums)})

    def added(self, batches: Batches) -> Batches:
        for fit_id, cohort, shard, sums in _sum_messages(batches):
            yield _build_message_batch({(fit_id, cohort, shard): _encode_sparse(sums)})

    def decided(self, batches: Batches) -> Batches:
        decisions = {
            (fit_id, cohort, shard): pickle.dumps(learner.decide(cohort, sums))
            for fit_id, learner, totals in self._by_learner(_sum_messages(batches))
            for _, cohort, shard, sums in totals
        }
        yield _build_message_batch(decisions)

    def updated(self, batches: Batches) -> Batches:
        for fit_id, learner, blocks in self._by_learner(_deserialize_blocks(batches)):
            for block in _coalesce_blocks(block for _, block in blocks):
                yield _serialize_block(
                    fit_id, block._replace(margins=learner.margins(block))
                )

    def _by_learner(
        self, rows: Iterable[tuple]
    ) -> Iterator[tuple[int, Learner, Iterator[tuple]]]:
        """Group consecutive rows by fit ID and load each fit's learner, skipping finished fits."""
        for fit_id, fit_rows in groupby(rows, itemgetter(0)):
            if fit_id in self._states:
                yield fit_id, _StateUnpickler(
                    io.BytesIO(self._states[fit_id])
                ).load(), fit_rows


class _StateUnpickler(pickle.Unpickler):
    """Resolves this package's classes from the broadcast code, as executors may not have it."""

    def find_class(self, module: str, name: str) -> type:
        return _STATE_CLASSES.get((module, name)) or super().find_class(module, name)


def _sum_messages(batches: Batches) -> Iterator[tuple[int, int, int, np.ndarray]]:
    for key, messages in groupby(_iter_rows(batches), itemgetter(0, 1, 2)):
        total = None
        for shape, bitmap, values in (
            _decode_sparse(message[-1]) for message in messages
        ):
            total = np.zeros(shape, np.int64) if total is None else total
            indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
            np.add.at(total.ravel(), indices, values.astype(np.int64))
        yield *key, total


def _encode_sparse(sums: np.ndarray) -> bytes:
    """Encode as a shape header, a non-zero bitmap and the non-zero values in the smallest dtype."""
    nonzero_mask = (sums != 0).ravel()
    values = sums.compress(nonzero_mask)
    width = np.min_scalar_type(
        min(values.min(initial=0), -values.max(initial=0) - 1)
    ).itemsize
    header = np.array([width, sums.ndim, *sums.shape], "<i4")
    return b"".join((header, np.packbits(nonzero_mask), values.astype(f"<i{width}")))


def _decode_sparse(payload: bytes) -> tuple[list[int], np.ndarray, np.ndarray]:
    width, ndim = np.frombuffer(payload, "<i4", 2).tolist()
    header = np.frombuffer(payload, "<i4", 2 + ndim)
    shape = header[2:].tolist()
    bitmap = np.frombuffer(
        payload, np.uint8, math.ceil(math.prod(shape) / 8), header.nbytes
    )
    return (
        shape,
        bitmap,
        np.frombuffer(payload, f"<i{width}", offset=header.nbytes + len(bitmap)),
    )


def _build_message_batch(
    payloads: Mapping[tuple[int, int, int], bytes],
) -> pa.RecordBatch:
    keys = np.array(list(payloads), np.int32).reshape(-1, 3).T
    content = pa.array(payloads.values(), pa.binary())
    return pa.record_batch([*keys, content], ["fit", "cohort", "shard", "content"])


def _freeze_imports() -> None:
    """Exclude imported modules from garbage collection, once per Python worker.

    Spark runs a full collection after every task, and traversing those modules takes longer than
    many of the tasks here.
    """
    if gc.get_freeze_count() < _FROZEN_AT_START:
        gc.freeze()


def _serialize_block(fit_id: int, block: Block) -> pa.RecordBatch:
    columns = (
        [values.astype(dtype).tobytes()]
        for values, dtype in zip(block, _BLOCK_DTYPES.values())
    )
    return pa.record_batch(
        [pa.array([fit_id], pa.int32()), *columns], ["fit", *_BLOCK_DTYPES]
    )


def _deserialize_blocks(batches: Batches) -> Iterator[tuple[int, Block]]:
    for fit_id, *buffers in _iter_rows(batches):
        bins, *other_columns = map(np.frombuffer, buffers, _BLOCK_DTYPES.values())
        yield fit_id, Block(bins.reshape(-1, len(FEATURES)), *other_columns)


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce the rows into blocks of ``BLOCK_ROWS``; only the last may be smaller."""
    pending, n_rows = [], 0
    for block in blocks:
        pending.append(block)
        n_rows += len(block.keys)
        if n_rows >= BLOCK_ROWS:
            merged, n_rows = _concat_blocks(pending), n_rows - BLOCK_ROWS
            yield Block(*(column[:BLOCK_ROWS] for column in merged))
            pending = (
                [Block(*(column[BLOCK_ROWS:] for column in merged))] if n_rows else []
            )
    if pending:
        yield _concat_blocks(pending)


def _concat_blocks(blocks: Sequence[Block]) -> Block:
    return Block(*map(np.concatenate, zip(*blocks))) if len(blocks) > 1 else blocks[0]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
