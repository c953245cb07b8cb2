"""Utilities for Spark sessions, shared scratch storage and concurrent Spark actions."""

import atexit
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings; the library also runs in externally created sessions.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Bars compress to a few bytes, but window functions over them are expensive and generate more
    # classes than Spark's codegen cache holds by default.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("market-signals")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that do not affect the original session."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if initial_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


class _ClassBundlingPayload:
    """Wrapper that serializes a value with cloudpickle to include its class definitions."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class SelfContainedBroadcast[Value]:
    """A broadcast variable that bundles class definitions executors may not have installed.

    A Python worker deserializes the value once and reuses it across consecutive tasks, so tasks
    must not mutate it. When used as a context manager, the broadcast is destroyed on exit.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(_ClassBundlingPayload(value))

    def fetcher(self) -> Callable[[], Value]:
        """Return a function that retrieves the broadcast value inside a task."""
        broadcast = self._broadcast
        return lambda: broadcast.value

    def __enter__(self) -> "Shipped[Value]":
        return self

    def __exit__(self, *_) -> None:
        self._broadcast.destroy()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    It also becomes the context's checkpoint folder if there is none yet. Only a local session
    may leave the setting out, since a temporary folder is shared there and nowhere else. Such a
    folder is removed when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="market-signals-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/market_signals/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet on shared storage, which survives executor loss, and read it back."""
    spark = df.sparkSession
    scratch_path = make_scratch_path(spark, prefix)
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently, so stragglers do not leave the cluster idle.

    Results follow the order of ``items``. Threads inherit the caller's job group and scheduler
    pool.
    """
    with ThreadPoolExecutor(max(1, workers)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
