"""Read a landing directory as a stream and apply its micro-batches to stored datasets."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from market_signals.sources.datasets import Dataset
from market_signals.sources.tables import SCHEMAS

# Number of dataset versions a running stream retains, since readers may still be using older ones.
RETAINED_VERSIONS = 60


def create_streaming_dataset(
    stream: DataFrame,
    path: str,
    sort_columns: Sequence[str] = (),
    period: str | None = None,
) -> Dataset:
    """Create a dataset for a stream's output that expires old versions as new ones are written."""
    return Dataset(stream.sparkSession, path, sort_columns, period, RETAINED_VERSIONS)


def read_landing_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table's Parquet files as a stream, using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(str(landing_dir))


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch, checkpointing under ``output``.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    processes all available data and stops.
    """
    return start_with_batch_id(
        stream, lambda batch, _: apply_batch(batch), output, interval
    )


def start_with_batch_id(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Like ``start``, but also pass the batch ID, which stays the same when a batch is replayed."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across actions, and unpersist it on exit.

    Lost blocks are recomputed from the source files.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
