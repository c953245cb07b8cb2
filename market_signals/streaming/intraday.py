"""Build intraday bars from the trade feed, emitting each bar exactly once when its window closes.

The job chains two queries. The second is a stateful event-time query: it applies a watermark,
deduplicates within it, and appends tumbling-window aggregates to a Parquet table. Its state store
holds only the trades and windows that are ahead of the watermark.

Spark's watermark advances between micro-batches, so on its own it would drop different trades in a
backfill than in a live run. The first query therefore accepts a record only if it is ahead of the
watermark derived from earlier loads. Spark's watermark never exceeds that one, so it drops no
additional records.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from market_signals.functions import constant_rows, named, utc_day, with_columns
from market_signals.operators import ticks
from market_signals.sources.datasets import Dataset
from market_signals.sources.files import Files
from market_signals.streaming.live_bars import (
    WATERMARK_DELAY,
    get_prior_max_event_times,
)
from market_signals.streaming.runner import cached, start_with_batch_id

log = logging.getLogger(__name__)

WINDOW = timedelta(minutes=15)

BAR_SCHEMA = """ticker STRING, window_start TIMESTAMP, window_end TIMESTAMP, open DOUBLE,
    high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, n_trades BIGINT, date DATE"""

_TRADE_COLUMNS = ("trade_id", "ticker", "ts", "price", "size")
_MILLISECOND = timedelta(milliseconds=1)

# Spark's watermark starts at the Unix epoch. Shift event time forward by whole days so that every
# date falls after it.
_TIME_OFFSET_MICROS = (date(1970, 1, 2) - date.min) // timedelta(microseconds=1)


def maintain_intraday_bars(
    deliveries: DataFrame,
    output: str,
    interval: str | None = None,
    window: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append a bar per ticker and window once the latest trade is ``delay`` past the window's end.

    Tumbling windows are aligned to midnight UTC. A record is dropped if it is at least ``delay``
    older than a trade from an earlier load, even if its window is still open. Duplicate trades are
    counted once. Loads must arrive atomically and in order; the output does not depend on how they
    are split across micro-batches and runs.
    """
    if window <= timedelta(0) or timedelta(days=1) % window or window % _MILLISECOND:
        raise ValueError(
            "A day must be a whole number of windows of whole milliseconds"
        )
    if delay < timedelta(0) or delay % _MILLISECOND:
        raise ValueError("The delay must be whole milliseconds and cannot be negative")
    staging = Dataset(deliveries.sparkSession, f"{output}/admitted", keep_versions=1)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if staging.version().notes.get("batch") != batch_id:
            _commit_on_time_trades(batch, batch_id, staging, delay)
        staged_trades = staging.read()
        reader = staging.spark.readStream.schema(staged_trades.schema)
        bars = aggregate_intraday_bars(
            reader.parquet(f"{staging.path}/data/*"), window, delay
        )
        _append_available(bars, output)
        staging.replace_periods(
            staging.periods_of(staged_trades), staged_trades.limit(0)
        )

    return start_with_batch_id(deliveries, apply_batch, output, interval)


def aggregate_intraday_bars(
    trades: DataFrame, window: timedelta, delay: timedelta
) -> DataFrame:
    """Deduplicate a stream of valid trades and aggregate it into bars for append output mode.

    Deduplication hash-partitions on all trade columns, and bars are partially aggregated before
    their shuffle, so a high-volume ticker does not cause skew.
    """
    events = with_columns(
        trades, {"event_time": _shift_timestamp_sql("ts", _TIME_OFFSET_MICROS)}
    )
    deduplicated = events.withWatermark(
        "event_time", f"{delay // _MILLISECOND} milliseconds"
    ).dropDuplicatesWithinWatermark(list(_TRADE_COLUMNS))
    agg_exprs = {
        "open": "min(struct(ts, trade_id, price)).price",
        "high": "max(price)",
        "low": "min(price)",
        "close": "max(struct(ts, trade_id, price)).price",
        "volume": "sum(coalesce(size, 0D))",
        "n_trades": "count(*)",
    }
    windows = F.window("event_time", f"{window // _MILLISECOND} milliseconds")
    bound_exprs = (
        f"{_shift_timestamp_sql(f'window.{bound}', -_TIME_OFFSET_MICROS)} AS window_{bound}"
        for bound in ("start", "end")
    )
    bars = deduplicated.groupBy("ticker", windows).agg(*named(agg_exprs))
    return bars.selectExpr("ticker", *bound_exprs, *agg_exprs)


def read_intraday_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written by ``maintain_intraday_bars``, partitioned by UTC ``date``."""
    if not Files(spark, output).exists("bars"):
        return constant_rows(spark, [], BAR_SCHEMA)
    return spark.read.schema(BAR_SCHEMA).parquet(f"{output}/bars")


def count_dropped_deliveries(spark: SparkSession, output: str) -> int:
    """Return the total number of late records dropped by ``maintain_intraday_bars``."""
    return Dataset(spark, f"{output}/admitted").version().notes.get("late", 0)


def _commit_on_time_trades(
    batch: DataFrame, batch_id: int, staging: Dataset, delay: timedelta
) -> None:
    """Stage a batch's on-time trades in one commit with the batch ID and maximum event time."""
    prev_metadata = staging.version().notes
    max_event_micros = prev_metadata.get("latest", -_TIME_OFFSET_MICROS)
    valid_trades = ticks.filter_valid_trades(batch, "landed_at")
    watermark_expr = (
        f"(greatest(earlier, {max_event_micros}L) - {1000 * (delay // _MILLISECOND)}L)"
    )
    flagged_trades = with_columns(
        valid_trades.join(get_prior_max_event_times(valid_trades), "landed_at"),
        {
            "is_late": f"unix_micros(ts) <= {watermark_expr} - pmod({watermark_expr}, 1000)",
            "size": "size + 0D",
        },
    )
    with cached(flagged_trades):
        stats_exprs = (
            "count_if(is_late)",
            f"greatest(max(unix_micros(ts)), {max_event_micros}L)",
        )
        late_count, max_event_micros = flagged_trades.selectExpr(*stats_exprs).first()
        metadata = {
            "batch": batch_id,
            "latest": max_event_micros,
            "late": prev_metadata.get("late", 0) + late_count,
        }
        on_time_trades = flagged_trades.filter("NOT is_late").select(*_TRADE_COLUMNS)
        staging.replace_periods(
            staging.periods_of(on_time_trades), on_time_trades, metadata
        )
    if late_count:
        log.warning("Dropped %d deliveries that came later than the delay", late_count)


def _append_available(bars: DataFrame, output: str) -> None:
    """Run the bar query over the staged trades with an available-now trigger and wait for it."""
    query = (
        with_columns(bars, {"date": utc_day("window_start")})
        .writeStream.partitionBy("date")
        .option("checkpointLocation", f"{output}/state")
        .trigger(availableNow=True)
        .start(f"{output}/bars", "parquet", "append")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _shift_timestamp_sql(timestamp_expr: str, micros: int) -> str:
    return f"timestamp_micros(unix_micros({timestamp_expr}) + {micros}L)"
