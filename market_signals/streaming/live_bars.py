"""Build daily bars from the trade feed, using a watermark to finalize past days.

Spark's built-in watermark advances between micro-batches, so the records it drops depend on batch
boundaries. Here each record's watermark is derived from the data alone: the maximum event time of
all earlier loads, minus the delay. Loads must arrive atomically and in order; a micro-batch may
contain any number of them.

The state holds one summary per ticker and open day. Individual trades are retained for
deduplication only while they are ahead of the watermark, where a duplicate could still be accepted.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from market_signals.columns import BAR_KEY
from market_signals.functions import named, with_columns
from market_signals.functions.time import MICROS_PER_DAY
from market_signals.operators import ticks
from market_signals.sources.datasets import Dataset
from market_signals.streaming.runner import (
    cached,
    create_streaming_dataset,
    start_with_batch_id,
)

log = logging.getLogger(__name__)

WATERMARK_DELAY = timedelta(minutes=10)

_EPOCH = date(1970, 1, 1)
_MIN_TIMESTAMP_MICROS = (date.min - _EPOCH).days * MICROS_PER_DAY


def maintain_live_bars(
    deliveries: DataFrame,
    output: str,
    interval: str | None = None,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Maintain one bar per ticker and day, dropping records at or before their watermark.

    A bar is marked ``is_final`` once the watermark reaches the end of its day, and is immutable
    from then on.
    """
    state = create_streaming_dataset(deliveries, f"{output}/state")
    table = create_streaming_dataset(deliveries, output, BAR_KEY, "day")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        first_open_date = _micros_to_date(
            table.version().notes.get("watermark", _MIN_TIMESTAMP_MICROS)
        )
        is_open_expr = f"date >= DATE '{first_open_date}'"
        if state.version().notes.get("batch") != batch_id:
            _update_state(
                state, batch, batch_id, is_open_expr, delay // timedelta(microseconds=1)
            )
        metadata = state.version().notes
        bars = ticks.summaries_to_bars(
            ticks.merge_summaries(state.read().filter(is_open_expr))
        )
        bars = with_columns(
            bars,
            {"is_final": f"date < DATE '{_micros_to_date(metadata['watermark'])}'"},
        )
        table.replace_periods(table.periods_of(bars), bars, metadata)

    return start_with_batch_id(deliveries, apply_batch, output, interval)


def read_live_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written by ``maintain_live_bars``."""
    return Dataset(spark, output).read()


def count_late_deliveries(spark: SparkSession, output: str) -> int:
    """Return the total number of late records dropped by ``maintain_live_bars``."""
    return Dataset(spark, output).version().notes.get("late", 0)


def _update_state(
    state: Dataset, batch: DataFrame, batch_id: int, is_open_expr: str, delay: int
) -> None:
    """Merge a batch into the state in one commit with the batch ID and the new watermark."""
    prev_metadata = state.version().notes
    watermark = prev_metadata.get("watermark", _MIN_TIMESTAMP_MICROS)
    valid_trades = ticks.filter_valid_trades(batch, "landed_at")
    row_watermark_expr = f"greatest(earlier - {delay}L, {watermark}L)"
    flagged_trades = with_columns(
        valid_trades.join(get_prior_max_event_times(valid_trades), "landed_at"),
        {"is_late": f"unix_micros(ts) <= {row_watermark_expr}"},
    )
    with cached(flagged_trades):
        late_count, max_event_micros = flagged_trades.selectExpr(
            "count_if(is_late)", "max(unix_micros(ts))"
        ).first()
        watermark = (
            watermark
            if max_event_micros is None
            else max(watermark, max_event_micros - delay)
        )
        trade_summaries = ticks.trades_to_summaries(
            flagged_trades.filter("NOT is_late")
        )
        open_state = (
            state.read().filter(is_open_expr)
            if state.exists()
            else trade_summaries.limit(0)
        )
        trade_summaries = trade_summaries.unionByName(
            open_state.filter("ts IS NOT NULL")
        ).distinct()
        after_watermark_expr = f"unix_micros(ts) > {watermark}L"
        summaries_to_merge = trade_summaries.filter(
            f"NOT {after_watermark_expr}"
        ).unionByName(open_state.filter("ts IS NULL"))
        new_state = trade_summaries.filter(after_watermark_expr).unionByName(
            ticks.merge_summaries(summaries_to_merge), allowMissingColumns=True
        )
        metadata = {
            "batch": batch_id,
            "watermark": watermark,
            "late": prev_metadata.get("late", 0) + late_count,
        }
        state.replace_periods(state.periods_of(new_state), new_state, metadata)
    if late_count:
        log.warning("Dropped %d deliveries that came later than the delay", late_count)


def get_prior_max_event_times(trades: DataFrame) -> DataFrame:
    """Return the maximum event time of all prior loads per ``landed_at``, as column ``earlier``.

    Times are in microseconds. The running maximum is computed within each minute and then across
    minutes, so the work stays distributed even if every record is a separate load.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    loads = trades.groupBy("landed_at").agg(*named({"latest": "max(unix_micros(ts))"}))
    loads = with_columns(loads, {"minute": "unix_seconds(landed_at) div 60"})
    max_per_minute = loads.groupBy("minute").agg(*named({"latest": "max(latest)"}))
    prior_minutes_max = max_per_minute.selectExpr(
        "minute", f"max(latest) OVER (ORDER BY minute {preceding_frame}) carried"
    )
    within_minute_max_expr = (
        f"max(latest) OVER (PARTITION BY minute ORDER BY landed_at {preceding_frame})"
    )
    return loads.join(prior_minutes_max, "minute").selectExpr(
        "landed_at", f"greatest(carried, {within_minute_max_expr}) AS earlier"
    )


def _micros_to_date(micros: int) -> date:
    return _EPOCH + timedelta(days=micros // MICROS_PER_DAY)
