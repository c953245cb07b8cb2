"""Streaming jobs for quotes, trades and vendor bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from market_signals.columns import BAR_KEY, OHLCV
from market_signals.operators import ticks
from market_signals.operators.prices import deduplicate_bars, filter_valid_bars
from market_signals.sources.datasets import Dataset
from market_signals.sources.prices import filter_complete_bars, vendor_candidates
from market_signals.streaming.runner import create_streaming_dataset, start

# Commit metadata key for the last trade ledger version that a dataset has processed.
_LEDGER_VERSION_KEY = "ledger_version"


def maintain_quotes(
    quotes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest quote per ticker. Older quotes that arrive out of order are ignored."""
    table = create_streaming_dataset(quotes, output)

    def apply_batch(batch: DataFrame) -> None:
        table.merge(
            batch, lambda stored, new: ticks.get_latest_quotes(stored.unionByName(new))
        )

    return start(ticks.clean_quotes(quotes), apply_batch, output, interval)


def read_quotes(spark: SparkSession, output: str) -> DataFrame:
    """Read the quotes written by ``maintain_quotes``."""
    return Dataset(spark, output).read().drop("quote_id")


def maintain_prices(
    vendor_bars: DataFrame,
    output: str,
    interval: str | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Upsert the bar with the highest ID per ticker and date.

    Voided days are stored as tombstones, so that a late-arriving older bar cannot restore them.
    """
    table = create_streaming_dataset(vendor_bars, output, BAR_KEY, period)

    def apply_batch(batch: DataFrame) -> None:
        table.merge(
            batch, lambda stored, new: deduplicate_bars(stored.unionByName(new))
        )

    return start(
        filter_complete_bars(vendor_candidates(vendor_bars)),
        apply_batch,
        output,
        interval,
    )


def read_prices(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written by ``maintain_prices``, excluding voided days."""
    return filter_valid_bars(Dataset(spark, output).read()).select(
        "date", "ticker", "bar_id", *OHLCV
    )


def maintain_daily_bars(
    trades: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one bar per ticker and day, counting each trade once however late it arrives."""
    table = create_streaming_dataset(trades, output, BAR_KEY, "day")
    return _start_trade_aggregation(trades, table, ticks.day_summaries, interval)


def read_daily_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the bars written by ``maintain_daily_bars``."""
    return ticks.summaries_to_bars(Dataset(spark, output).read())


def maintain_snapshots(
    trades: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one snapshot per ticker, covering its two latest trading days.

    A day evicted from the snapshot can never re-enter it, so no history is needed to handle late
    trades for that day.
    """

    def merge_snapshots(new_trades: DataFrame, stored: DataFrame | None) -> DataFrame:
        stored_summaries = None
        if stored is not None:
            stored_summaries = stored.selectExpr(
                "ticker", "inline(array(today, previous))"
            )
            stored_summaries = stored_summaries.dropna(subset=list(BAR_KEY))
        return ticks.get_last_two_trading_days(
            ticks.day_summaries(new_trades, stored_summaries)
        )

    return _start_trade_aggregation(
        trades, create_streaming_dataset(trades, output), merge_snapshots, interval
    )


def read_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the snapshots written by ``maintain_snapshots``."""
    return ticks.market_snapshots(Dataset(spark, output).read())


def _start_trade_aggregation(
    trades: DataFrame,
    table: Dataset,
    merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that adds each trade to the table's aggregates exactly once.

    Trades with new IDs are appended to a ledger and tagged with the ledger version. The table then
    merges the unprocessed ledger rows and records that version in the same commit. If the job
    stops between the two steps, the next batch catches up. A replayed batch has no new IDs, so it
    adds no duplicates.
    """
    ledger = create_streaming_dataset(trades, f"{table.path}/trades", period="day")

    def apply_batch(batch: DataFrame) -> None:
        ledger_version = ledger.version().number + 1
        ledger.append(
            _filter_new_trades(ticks.clean_trades(batch), ledger).withColumn(
                "entry", F.lit(ledger_version)
            )
        )

        processed_version = table.version().notes.get(_LEDGER_VERSION_KEY, 0)
        new_trades = ledger.written_since(processed_version).filter(
            F.col("entry") > processed_version
        )
        periods = table.periods_of(new_trades)
        stored = table.read_periods(periods) if table.exists() else None
        table.replace_periods(
            periods, merge_fn(new_trades, stored), {_LEDGER_VERSION_KEY: ledger_version}
        )
        ledger.compact()

    return start(trades, apply_batch, table.path, interval)


def _filter_new_trades(trades: DataFrame, ledger: Dataset) -> DataFrame:
    """Return the trades that are not yet in the ledger.

    Duplicates share a date and ID, so the ledger scan is pruned to the batch's dates and ID range.
    """
    if not ledger.exists():
        return trades
    pruning_exprs = ["collect_set(string(date))", "min(trade_id)", "max(trade_id)"]
    dates, min_id, max_id = trades.selectExpr(*pruning_exprs).first()
    existing_trades = ledger.read_periods(dates).filter(
        F.col("trade_id").between(min_id, max_id)
    )
    return trades.join(existing_trades.select("trade_id"), "trade_id", "left_anti")
