"""Queries over the quote, trade and snapshot feeds."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.operators import ticks
from market_signals.plans.inputs import read_raw_table


def latest_quotes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest bid and ask for each ticker."""
    quotes = ticks.clean_quotes(read_raw_table(spark, landing, "quote_ticks"))
    return ticks.get_latest_quotes(quotes).drop("quote_id")


def daily_trade_bars(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate trades into daily OHLCV bars."""
    return ticks.summaries_to_bars(_load_daily_trade_summaries(spark, landing))


def market_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest trade, current day's bar and previous close for each ticker."""
    return ticks.market_snapshots(
        ticks.get_last_two_trading_days(_load_daily_trade_summaries(spark, landing))
    )


def flatten_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten the latest vendor snapshot into one row per ticker."""
    return ticks.flatten_snapshots(read_raw_table(spark, landing, "vendor_snapshots"))


def feed_summary_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Return daily row counts and approximate distinct ticker and tick counts for each feed."""
    quotes = read_raw_table(spark, landing, "quote_ticks")
    trades = read_raw_table(spark, landing, "trade_ticks")
    return ticks.feed_summary({"quotes": quotes, "trades": trades})


def live_signal_board(spark: SparkSession, landing: str) -> DataFrame:
    """Return each ticker's quote, change since the previous close and next-day probability."""
    quotes = latest_quotes(spark, landing)
    snapshots = market_snapshots(spark, landing)
    return ticks.signal_board(
        quotes, snapshots, read_raw_table(spark, landing, "score_log")
    )


def _load_daily_trade_summaries(spark: SparkSession, landing: str) -> DataFrame:
    return ticks.day_summaries(
        ticks.clean_trades(read_raw_table(spark, landing, "trade_ticks"))
    )
