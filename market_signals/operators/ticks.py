"""Derive latest quotes, daily bars and market snapshots from live quote and trade ticks.

Window functions are never applied to ticks. Aggregations with map-side combine are used instead,
so a skewed ticker with a third of all ticks costs no more to shuffle than any other.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.columns import BAR_KEY, NEXT_DAY_TARGET, OHLCV
from market_signals.functions import (
    computed_once,
    finite,
    named,
    ratio,
    ticker,
    utc_day,
    with_columns,
)
from market_signals.functions.series import lag_expr, lead_expr
from market_signals.operators.dedupe import keep_last
from market_signals.operators.signals import filter_valid_scores

QUOTE_VALUE_COLUMNS = ("bid_price", "bid_size", "ask_price", "ask_size")

# Aggregate expressions that merge partial summaries for the same ticker and date.
_SUMMARY_AGGREGATES = {
    "first_trade": "min(first_trade)",
    "last_trade": "max(last_trade)",
    "high": "max(high)",
    "low": "min(low)",
    "volume": "sum(volume)",
    "n_trades": "sum(n_trades)",
}


def clean_quotes(ticks: DataFrame) -> DataFrame:
    """Normalize quotes and drop those missing a ticker or timestamp.

    Zero and crossed prices are left unchanged.
    """
    quotes = ticks.selectExpr(
        computed_once(ticker=ticker("ticker")),
        *(f"{finite(name)} AS {name}" for name in QUOTE_VALUE_COLUMNS),
        "ts",
        "quote_id",
    )
    return quotes.filter("ticker IS NOT NULL AND ts IS NOT NULL")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each ticker's latest cleaned quote by event time, breaking ties by highest ID."""
    return keep_last(quotes, ["ticker"], ["ts", "quote_id"])


def filter_valid_trades(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep trades with a ticker, a timestamp and a positive price, and add their UTC date."""
    trades = ticks.selectExpr(
        "trade_id",
        computed_once(ticker=ticker("ticker")),
        f"{utc_day('ts')} AS date",
        "ts",
        f"{finite('price')} AS price",
        f"{finite('size')} AS size",
        *extra_columns,
    )
    return trades.filter("ticker IS NOT NULL AND ts IS NOT NULL AND price > 0")


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated valid trades. Redelivered trades are exact duplicate rows."""
    return filter_valid_trades(ticks).distinct()


def day_summaries(trades: DataFrame, so_far: DataFrame | None = None) -> DataFrame:
    """Summarize cleaned trades by ticker and date, merging in existing summaries (``so_far``)."""
    partial_summaries = trades_to_summaries(trades).drop("ts")
    if so_far is not None:
        partial_summaries = partial_summaries.unionByName(
            so_far.select(*partial_summaries.columns)
        )
    return merge_summaries(partial_summaries)


def merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per ticker and date."""
    return partial_summaries.groupBy(*BAR_KEY).agg(*named(_SUMMARY_AGGREGATES))


def trades_to_summaries(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade summary, keeping its timestamp."""
    return trades.selectExpr(
        *BAR_KEY,
        "ts",
        "struct(ts, trade_id, price) AS first_trade",
        "struct(ts, trade_id, price, size) AS last_trade",
        "price AS high",
        "price AS low",
        "coalesce(size, 0D) AS volume",
        "1L AS n_trades",
    )


def summaries_to_bars(summaries: DataFrame) -> DataFrame:
    """Convert daily summaries to OHLCV bars."""
    price_columns = [
        "first_trade.price AS open",
        "high",
        "low",
        "last_trade.price AS close",
    ]
    return summaries.selectExpr(*BAR_KEY, *price_columns, "volume", "n_trades")


def get_last_two_trading_days(summaries: DataFrame) -> DataFrame:
    """Return each ticker's latest (``today``) and ``previous`` trading day summaries."""
    daily_structs = summaries.selectExpr(
        *BAR_KEY, f"struct(date, {', '.join(_SUMMARY_AGGREGATES)}) AS today"
    )
    window_columns = {
        "previous": lag_expr("today"),
        "is_latest": f"{lead_expr('date')} IS NULL",
    }
    return (
        with_columns(daily_structs, window_columns)
        .filter("is_latest")
        .select("ticker", "today", "previous")
    )


def market_snapshots(last_two_days: DataFrame) -> DataFrame:
    """Return each ticker's latest trade, current daily bar and previous close.

    Expects the output of ``get_last_two_trading_days``.
    """
    return last_two_days.selectExpr(
        "ticker",
        "today.last_trade.price AS latest_trade_price",
        "today.last_trade.size AS latest_trade_size",
        "today.first_trade.price AS today_open",
        "today.high AS today_high",
        "today.low AS today_low",
        "today.last_trade.price AS today_close",
        "today.volume AS today_volume",
        "previous.last_trade.price AS prev_close",
        "today.last_trade.ts AS ts",
    )


def flatten_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Flatten each ticker's latest vendor snapshot. Missing nested fields become nulls."""
    field_paths = {
        "latest_trade_price": "latest_trade.price",
        "latest_trade_size": "latest_trade.size",
        **{f"today_{name}": f"daily_bar.{name}" for name in OHLCV},
        "prev_close": "previous_daily_bar.close",
    }
    flattened = raw_snapshots.selectExpr(
        "snapshot_id",
        computed_once(ticker=ticker("ticker")),
        "fetched_at",
        *(f"{finite(path)} AS {name}" for name, path in field_paths.items()),
        "latest_trade.ts AS ts",
    )
    latest_snapshots = keep_last(
        flattened.filter("ticker IS NOT NULL"),
        ["ticker"],
        ["fetched_at", "snapshot_id"],
    )
    return latest_snapshots.drop("snapshot_id")


def feed_summary(feeds: Mapping[str, DataFrame], precision: int = 14) -> DataFrame:
    """Summarize each feed by UTC date: rows, time range and approximate distinct tickers and ticks.

    The first column of each feed must be its tick ID. The HyperLogLog sketches have
    2^``precision`` buckets; the default gives a relative error of about 1%.
    """
    tagged_feeds = [
        ticks.filter("ts IS NOT NULL").select(
            F.lit(name).alias("feed"),
            F.col(ticks.columns[0]).alias("tick_id"),
            "ticker",
            "ts",
        )
        for name, ticks in feeds.items()
    ]
    aggregates = {
        "n_rows": "count(*)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "n_tickers": f"hll_sketch_estimate(hll_sketch_agg({ticker('ticker')}, {precision}))",
        "n_ticks": f"hll_sketch_estimate(hll_sketch_agg(tick_id, {precision}))",
    }
    grouped = reduce(DataFrame.unionByName, tagged_feeds).groupBy(
        "feed", *named({"date": utc_day("ts")})
    )
    return grouped.agg(*named(aggregates))


def signal_board(
    quotes: DataFrame, snapshots: DataFrame, score_log: DataFrame
) -> DataFrame:
    """Join the latest quotes and snapshots with each ticker's latest next-day probability."""
    next_day_scores = filter_valid_scores(score_log).filter(
        F.col("horizon") == NEXT_DAY_TARGET
    )
    latest_scores = keep_last(
        next_day_scores.selectExpr(
            "ticker", "score_id", "date AS score_date", "probability"
        ),
        ["ticker"],
        ["score_date", "score_id"],
    )
    price_changes = snapshots.selectExpr(
        "ticker",
        "latest_trade_price",
        "prev_close",
        f"{ratio('latest_trade_price', 'prev_close')} - 1 AS day_change",
    )
    return (
        quotes.selectExpr("ticker", "bid_price", "ask_price", "ts AS quote_ts")
        .join(price_changes, "ticker", "outer")
        .join(latest_scores.drop("score_id"), "ticker", "left")
    )
