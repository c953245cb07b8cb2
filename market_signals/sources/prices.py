"""Normalize each raw price source to the bar schema.

Each parser returns unvalidated candidates: the source's ingestion order columns, followed by
``date``, ``ticker`` and the OHLCV values. Invalid values become null and their rows are retained,
so audits can account for every row. Use ``filter_complete_bars`` to keep only the usable rows.
"""

from datetime import date

from pyspark.sql import DataFrame

from market_signals.columns import OHLCV
from market_signals.functions import (
    computed_once,
    decimal_text,
    finite,
    leading_day,
    ticker,
    utc_day,
)

PRICE_SCHEMA = (
    f"date DATE, ticker STRING, {', '.join(f'{name} DOUBLE' for name in OHLCV)}"
)

IS_COMPLETE_BAR = "ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL"


def filter_complete_bars(candidates_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ticker, date and close."""
    return candidates_df.filter(IS_COMPLETE_BAR)


def archive_candidates(
    lines: DataFrame, order: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """Parse a historical export's strings into typed bars, without time zone conversion."""
    return lines.selectExpr(
        *order,
        computed_once(date=leading_day("date"), ticker=ticker("symbol")),
        *(f"{decimal_text(name)} AS {name}" for name in OHLCV),
    )


def wide_candidates(downloads: DataFrame) -> DataFrame:
    """Explode each download row into one bar per ticker; ``slot`` is its 1-based position."""
    exploded_df = downloads.selectExpr(
        "row_id", "date", "bars", "posexplode(tickers) AS (at, symbol)"
    )
    return exploded_df.selectExpr(
        "row_id",
        "at + 1 AS slot",
        "date",
        computed_once(ticker=ticker("symbol")),
        *(f"{finite(f'get(bars, at).{name}')} AS {name}" for name in OHLCV),
    )


def vendor_candidates(
    bars: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Normalize a broker's daily bars, deriving ``date`` from the timestamp in UTC.

    Only dates in ``[start, end)`` are read. The filters use the raw timestamp column to allow
    predicate pushdown.
    """
    if start:
        bars = bars.filter(f"ts >= TIMESTAMP '{start} 00:00:00Z'")
    if end:
        bars = bars.filter(f"ts < TIMESTAMP '{end} 00:00:00Z'")
    return bars.selectExpr(
        "bar_id",
        f"{utc_day('ts')} AS date",
        computed_once(ticker=ticker("symbol")),
        *(f"{finite(name)} AS {name}" for name in OHLCV),
    )
