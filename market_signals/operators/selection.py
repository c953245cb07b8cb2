"""Select and filter by ticker and date."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_signals.functions import constant_rows, listed_ticker, named, ticker
from market_signals.functions.text import WHITE_SPACE

# Default lookback window, in calendar days before the latest date.
LOOKBACK_DAYS = 30

type Tickers = str | Iterable[str] | DataFrame | None


def parse_tickers(tickers: str | Iterable[str] | None) -> list[str]:
    """Parse a list or comma-separated string into sorted, distinct, normalised tickers."""
    symbols = tickers.split(",") if isinstance(tickers, str) else tickers or ()
    return sorted({symbol.strip(WHITE_SPACE).upper() for symbol in symbols} - {""})


def create_ticker_df(
    spark: SparkSession, tickers: str | Iterable[str] | DataFrame
) -> DataFrame:
    """Create a DataFrame with one row per requested ticker."""
    if isinstance(tickers, DataFrame):
        return distinct_tickers(tickers)
    rows = [{"ticker": symbol} for symbol in parse_tickers(tickers)]
    return constant_rows(spark, rows, "ticker STRING")


def distinct_tickers(df: DataFrame, column: str = "ticker") -> DataFrame:
    """Return the distinct, normalised tickers in a column."""
    return df.selectExpr(f"{ticker(column)} AS ticker").dropna().distinct()


def index_tickers(constituents: DataFrame) -> DataFrame:
    """Return index constituents in the price sources' ticker format, with their listing counts."""
    tickers = constituents.selectExpr(f"{listed_ticker('symbol')} AS ticker").dropna()
    return tickers.groupBy("ticker").agg(*named({"n_listings": "count(*)"}))


def ticker_universe(
    news_tickers: DataFrame,
    constituents: DataFrame,
    explicit_tickers: str | Iterable[str] | None = None,
) -> DataFrame:
    """Return the tickers to fetch and their ``origin``: the explicit list, else news, else index."""
    if requested := parse_tickers(explicit_tickers):
        origin = "explicit"
        tickers = create_ticker_df(constituents.sparkSession, requested)
    elif not news_tickers.isEmpty():
        origin, tickers = "news", news_tickers
    else:
        origin = "index"
        tickers = index_tickers(constituents)
    return tickers.select("ticker", F.lit(origin).alias("origin"))


def filter_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter to the requested tickers, if any. A list of tickers is pushed down to the scan."""
    if isinstance(tickers, DataFrame):
        requested_df = distinct_tickers(tickers)
        if requested_df.isEmpty():
            return df
        return df.join(requested_df, "ticker", "left_semi").select(*df.columns)
    requested = parse_tickers(tickers)
    return df.filter(F.col("ticker").isin(requested)) if requested else df


def find_missing_tickers(
    requested: str | Iterable[str] | DataFrame, df: DataFrame
) -> DataFrame:
    """Return the requested tickers that have no rows in ``df``."""
    existing_tickers = df.select("ticker").distinct()
    return create_ticker_df(df.sparkSession, requested).join(
        existing_tickers, "ticker", "left_anti"
    )


def filter_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to dates from ``start`` (inclusive) to ``end`` (exclusive); either may be None."""
    if start:
        df = df.filter(F.col("date") >= F.lit(start))
    if end:
        df = df.filter(F.col("date") < F.lit(end))
    return df


def get_lookback_start(
    df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Collect the lookback window's start date for predicate pushdown; None if ``df`` is empty."""
    max_date = df.agg(F.max("date")).first()[0]
    return max_date and max_date - timedelta(days=lookback_days)
