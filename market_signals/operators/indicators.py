"""Technical indicators computed over fixed-size windows of bars.

An indicator is a list of steps. Each step maps new column names to SQL expressions over the bar
columns and earlier steps. ``add_indicators`` runs the same step of all indicators in one
projection, so any number of them costs one shuffle by ticker, one sort and two window passes::

    add_indicators(bars, returns(), rsi(periods=(7,)), bollinger())
"""

from collections.abc import Sequence
from itertools import combinations, zip_longest

from pyspark.sql import DataFrame

from market_signals.columns import HORIZONS, TRADING_DAYS_PER_YEAR
from market_signals.functions import ratio, with_columns
from market_signals.functions.series import (
    BAR_NUMBER,
    pct_change,
    lag_expr,
    lead_expr,
    rolling,
    rolling_mean,
    rolling_aggregate,
    aggregate_over_ticker,
)

type Indicator = list[dict[str, str]]

# Avoids division by zero in the Bollinger band position when the band width is near zero.
_BAND_EPSILON = 1e-9

# Long-window highs and lows are built from sub-windows of this many bars.
_EXTREMA_STRIDE = 21


def add_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add indicators to a panel with one row per ticker and date and no null close.

    Columns whose names start with an underscore are intermediate results and are dropped.
    """
    temp_columns = set()
    for steps in zip_longest(*indicators, fillvalue={}):
        columns = {name: expr for step in steps for name, expr in step.items()}
        temp_columns.update(name for name in columns if name.startswith("_"))
        bars = with_columns(bars, columns)
    return bars.drop(*temp_columns)


def returns(periods: Sequence[int] = (1, 3, 5, 10, 21)) -> Indicator:
    """Define ``return_Nd``, the relative change in the close over N bars."""
    return [{f"return_{period}d": pct_change("close", period) for period in periods}]


def moving_averages(periods: Sequence[int] = (5, 20, 50)) -> Indicator:
    """Define ``sma_N``, the N-bar mean close, and ``sma_ratio_A_B`` for each short/long pair."""
    period_pairs = combinations(sorted(periods), 2)
    return [
        {f"sma_{period}": rolling_mean("close", period) for period in periods},
        {f"sma_ratio_{a}_{b}": ratio(f"sma_{a}", f"sma_{b}") for a, b in period_pairs},
    ]


def yearly_range(period: int = TRADING_DAYS_PER_YEAR) -> Indicator:
    """Define the 52-week highest and lowest close, and the ratio of the close to each.

    Spark rescans a sliding window frame for every row. Combining twelve monthly highs or lows
    gives the same values with an eighth of the work.
    """
    stride = min(period, _EXTREMA_STRIDE)
    offsets = [*range(0, period - stride, stride), period - stride]

    def build_extremum_expr(sql_function: str, monthly_column: str) -> str:
        lag_exprs = ", ".join(lag_expr(monthly_column, offset) for offset in offsets)
        return f"CASE WHEN _bar >= {period} THEN {sql_function}({monthly_column}, {lag_exprs}) END"

    return [
        {
            "_bar": BAR_NUMBER,
            "_high": rolling_aggregate("max", "close", stride),
            "_low": rolling_aggregate("min", "close", stride),
        },
        {
            "high_52w": build_extremum_expr("greatest", "_high"),
            "low_52w": build_extremum_expr("least", "_low"),
        },
        {
            "price_vs_52w_high": ratio("close", "high_52w"),
            "price_vs_52w_low": ratio("close", "low_52w"),
        },
    ]


def volatility(short: int = 5, long: int = 21) -> Indicator:
    """Define the sample standard deviation of daily returns over two periods, and their ratio."""
    return [
        {"_return": pct_change("close")},
        {
            f"volatility_{period}d": rolling("stddev_samp", "_return", period)
            for period in (short, long)
        },
        {"volatility_ratio": ratio(f"volatility_{short}d", f"volatility_{long}d")},
    ]


def volume_ratios(periods: Sequence[int] = (5, 21)) -> Indicator:
    """Define the N-bar mean volume and the ratio of each bar's volume to it."""
    return [
        {f"volume_sma_{period}": rolling_mean("volume", period) for period in periods},
        {
            f"volume_ratio_{period}d": ratio("volume", f"volume_sma_{period}")
            for period in periods
        },
    ]


def candle_shape() -> Indicator:
    """Define the high-low range relative to the close, and the open-to-close return."""
    return [
        {
            "high_low_range": ratio("high - low", "close"),
            "close_open_diff": ratio("close - open", "open"),
        }
    ]


def rsi(periods: Sequence[int] = (14, 28)) -> Indicator:
    """Define the relative strength index using simple averages; null if a window has no losses."""

    def build_rsi_expr(period: int) -> str:
        gains = rolling_aggregate("sum", "greatest(_move, 0D)", period)
        losses = rolling_aggregate("sum", "greatest(-_move, 0D)", period)
        return f"CASE WHEN _bar > {period} THEN 100 - 100 / (1 + {ratio(gains, losses)}) END"

    return [
        {"_bar": BAR_NUMBER, "_move": f"close - {lag_expr('close')}"},
        {f"rsi_{period}": build_rsi_expr(period) for period in periods},
    ]


def bollinger(period: int = 20, num_std: float = 2.0) -> Indicator:
    """Define the close's position within its Bollinger bands, and their width relative to the mean.

    The position is exactly 0 when all closes in the window are equal. Otherwise, the tiny
    denominator would amplify floating-point error in their mean.
    """
    lower = "(_centre - _reach)"
    upper = "(_centre + _reach)"
    position = f"(close - {lower}) / ({upper} - {lower} + {_BAND_EPSILON}D)"
    return [
        {
            "_centre": rolling_mean("close", period),
            "_reach": f"{num_std}D * {rolling('stddev_samp', 'close', period)}",
        },
        {
            "bb_position": f"if(_reach = 0, 0D, {position})",
            "bb_width": ratio(f"{upper} - {lower}", "_centre"),
        },
    ]


def direction_labels(unknown: int | None = 0) -> Indicator:
    """Define ``target_Nd``: 1 if the close N bars later is strictly higher, else 0.

    A ticker's last N bars have no such close and are labelled ``unknown``. The default of 0 makes
    them indistinguishable from DOWN labels; pass None to leave them null.
    """
    fallback = "NULL" if unknown is None else unknown
    return [
        {
            name: f"coalesce(int({lead_expr('close', offset)} > close), {fallback})"
            for name, offset in HORIZONS.items()
        }
    ]


def bars_ahead() -> Indicator:
    """Define the number of later bars for the ticker, which shows whether a label was observed."""
    return [{"bars_ahead": f"{aggregate_over_ticker('count(*)')} - {BAR_NUMBER}"}]


def next_return() -> Indicator:
    """Define the forward return from the current close to the next one."""
    return [{"next_return": f"{ratio(lead_expr('close'), 'close')} - 1"}]
