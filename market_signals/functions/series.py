"""Window expressions over each ticker's bars. Periods are measured in bars, not calendar days.

The input must have one row per ticker and date. Each ticker then has at most 366 rows per year
regardless of duplicates in the raw data, which bounds the size of every window partition.
"""

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"

BAR_NUMBER = f"row_number() OVER ({_TICKER_WINDOW})"


def lag_expr(value: str, periods: int = 1) -> str:
    """Return the value ``periods`` bars earlier, or null if there is no such bar."""
    return f"lag({value}, {periods}) OVER ({_TICKER_WINDOW})" if periods else value


def lead_expr(value: str, periods: int = 1) -> str:
    """Return the value ``periods`` bars later, or null if there is no such bar."""
    return f"lead({value}, {periods}) OVER ({_TICKER_WINDOW})"


def pct_change(value: str, periods: int = 1) -> str:
    """Return the fractional change from the value ``periods`` bars earlier."""
    return f"(try_divide({value}, {lag_expr(value, periods)}) - 1)"


def rolling_aggregate(agg_func: str, value: str, window_size: int) -> str:
    """Aggregate up to ``window_size`` doubles ending at the current row, treating null as NaN.

    Spark rescans the window frame for every row, which dominates the cost of computing features.
    NaN propagates through a sum, so missing values are detected without null checks or a count.
    """
    window_spec = f"{_TICKER_WINDOW} ROWS {window_size - 1} PRECEDING"
    return f"{agg_func}(coalesce({value}, double('NaN'))) OVER ({window_spec})"


def aggregate_over_ticker(agg_expr: str) -> str:
    """Evaluate an aggregate over all of a ticker's bars, in the same pass as the other windows."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"{agg_expr} OVER ({_TICKER_WINDOW} {frame})"


def rolling(agg_func: str, value: str, window_size: int) -> str:
    """Return the rolling ``sum`` or ``stddev_samp``, or null if any value in the window is missing."""
    result = f"nanvl({rolling_aggregate(agg_func, value, window_size)}, double(NULL))"
    return f"CASE WHEN {BAR_NUMBER} >= {window_size} THEN {result} END"


def rolling_mean(value: str, window_size: int) -> str:
    """Return the mean of the last ``window_size`` values, or null if any is missing."""
    return f"({rolling('sum', value, window_size)} / {window_size}D)"
