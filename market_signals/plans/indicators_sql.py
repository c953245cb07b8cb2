"""DuckDB SQL equivalents of the indicator queries."""

from market_signals.columns import HORIZONS
from market_signals.plans.inputs_sql import finite, build_query


def _build_indicator_query(columns: str) -> str:
    return build_query(f"SELECT ticker, date, {columns} FROM panel_indicators")


PRICE_RETURNS = _build_indicator_query(
    "close, return_1d, return_3d, return_5d, return_10d, return_21d"
)

MOVING_AVERAGES = _build_indicator_query(
    "sma_5, sma_20, sma_50, sma_ratio_5_20, sma_ratio_5_50, sma_ratio_20_50"
)

RANGE_52W = _build_indicator_query(
    "close, high_52w, low_52w, price_vs_52w_high, price_vs_52w_low"
)

ROLLING_VOLATILITY = _build_indicator_query(
    "volatility_5d, volatility_21d, volatility_ratio"
)

VOLUME_RATIOS = _build_indicator_query(
    "volume, volume_sma_5, volume_sma_21, volume_ratio_5d, volume_ratio_21d"
)

CANDLE_SHAPE = _build_indicator_query("high_low_range, close_open_diff")

RSI = _build_indicator_query("rsi_14, rsi_28")

BOLLINGER_BANDS = _build_indicator_query("bb_position, bb_width")

EXPONENTIAL_MEANS = _build_indicator_query("close, ewm_9, ewm_12, ewm_26")

MACD = _build_indicator_query("macd, macd_signal")

DIRECTION_LABELS = _build_indicator_query(
    f"{', '.join(HORIZONS)}, n_bars - bar AS bars_ahead"
)

LABEL_BALANCE = build_query(
    " UNION ALL ".join(
        f"""SELECT '{horizon}' AS horizon, count(*) AS n_rows, count(*) FILTER ({horizon} = 1) AS up_rows,
            count(*) FILTER (n_bars - bar < {horizon_bars}) AS unknown_rows, avg({horizon}) AS up_share,
            avg({horizon}) FILTER (n_bars - bar >= {horizon_bars}) AS known_up_share
        FROM panel_indicators"""
        for horizon, horizon_bars in HORIZONS.items()
    )
)

# Aggregate expressions over an equity curve with date, daily_return, equity and peak columns.
RETURN_METRICS = f"""count(*) AS n_days, arg_max(equity, date) - 1 AS total_return,
    coalesce(avg(daily_return) / nullif(stddev_samp(daily_return), 0) * sqrt(252), 0)
        AS sharpe_ratio,
    min(equity / peak - 1) AS max_drawdown,
    if(max_drawdown = 0, 0, {finite("(pow(total_return + 1, 252 / n_days) - 1) / -max_drawdown")})
        AS calmar_ratio,
    avg((daily_return > 0)::INT) AS win_rate"""

TICKER_RISK_METRICS = build_query(
    f"""SELECT ticker, {RETURN_METRICS}
    FROM (SELECT *, max(equity) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM held)
    GROUP BY ticker""",
    held="""SELECT ticker, date, return_1d AS daily_return,
            close / first(close) OVER (PARTITION BY ticker ORDER BY date) AS equity
        FROM panel_indicators QUALIFY bar > 1""",
)
