"""Column names of the price, news and feature datasets, and the prediction horizons."""

from collections.abc import Iterable

BAR_KEY = ("ticker", "date")
OHLCV = ("open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("date", "ticker", *OHLCV)

NEWS_KEY = ("ticker", "date", "title")
ARTICLE_COLUMNS = ("date", "ticker", "title", "article", "publisher", "url")
NEWS_COLUMNS = (*ARTICLE_COLUMNS, "sentiment_score")

# Model inputs, in feature vector order.
PRICE_FEATURES = (
    "return_1d",
    "return_3d",
    "return_5d",
    "return_10d",
    "return_21d",
    "sma_ratio_5_20",
    "sma_ratio_5_50",
    "sma_ratio_20_50",
    "price_vs_52w_high",
    "price_vs_52w_low",
    "volatility_5d",
    "volatility_21d",
    "volatility_ratio",
    "volume_ratio_5d",
    "volume_ratio_21d",
    "high_low_range",
    "close_open_diff",
    "rsi_14",
    "rsi_28",
    "macd",
    "macd_signal",
    "bb_position",
    "bb_width",
)
SENTIMENT_FEATURES = (
    "sentiment_mean",
    "sentiment_std",
    "news_count",
    "sentiment_momentum",
)
FEATURES = (*PRICE_FEATURES, *SENTIMENT_FEATURES)

# Price and volume levels used to derive the features. Stored, but not used as model inputs.
FEATURE_LEVELS = (
    "sma_5",
    "sma_20",
    "sma_50",
    "high_52w",
    "low_52w",
    "volume_sma_5",
    "volume_sma_21",
)

# Maps each label column to its prediction horizon in bars.
HORIZONS = {f"target_{n_bars}d": n_bars for n_bars in (1, 5, 21, 63, 252)}

# Horizon names used in exports.
HORIZON_DISPLAY_NAMES = dict(
    zip(HORIZONS, ("next_day", "1_week", "1_month", "3_months", "1_year"))
)

NEXT_DAY_TARGET = "target_1d"

FEATURE_TABLE_COLUMNS = (*PRICE_COLUMNS, *FEATURE_LEVELS, *FEATURES, *HORIZONS)

TRADING_DAYS_PER_YEAR = 252


def resolve_horizons(horizons: Iterable[str] | None = None) -> list[str]:
    """Validate the requested horizons and return them shortest first. Defaults to all horizons."""
    requested = set(horizons or HORIZONS)
    if unknown := sorted(requested - set(HORIZONS)):
        raise ValueError(f"Unknown horizons {unknown}; choose from {list(HORIZONS)}")
    return [horizon for horizon in HORIZONS if horizon in requested]
