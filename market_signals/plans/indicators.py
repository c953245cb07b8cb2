"""Queries that compute individual indicators, labels and risk metrics from the broker's bars."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import BAR_KEY, PRICE_COLUMNS
from market_signals.operators import exponential, features, indicators, portfolio
from market_signals.operators.indicators import add_indicators
from market_signals.plans.inputs import vendor_panel


def price_returns(spark: SparkSession, landing: str) -> DataFrame:
    """Compute returns over 1, 3, 5, 10 and 21 bars."""
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), indicators.returns()), "close"
    )


def moving_averages(spark: SparkSession, landing: str) -> DataFrame:
    """Compute 5-, 20- and 50-bar simple moving averages of the close, and their ratios."""
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), indicators.moving_averages())
    )


def range_52w(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each ticker's 52-week high and low, and the close relative to each."""
    bars = add_indicators(vendor_panel(spark, landing), indicators.yearly_range())
    return _select_indicator_columns(bars, "close")


def rolling_volatility(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the 5- and 21-bar rolling volatility of daily returns, and their ratio."""
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), indicators.volatility())
    )


def volume_ratios(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the ratio of each bar's volume to its 5- and 21-bar moving averages."""
    bars = add_indicators(vendor_panel(spark, landing), indicators.volume_ratios())
    return _select_indicator_columns(bars, "volume")


def candle_shape(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each bar's high-low range and open-to-close change."""
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), indicators.candle_shape())
    )


def rsi(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the relative strength index (RSI) over 14 and 28 bars."""
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), indicators.rsi())
    )


def bollinger_bands(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the position of each close within its 20-bar Bollinger bands, and the band width."""
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), indicators.bollinger())
    )


def exponential_means(spark: SparkSession, landing: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 9, 12 and 26."""
    spans = {f"ewm_{span}": span for span in (9, 12, 26)}
    bars = exponential.add_exponential_means(
        vendor_panel(spark, landing), "close", spans
    )
    return _select_indicator_columns(bars, "close")


def macd(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the MACD line and its signal line."""
    return _select_indicator_columns(exponential.add_macd(vendor_panel(spark, landing)))


def direction_labels(spark: SparkSession, landing: str) -> DataFrame:
    """Label whether the close is higher at each horizon, and count the remaining bars."""
    label_indicators = indicators.direction_labels(), indicators.bars_ahead()
    return _select_indicator_columns(
        add_indicators(vendor_panel(spark, landing), *label_indicators)
    )


def label_balance(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each horizon's share of UP labels, with and without rows whose outcome is unknown."""
    return features.label_balance(vendor_panel(spark, landing))


def ticker_risk_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Compute buy-and-hold return and risk metrics for each ticker."""
    return portfolio.buy_and_hold_metrics(vendor_panel(spark, landing))


def _select_indicator_columns(bars: DataFrame, *value_columns: str) -> DataFrame:
    """Select the bar key, the given ``value_columns`` and all added indicator columns."""
    indicator_columns = [name for name in bars.columns if name not in PRICE_COLUMNS]
    return bars.select(*BAR_KEY, *value_columns, *indicator_columns)
