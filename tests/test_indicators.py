"""Tests for indicators, labels and the feature table against hand-computed values and pandas."""

import numpy as np
import pandas as pd
import pytest

from market_signals.columns import FEATURE_TABLE_COLUMNS, SENTIMENT_FEATURES
from market_signals.operators import features, indicators, sentiment
from market_signals.operators.exponential import add_exponential_means, add_macd
from market_signals.operators.indicators import add_indicators
from market_signals.operators.selection import filter_date_range
from market_signals.sources.files import get_input_size_bytes
from market_signals.sources.prices import PRICE_SCHEMA
from tests.support import assert_close, day, collect_sorted_rows, table

NEWS_SCHEMA = "ticker STRING, date DATE, sentiment_score DOUBLE"


def make_price_panel(spark, **closes):
    """Create bars on alternate days to catch windows that count calendar days instead of bars."""
    rows = [
        (
            day(2 * i),
            ticker,
            close * 0.99,
            close * 1.02,
            close * 0.97,
            close,
            100.0 + i % 7,
        )
        for ticker, series in closes.items()
        for i, close in enumerate(map(float, series))
    ]
    return table(spark, PRICE_SCHEMA, reversed(rows))


def random_walk(length, seed):
    return 50 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())


def values(bars_df, *columns):
    return [
        row[2:]
        for row in collect_sorted_rows(bars_df.select("ticker", "date", *columns))
    ]


def test_indicators_match_hand_computed_values(spark):
    bars_df = add_indicators(
        add_exponential_means(
            make_price_panel(spark, A=[10, 11, 12, 11, 13]), "close", {"ewm": 3}
        ),
        indicators.returns([1]),
        indicators.moving_averages([3]),
        indicators.rsi([2]),
        indicators.yearly_range(3),
        indicators.direction_labels(),
        indicators.bars_ahead(),
    )
    columns = [
        "return_1d",
        "sma_3",
        "ewm",
        "rsi_2",
        "low_52w",
        "target_1d",
        "bars_ahead",
    ]
    expected = [
        (None, None, 10, None, None, 1, 4),
        (0.1, None, 10.666667, None, None, 1, 3),
        (0.090909, 11, 11.428571, None, 10, 0, 2),
        (-0.083333, 11.333333, 11.2, 50, 11, 1, 1),
        (0.181818, 12, 12.129032, 66.666667, 11, 0, 0),
    ]
    assert_close(values(bars_df, *columns), expected, tolerance=1e-6)


def test_constant_prices_give_exact_zeros_regardless_of_earlier_values(spark):
    bars_df = make_price_panel(spark, A=[1e9, 0.3, *[0.1] * 22])
    indicators_df = add_indicators(
        bars_df, indicators.bollinger(), indicators.volatility()
    )
    columns = ["bb_position", "bb_width", "volatility_21d", "volatility_ratio"]
    assert values(indicators_df, *columns)[-1] == (0.0, 0.0, 0.0, None)


def test_labels_can_be_null_when_future_price_is_unknown(spark):
    labelled_df = add_indicators(
        make_price_panel(spark, A=[1, 2, 2]), indicators.direction_labels(unknown=None)
    )
    assert values(labelled_df, "target_1d", "target_5d") == [
        (1, None),
        (0, None),
        (None, None),
    ]


def test_exponential_means_match_pandas_on_long_and_extreme_series(spark):
    series = {
        "A": random_walk(7000, 1),
        "HUGE": [1e300] * 2200,
        "SPIKE": [1e12, *[1.0] * 2200],
    }
    spans = {"ewm_9": 9, "ewm_26": 26}
    bars_df = add_exponential_means(
        add_macd(make_price_panel(spark, **series)), "close", spans
    )
    result_pdf = bars_df.orderBy("ticker", "date").toArrow().to_pandas()
    for _, ticker_pdf in result_pdf.groupby("ticker"):
        close = ticker_pdf.close
        tolerance = 1e-12 * ticker_pdf.close.max()
        for name, span in spans.items():
            np.testing.assert_allclose(
                ticker_pdf[name], close.ewm(span=span).mean(), rtol=1e-12
            )
        macd = close.ewm(span=12).mean() - close.ewm(span=26).mean()
        np.testing.assert_allclose(
            ticker_pdf.macd_signal, macd.ewm(span=9).mean(), atol=tolerance
        )
        assert (ticker_pdf.ewm_9.iloc[0], ticker_pdf.macd.iloc[0]) == (close.iloc[0], 0)


@pytest.mark.parametrize("spans", [{"none": 1}, {"short": 2, "long": 500}])
def test_rejects_invalid_spans(spark, spans):
    with pytest.raises(ValueError, match="span"):
        add_exponential_means(make_price_panel(spark, A=[1]), "close", spans)


def test_sentiment_joins_only_to_same_day_bar(spark):
    scores = [0.5, -0.5, None, float("nan"), float("inf")]
    articles = [("A", day(0), score) for score in scores]
    articles += [
        ("A", day(1), 0.9),
        ("A", day(4), None),
        ("A", day(8), 0.2),
        ("B", day(2), 1.0),
    ]
    bars_df = sentiment.add_sentiment(
        make_price_panel(spark, A=[1] * 5), table(spark, NEWS_SCHEMA, articles)
    )
    expected = [(0, 0.5**0.5, 2, 0), *[(0, 0, 0, 0)] * 3, (0.2, 0, 1, 0.16)]
    assert_close(values(bars_df, *SENTIMENT_FEATURES), expected)


def test_missing_sentiment_column_gives_zeros_and_logs_warning(spark, caplog):
    unscored_df = table(spark, "ticker STRING, date DATE", [("A", day(0))])
    bars_df = sentiment.add_sentiment(make_price_panel(spark, A=[1]), unscored_df)
    assert values(bars_df, *SENTIMENT_FEATURES) == [(0, 0, 0, 0)]
    assert "no sentiment_score" in caplog.text


@pytest.fixture(scope="module")
def history(spark):
    lengths = {"LONG": 620, "ENDED": 400, "JUST": 252, "SHORT": 251}
    bars_df = make_price_panel(
        spark,
        **{ticker: random_walk(length, length) for ticker, length in lengths.items()},
    )
    dirty_bars_df = bars_df.selectExpr(
        "* EXCEPT (open, volume)",
        f"if(date = DATE '{day(600)}', 0, open) AS open",
        f"if(date = DATE '{day(700)}', NULL, volume) AS volume",
    )
    scores = [("LONG", day(i), i % 5 / 4) for i in range(0, 1240, 6)]
    articles_df = table(spark, NEWS_SCHEMA, scores)
    return dirty_bars_df, articles_df


@pytest.fixture(scope="module")
def full_table(history):
    return collect_sorted_rows(features.build_feature_table(*history))


def test_feature_table_matches_pandas(full_table):
    features_pdf = pd.DataFrame(full_table, columns=FEATURE_TABLE_COLUMNS)
    # In addition to the warm-up period, a zero open drops one bar and a null volume drops 21.
    assert features_pdf.ticker.value_counts().to_dict() == {
        "LONG": 369 - 22,
        "ENDED": 149 - 22,
        "JUST": 1,
    }
    assert not features_pdf.isna().any(axis=None)

    close = pd.Series(random_walk(620, 620), [day(2 * i) for i in range(620)])
    deltas = close.diff()
    bb_window = close.rolling(20)
    expected = {
        "return_21d": close / close.shift(21) - 1,
        "sma_ratio_5_50": close.rolling(5).mean() / close.rolling(50).mean(),
        "high_52w": close.rolling(252).max(),
        "price_vs_52w_low": close / close.rolling(252).min(),
        "volatility_21d": (deltas / close.shift()).rolling(21).std(),
        "rsi_14": 100
        * deltas.where(deltas > 0, 0).rolling(14).sum()
        / deltas.abs().rolling(14).sum(),
        "bb_position": 0.5 + (close - bb_window.mean()) / (4 * bb_window.std()),
        "target_63d": close.shift(-63) > close,
    }
    ticker_pdf = features_pdf[features_pdf.ticker == "LONG"].set_index("date")
    for name, column in expected.items():
        np.testing.assert_allclose(
            ticker_pdf[name], column[ticker_pdf.index].astype(float), atol=1e-8
        )


def test_reports_reason_for_unscorable_tickers(spark):
    bars_df = make_price_panel(
        spark, FINE=random_walk(260, 3), SHORT=[1, 2], RISING=range(1, 300)
    )
    requested_df = table(
        spark, "ticker STRING", [("FINE",), ("SHORT",), ("RISING",), ("GHOST",)]
    )
    assert collect_sorted_rows(
        features.find_unscorable_tickers(requested_df, bars_df)
    ) == [
        ("GHOST", 0, "no_prices"),
        ("RISING", 299, "incomplete"),
        ("SHORT", 2, "short_history"),
    ]


@pytest.fixture
def stored_bars(spark, history, tmp_path, monkeypatch):
    """Return Parquet-backed bars, with TASK_BYTES reduced so that each core gets three tasks."""
    bars_dir = tmp_path / "daily bars"
    history[0].write.parquet(str(bars_dir))
    size_bytes = sum(file.stat().st_size for file in bars_dir.glob("*.parquet"))
    monkeypatch.setattr(
        features, "TASK_BYTES", size_bytes / 2.5 / spark.sparkContext.defaultParallelism
    )
    bars_df = spark.read.parquet(str(bars_dir))
    assert get_input_size_bytes(bars_df) == size_bytes
    return bars_df


def test_feature_table_partition_count_scales_with_input_size(
    spark, history, stored_bars, full_table
):
    scored_df, unscored_df = (
        features.build_feature_table(stored_bars, news_df)
        for news_df in (history[1], None)
    )
    for df in (scored_df, unscored_df):
        assert df.rdd.getNumPartitions() == 3 * spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(scored_df) == full_table


def test_incremental_features_partition_count_scales_with_input_size(
    spark, history, stored_bars
):
    incremental_df = features.build_incremental_features(
        stored_bars, history[1], day(1200)
    )
    assert (
        incremental_df.rdd.getNumPartitions()
        == 3 * spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        features.build_incremental_features(*history, day(1200))
    )
