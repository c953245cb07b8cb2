"""Test queries on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from market_signals.columns import HORIZONS, NEXT_DAY_TARGET
from market_signals.plans import (
    alignment,
    exports,
    features,
    indicators,
    market,
    news,
    prices,
    scores,
)
from market_signals.sources.tables import SCHEMAS
from tests.support import (
    assert_close,
    day,
    parse_utc,
    write_landing_tables,
    collect_sorted_rows,
    make_zip_bytes,
)


def noon(day_offset):
    return parse_utc(f"{day(day_offset)} 12:00")


def make_bar(symbol, day_offset, close, **fields):
    return {"symbol": symbol, "ts": noon(day_offset), "close": close, **fields}


def make_bars_from_closes(symbol, *closes):
    return [
        make_bar(symbol, day_offset, close) for day_offset, close in enumerate(closes)
    ]


def make_article(symbol, day_offset, title, score=None, **fields):
    keys = {
        "stock_symbol": symbol,
        "date": str(day(day_offset)),
        "article_title": title,
    }
    return {**keys, "sentiment_score": score, **fields}


def score(ticker, day_offset, probability, horizon=NEXT_DAY_TARGET, run_id=1):
    keys = {"ticker": ticker, "date": day(day_offset), "horizon": horizon}
    return {**keys, "probability": probability, "run_id": run_id}


def fit(run_id, trained_at, **fields):
    keys = {"run_id": run_id, "horizon": NEXT_DAY_TARGET, "model_type": "forest"}
    return {**keys, "trained_at": trained_at, "roc_auc": 0.6, **fields}


def make_archive_line(symbol, day_offset, close):
    return {"symbol": symbol, "date": str(day(day_offset)), "close": close}


@pytest.fixture
def landed(tmp_path):
    """Return a landing table writer that assigns sequential row IDs. Omitted tables are empty."""

    def add_row_ids(table_name, rows):
        return [
            {SCHEMAS[table_name].split()[0]: row_id, **row}
            for row_id, row in enumerate(rows, 1)
        ]

    return lambda **tables: write_landing_tables(
        tmp_path, **{n: add_row_ids(n, tables.get(n, ())) for n in SCHEMAS}
    )


def test_scored_outcomes(spark, landed):
    score_log = [
        score("A", 0, 0.1),
        score("A", 0, 0.7, run_id=2),
        score("A", 0, None, run_id=3),
    ]
    score_log += [
        score("A", 1, 1.0),
        score("A", 1, math.nan),
        score("A", 2, 0.5),
        score("a", 0, 0.5),
    ]
    score_log += [
        score("A", 3, 0.0),
        score("A", 0, 0.4, "target_5d"),
        score("A", 1, 1.5, "target_5d"),
    ]
    landing = landed(
        vendor_bars=make_bars_from_closes(" a", 10.0, 12.0, 0.0, 12.0),
        score_log=score_log,
    )
    expected = [
        (NEXT_DAY_TARGET, "A", day(0), 2, 0.7, 1, 0.2),
        (NEXT_DAY_TARGET, "A", day(1), 1, 1.0, 0, 0.0),
        (NEXT_DAY_TARGET, "A", day(3), 1, 0.0, 0, None),
        ("target_5d", "A", day(0), 1, 0.4, 0, 0.2),
    ]
    assert_close(collect_sorted_rows(scores.scored_outcomes(spark, landing)), expected)


def test_monitor_history_with_scores_after_last_bar(spark, landed):
    """Closes alternate between 1 and 2 for 36 days, and all four tickers are predicted perfectly."""
    bars = [
        row
        for ticker in "ABCD"
        for row in make_bars_from_closes(ticker, *[1.0, 2.0] * 18)
    ]
    score_log = [
        score(ticker, n, 0.2 if n % 2 else 0.8) for ticker in "ABCD" for n in range(36)
    ]
    end_of_day = parse_utc(f"{day(28)} 23:59:59")
    fits = [
        fit(1, end_of_day),
        fit(2, end_of_day + timedelta(seconds=1), accuracy=0.75),
    ]
    score_log += [score("A", 35, None), score("A", 500, 0.5)]
    landing = landed(vendor_bars=bars, score_log=score_log, model_fits=fits)
    history_df = scores.monitor_history(spark, landing)
    null_metrics = [None] * 7 + [False]
    expected_latest = (
        NEXT_DAY_TARGET,
        "OK",
        124,
        1.0,
        1.0,
        0.75,
        0.6,
        -0.25,
        -0.4,
        1.0,
    )
    assert history_df.count() == 30
    assert collect_sorted_rows(
        history_df.filter(f"horizon = '{NEXT_DAY_TARGET}'").drop("horizon")
    ) == [
        (day(0), None, "INSUFFICIENT_DATA", 4, *null_metrics),
        (day(7), None, "INSUFFICIENT_DATA", 32, *null_metrics),
        (day(14), None, "INSUFFICIENT_DATA", 60, *null_metrics),
        (day(21), None, "INSUFFICIENT_DATA", 88, *null_metrics),
        (day(28), "v1", "OK", 116, 1.0, 1.0, 0.0, 0.6, -1.0, -0.4, 1.0, False),
        (day(35), "v2", *expected_latest[1:], True),
    ]
    assert (
        collect_sorted_rows(scores.recent_performance(spark, landing))[0]
        == expected_latest
    )


def test_signal_history_and_top_signals(spark, landed):
    score_log = [
        score("A", 0, 0.75),
        score("B", 0, 0.74996),
        score("C", 0, 0.25),
        score("C", 0, None),
    ]
    score_log += [score("D", 0, 0.9, run_id=2), score("D", 1, 0.5, "target_5d")]
    landing = landed(
        score_log=score_log, model_fits=[fit(1, noon(0), confidence_threshold=0.75)]
    )
    assert collect_sorted_rows(scores.signal_history(spark, landing)) == [
        ("A", day(0), NEXT_DAY_TARGET, "UP", "UP", 0.75, 0.75, True),
        ("B", day(0), NEXT_DAY_TARGET, "HOLD", "UP", 0.75, 0.75, True),
        ("C", day(0), NEXT_DAY_TARGET, "DOWN", "DOWN", 0.25, 0.75, False),
        ("D", day(0), NEXT_DAY_TARGET, "UP", "UP", 0.9, 0.52, True),
        ("D", day(1), "target_5d", "HOLD", "UP", 0.5, 0.52, False),
    ]
    assert collect_sorted_rows(scores.top_signals(spark, landing)) == [
        (1, "A", day(0), 0.75),
        (2, "B", day(0), 0.75),
        (3, "C", day(0), 0.25),
        (4, "D", day(1), None),
    ]


def test_momentum_leaders(spark, landed):
    """Twenty returns of 0 and one return of 1 have a sample variance of 1/21."""
    closes = [1.0] * 21 + [2.0]
    bars = (
        make_bars_from_closes("b", *closes)
        + make_bars_from_closes("a", *closes)
        + make_bars_from_closes("c", *[5.0] * 23)
    )
    bars += make_bars_from_closes("d", *closes[1:])
    articles = [
        make_article("a", 21, "x", 0.5),
        make_article("a", 21, "x", -1.0),
        make_article("a", 21, "y", 0.1),
    ]
    articles += [make_article("b", 21, "z"), make_article("c", 0, "z", 1.0)]
    landing = landed(vendor_bars=bars, raw_news=articles)
    expected = [
        (1, "A", day(21), 1.0, 21**-0.5, 0.3, 2),
        (2, "B", day(21), 1.0, 21**-0.5, 0.0, 0),
        (3, "C", day(22), 0.0, 0.0, 0.0, 0),
    ]
    assert_close(
        collect_sorted_rows(alignment.momentum_leaders(spark, landing)), expected
    )


def test_price_source_conflicts(spark, landed):
    archive_closes = [(0, "1"), (0, "12"), (0, "N/A"), (1, "20"), (2, "5")]
    wide_bars = [{"close": 1.0}, {"close": 8.0}]
    landing = landed(
        archive_prices=[
            make_archive_line("a", day_offset, close)
            for day_offset, close in archive_closes
        ],
        wide_prices=[{"date": day(0), "tickers": ["a", "a"], "bars": wide_bars}],
        vendor_bars=make_bars_from_closes("a", 10.0, 20.0, -5.0),
    )
    expected = [
        ("A", "archive", "vendor", 2, 0.1, 0.2),
        ("A", "archive", "wide", 1, 0.5, 0.5),
        ("A", "wide", "vendor", 1, 0.2, 0.2),
    ]
    assert_close(
        collect_sorted_rows(prices.price_source_conflicts(spark, landing)), expected
    )


def test_news_and_price_alignment(spark, landed):
    articles = [
        make_article("a", 0, "up", 0.5),
        make_article("a", 0, "up", -0.5),
        make_article("a", 1, "flat", 0.1),
    ]
    articles += [
        make_article("a", 0, "zero", 0.0),
        make_article("a", 2, "nan", math.nan),
    ]
    articles += [
        make_article("a", 3, "end", -1.0),
        make_article("b", 9, "no bar"),
        make_article("n", 0, "no prices"),
    ]
    articles += [make_article("a", 0, ""), make_article(" ", 0, "x")]
    bars = (
        make_bars_from_closes("a", 10.0, 15.0, 15.0, 12.0)
        + make_bars_from_closes("b", 1.0)
        + make_bars_from_closes("s", 1.0, None)
    )
    landing = landed(vendor_bars=bars, raw_news=articles)
    expected_by_sentiment = [
        (2020, "neutral", 1, 1, 0.5),
        (2020, "positive", 2, 0.5, 0.25),
    ]
    expected_by_sentiment += [(2020, "unscored", 1, 0, -0.2)]
    assert_close(
        collect_sorted_rows(alignment.sentiment_direction_report(spark, landing)),
        expected_by_sentiment,
    )
    expected_matches = [
        ("A", day(0), 2),
        ("A", day(1), 1),
        ("A", day(2), 1),
        ("A", day(3), 1),
    ]
    assert (
        collect_sorted_rows(alignment.matched_keys(spark, landing)) == expected_matches
    )
    assert collect_sorted_rows(alignment.ticker_coverage(spark, landing)) == [
        ("A", "both", 4, 4, 4),
        ("B", "both", 1, 1, 0),
        ("N", "news_only", 1, 0, 0),
        ("S", "stocks_only", 0, 1, 0),
    ]
    report_df = alignment.alignment_report(spark, landing)
    assert collect_sorted_rows(report_df) == [(7, 6, 6, 6, 4, "66.7%", 2, 1, 1)]


def test_ticker_risk_metrics_and_label_balance(spark, landed):
    """A's returns are 1, -1/2, 0 and 0, with mean 1/8 and sample variance 19/48."""
    bars = (
        make_bars_from_closes("a", 1.0, 2.0, None, 1.0, 1.0, 1.0)
        + make_bars_from_closes("b", 4.0, 2.0)
        + make_bars_from_closes("c", 1.0)
    )
    landing = landed(vendor_bars=bars + make_bars_from_closes("d", 100.0, 200.0, 101.0))
    expected_risk = [
        ("A", 4, 0.0, 0.125 * (252 * 48 / 19) ** 0.5, -0.5, 0.0, 0.25),
        ("B", 1, -0.5, 0.0, 0.0, 0.0, 0.0),
        ("D", 2, 0.01, 0.2525 / 1.495 * 504**0.5, -0.495, (1.01**126 - 1) / 0.495, 0.5),
    ]
    assert_close(
        collect_sorted_rows(indicators.ticker_risk_metrics(spark, landing)),
        expected_risk,
    )
    unknown_label_rows = [
        (horizon, 11, 0, 11, 0.0, None) for horizon in sorted(HORIZONS)[1:]
    ]
    expected_balance = [(NEXT_DAY_TARGET, 11, 2, 4, 2 / 11, 2 / 7), *unknown_label_rows]
    assert_close(
        collect_sorted_rows(indicators.label_balance(spark, landing)), expected_balance
    )


def test_class_weights_and_gapped_folds(spark, landed):
    """Closes repeat the pattern 1, 2, 2.

    Bars 251 to 265 have features. Bars 251 to 262 form the training set, with two bars per fold.
    """
    bar_fields = {"open": 1.0, "high": 2.0, "low": 1.0, "volume": 1.0}
    bars = [make_bar("a", n, 2.0 if n % 3 else 1.0, **bar_fields) for n in range(266)]
    landing = landed(
        vendor_bars=[*bars, make_bar("a", 266, None)],
        raw_news=[make_article("a", 0, "x")],
    )
    assert collect_sorted_rows(features.class_weights(spark, landing)) == [
        (NEXT_DAY_TARGET, 0, 8, 0.75),
        (NEXT_DAY_TARGET, 1, 4, 1.5),
        ("target_21d", 0, 12, 0.5),
        ("target_252d", 0, 12, 0.5),
        # Bar 261 also closes at 1, but there is no close five bars ahead to compare it with.
        ("target_5d", 0, 9, 12 / 18),
        ("target_5d", 1, 3, 2.0),
        ("target_63d", 0, 12, 0.5),
    ]
    folds = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            features.time_series_folds_gapped(spark, landing)
        )
    }
    assert len(folds) == 25
    assert folds[NEXT_DAY_TARGET, 1] == (
        1,
        1,
        2,
        day(251),
        day(251),
        day(252),
        day(253),
        day(254),
    )
    assert folds["target_5d", 2] == (0, 4, 2, None, None, None, day(255), day(256))
    assert folds["target_5d", 5] == (
        5,
        5,
        2,
        day(251),
        day(255),
        day(260),
        day(261),
        day(262),
    )
    assert folds["target_21d", 5] == (0, 10, 2, None, None, None, day(261), day(262))


def test_volume_ratios(spark, landed):
    volumes = [0.0, 0.0, 5.0, -5.0, 0.0, 10.0, None, 10.0]
    landing = landed(
        vendor_bars=[make_bar("a", 2 * n, 1.0, volume=v) for n, v in enumerate(volumes)]
    )
    null_row = (None, None, None, None)
    assert [
        row[3:] for row in collect_sorted_rows(indicators.volume_ratios(spark, landing))
    ] == [
        *[null_row] * 4,
        (0.0, None, None, None),
        (2.0, None, 5.0, None),
        *[null_row] * 2,
    ]


def test_candle_shape_and_price_tail_returns(spark, landed):
    bars = [make_bar("a", 0, 9.0), make_bar("a", 0, 10.0, open=8.0, high=12.0, low=7.0)]
    bars += [make_bar("a", 1, 20.0, open=0.0, high=10.0, low=15.0)]
    bars += [make_bar("b", 0, 1.0, high=math.inf, low=1.0)]
    landing = landed(vendor_bars=bars)
    expected_shapes = [
        ("A", day(0), 0.5, 0.25),
        ("A", day(1), -0.25, None),
        ("B", day(0), None, None),
    ]
    assert (
        collect_sorted_rows(indicators.candle_shape(spark, landing)) == expected_shapes
    )
    assert collect_sorted_rows(prices.price_tail_returns(spark, landing, rows=2)) == [
        (1, "A", "2020-01-02", 0.0, 10.0, 15.0, 20.0, None, 1.0),
        (2, "B", "2020-01-01", None, None, 1.0, 1.0, None, None),
    ]


def test_news_head(spark, landed):
    articles = [
        make_article("a", 0, None),
        make_article("b", 5, "x", article="", url="u"),
        make_article("B", 5, "x"),
    ]
    landing = landed(
        raw_news=[
            *articles,
            make_article("a", 0, "X", publisher="p"),
            make_article("a", 0, "cut"),
        ]
    )
    assert collect_sorted_rows(news.news_head(spark, landing, rows=2)) == [
        (1, 2, day(5), "B", "x", None, None, "u"),
        (2, 4, day(0), "A", "X", None, "p", None),
    ]


def test_flatten_snapshots(spark, landed):
    full_snapshot = {
        "latest_trade": {"price": 1.0, "size": math.nan, "ts": noon(0)},
        "daily_bar": {
            "open": 2.0,
            "high": 3.0,
            "low": 4.0,
            "close": 5.0,
            "volume": math.inf,
        },
        "previous_daily_bar": {"close": 6.0},
    }
    snapshots = [
        ("a", 1, {}),
        ("A ", 1, full_snapshot),
        ("b", 1, {}),
        ("b", 0, full_snapshot),
        (" ", 2, full_snapshot),
    ]
    rows = [
        {"ticker": ticker, "fetched_at": noon(n), **fields}
        for ticker, n, fields in snapshots
    ]
    landing = landed(vendor_snapshots=rows)
    fetched_at = datetime(2020, 1, 2, 12)
    assert collect_sorted_rows(market.flatten_snapshots(spark, landing)) == [
        (
            "A",
            fetched_at,
            1.0,
            None,
            2.0,
            3.0,
            4.0,
            5.0,
            None,
            6.0,
            datetime(2020, 1, 1, 12),
        ),
        ("B", fetched_at, *[None] * 9),
    ]


def test_live_signal_board(spark, landed):
    quotes = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 0, 3.0), ("q", 1, None)]
    trades = [("a", 0, 8.0), ("a", 1, 9.0), ("a", 1, 10.0), ("t", 1, 5.0)]
    score_log = [
        score("A", 1, 0.1),
        score("A", 1, 0.6),
        score("A", 0, 0.9),
        score("A", 2, None),
    ]
    landing = landed(
        quote_ticks=[
            {"ticker": t, "ts": noon(n), "bid_price": p} for t, n, p in quotes
        ],
        trade_ticks=[{"ticker": t, "ts": noon(n), "price": p} for t, n, p in trades],
        score_log=[*score_log, score("T", 1, 0.5, "target_5d"), score("S", 1, 0.5)],
    )
    quoted_at = datetime(2020, 1, 2, 12)
    assert collect_sorted_rows(market.live_signal_board(spark, landing)) == [
        ("A", 2.0, None, quoted_at, 10.0, 8.0, 0.25, day(1), 0.6),
        ("Q", None, None, quoted_at, None, None, None, None, None),
        ("T", None, None, None, 5.0, None, None, None, None),
    ]


def test_archives_have_lowest_precedence_in_price_history(spark, landed):
    def make_csv(*rows):
        return "symbol,date,close\n" + "".join(
            f"a,{day(n)},{close}\n" for n, close in rows
        )

    first_zip = make_zip_bytes(
        {"z.csv": make_csv((-9000, 1), (0, 1), (1, 1), (2, 1), (3, 1))}
    )
    second_zip = make_zip_bytes(
        {"b.csv": make_csv((2, 2), (2, 3), (3, 0)), "a.csv": make_csv((2, 4))}
    )
    truncated_zip = make_zip_bytes({"a.csv": make_csv((4, 1))})[:-5]
    landing = landed(
        price_zips=[
            {"zip_bytes": content}
            for content in (first_zip, second_zip, truncated_zip, None)
        ],
        vendor_bars=make_bars_from_closes("a", 7.0, 0.0),
        raw_news=[make_article("a", 0, "x")],
    )
    history_df = prices.build_price_history(spark, landing).select("date", "close")
    assert collect_sorted_rows(history_df) == [
        (date(1995, 5, 12), 1.0),
        (day(0), 7.0),
        (day(2), 3.0),
    ]


def test_export_contains_exactly_the_current_rows(spark, landed, tmp_path):
    body = (
        '{"status": "ok", "articles": [{"publishedAt": "2020-01-01", "title": "new"}]}'
    )
    landing = landed(
        archive_prices=[
            make_archive_line("a", 0, "1"),
            make_archive_line("a", 1, "2"),
            make_archive_line("a", 400, "3"),
        ],
        vendor_bars=make_bars_from_closes("a", 5.0, 0.0, 7.0),
        raw_news=[make_article("a", 0, "old", 0.5)],
        article_payloads=[{"ticker": "a", "fetched_at": noon(1), "body": body}],
    )
    assert collect_sorted_rows(
        exports.export_datasets(spark, landing, str(tmp_path / "out"))
    ) == [
        ("news", "A", 2, 1, day(0), day(0), None),
        ("stocks", "A", 3, 3, day(0), day(400), 5.0),
    ]
    stocks = pq.read_table(tmp_path / "out/stocks")
    assert stocks.column_names == [
        "date",
        "ticker",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ]
    assert stocks["close"].to_pylist() == [5.0, 7.0, 3.0]
