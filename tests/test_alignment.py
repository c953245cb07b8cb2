"""Tests for joining news with prices and measuring key overlap. All articles are synthetic."""

import pytest

from market_signals.operators import alignment
from tests.support import day, collect_sorted_rows, table

NEWS = [
    *((day(0), " hot", f"story {i:02}", "news") for i in range(12)),
    *((day(1), "hot", f"weekend {i}", "news") for i in range(4)),
    (day(0), "calm", "one", "news"),
    (day(0), None, "no ticker", "news"),
]
BARS = [
    (day(0), "HOT", 1.0, "feed"),
    (day(0), "CALM", 2.0, "feed"),
    (day(2), "CALM", 3.0, "feed"),
    (day(0), None, 4.0, "feed"),
]


@pytest.fixture(scope="module")
def news(spark):
    return table(spark, "date DATE, ticker STRING, title STRING, source STRING", NEWS)


@pytest.fixture(scope="module")
def bars(spark):
    return table(spark, "date DATE, ticker STRING, close DOUBLE, source STRING", BARS)


@pytest.mark.parametrize(
    ("how", "sides"),
    [
        ("inner", {"both"}),
        ("left", {"both", "news"}),
        ("right", {"both", "stocks"}),
        ("outer", {"both", "news", "stocks"}),
    ],
)
def test_salted_join_matches_unsalted_join_for_each_join_type(news, bars, how, sides):
    all_rows = [
        *((f"story {i:02}", 1.0, "both") for i in range(12)),
        *((f"weekend {i}", None, "news") for i in range(4)),
        ("one", 2.0, "both"),
        ("no ticker", None, "news"),
        (None, 3.0, "stocks"),
        (None, 4.0, "stocks"),
    ]
    expected = sorted((row for row in all_rows if row[2] in sides), key=repr)
    # Use more salt buckets than articles so that some buckets are empty.
    salted_keys = [{"ticker": "HOT", "date": day(i), "lanes": 30} for i in (0, 1)]
    for skewed_keys in (None, salted_keys):
        joined_df = alignment.join_news_prices(news, bars, how, busy=skewed_keys)
        assert joined_df.columns[2:] == [
            "title",
            "source",
            "close",
            "source_stock",
            "side",
        ]
        assert (
            sorted(
                collect_sorted_rows(joined_df.select("title", "close", "side")),
                key=repr,
            )
            == expected
        )


def test_skewed_keys_get_enough_salt_buckets(news, bars):
    assert alignment.find_skewed_keys(news, 5) == [
        {"ticker": " hot", "date": day(0), "lanes": 3}
    ]
    with pytest.raises(ValueError, match="Unknown join mode"):
        alignment.join_news_prices(news, bars, "cross")


def test_report_has_no_match_rate_when_news_is_empty(news, bars):
    report_df = alignment.alignment_report(news.limit(0), bars)
    assert collect_sorted_rows(report_df) == [(0, 3, 0, 3, 0, "N/A", 0, 0, 2)]


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    def make_keys(start, end):
        ids_df = spark.range(start, end)
        return ids_df.selectExpr("string(id) AS ticker", "DATE '2020-01-01' AS date")

    [estimate] = collect_sorted_rows(
        alignment.estimate_alignment(make_keys(0, 100_000), make_keys(60_000, 260_000))
    )
    assert estimate[:3] == (2020, 100_000, 200_000)
    assert estimate[3:] == pytest.approx((100_000, 200_000, 40_000), rel=0.05)
