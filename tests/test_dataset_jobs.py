"""Tests for the dataset build, refresh and upsert jobs. All rows and corrupt files are synthetic."""

import json
import math
from datetime import date

import pytest

from market_signals.cli import main
from market_signals.jobs.prices import build_prices, upsert_prices
from market_signals.jobs.refresh import refresh_datasets
from market_signals.plans import news as news_plans
from market_signals.plans import prices as price_plans
from market_signals.sources.stored import read_dataset_or_parquet
from market_signals.sources.tables import SCHEMAS
from tests.support import (
    day,
    parse_utc,
    write_landing_tables,
    collect_sorted_rows,
    table,
    make_zip_bytes,
)


def make_vendor_bar(bar_id, symbol, bar_date, close, open_price=None):
    timestamp = parse_utc(f"{bar_date} 04:00")
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "ts": timestamp,
        "close": close,
        "open": open_price,
    }


def make_archive_line(line_id, symbol, bar_date, close):
    return {
        "line_id": line_id,
        "symbol": symbol,
        "date": str(bar_date),
        "close": close,
        "open": "1",
    }


def make_news_response(request_id, symbol, *titles):
    articles = [
        {"publishedAt": "2020-01-01", "title": t, "content": "served"} for t in titles
    ]
    body = json.dumps({"status": "ok", "articles": articles})
    return request_id, symbol, parse_utc("2020-01-10 12:00"), body


@pytest.fixture
def landing(spark, tmp_path):
    write_landing_tables(
        tmp_path / "landing",
        archive_prices=[
            make_archive_line(1, "a", day(0), "10"),
            make_archive_line(2, "a", day(1), "10"),
            make_archive_line(3, "a", day(2), "10"),
            make_archive_line(4, "a", day(3), "10"),
            make_archive_line(5, "z", day(0), "5"),
            make_archive_line(6, "z", day(0), "6"),
            make_archive_line(7, "z", day(1), "N/A"),
        ],
        wide_prices=[
            (1, 1, day(0), ["A"], [{"close": 11.0}]),
            (2, 1, day(3), ["A", "a ", "B"], [{"close": 13.0}, {"close": 14.0}]),
        ],
        vendor_bars=[
            make_vendor_bar(1, " a", day(0), 12.0),
            make_vendor_bar(2, "a", day(1), 0.0),
            make_vendor_bar(3, "a", day(2), math.nan),
            make_vendor_bar(4, "z", day(0), 7.0),
            make_vendor_bar(5, "a", date(1970, 1, 1), 1.0),
        ],
        raw_news=[
            (2, "2020-01-01", "A", "Up", "second copy"),
            (1, "2019-12-31 23:00:00-05:00", "a", "Up", ""),
            (3, "2020-01-01", "A", "up", "other case"),
            (4, "2020-01-01", "A", ""),
            (5, "junk", "B", None),
            (6, "2020-01-01", " ", "Up"),
        ],
        article_payloads=[
            make_news_response(1, "a", "Up", "Fresh", "Fresh"),
            make_news_response(2, "c", "Other"),
        ],
        index_members=[("z",)],
    )
    return tmp_path / "landing"


def read_open_close_rows(spark, path):
    return collect_sorted_rows(
        read_dataset_or_parquet(spark, path).select("ticker", "date", "open", "close")
    )


def stories(spark, path):
    return collect_sorted_rows(
        read_dataset_or_parquet(spark, path).select("ticker", "title", "article")
    )


def test_highest_priority_source_supplies_entire_row_or_invalidates_it(
    spark, landing, tmp_path
):
    report = build_prices(spark, landing, tmp_path / "stocks")
    assert read_open_close_rows(spark, tmp_path / "stocks") == [
        ("A", day(0), None, 12.0),
        ("A", day(2), 1.0, 10.0),
        ("A", day(3), None, 14.0),
        ("Z", day(0), 1.0, 6.0),
    ]
    assert (report.n_rows, report.n_tickers, report.duplicates, report.incomplete) == (
        4,
        2,
        6,
        3,
    )
    assert (report.first_date, report.last_date) == (day(0), day(3))


def test_price_audit_accounts_for_every_row(spark, landing):
    assert collect_sorted_rows(price_plans.price_cleaning_audit(spark, landing)) == [
        ("archive", "duplicate", 4),
        ("archive", "incomplete", 1),
        ("archive", "kept", 2),
        ("vendor", "incomplete", 1),
        ("vendor", "kept", 1),
        ("vendor", "non_positive_close", 1),
        ("vendor", "out_of_scope", 2),
        ("wide", "duplicate", 2),
        ("wide", "incomplete", 1),
        ("wide", "kept", 1),
    ]


def test_build_prices_cli_options_with_corrupt_export_and_zip_files(
    spark, landing, tmp_path
):
    (landing / "archive_prices.parquet").write_text("not Parquet")
    (tmp_path / "zips").mkdir()
    members = {"z.csv": "date,close\n1990-01-01,2\n2020-01-01,3\n"}
    (tmp_path / "zips" / "old.zip").write_bytes(make_zip_bytes(members))
    options = (
        f"--tickers z,a --start 1970-01-01 --end {day(3)} --zips {tmp_path / 'zips'}"
    )
    assert (
        main(f"build-prices {landing} {tmp_path / 'stocks'} {options}".split(), spark)
        == 0
    )
    assert read_open_close_rows(spark, tmp_path / "stocks") == [
        ("A", date(1970, 1, 1), None, 1.0),
        ("A", day(0), None, 12.0),
        ("Z", date(1990, 1, 1), None, 2.0),
        ("Z", day(0), None, 7.0),
    ]


def test_empty_price_build_is_not_published(spark, landing, tmp_path):
    report = build_prices(
        spark, landing, tmp_path / "stocks", tickers="NONE", skip=["archive"]
    )
    assert report.location is None and report.n_rows == 0
    assert not list(tmp_path.glob("stocks/**/*.parquet"))
    with pytest.raises(ValueError, match="Unknown price sources"):
        build_prices(spark, landing, tmp_path / "stocks", skip=["fax"])


def test_ticker_universe_falls_back_from_explicit_list_to_news_to_index(spark, landing):
    explicit_df = price_plans.ticker_universe(spark, landing, " x,y,,X")
    assert collect_sorted_rows(explicit_df) == [("X", "explicit"), ("Y", "explicit")]
    assert collect_sorted_rows(price_plans.ticker_universe(spark, landing)) == [
        ("A", "news"),
        ("B", "news"),
    ]
    write_landing_tables(landing, raw_news=[(1, "2020-01-01", " ", "No ticker")])
    assert collect_sorted_rows(price_plans.ticker_universe(spark, landing)) == [
        ("Z", "index")
    ]


def test_upsert_inserts_updates_and_deletes_idempotently(spark, landing, tmp_path):
    build_prices(spark, landing, tmp_path / "stocks", skip=["wide", "vendor"])
    bars = [
        make_vendor_bar(2, "a", day(0), 21.0),
        make_vendor_bar(1, "a", day(0), 20.0),
        make_vendor_bar(3, "a", day(1), -1.0),
        make_vendor_bar(4, "a", day(2), None),
        make_vendor_bar(5, "z", day(400), 8.0),
        make_vendor_bar(6, "z", day(401), 0.0),
    ]
    for _ in range(2):
        upsert_prices(
            spark, tmp_path / "stocks", table(spark, SCHEMAS["vendor_bars"], bars)
        )
        assert read_open_close_rows(spark, tmp_path / "stocks") == [
            ("A", day(0), None, 21.0),
            ("A", day(2), 1.0, 10.0),
            ("A", day(3), 1.0, 10.0),
            ("Z", day(0), 1.0, 6.0),
            ("Z", day(400), None, 8.0),
        ]


def test_news_audit_accounts_for_every_row(spark, landing):
    assert collect_sorted_rows(news_plans.news_cleaning_audit(spark, landing)) == [
        ("export", "duplicate", 1),
        ("export", "kept", 2),
        ("export", "no_date", 1),
        ("export", "no_ticker", 1),
        ("export", "no_title", 1),
        ("service", "duplicate", 2),
        ("service", "kept", 2),
    ]


def test_failed_refresh_keeps_published_version_and_refreshes_other_dataset(
    spark, landing, tmp_path
):
    (landing / "vendor_bars.parquet").write_text("not Parquet")
    first_run = refresh_datasets(spark, landing, tmp_path)
    assert not first_run.failed
    assert [row[:4] for row in collect_sorted_rows(first_run.table(spark))] == [
        ("news", "success", 4, 2),
        ("stocks", "success", 2, 1),
    ]

    (landing / "wide_prices.parquet").write_text("not Parquet")
    write_landing_tables(landing, article_payloads=[])
    assert (
        main(["refresh", str(landing), str(tmp_path), "--trigger", "timer"], spark) == 1
    )
    assert len(read_open_close_rows(spark, tmp_path / "stocks")) == 2
    assert len(stories(spark, tmp_path / "news")) == 2


def test_refresh_with_empty_inputs_skips_only_news(spark, tmp_path):
    landing = write_landing_tables(tmp_path / "landing", **dict.fromkeys(SCHEMAS, ()))
    stocks, news = refresh_datasets(spark, landing, tmp_path).datasets
    assert (stocks.status, stocks.n_rows) == ("success", 0)
    assert (news.status, news.n_rows, news.location) == ("skipped", None, None)
