"""Test the landing file readers. All articles, API responses and corrupt files are synthetic."""

import csv
import io
import json
import math
import zipfile
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from market_signals.plans import prices as plans
from market_signals.sources import downloads, news, prices, stored
from market_signals.sources.tables import SCHEMAS
from tests.support import (
    day,
    parse_utc,
    collect_sorted_rows,
    get_sample_tables_dir,
    table,
    make_zip_bytes,
)

EDGE_CASE_TEXTS = [
    'a comma, a "quote" and a back\\slash\\',
    "two\nlines",
    "two\r\nlines and a stray\rreturn",
    "  outer spaces ",
    "# not a comment",
    '"',
    '\\"',
    'a NUL beside a quote: \0"\0',
    "null",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} \N{CJK UNIFIED IDEOGRAPH-682A} \N{ROCKET}",
    "long " * 40_000,
]


@pytest.fixture(scope="module")
def archives(spark):
    valid_zip = make_zip_bytes(
        {
            "history/ab.csv": "Date,Close,Adj Close\r\n"
            "2020-01-01,1.5,9\r\njunk,2,9\r\n2020-01-03,-1",
            "all.csv": '\N{BYTE ORDER MARK} CLOSE , Ticker ,date,volume\n3,na,2020-01-01,"1,204"\n'
            "4,,2020-01-02,5\n",
            "empty.csv": "",
            "notes.txt": "date,close\n2020-01-01,1\n",
        }
    )
    members = {
        "a.csv": "date,close\n2020-01-01,1\n",
        "b.csv": "date,close\n2020-01-01,777\n",
    }
    bad_crc_zip = make_zip_bytes(members, zipfile.ZIP_STORED).replace(b"777", b"778")
    contents = [
        valid_zip,
        valid_zip[:-20],
        None,
        make_zip_bytes({"notes.txt": "nothing"}),
        bad_crc_zip,
        b"",
    ]
    return table(spark, "archive_id BIGINT, zip_bytes BINARY", enumerate(contents, 1))


def test_sample_archives_match_python_reference(spark):
    landing = get_sample_tables_dir("sf0.01")
    expected = []
    for row in pq.read_table(f"{landing}/price_zips.parquet").to_pylist():
        content = io.BytesIO(row["zip_bytes"] or b"")
        if not zipfile.is_zipfile(content):
            continue
        archive = zipfile.ZipFile(content)
        for name in (name for name in archive.namelist() if name.endswith(".csv")):
            reader = csv.DictReader(archive.read(name).decode().split("\n"))
            for record_no, record in enumerate(reader, 1):
                fields = {key.strip().lower(): value for key, value in record.items()}
                symbol = fields.get(
                    "symbol", fields.get("ticker", name.split("/")[-1][:-4])
                )
                try:
                    bar = date.fromisoformat(fields["date"][:10]), float(
                        fields["close"]
                    )
                except ValueError:
                    continue
                if symbol.strip() and math.isfinite(bar[1]):
                    expected.append(
                        (
                            row["archive_id"],
                            name,
                            record_no,
                            symbol.strip().upper(),
                            *bar,
                        )
                    )
    columns = ["archive_id", "member", "record_no", "ticker", "date", "close"]
    assert collect_sorted_rows(
        plans.scan_prices_zip(spark, landing).select(columns)
    ) == sorted(expected)


def test_vendor_bar_date_bounds_use_utc_midnight(spark):
    timestamps = [
        "2020-01-01 23:59:59.999999",
        "2020-01-02",
        "2020-01-02 23:59:59",
        "2020-01-03",
    ]
    bars_df = table(
        spark,
        SCHEMAS["vendor_bars"],
        [(i, "a", parse_utc(ts)) for i, ts in enumerate(timestamps)],
    )
    filtered_df = prices.vendor_candidates(bars_df, day(1), day(2))
    assert collect_sorted_rows(filtered_df.select("bar_id", "date")) == [
        (1, day(1)),
        (2, day(1)),
    ]


def test_wide_rows_pair_tickers_and_bars_by_position(spark):
    bar = {"open": math.nan, "close": 2.0}
    wide_df = table(
        spark,
        SCHEMAS["wide_prices"],
        [
            (1, 1, day(0), ["a", " ", "c", "no bar"], [bar, bar, None]),
            (2, 1, day(0), ["a"], [bar, bar]),
            (3, 1, day(0), ["a"], None),
            (4, 1, None, ["a"], [bar]),
        ],
    )
    bars_df = prices.filter_complete_bars(prices.wide_candidates(wide_df))
    assert collect_sorted_rows(
        bars_df.select("row_id", "slot", "ticker", "open", "close")
    ) == [
        (1, 1, "A", None, 2.0),
        (2, 1, "A", None, 2.0),
    ]


def test_read_downloads_unpivots_ticker_columns(spark, tmp_path):
    bars_by_ticker = {
        "BRK.B": {"open": 1.0, "close": 2.0},
        "AB": {"close": math.nan},
        "NA": None,
    }
    records = {
        1: {
            "date": "2020-01-01",
            **bars_by_ticker,
            "UNWANTED": {"close": 9.0},
            "CLOSE": {"close": -1e-7},
        },
        2: {"date": "2020-01-02", "close": 3.0},
        3: {"date": "2020-01-02", "close": 4.0},
    }
    for batch_id, record in records.items():
        (tmp_path / f"batch_id={batch_id}").mkdir()
        (tmp_path / f"batch_id={batch_id}" / "prices.json").write_text(
            f"{json.dumps(record)}\ncut {{"
        )
    requests_df = table(
        spark, "batch_id BIGINT, ticker STRING", [(2, "na"), (3, "unwanted")]
    )
    members_df = table(
        spark, "symbol STRING", zip(["brk.b", "AB", "NA", "CLOSE", "ABSENT"])
    )
    bars_df = downloads.read_downloads(spark, str(tmp_path), requests_df, members_df)
    assert collect_sorted_rows(
        bars_df.select("batch_id", "date", "ticker", "open", "close")
    ) == [
        (1, day(0), "BRK.B", 1.0, 2.0),
        (1, day(0), "CLOSE", None, -1e-7),
        (2, day(1), "NA", None, 3.0),
    ]


def test_read_downloads_returns_no_rows_for_empty_directory(spark, tmp_path):
    requests_df = table(spark, "batch_id BIGINT, ticker STRING", [])
    members_df = table(spark, "symbol STRING", [("AB",)])
    assert (
        collect_sorted_rows(
            downloads.read_downloads(spark, str(tmp_path), requests_df, members_df)
        )
        == []
    )


@pytest.fixture(scope="module")
def replies(spark):
    published_at = {"publishedAt": "2020-01-01T23:30:00-01:00"}
    articles = [
        {
            **published_at,
            "title": "full",
            "description": "d",
            "url": "u",
            "source": {"name": "s"},
        },
        {
            **published_at,
            "title": "nulls",
            "description": "",
            "content": "c",
            "url": None,
            "source": None,
        },
        {**published_at, "source": {"name": None}},
        {**published_at, "title": None},
        {"title": "undated"},
        None,
        {
            **published_at,
            "title": 'esc"aped \N{ROCKET}',
            "description": None,
            "content": None,
        },
    ]
    valid_body = json.dumps({"status": "ok", "articles": articles})
    bodies = [
        valid_body,
        valid_body[:-2],
        valid_body + " trailing",
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
        "<html>busy</html>",
        "",
        None,
        valid_body.replace('"ok"', '"OK"'),
        f"[{valid_body}]",
        '{"status": "ok", "articles": null}',
    ]
    rows = [
        (request_id, " ab", parse_utc("2020-01-27 01:00"), body)
        for request_id, body in enumerate(bodies, 1)
    ]
    return table(spark, SCHEMAS["article_payloads"], rows)


def test_missing_keys_default_to_empty_and_explicit_nulls_are_preserved(replies):
    assert collect_sorted_rows(
        news.filter_complete_articles(news.parse_service_candidates(replies))
    ) == [
        (1, 1, day(1), "AB", "full", "d", "s", "u"),
        (1, 2, day(1), "AB", "nulls", "c", "", None),
        (1, 3, day(1), "AB", "", "", None, ""),
        (1, 7, day(1), "AB", 'esc"aped \N{ROCKET}', "", "", ""),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    article = '{"publishedAt": "2020-01-01", "title": "a", "author": 1, "author": 2, "title": "b"}'
    body = f'{{"status": "error", "status": "ok", "articles": [{article}, {article}]}}'
    rows = [
        (1, "ab", parse_utc("2020-01-02"), body),
        (2, "ab", parse_utc("2020-01-02"), f"{body} x"),
    ]
    articles_df = news.parse_service_candidates(
        table(spark.newSession(), SCHEMAS["article_payloads"], rows)
    )
    assert collect_sorted_rows(articles_df.select("request_id", "slot", "title")) == [
        (1, 1, "b"),
        (1, 2, "b"),
    ]


def test_only_strict_json_is_parsed(replies, caplog):
    outcomes = [row[-1] for row in collect_sorted_rows(news.classify_replies(replies))]
    assert outcomes == ["ok", *["unparsable"] * 7, "refused", "refused", "ok"]
    assert news.report_unparsable(replies) == 7
    assert "7 unparsable replies" in caplog.text


def test_article_age_is_relative_to_utc_request_date(replies):
    assert news.parse_service_candidates(replies, max_age_days=25).count() == 5
    assert news.parse_service_candidates(replies, max_age_days=24).count() == 0


def test_reading_external_csv_preserves_text_and_row_order(spark, tmp_path):
    with open(tmp_path / "news.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writerow(["Article_title", "Date", "Stock_symbol"])
        writer.writerows([text, "2020-01-01", "NA"] for text in [*EDGE_CASE_TEXTS, ""])
    raw_df = news.add_line_id(news.read_news_csv(spark, str(tmp_path)))
    rows = news.parse_export_candidates(raw_df).orderBy("line_id").collect()
    assert [row.title for row in rows] == [*EDGE_CASE_TEXTS, None]
    assert {(row.ticker, row.url, row.sentiment_score) for row in rows} == {
        ("NA", None, None)
    }


def test_parquet_date_and_timestamp_types_read_as_same_date(spark, tmp_path):
    timestamps = [datetime(1969, 12, 31), datetime(2020, 3, 8)]
    arrow_types = {
        "nanos": pa.timestamp("ns"),
        "micros": pa.timestamp("us"),
        "zoned": pa.timestamp("us", "UTC"),
        "dates": pa.date32(),
    }
    for name, arrow_type in arrow_types.items():
        columns = {
            "date": pa.array(timestamps).cast(arrow_type),
            "ticker": ["A", "A"],
            "volume": [1, 2],
        }
        pq.write_table(pa.table(columns), tmp_path / name)
    (tmp_path / "empty").mkdir()
    paths = {name: str(tmp_path / name) for name in [*arrow_types, "empty"]}
    prices_df = stored.read_price_layouts(spark, paths).select(
        "layout", "date", "volume"
    )
    expected = [
        (name, ts.date(), i + 1.0)
        for name in arrow_types
        for i, ts in enumerate(timestamps)
    ]
    assert collect_sorted_rows(prices_df) == sorted(expected)
