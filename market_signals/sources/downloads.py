"""Read wide-format price downloads, which have one column of bars per ticker.

Columns vary between downloads, so each lands as JSON Lines in its own ``batch_id=N`` directory::

    {"date": "2024-01-02", "BRK-B": {"open": 1.5, "close": 2.0}, "NA": null}

A single-ticker download is flat: the OHLCV values are top-level columns and the ticker appears only
in the request. Records are parsed as maps, so one scan handles any number of downloads and tickers.
"""

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import OHLCV, PRICE_COLUMNS
from market_signals.functions import decimal_text, leading_day, ticker
from market_signals.operators.selection import distinct_tickers
from market_signals.sources.prices import filter_complete_bars


def read_downloads(
    spark: SparkSession, path: str, requests_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Read the complete bars of index members, with the ``batch_id`` of their download.

    ``requests_df`` maps each flat download's ``batch_id`` to its ``ticker``. Members missing from a
    download are skipped, and non-member tickers are ignored.
    """
    lines_df = spark.read.text(path)
    records_df = lines_df.selectExpr(
        f"bigint({'batch_id' if 'batch_id' in lines_df.columns else 'NULL'}) AS batch_id",
        "value",
        f"explode(array({_parse_json_map('value')})) AS record",
    )
    dated_df = records_df.selectExpr(
        "*", f"""{leading_day("record['date']")} AS date"""
    )
    map_expr = "if(map_contains_key(record, 'close'), map('', value), record)"
    unpivoted_df = dated_df.selectExpr(
        "batch_id", "date", f"explode({map_expr}) AS (name, cell)"
    ).join(
        requests_df.selectExpr("batch_id", "ticker AS requested"), "batch_id", "left"
    )
    raw_bars_df = unpivoted_df.filter("name != 'date'").selectExpr(
        "batch_id",
        "date",
        f"""{ticker("if(name = '', requested, name)")} AS ticker""",
        f"explode(array({_parse_json_map('cell')})) AS bar",
    )
    ohlcv_exprs = [f"""{decimal_text(f"bar['{name}']")} AS {name}""" for name in OHLCV]
    bars_df = filter_complete_bars(
        raw_bars_df.selectExpr("batch_id", "date", "ticker", *ohlcv_exprs)
    )
    member_bars_df = bars_df.join(
        distinct_tickers(members_df, "symbol"), "ticker", "left_semi"
    )
    return member_bars_df.select("batch_id", *PRICE_COLUMNS)


def _parse_json_map(json_expr: str) -> str:
    return f"from_json({json_expr}, 'MAP<STRING, STRING>')"
