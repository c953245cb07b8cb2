"""Tests for the command-line interface."""

import inspect

import pytest

from market_signals.cli import main
from tests.support import parse_utc, write_landing_tables

COMMANDS = [
    "build-prices in out --tickers a --start 2020-01-01 --end 2021-01-01 --skip wide --zips z",
    "load-history prices.zip out --period month",
    "score-news news out --period month",
    "backtest features out --shards 8 --resume",
    "stream intraday-bars in out",
    "build-news in out --sources export --fallback-csv f --tickers a --first 5 --period month",
    "refresh in out --trigger timer --period day",
    "upsert-prices in stocks",
    "append-articles in news",
    "build-features stocks news out --null-unknown-labels --period year",
    "update-features stocks news features --since 2024-01-01",
    "train features models --horizons target_1d --families forest --tune --tree-share .1 --gap 5",
    "predict features models --exports e --export-format json --tickers a --top 3 --no-hold",
    "backtest features out --horizons target_5d --folds 4 --threshold .6 --tree-share .1 --gap 5",
    "monitor features models reports --horizons target_1d --lookback-days 9 --retrain",
    "research in out --tune",
    "inspect news --search recall --column title --tickers a",
    "align stocks news",
    "live quotes in --tickers a",
    "stream prices in out --interval 1minute --files-per-batch 3",
]


def test_prints_result_to_stdout(spark, tmp_path, capsys):
    noon = parse_utc("2024-06-24 12:00")
    landing = write_landing_tables(
        tmp_path, quote_ticks=[(1, "abc", noon, 12.5), (2, "xyz", noon, 1.0)]
    )
    assert main(["live", "quotes", landing, "--tickers", "abc"], spark) == 0
    stdout = capsys.readouterr().out
    assert "ABC" in stdout and "12.5" in stdout and "XYZ" not in stdout
