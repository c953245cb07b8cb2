"""Test intraday bars against a Python reference, using late, duplicate and invalid trades."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from market_signals.streaming import intraday
from market_signals.streaming.runner import read_landing_stream
from tests.support import assert_close, parse_utc, collect_sorted_rows, write_table

EPOCH = parse_utc("1970-01-01")
START = parse_utc("2020-01-01 23:00")
DELAY = timedelta(minutes=10)
MICROSECOND = timedelta(microseconds=1)


def minute(offset):
    return START + timedelta(minutes=offset)


def make_random_trade_batches():
    """Return batches of (trade ID, ticker, timestamp, price, size) tuples spanning midnight."""
    rng = random.Random(5)
    batches = [[(0, "old", parse_utc("1969-12-31 23:59"), 1.0, 1.0)]]
    for batch_index in range(6):
        new_trades = [
            (
                rng.randrange(50),
                rng.choice(["a", " A", "b", "NA", "", None]),
                rng.choice(
                    [None, *[minute(20 * batch_index + rng.randrange(-15, 20))] * 20]
                ),
                rng.choice([1.0, 2.0, 3.5, 4.0, 0.0, math.inf, None]),
                rng.choice([10.0, 0.5, -0.0, math.nan, None]),
            )
            for _ in range(80)
        ]
        batches.append(new_trades + new_trades[:10] + batches[-1][:40])
    return batches


def reference_bars(batches, window):
    trades, max_event_time = set(), None
    for batch in batches:
        valid_trades = [
            (
                ts,
                trade_id,
                price,
                symbol.strip().upper(),
                size if size == size else None,
            )
            for trade_id, symbol, ts, price, size in batch
            if symbol and ts and price and price < math.inf
        ]
        watermark = (
            max_event_time
            and max_event_time - DELAY - max_event_time.microsecond % 1000 * MICROSECOND
        )
        trades |= {
            trade for trade in valid_trades if not watermark or trade[0] > watermark
        }
        max_event_time = max(
            filter(None, [max_event_time, *(trade[0] for trade in valid_trades)]),
            default=None,
        )
    windows = defaultdict(list)
    for ts, _, price, ticker, size in sorted(trades, key=lambda trade: trade[:3]):
        start = ts - (ts - EPOCH) % window
        if start + window <= max_event_time - DELAY:
            windows[ticker, start.replace(tzinfo=None)].append((price, size or 0.0))
    bars = []
    for (ticker, start), window_trades in sorted(windows.items()):
        prices, sizes = zip(*window_trades)
        aggregates = (
            prices[0],
            max(prices),
            min(prices),
            prices[-1],
            sum(sizes),
            len(window_trades),
        )
        bars.append((ticker, start, start + window, *aggregates))
    return bars


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that lands new batches, streams them to completion and returns all bars."""
    landed_batches = []

    def run_stream(*batches, files_per_batch=None, **options):
        for batch in batches:
            rows = [(0, minute(1000 + len(landed_batches)), *trade) for trade in batch]
            write_table(
                tmp_path / f"in/{len(landed_batches):03}.parquet",
                "trade_deliveries",
                rows,
            )
            landed_batches.append(batch)
        stream_df = read_landing_stream(
            spark, "trade_deliveries", tmp_path / "in", files_per_batch
        )
        intraday.maintain_intraday_bars(
            stream_df, f"{tmp_path}/out", **options
        ).awaitTermination()
        return collect_sorted_rows(
            intraday.read_intraday_bars(spark, f"{tmp_path}/out").drop("date")
        )

    return run_stream


def test_multiple_files_in_one_micro_batch_match_reference(feed):
    batches = make_random_trade_batches()
    window = timedelta(minutes=5)
    assert_close(feed(*batches, window=window), reference_bars(batches, window))


def test_restarts_publish_bars_exactly_once_and_clean_up_staged_trades(feed, tmp_path):
    batches = make_random_trade_batches()
    for start, end in [(0, 3), (3, 4), (4, 7)]:
        assert_close(
            feed(*batches[start:end]), reference_bars(batches[:end], intraday.WINDOW)
        )
    staged_files = (tmp_path / "out/admitted").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in staged_files) == 0


def test_watermark_truncates_to_milliseconds_and_applies_to_open_windows(
    spark, feed, tmp_path
):
    first_batch = [(1, "a", minute(15) + 900 * MICROSECOND, 9.0, 1.0)]
    second_batch = [
        (2, "a", minute(5), 1.0, 1.0),
        (3, "a", minute(5) + MICROSECOND, 2.0, None),
    ]
    assert feed([], first_batch) == []
    assert feed(second_batch, [(4, "b", minute(25) - MICROSECOND, 1.0, 1.0)]) == []
    bounds = datetime(2020, 1, 1, 23), datetime(2020, 1, 1, 23, 15)
    assert feed([(5, "b", minute(25), 1.0, 1.0)]) == [
        ("A", *bounds, 2.0, 2.0, 2.0, 2.0, 0.0, 1)
    ]
    assert intraday.count_dropped_deliveries(spark, f"{tmp_path}/out") == 1


@pytest.mark.parametrize("has_appended", [False, True])
def test_failure_between_queries_causes_no_data_loss_or_duplicates(
    feed, monkeypatch, has_appended
):
    original_append = intraday._append_available
    batches = make_random_trade_batches()

    def failing_append(*args):
        if has_appended:
            original_append(*args)
        raise RuntimeError("made to stop")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(intraday, "_append_available", failing_append)
        feed(*batches[:4])
    assert_close(feed(*batches[4:]), reference_bars(batches, intraday.WINDOW))


def test_state_older_than_watermark_is_evicted(spark, tmp_path):
    rows = [(i, "A", minute(i), 1.0, 1.0) for i in range(600)]
    write_table(tmp_path / "in/all.parquet", "trade_ticks", rows)
    trades_df = read_landing_stream(spark, "trade_ticks", tmp_path / "in")
    writer = intraday.aggregate_intraday_bars(
        trades_df, intraday.WINDOW, DELAY
    ).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 20]


def test_window_duration_must_divide_a_day_evenly(feed):
    with pytest.raises(ValueError, match="whole number of windows"):
        feed([], window=timedelta(minutes=7))
