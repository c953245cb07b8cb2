"""End-to-end tests of the model queries on a small synthetic market that includes invalid rows.

Daily returns are positively autocorrelated, so next-day holdout scores must beat chance.
"""

import math
from collections import defaultdict

import numpy as np
import pytest

from market_signals.columns import NEXT_DAY_TARGET
from market_signals.plans import features_sql
from market_signals.sources.tables import SCHEMAS
from tests.support import day, parse_utc, write_landing_tables, run_sql

NUM_DAYS = 1000
SINGLE_TREE_PARAMS = {"tree_share": 0.002}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    bars, scores = [], []
    for ticker, history_days in {
        "OLD": NUM_DAYS,
        **{f"NEW{n}": 460 for n in range(4)},
    }.items():
        daily_return, close = 0.0, 100.0
        for day_offset in range(NUM_DAYS - history_days, NUM_DAYS):
            daily_return = 0.6 * daily_return + rng.normal(0, 0.01)
            close *= 1 + daily_return
            ts = parse_utc(f"{day(day_offset)} 04:00")
            bars.append(
                (ticker.lower(), ts, close, close * 1.01, close * 0.99, close, 1e3)
            )
            # Simulate a degraded deployed model by predicting against the trend.
            scores.append(
                (1, ticker, day(day_offset), NEXT_DAY_TARGET, 0.5 - daily_return, ts)
            )
    ts = parse_utc(f"{day(500)} 09:00")
    bad_revision = (" OLD", ts, 0.0, math.inf, None, 90.0, math.nan)
    bars += [bars[0], (None, ts), ("old", None), bad_revision]
    tickers = {ticker for _, ticker, *_ in scores}
    news = [
        (str(day(NUM_DAYS - 1)), ticker, "Made-up headline")
        for ticker in sorted(tickers)
    ]
    fit = {
        "fit_id": 1,
        "run_id": 1,
        "horizon": NEXT_DAY_TARGET,
        "model_type": "forest",
        "roc_auc": 0.6,
    }

    def add_row_ids(rows):
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    tables = {
        "vendor_bars": add_row_ids(bars),
        "score_log": add_row_ids(scores),
        "raw_news": add_row_ids([*news, ("junk", None, None)]),
        "model_fits": [{**fit, "trained_at": ts}],
    }
    return write_landing_tables(
        tmp_path_factory.mktemp("landing"), **dict.fromkeys(SCHEMAS, ()) | tables
    )


@pytest.fixture(scope="module")
def features(landing):
    rows = run_sql(features_sql.BUILD_FEATURES, landing).to_pylist()
    return sorted(rows, key=lambda row: (row["ticker"], row["date"]))


@pytest.fixture(scope="module")
def sides(landing):
    return {
        row["side"]: row
        for row in run_sql(features_sql.TIME_HOLDOUT, landing).to_pylist()
    }


@pytest.fixture(scope="module")
def tested_rows(landing, features):
    """Return (ticker, date, fold, label, next return) for every test row in the used folds."""
    folds = run_sql(features_sql.WALK_FORWARD_FOLDS, landing).to_pylist()
    rows = []
    for fold in (fold for fold in folds if fold["used"]):
        fold_rows = [
            row
            for row in features
            if fold["test_from"] <= row["date"] <= fold["test_to"]
        ]
        for row, next_row in zip(fold_rows, [*fold_rows[1:], None]):
            next_return = (
                next_row["return_1d"]
                if next_row and next_row["ticker"] == row["ticker"]
                else None
            )
            rows.append(
                (
                    row["ticker"],
                    row["date"],
                    fold["fold"],
                    row[NEXT_DAY_TARGET],
                    next_return,
                )
            )
    return sorted(rows)


@pytest.fixture(scope="module")
def benchmark_days_and_return(tested_rows):
    returns_by_date = defaultdict(list)
    for _, date, _, _, next_return in tested_rows:
        if next_return is not None:
            returns_by_date[date].append(next_return)
    return (
        len(returns_by_date),
        math.prod(1 + np.mean(returns) for returns in returns_by_date.values()) - 1,
    )


class FitIntercepted(Exception):
    """Raised to abort a query once the test has captured its training input."""
