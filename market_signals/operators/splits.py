"""Time-based splits of the feature table that keep test dates out of the training data.

Splits are sized by distinct dates, not rows. The table is first aggregated to a calendar with one
row per date. Only that calendar, a few thousand rows at any scale, is ever sorted globally.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from market_signals.columns import HORIZONS, NEXT_DAY_TARGET
from market_signals.functions import named, with_columns
from market_signals.functions.series import lag_expr, lead_expr

TRAIN_FRACTION = 0.8
VALIDATION_FOLDS = 5
WALK_FORWARD_FOLDS = 10

# Walk-forward evaluation minimums: total days of history, and training rows per fold.
MIN_HISTORY_DAYS = 720
MIN_TRAIN_ROWS = 1000

# Aggregate expressions that count the DOWN and UP labels for each horizon.
LABEL_COUNTS = {
    f"{horizon}_{name}": f"count_if({horizon} = {label})"
    for horizon in HORIZONS
    for label, name in enumerate(("down", "up"))
}


def build_calendar(
    df: DataFrame, extra_counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate to one row per date.

    Each row has the row count (``rows``), any ``extra_counts``, the date's zero-based
    ``position`` and the total number of ``dates``.
    """
    daily_counts = df.groupBy("date").agg(
        *named({"rows": "count(*)", **(extra_counts or {})})
    )
    return _add_date_positions(daily_counts)


def _add_date_positions(calendar: DataFrame) -> DataFrame:
    unbounded_window = (
        "ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    position_columns = {
        "position": "row_number() OVER (ORDER BY date) - 1",
        "dates": f"count(*) OVER ({unbounded_window})",
    }
    return with_columns(calendar, position_columns)


def _build_training_predicate(train_fraction: float, gap: int = 0) -> str:
    return f"position < floor({train_fraction}D * dates) - {gap}"


def filter_training_days(
    calendar: DataFrame, train_fraction: float = TRAIN_FRACTION, gap: int = 0
) -> DataFrame:
    """Return a reindexed calendar of the dates before the holdout, excluding the last ``gap``."""
    return _add_date_positions(
        calendar.filter(_build_training_predicate(train_fraction, gap))
    )


def build_holdout_split(
    calendar: DataFrame, train_fraction: float = TRAIN_FRACTION, gap: int = 0
) -> DataFrame:
    """Return the train/holdout split of a calendar as one row with the same schema as a fold."""
    return _summarize_folds(
        calendar, f"int(NOT {_build_training_predicate(train_fraction)})", gap
    )


def expanding_folds(calendar: DataFrame, num_folds: int, gap: int = 0) -> DataFrame:
    """Build expanding-window folds with equal-sized test periods at the end of the calendar.

    Returns one row per ``fold``, with the date range and summed calendar counts of its train and
    test sets. Labels are forward-looking, so ``gap`` can exclude that many dates before each test
    period. The result is empty if the calendar has fewer than ``num_folds + 1`` dates.
    """
    test_size = f"nullif(dates div {num_folds + 1}, 0)"
    return _summarize_folds(
        calendar,
        f"int(greatest({num_folds} - (dates - 1 - position) div {test_size}, 0))",
        gap,
    )


def _summarize_folds(calendar: DataFrame, fold_expr: str, gap: int) -> DataFrame:
    """Summarize each fold. ``fold_expr`` gives a date's test fold, or 0 if it is never tested."""
    count_columns = [
        name for name in calendar.columns if name not in ("date", "position", "dates")
    ]
    train_window = (
        f"OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND {gap + 1} PRECEDING)"
    )
    train_columns = {
        "train_from": f"min(date) {train_window}",
        "train_to": f"max(date) {train_window}",
        **{
            f"train_{name}": f"coalesce(sum({name}) {train_window}, 0)"
            for name in count_columns
        },
    }
    aggregates = {
        **{name: f"min_by({name}, date)" for name in train_columns},
        "test_from": "min(date)",
        "test_to": "max(date)",
        **{f"test_{name}": f"sum({name})" for name in count_columns},
    }
    with_folds = with_columns(calendar, {"fold": fold_expr, **train_columns})
    return with_folds.filter("fold > 0").groupBy("fold").agg(*named(aggregates))


def purged_folds(
    label_dates: DataFrame, num_folds: int = VALIDATION_FOLDS
) -> DataFrame:
    """Build validation folds per horizon, purging training rows whose labels leak test data.

    Purged rows are counted in ``gap_rows``. ``label_to`` is the latest date that any training
    label depends on.
    """
    calendar = build_calendar(
        label_dates.filter(f"horizon = '{NEXT_DAY_TARGET}'"), {"rows": "sum(rows)"}
    )
    folds = expanding_folds(filter_training_days(calendar), num_folds)
    test_periods = folds.selectExpr(
        "collect_list(struct(fold, test_rows, test_from, test_to))"
    )
    train_candidates = (
        label_dates.withColumn("tests", test_periods.scalar())
        .selectExpr("*", "inline(tests)")
        .filter("date < test_from")
    )
    train_predicate = "label_date < test_from"
    aggregates = {
        "train_rows": f"sum(if({train_predicate}, rows, 0))",
        "gap_rows": f"sum(if({train_predicate}, 0, rows))",
        "test_rows": "max(test_rows)",
        "train_from": f"min(date) FILTER (WHERE {train_predicate})",
        "train_to": f"max(date) FILTER (WHERE {train_predicate})",
        "label_to": f"max(label_date) FILTER (WHERE {train_predicate})",
        "test_from": "max(test_from)",
        "test_to": "max(test_to)",
    }
    return train_candidates.groupBy("horizon", "fold").agg(*named(aggregates))


def walk_forward_folds(
    calendar: DataFrame,
    num_folds: int = WALK_FORWARD_FOLDS,
    min_train_rows: int = MIN_TRAIN_ROWS,
    gap: int = 0,
) -> DataFrame:
    """Build expanding folds over the full calendar, adding ``used`` and ``history_days``."""
    eligibility_columns = {
        "used": f"train_rows >= {min_train_rows}",
        "history_days": "datediff(max(test_to) OVER (), min(train_from) OVER ())",
    }
    return with_columns(expanding_folds(calendar, num_folds, gap), eligibility_columns)


def summarize_holdout_split(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return row, date and ticker counts and the date range of the ``train`` and ``holdout`` sets.

    A ticker is in the training set if its first row is, and in the holdout if its last row is.
    Counting those rows gives exact ticker counts in the same pass that finds the cutoff.
    """
    boundary_flags = {
        "is_first": f"{lag_expr('date')} IS NULL",
        "is_last": f"{lead_expr('date')} IS NULL",
    }
    boundary_counts = {"starts": "count_if(is_first)", "ends": "count_if(is_last)"}
    calendar = build_calendar(with_columns(features, boundary_flags), boundary_counts)
    aggregates = {
        "n_rows": "sum(rows)",
        "n_dates": "count(*)",
        "n_tickers": "sum(if(side = 'train', starts, ends))",
        "first_date": "min(date)",
        "last_date": "max(date)",
    }
    with_split = with_columns(
        calendar,
        {
            "side": f"if({_build_training_predicate(train_fraction)}, 'train', 'holdout')"
        },
    )
    return with_split.groupBy("side").agg(*named(aggregates))


def class_weights(calendar: DataFrame) -> DataFrame:
    """Compute balanced class weights per horizon from a calendar built with ``LABEL_COUNTS``."""
    class_structs = ", ".join(
        f"""named_struct('horizon', '{horizon}', 'label', {label}, 'n_rows', sum({horizon}_{name}),
            'labelled', sum({horizon}_down + {horizon}_up))"""
        for horizon in HORIZONS
        for label, name in enumerate(("down", "up"))
    )
    class_counts = calendar.agg(
        *named({"cells": f"array({class_structs})"})
    ).selectExpr("inline(cells)")
    return class_counts.filter("n_rows > 0").selectExpr(
        "horizon", "label", "n_rows", "labelled / (2 * n_rows) AS weight"
    )
