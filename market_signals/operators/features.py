"""Build the feature table used for model training, along with its audit reports."""

import math
from datetime import date

from pyspark.sql import DataFrame

from market_signals.columns import (
    BAR_KEY,
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    HORIZONS,
    PRICE_FEATURES,
    TRADING_DAYS_PER_YEAR,
)
from market_signals.functions import named, ratio, with_columns
from market_signals.functions.series import lead_expr, aggregate_over_ticker
from market_signals.operators import indicators
from market_signals.operators.exponential import add_macd
from market_signals.operators.sentiment import add_sentiment
from market_signals.sources.files import get_input_size_bytes

# Number of initial bars per ticker that lack enough history for a 52-week range.
WARMUP_BARS = TRADING_DAYS_PER_YEAR - 1

# Target input size per feature task, in bytes on disk (roughly 200,000 bars).
TASK_BYTES = 4 << 20

# MACD and sentiment are never null. Excluding them from the completeness check lets Spark prune
# them when a report only needs to know which rows are complete. A sum is finite only if all its
# terms are, and checking just the sum keeps the generated method small enough to be compiled.
_NULLABLE_FEATURES = [name for name in PRICE_FEATURES if not name.startswith("macd")]
_IS_COMPLETE = (
    f"coalesce(abs({' + '.join(_NULLABLE_FEATURES)}) < double('Infinity'), false)"
)


def build_feature_table(
    bars: DataFrame, news: DataFrame | None, unknown_label: int | None = 0
) -> DataFrame:
    """Return the 27 features and five labels for every bar with a complete feature set.

    Features are computed over each ticker's full history before rows are filtered, with a single
    shuffle of the bars. ``unknown_label`` is used for bars whose outcome is not known yet.
    """
    features = _add_rolling_indicators(
        _add_full_history_features(bars, news), unknown_label
    )
    return features.filter(_IS_COMPLETE).selectExpr(*FEATURE_TABLE_COLUMNS)


def label_dates(bars: DataFrame) -> DataFrame:
    """Count feature ``rows`` by date, horizon and the date on which their label becomes known.

    ``label_date`` is null while the outcome is unknown. The result size is bounded by the calendar.
    """
    lead_dates = {
        f"{horizon}_date": lead_expr("date", offset)
        for horizon, offset in HORIZONS.items()
    }
    complete_df = _add_rolling_indicators(with_columns(bars, lead_dates)).filter(
        _IS_COMPLETE
    )
    stack_args = ", ".join(f"'{horizon}', {horizon}_date" for horizon in HORIZONS)
    labels = complete_df.selectExpr(
        "date", f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, label_date)"
    )
    return labels.groupBy("date", "horizon", "label_date").agg(
        *named({"rows": "count(*)"})
    )


def build_incremental_features(
    bars: DataFrame, news: DataFrame | None, since: date, unknown_label: int | None = 0
) -> DataFrame:
    """Return the feature rows that bars dated ``since`` or later may insert or update.

    Rows from ``since`` onward are complete. Earlier rows are included because their labels may
    depend on a new bar, and only their labels are valid. Only the narrow MACD and sentiment passes
    process the full history.
    """
    lookback_bars = max(WARMUP_BARS, *HORIZONS.values())
    is_new = f"date >= DATE '{since}'"
    in_lookback = f"coalesce({lead_expr('date', lookback_bars)}, {aggregate_over_ticker('max(date)')}) >= DATE '{since}'"
    history = with_columns(
        _add_full_history_features(bars, news), {"in_reach": in_lookback}
    )
    features = _add_rolling_indicators(history.filter("in_reach"), unknown_label)
    return features.filter(f"NOT {is_new} OR {_IS_COMPLETE}").selectExpr(
        *FEATURE_TABLE_COLUMNS
    )


def compute_feature_upserts(
    stored: DataFrame, incremental: DataFrame, since: date
) -> DataFrame:
    """Return the rows to upsert into the stored feature table, each with its ``action``.

    ``incremental`` is the output of ``build_incremental_features``. New rows are ``inserted``.
    Stored rows keep their features and are ``relabelled`` if newer bars have changed a label.
    """
    value_columns = [name for name in FEATURE_TABLE_COLUMNS if name not in BAR_KEY]
    value_struct = f"struct({', '.join(value_columns)})"
    joined_df = incremental.selectExpr(*BAR_KEY, f"{value_struct} AS fresh").join(
        stored.selectExpr(*BAR_KEY, f"{value_struct} AS held"), list(BAR_KEY), "left"
    )
    labels_match = " AND ".join(f"fresh.{name} <=> held.{name}" for name in HORIZONS)
    changed_df = joined_df.filter(
        f"if(held IS NULL, date >= DATE '{since}', NOT ({labels_match}))"
    )
    return changed_df.selectExpr(
        "date",
        "ticker",
        *(
            f"coalesce(held, fresh).{name} AS {name}"
            for name in value_columns
            if name not in HORIZONS
        ),
        *(f"fresh.{name}" for name in HORIZONS),
        "if(held IS NULL, 'inserted', 'relabelled') AS action",
    )


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null close and features. End dates may differ by ticker."""
    last_non_null = {
        name: f"max_by({name}, if({name} IS NULL, NULL, date))"
        for name in ("close", *FEATURES)
    }
    return features.groupBy("ticker").agg(
        *named({"date": "max(date)", **last_non_null})
    )


def audit_dropped_bars(bars: DataFrame) -> DataFrame:
    """Count each ticker's bars dropped from the feature table for warm-up or missing values."""
    warmup_count = f"least(count(*), {WARMUP_BARS})"
    aggregates = {
        "n_bars": "count(*)",
        "warmup_rows": warmup_count,
        "incomplete_rows": f"count_if(NOT kept) - {warmup_count}",
        "kept_rows": "count_if(kept)",
        "first_feature_date": "min(if(kept, date, NULL))",
    }
    flagged_df = with_columns(_add_rolling_indicators(bars), {"kept": _IS_COMPLETE})
    return flagged_df.groupBy("ticker").agg(*named(aggregates))


def find_unscorable_tickers(requested: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the tickers in ``requested`` (assumed distinct) with no feature row, and the ``reason``."""
    reason = f"""CASE WHEN n_bars IS NULL THEN 'no_prices'
        WHEN n_bars <= {WARMUP_BARS} THEN 'short_history' ELSE 'incomplete' END"""
    return (
        requested.join(audit_dropped_bars(bars), "ticker", "left")
        .filter("coalesce(kept_rows, 0) = 0")
        .selectExpr("ticker", "coalesce(n_bars, 0) AS n_bars", f"{reason} AS reason")
    )


def label_balance(bars: DataFrame) -> DataFrame:
    """Return each horizon's share of UP labels, over all bars and over those with a known outcome."""
    labels = indicators.add_indicators(bars, indicators.direction_labels(unknown=None))
    horizon_structs = ", ".join(
        f"""named_struct('horizon', '{name}', 'n_rows', count(*),
            'up_rows', count_if({name} = 1), 'unknown_rows', count_if({name} IS NULL))"""
        for name in HORIZONS
    )
    shares = {
        "up_share": ratio("up_rows", "n_rows"),
        "known_up_share": ratio("up_rows", "n_rows - unknown_rows"),
    }
    totals = labels.agg(*named({"cells": f"array({horizon_structs})"}))
    return with_columns(totals.selectExpr("inline(cells)"), shares)


def _add_full_history_features(bars: DataFrame, news: DataFrame | None) -> DataFrame:
    """Add sentiment and MACD, scaling the partition count with the input to bound partition size.

    Spark would size the partitions from the narrow, compressed input bars, but the rows that each
    task sorts on output are twenty times as large.
    """
    parallelism = bars.sparkSession.sparkContext.defaultParallelism
    min_partitions = get_input_size_bytes(bars) / TASK_BYTES
    num_partitions = (
        math.ceil(min_partitions / parallelism) * parallelism
        if min_partitions > 1
        else None
    )
    return add_macd(add_sentiment(bars, news, num_partitions))


def _add_rolling_indicators(
    bars: DataFrame, unknown_label: int | None = 0
) -> DataFrame:
    return indicators.add_indicators(
        bars,
        indicators.returns(),
        indicators.moving_averages(),
        indicators.yearly_range(),
        indicators.volatility(),
        indicators.volume_ratios(),
        indicators.candle_shape(),
        indicators.rsi(),
        indicators.bollinger(),
        indicators.direction_labels(unknown_label),
    )
