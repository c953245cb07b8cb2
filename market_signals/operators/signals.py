"""Convert predicted probabilities to UP, DOWN and HOLD signals and join scores to outcomes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.columns import BAR_KEY, HORIZONS, NEXT_DAY_TARGET
from market_signals.functions import aliased, named, with_columns
from market_signals.operators.dedupe import keep_last
from market_signals.operators.indicators import (
    add_indicators,
    direction_labels,
    next_return,
)
from market_signals.operators.metrics import DEFAULT_THRESHOLD, round_metric


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep scores with a probability in [0, 1], so a later null cannot supersede a valid score."""
    return score_log.filter("probability >= 0 AND probability <= 1")


def build_signal_expr(probability: str, threshold: str | None) -> str:
    """Build the SQL expression that maps a probability to a signal.

    The signal is HOLD unless the probability of either direction reaches the threshold.
    A threshold of None disables HOLD.
    """
    hold_condition = f"{probability} > 1 - {threshold} AND {probability} < {threshold}"
    return f"""CASE WHEN {probability} IS NULL THEN 'NO_MODEL'
        WHEN {hold_condition if threshold else "false"} THEN 'HOLD'
        WHEN {probability} >= 0.5D THEN 'UP' ELSE 'DOWN' END"""


def signal_history(score_log: DataFrame, best_models: DataFrame) -> DataFrame:
    """Return the signal for each deduplicated score, using the threshold of its model run."""
    scores = keep_last(
        filter_valid_scores(score_log), [*BAR_KEY, "horizon"], ["score_id"]
    )
    thresholds = best_models.select("run_id", "horizon", "confidence_threshold")
    derived_columns = {
        "threshold": f"coalesce(confidence_threshold, {DEFAULT_THRESHOLD}D)",
        "confidence": round_metric("probability"),
    }
    return with_columns(
        scores.join(thresholds, ["run_id", "horizon"], "left"), derived_columns
    ).selectExpr(
        *BAR_KEY,
        "horizon",
        f"{build_signal_expr('probability', 'threshold')} AS signal",
        f"{build_signal_expr('probability', None)} AS forced_signal",
        "confidence",
        "threshold",
        "confidence >= threshold AS flagged",
    )


def get_latest_probabilities(score_log: DataFrame) -> DataFrame:
    """Return each ticker's latest scored ``date`` and its ``probability_HORIZON`` columns."""
    latest_scores = {
        horizon: f"max(struct(date, score_id, probability)) FILTER (WHERE horizon = '{horizon}')"
        for horizon in HORIZONS
    }
    per_ticker = (
        filter_valid_scores(score_log)
        .groupBy("ticker")
        .agg(*named({"date": "max(date)", **latest_scores}))
    )
    return per_ticker.selectExpr(
        *BAR_KEY,
        *(
            f"if({h}.date = date, {h}.probability, NULL) AS probability_{h}"
            for h in HORIZONS
        ),
    )


def horizon_signals(
    probabilities: DataFrame,
    thresholds: Mapping[str, float | None],
    *,
    hold: bool = True,
) -> DataFrame:
    """Derive a signal, confidence and threshold per horizon from ``probability_HORIZON`` columns.

    Confidence is always the probability of UP. A horizon without a probability is ``NO_MODEL``.
    """
    output_columns = {}
    input_columns = probabilities.columns
    for horizon in HORIZONS:
        column_name = f"probability_{horizon}"
        model_threshold = thresholds.get(horizon)
        probability = column_name if column_name in input_columns else "double(NULL)"
        threshold = (
            f"{DEFAULT_THRESHOLD if model_threshold is None else model_threshold}D"
        )
        output_columns[f"signal_{horizon}"] = build_signal_expr(
            probability, threshold if hold else None
        )
        output_columns[f"confidence_{horizon}"] = round_metric(probability)
        output_columns[f"threshold_{horizon}"] = (
            f"if({probability} IS NULL, NULL, {threshold})"
        )
    return probabilities.selectExpr(*BAR_KEY, *aliased(output_columns))


def order_by_up_probability() -> list[Column]:
    """Return sort keys that rank ``horizon_signals`` rows by descending next-day UP probability."""
    return [F.desc_nulls_last(f"confidence_{NEXT_DAY_TARGET}"), F.asc("ticker")]


def scored_outcomes(score_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Join the latest score per ticker, date and horizon to its ``label`` and ``next_return``.

    The five horizons are pivoted into one row, so deduplication and the join share a single
    shuffle with a fifth of the log's row count.
    """
    pivot_aggregates = {
        f"{name}_{horizon}": f"max_by({name}, if(horizon = '{horizon}', score_id, NULL))"
        for horizon in HORIZONS
        for name in ("run_id", "probability")
    }
    scores = (
        filter_valid_scores(score_log).groupBy(*BAR_KEY).agg(*named(pivot_aggregates))
    )
    outcomes = add_indicators(bars, direction_labels(), next_return())
    stack_args = ", ".join(f"'{h}', run_id_{h}, probability_{h}, {h}" for h in HORIZONS)
    unpivot_expr = (
        f"stack({len(HORIZONS)}, {stack_args}) AS (horizon, run_id, probability, label)"
    )
    return (
        scores.join(outcomes, list(BAR_KEY))
        .selectExpr(*BAR_KEY, "next_return", unpivot_expr)
        .filter("probability IS NOT NULL")
        .select("horizon", *BAR_KEY, "run_id", "probability", "label", "next_return")
    )


def get_scored_keys(score_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the (ticker, date) keys of ``scored_outcomes`` without computing the outcomes."""
    valid_scores = filter_valid_scores(score_log).filter(
        F.col("horizon").isin(*HORIZONS)
    )
    return (
        valid_scores.select(*BAR_KEY)
        .distinct()
        .join(bars.select(*BAR_KEY), list(BAR_KEY))
    )


def get_log_date_range(score_log: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last date in the score log.

    Outcomes are forward-looking, so bars before this range are not needed.
    """
    return tuple(score_log.selectExpr("min(date)", "max(date)").first())
