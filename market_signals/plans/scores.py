"""Queries over the logs of deployed models: fits, scores and realized outcomes."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import BAR_KEY, HORIZONS, NEXT_DAY_TARGET
from market_signals.functions import with_columns
from market_signals.jobs.monitoring import ReportLog
from market_signals.operators import health, metrics, portfolio, signals, versions
from market_signals.operators.explore import first_rows
from market_signals.plans.inputs import read_raw_table, vendor_panel
from market_signals.session import materialize, make_scratch_path
from market_signals.sources import exports

_BY_HORIZON = ["horizon"]


def best_model(spark: SparkSession, landing: str) -> DataFrame:
    """Return the best fit for each logged training run and horizon."""
    return versions.best_fits(read_raw_table(spark, landing, "model_fits")).drop(
        "trained_at"
    )


def model_history(spark: SparkSession, landing: str) -> DataFrame:
    """Return each horizon's best fits as numbered versions, with the latest marked current."""
    return _load_model_versions(spark, landing).drop("number")


def scored_outcomes(spark: SparkSession, landing: str) -> DataFrame:
    """Join each logged score to its realized label and next-day return."""
    return signals.scored_outcomes(*_load_scores_and_bars(spark, landing))


def classification_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 of the logged scores per horizon."""
    return metrics.classification_metrics(scored_outcomes(spark, landing), _BY_HORIZON)


def roc_auc(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the exact ROC AUC of the logged scores per horizon."""
    return metrics.roc_auc(scored_outcomes(spark, landing), _BY_HORIZON)


def roc_auc_approx(
    spark: SparkSession, landing: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC per horizon and month from histograms, to within ``tolerance``.

    Fall back to the exact computation for any group whose error bound reaches the tolerance.
    """
    group_keys = ["horizon", "score_month"]
    scores = with_columns(
        scored_outcomes(spark, landing), {"score_month": "left(string(date), 7)"}
    )
    estimates = materialize(metrics.binned_roc_auc(scores, group_keys), "areas")
    is_imprecise = f"coalesce(max_error, 0) >= {tolerance}D"
    imprecise = estimates.filter(is_imprecise)
    accepted = estimates.filter(f"NOT {is_imprecise}").drop("max_error")
    if imprecise.isEmpty():
        return accepted
    return accepted.unionByName(
        metrics.sum_by_group_with_auc(
            scores.join(imprecise, group_keys, "semi"), group_keys, {}
        )
    )


def confidence_threshold(spark: SparkSession, landing: str) -> DataFrame:
    """Select each horizon's probability threshold based on the precision of UP predictions."""
    return metrics.confidence_threshold(scored_outcomes(spark, landing), _BY_HORIZON)


def signal_history(spark: SparkSession, landing: str) -> DataFrame:
    """Convert each logged score to a signal using the threshold of the model that produced it."""
    return signals.signal_history(
        read_raw_table(spark, landing, "score_log"), best_model(spark, landing)
    )


def top_signals(spark: SparkSession, landing: str, top: int = 20) -> DataFrame:
    """Return the tickers most likely to rise the next day, ranked by their latest score."""
    latest_scores = signals.get_latest_probabilities(
        read_raw_table(spark, landing, "score_log")
    )
    ranked = first_rows(
        signals.horizon_signals(latest_scores, {}),
        signals.order_by_up_probability(),
        top,
    )
    return ranked.selectExpr(
        "place", *BAR_KEY, f"confidence_{NEXT_DAY_TARGET} AS confidence"
    )


def export_signals(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Export each ticker's latest logged signals as CSV and JSON, and read the CSV back."""
    output = output or make_scratch_path(spark, "exports")
    current_models = model_history(spark, landing).filter(
        f"is_current AND horizon IN {tuple(HORIZONS)}"
    )
    thresholds = dict(
        current_models.select("horizon", "confidence_threshold").collect()
    )
    latest_scores = signals.get_latest_probabilities(
        read_raw_table(spark, landing, "score_log")
    )
    signals_df = materialize(
        signals.horizon_signals(latest_scores, thresholds), "signals"
    )
    now = datetime.now(UTC)
    paths = {
        fmt: exports.export_signals(signals_df, output, fmt, now)
        for fmt in exports.FORMATS
    }
    return exports.read_text(
        spark, paths["csv"], exports.signal_records(signals_df, now).schema
    )


def daily_portfolio(spark: SparkSession, landing: str) -> DataFrame:
    """Compute daily returns of the strategy (signalled tickers) and benchmark (all scored)."""
    return portfolio.daily_portfolio(
        portfolio.with_signal(scored_outcomes(spark, landing))
    )


def equity_curves(spark: SparkSession, landing: str) -> DataFrame:
    """Compound the daily portfolio returns into equity curves with drawdowns."""
    return portfolio.equity_curves(daily_portfolio(spark, landing))


def strategy_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize return and risk metrics of the strategy and benchmark per horizon."""
    return portfolio.strategy_summary(equity_curves(spark, landing))


def recent_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Evaluate each horizon's deployed model on the last 30 days of logged scores."""
    score_log = read_raw_table(spark, landing, "score_log")
    load_bars_since = partial(vendor_panel, spark, landing)
    return health.recent_health(
        score_log, load_bars_since, _load_model_versions(spark, landing)
    ).drop("version")


def monitor_history(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Backfill weekly health reports over the full score log and read the stored history."""
    report_log = ReportLog(
        spark, output or make_scratch_path(spark, "reports"), time="check_date"
    )
    report_log.add(
        health.health_history(
            *_load_scores_and_bars(spark, landing), _load_model_versions(spark, landing)
        )
    )
    return report_log.history.read()


def _load_scores_and_bars(
    spark: SparkSession, landing: str
) -> tuple[DataFrame, DataFrame]:
    score_log = read_raw_table(spark, landing, "score_log")
    start_date, _ = signals.get_log_date_range(score_log)
    return score_log, vendor_panel(spark, landing, start_date)


def _load_model_versions(spark: SparkSession, landing: str) -> DataFrame:
    return versions.model_versions(read_raw_table(spark, landing, "model_fits"))
