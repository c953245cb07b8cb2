"""DuckDB SQL equivalents of the model log queries."""

from market_signals.columns import HORIZON_DISPLAY_NAMES, HORIZONS
from market_signals.plans import inputs_sql
from market_signals.plans.indicators_sql import RETURN_METRICS
from market_signals.plans.inputs_sql import expand_template, finite, utc_day

_LABEL_CASE_BRANCHES = " ".join(
    f"WHEN '{horizon}' THEN {horizon}" for horizon in HORIZONS
)

_CTES = {
    "outcomes": f"""SELECT horizon, ticker, date, run_id, probability,
            CASE horizon {_LABEL_CASE_BRANCHES} END AS label, next_return
        FROM scores JOIN horizons USING (horizon) JOIN panel_indicators USING (ticker, date)""",
    "winners": f"""SELECT run_id, horizon, fit_id, model_type, roc_auc,
            {expand_template(f"{finite('#')} AS #", ("accuracy", "confidence_threshold"))},
            count(*) OVER run AS n_fits, count(*) FILTER (failed) OVER run AS n_failed, trained_at
        FROM (SELECT *, (isfinite(roc_auc) AND roc_auc > 0 AND roc_auc <= 1) IS NOT true AS failed
            FROM model_fits)
        WINDOW run AS (PARTITION BY run_id, horizon)
        QUALIFY NOT failed AND 1 = row_number() OVER (run ORDER BY failed, roc_auc DESC,
            list_position(['forest', 'boosted', 'boosted_balanced'], model_type) NULLS LAST,
            fit_id)""",
    "versions": """SELECT *,
            row_number() OVER (PARTITION BY horizon ORDER BY trained_at, fit_id) AS number,
            'v' || number AS version, number = count(*) OVER (PARTITION BY horizon) AS is_current
        FROM winners""",
    "latest_scores": "SELECT * FROM scores QUALIFY date = max(date) OVER (PARTITION BY ticker)",
    "daily": """SELECT horizon, date,
            coalesce(avg(next_return) FILTER (probability >= 0.52), 0) AS strategy_return,
            avg(next_return) AS benchmark_return,
            count(*) FILTER (probability >= 0.52) AS n_signals,
            avg(((probability >= 0.52)::INT = label)::INT) AS accuracy
        FROM outcomes WHERE next_return IS NOT NULL GROUP BY ALL""",
    "curves": """SELECT *, max(equity) OVER (PARTITION BY horizon, series ORDER BY date) AS peak
        FROM (SELECT *,
                product(1 + daily_return) OVER (PARTITION BY horizon, series ORDER BY date)
                    AS equity
            FROM (SELECT horizon, 'strategy' AS series, date, strategy_return AS daily_return
                FROM daily
                UNION ALL SELECT horizon, 'benchmark', date, benchmark_return FROM daily))""",
}


def _build_query(select: str, **extra_ctes: str) -> str:
    return inputs_sql.build_query(select, **_CTES, **extra_ctes)


def _build_roc_auc_sql(rows: str, group_keys: str) -> str:
    """Return SQL that computes ROC AUC per group using the Mann-Whitney rank-sum formula."""
    return f"""SELECT {group_keys},
            count(*) FILTER (label = 1) AS n_up, count(*) FILTER (label = 0) AS n_down,
            (sum(mid_rank * label) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
                + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS mid_rank
            FROM {rows})
        GROUP BY {group_keys}"""


_SIGNAL_EXPR = """CASE WHEN 1 - threshold < probability AND probability < threshold THEN 'HOLD'
    WHEN probability >= 0.5 THEN 'UP' ELSE 'DOWN' END"""

BEST_MODEL = _build_query("SELECT * EXCLUDE (trained_at) FROM winners")

MODEL_HISTORY = _build_query(
    """SELECT horizon, version, is_current, run_id, fit_id, model_type, accuracy, roc_auc,
        confidence_threshold, timezone('UTC', trained_at) AS trained_at
    FROM versions"""
)

SCORED_OUTCOMES = _build_query("SELECT * FROM outcomes")

CLASSIFICATION_METRICS = _build_query(
    """SELECT horizon, count(*) AS n_rows, round_even(avg((said = label)::INT), 4) AS accuracy,
        coalesce(round_even(sum(said * label) / nullif(sum(said), 0), 4), 0) AS precision_up,
        coalesce(round_even(sum(said * label) / nullif(sum(label), 0), 4), 0) AS recall_up,
        coalesce(round_even(2 * sum(said * label) / nullif(sum(said + label), 0), 4), 0) AS f1
    FROM (SELECT *, (probability > 0.5)::INT AS said FROM outcomes) GROUP BY horizon"""
)

ROC_AUC = _build_query(
    f"SELECT * REPLACE (round_even(roc_auc, 4) AS roc_auc) FROM ({_build_roc_auc_sql('outcomes', 'horizon')})"
)

EXACT_MONTHLY_ROC_AUC = _build_query(
    _build_roc_auc_sql("monthly", "horizon, score_month"),
    monthly="SELECT *, strftime(date, '%Y-%m') AS score_month FROM outcomes",
)

CONFIDENCE_THRESHOLD = _build_query(
    """SELECT horizon, t AS confidence_threshold, NOT passes AS is_fallback,
        calls AS n_confident, hits AS n_confident_up
    FROM tried WHERE passes OR t = 0.52 QUALIFY t = max(t) OVER (PARTITION BY horizon)""",
    tried="""SELECT horizon, t, count(*) FILTER (probability >= t) AS calls,
            count(*) FILTER (probability >= t AND label = 1) AS hits,
            calls >= 100 AND 100 * hits >= 54 * calls AS passes
        FROM (SELECT *, unnest(range(52, 71, 2)) / 100 AS t FROM outcomes) GROUP BY horizon, t""",
)

SIGNAL_HISTORY = _build_query(
    f"""SELECT ticker, date, horizon, {_SIGNAL_EXPR} AS signal,
        if(probability >= 0.5, 'UP', 'DOWN') AS forced_signal,
        round_even(probability, 4) AS confidence, threshold, confidence >= threshold AS flagged
    FROM (SELECT s.*, coalesce(confidence_threshold, 0.52) AS threshold
        FROM scores s LEFT JOIN winners USING (run_id, horizon))"""
)

TOP_SIGNALS = _build_query(
    """SELECT (row_number() OVER (ORDER BY confidence DESC NULLS LAST, ticker))::INT AS place, *
    FROM (SELECT ticker, date,
            round_even(max(probability) FILTER (horizon = 'target_1d'), 4) AS confidence
        FROM latest_scores GROUP BY ALL)
    QUALIFY place <= 20"""
)

_EXPORTED = ", ".join(
    f"""coalesce(max({_SIGNAL_EXPR}) FILTER (horizon = '{horizon}'), 'NO_MODEL') AS signal_{display_name},
        round_even(max(probability) FILTER (horizon = '{horizon}'), 4) AS confidence_{display_name}"""
    for horizon, display_name in HORIZON_DISPLAY_NAMES.items()
)

UNSTAMPED_SIGNAL_EXPORT = _build_query(
    f"""SELECT ticker, date::VARCHAR AS date, {_EXPORTED}
    FROM (SELECT s.*, coalesce(confidence_threshold, 0.52) AS threshold
        FROM latest_scores s LEFT JOIN (FROM versions WHERE is_current) USING (horizon))
    GROUP BY ticker, date"""
)

DAILY_PORTFOLIO = _build_query("SELECT * FROM daily")

EQUITY_CURVES = _build_query("SELECT *, (equity - peak) / peak AS drawdown FROM curves")

_ROUNDED_METRICS_TEMPLATE = """round_even(#.total_return, 4) AS #_total_return,
    round_even(#.sharpe_ratio, 3) AS #_sharpe_ratio,
    round_even(#.max_drawdown, 4) AS #_max_drawdown,
    round_even(#.calmar_ratio, 3) AS #_calmar_ratio, round_even(#.win_rate, 4) AS #_win_rate"""

STRATEGY_SUMMARY = _build_query(
    f"""SELECT horizon, strategy.n_days, {expand_template(_ROUNDED_METRICS_TEMPLATE, ("strategy", "benchmark"))},
        strategy_total_return - benchmark_total_return AS excess_return
    FROM (FROM measured WHERE series = 'strategy') strategy
    JOIN (FROM measured WHERE series = 'benchmark') benchmark USING (horizon)""",
    measured=f"SELECT horizon, series, {RETURN_METRICS} FROM curves GROUP BY horizon, series",
)

_HEALTH_METRICS = (
    "current_accuracy",
    "current_roc_auc",
    "train_accuracy",
    "train_roc_auc",
    "accuracy_drop",
    "auc_drop",
    "calibration_acc",
)

# Compute model health statuses. Requires a `checks` CTE of check_date, horizon and version number.
_HEALTH_CTES = {
    "checked": """SELECT * FROM checks LEFT JOIN versions USING (horizon, number)""",
    "covered": """SELECT check_date, horizon, probability, label,
            ((probability > 0.5)::INT = label)::INT AS hit,
            probability >= coalesce(confidence_threshold, 0.52) AS confident
        FROM checked JOIN outcomes USING (horizon)
        WHERE date BETWEEN check_date - 30 AND check_date""",
    "hits": """SELECT check_date, horizon, count(*) AS n, avg(hit) AS current_accuracy,
            CASE WHEN count(*) FILTER (confident) > 10 THEN avg(hit) FILTER (confident) END
                AS calibration_acc
        FROM covered GROUP BY ALL""",
    "measured": f"""SELECT check_date, horizon, version, coalesce(n, 0) AS rows_evaluated,
            current_accuracy, a.roc_auc AS current_roc_auc, calibration_acc,
            coalesce(c.accuracy, 0) AS train_accuracy, coalesce(c.roc_auc, 0) AS train_roc_auc,
            train_accuracy - current_accuracy AS accuracy_drop,
            train_roc_auc - current_roc_auc AS auc_drop
        FROM checked c LEFT JOIN hits USING (check_date, horizon)
        LEFT JOIN ({_build_roc_auc_sql("covered", "check_date, horizon")}) a USING (check_date, horizon)""",
    "verdicts": f"""SELECT check_date, horizon, version,
            CASE WHEN rows_evaluated < 100 THEN 'INSUFFICIENT_DATA'
                WHEN version IS NULL THEN 'NO_MODEL'
                WHEN current_roc_auc IS NULL THEN 'INSUFFICIENT_DATA'
                WHEN current_accuracy < 0.5 OR current_roc_auc < 0.5
                    OR accuracy_drop > 0.03 OR auc_drop > 0.03 THEN 'DEGRADED'
                ELSE 'OK' END AS status,
            rows_evaluated,
            {expand_template("if(status IN ('OK', 'DEGRADED'), round_even(#, 4), NULL) AS #", _HEALTH_METRICS)}
        FROM measured""",
}

RECENT_PERFORMANCE = _build_query(
    "SELECT * EXCLUDE (check_date, version) FROM verdicts",
    checks="""SELECT (SELECT max(date) FROM outcomes) AS check_date, horizon, max(number) AS number
        FROM horizons LEFT JOIN versions USING (horizon) GROUP BY horizon""",
    **_HEALTH_CTES,
)

MONITOR_HISTORY = _build_query(
    "SELECT *, check_date = max(check_date) OVER () AS is_latest FROM verdicts",
    weeks="""SELECT
            unnest(generate_series(max(date), min(date), -INTERVAL 7 DAY))::DATE AS check_date
        FROM outcomes""",
    checks=f"""SELECT *, (SELECT max(number) FROM versions v
            WHERE v.horizon = w.horizon AND {utc_day("trained_at")} <= check_date) AS number
        FROM (SELECT check_date, unnest({list(HORIZONS)}) AS horizon FROM weeks) w""",
    **_HEALTH_CTES,
)
