"""DuckDB SQL equivalents of the feature table queries."""

from market_signals.columns import FEATURES, HORIZONS
from market_signals.plans.inputs_sql import expand_template, build_query

_FEATURE_COLUMNS_SQL = ", ".join(FEATURES)

_CTES = {
    "numbered": """SELECT *, dense_rank() OVER (ORDER BY date) - 1 AS day,
            (SELECT count(DISTINCT date) FROM features) AS days
        FROM features""",
    "sided": "SELECT *, if(day < days * 4 // 5, 'train', 'holdout') AS side FROM numbered",
    "training": "SELECT * REPLACE (days * 4 // 5 AS days) FROM sided WHERE side = 'train'",
    "audited": """SELECT ticker, count(*) AS n_bars, count(*) FILTER (bar <= 251) AS warmup_rows,
            count(*) FILTER (bar > 251 AND f.close IS NULL) AS incomplete_rows,
            count(f.close) AS kept_rows, min(f.date) AS first_feature_date
        FROM stock_indicators LEFT JOIN features f USING (ticker, date) GROUP BY ticker""",
    "feature_values": f"""SELECT feature, value,
            if(date >= (SELECT max(date) FROM features) - 30, 'recent', 'baseline') AS period
        FROM (SELECT date, {_FEATURE_COLUMNS_SQL} FROM features) UNPIVOT (value FOR feature IN ({_FEATURE_COLUMNS_SQL}))""",
}


def _build_folds_sql(rows: str, folds: int) -> str:
    return f"""SELECT fold::INT AS fold,
            count(*) FILTER (day < start) AS train_rows,
            count(*) FILTER (day >= start) AS test_rows,
            min(date) AS train_from, max(date) FILTER (day < start) AS train_to,
            min(date) FILTER (day >= start) AS test_from, max(date) AS test_to
        FROM (SELECT *, days // {folds + 1} AS size, days - ({folds + 1} - fold) * size AS start
            FROM (SELECT date, day, days, unnest(range(1, {folds + 1})) AS fold FROM {rows}))
        WHERE size > 0 AND day < start + size GROUP BY fold"""


BUILD_FEATURES = build_query("SELECT * FROM features")

LATEST_FEATURES = build_query(
    f"""SELECT ticker, date, close, {_FEATURE_COLUMNS_SQL} FROM features
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""
)

FEATURE_DROP_AUDIT = build_query("SELECT * FROM audited", **_CTES)

MISSING_TICKERS = build_query(
    """SELECT ticker, coalesce(a.n_bars, 0) AS n_bars, CASE WHEN a.n_bars IS NULL THEN 'no_prices'
        WHEN a.n_bars <= 251 THEN 'short_history' ELSE 'incomplete' END AS reason
    FROM members LEFT JOIN audited a USING (ticker)
    WHERE ticker NOT IN (SELECT ticker FROM features)""",
    **_CTES,
)

TIME_HOLDOUT = build_query(
    """SELECT side, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
        count(DISTINCT ticker) AS n_tickers, min(date) AS first_date, max(date) AS last_date
    FROM sided GROUP BY side""",
    **_CTES,
)

CLASS_WEIGHTS = build_query(
    f"""SELECT horizon, label, count(*) AS n_rows,
        (SELECT count(*) FROM training) / (2 * count(*)) AS weight
    FROM training UNPIVOT (label FOR horizon IN ({", ".join(HORIZONS)})) GROUP BY horizon, label""",
    **_CTES,
)

TIME_SERIES_FOLDS = build_query(_build_folds_sql("training", 5), **_CTES)

WALK_FORWARD_FOLDS = build_query(
    f"""SELECT * EXCLUDE (train_from), train_rows >= 1000 AS used FROM ({_build_folds_sql("numbered", 10)})
    WHERE (SELECT max(date) - min(date) FROM features) >= 720""",
    **_CTES,
)

_TRAINING_WINDOW = "FILTER (side = 'train') OVER ()"
_SCALE_TEMPLATE = f"if(min(#) {_TRAINING_WINDOW} = max(#) {_TRAINING_WINDOW}, 1, stddev_pop(#) {_TRAINING_WINDOW})"

STANDARDIZE_FEATURES = build_query(
    f"""SELECT ticker, date, side, {expand_template(f"(# - avg(#) {_TRAINING_WINDOW}) / {_SCALE_TEMPLATE} AS #", FEATURES)}
    FROM sided""",
    **_CTES,
)

FEATURE_DRIFT = build_query(
    f"""SELECT feature, recent_mean, baseline_mean, baseline_std, round_even(z, 2) AS z_score,
        coalesce(z > 3, false) AS drifted,
        CASE WHEN coalesce(recent_rows, 0) < 50 THEN 'INSUFFICIENT_DATA'
            WHEN max(z) OVER () > 3 THEN 'DRIFT_DETECTED' ELSE 'OK' END AS status
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN moments USING (feature)""",
    **_CTES,
    moments="""SELECT feature, count(*) FILTER (period = 'recent') AS recent_rows,
            avg(value) FILTER (period = 'recent') AS recent_mean,
            avg(value) FILTER (period = 'baseline') AS baseline_mean,
            stddev_samp(value) FILTER (period = 'baseline') AS baseline_std,
            CASE WHEN recent_rows >= 50
                THEN abs(recent_mean - baseline_mean) / nullif(baseline_std, 0) END AS z
        FROM feature_values GROUP BY feature""",
)

SORTED_FEATURE_VALUES = build_query(
    "SELECT feature, period, list(value ORDER BY value) AS sorted FROM feature_values GROUP BY ALL",
    **_CTES,
)
