"""Check every query that has a SQL equivalent against DuckDB on the sample tables."""

import bisect

import pytest

from market_signals.plans import (
    alignment,
    alignment_sql,
    features,
    features_sql,
    indicators,
    indicators_sql,
    market,
    market_sql,
    news,
    news_sql,
    prices,
    prices_sql,
    scores,
    scores_sql,
)
from tests.support import (
    assert_close,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    get_sample_tables_dir,
)

MODULE_PAIRS = [
    (prices, prices_sql),
    (news, news_sql),
    (alignment, alignment_sql),
    (indicators, indicators_sql),
    (features, features_sql),
    (scores, scores_sql),
    (market, market_sql),
]

EXACT_MATCH_CASES = [
    pytest.param(getattr(plan_module, name.lower()), sql, id=name.lower())
    for plan_module, sql_module in MODULE_PAIRS
    for name, sql in vars(sql_module).items()
    if name.isupper() and callable(getattr(plan_module, name.lower(), None))
]


@pytest.fixture(scope="module")
def landing():
    return get_sample_tables_dir("sf0.01")


@pytest.mark.parametrize(("plan", "sql"), EXACT_MATCH_CASES)
def test_query_matches_sql(spark, landing, plan, sql):
    assert_matches_sql(plan(spark, landing), sql, landing)


def test_signal_export(spark, landing, tmp_path):
    exported_df = scores.export_signals(spark, landing, str(tmp_path))
    assert_matches_sql(
        exported_df.drop("exported_at"), scores_sql.UNSTAMPED_SIGNAL_EXPORT, landing
    )
    json_df = spark.read.json(
        str(next(tmp_path.glob("signals_*.json"))), exported_df.schema
    )
    assert collect_sorted_rows(json_df) == collect_sorted_rows(exported_df)


@pytest.mark.parametrize("tolerance", [0.005, 1e-4])
def test_approx_monthly_roc_auc_is_within_tolerance(spark, landing, tolerance):
    exact_rows = collect_sorted_rows(run_sql(scores_sql.EXACT_MONTHLY_ROC_AUC, landing))
    assert_close(
        collect_sorted_rows(scores.roc_auc_approx(spark, landing, tolerance)),
        exact_rows,
        tolerance,
    )


def test_approx_alignment_report_is_close_to_exact(spark, landing):
    exact_rows = collect_sorted_rows(
        run_sql(alignment_sql.EXACT_YEARLY_ALIGNMENT, landing)
    )
    approx_rows = collect_sorted_rows(alignment.alignment_report_approx(spark, landing))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_feed_summary_is_close_to_exact(spark, landing):
    exact_rows = collect_sorted_rows(run_sql(market_sql.EXACT_FEED_SUMMARY, landing))
    for actual, expected in zip(
        collect_sorted_rows(market.feed_summary_approx(spark, landing)),
        exact_rows,
        strict=True,
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:] == pytest.approx(expected[5:], rel=0.05, abs=2)


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, landing):
    exact_rows = run_sql(features_sql.SORTED_FEATURE_VALUES, landing).to_pylist()
    values_by_key = {
        (row["feature"], row["period"]): row["sorted"] for row in exact_rows
    }
    approx_rows = collect_sorted_rows(features.feature_quantiles_approx(spark, landing))
    assert len(approx_rows) == len(values_by_key) == 54
    for feature, period, n_rows, min_value, max_value, *quantiles in approx_rows:
        sorted_values = values_by_key[feature, period]
        assert (n_rows, min_value, max_value) == pytest.approx(
            (len(sorted_values), sorted_values[0], sorted_values[-1])
        )
        for probability, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            min_rank = bisect.bisect_left(sorted_values, value - 1e-9) + 1
            max_rank = bisect.bisect_right(sorted_values, value + 1e-9)
            tolerance = 0.01 * n_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_rows <= max_rank + tolerance
            )
