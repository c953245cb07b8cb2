"""Test the physical plan properties that determine how queries scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from market_signals.operators.features import build_feature_table
from market_signals.plans import (
    alignment,
    features,
    indicators,
    inputs,
    market,
    news,
    scores,
)
from market_signals.session import get_shared_dir
from market_signals.sources.news import NEWS_SCHEMA
from market_signals.sources.prices import PRICE_SCHEMA
from tests.support import get_sample_tables_dir


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan_of(large, capsys):
    def explain(query):
        (
            query(large, get_sample_tables_dir("sf0.001")) if callable(query) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning keys of every shuffle, ordered from the scans upward."""
    keys = re.findall(r"Arguments: (?:hash|range)partitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?| ASC NULLS FIRST", "", key) for key in keys]


def test_feature_table_shuffles_stored_bars_once_without_python_udfs(
    large, plan_of, tmp_path
):
    bars_df = large.read.schema(PRICE_SCHEMA).parquet(str(tmp_path))
    articles_df = large.read.schema(NEWS_SCHEMA).parquet(str(tmp_path))
    plan = plan_of(build_feature_table(bars_df, articles_df))
    assert get_shuffle_keys(plan) == ["ticker, date", "ticker"]
    assert not re.search("Join|Python|Arrow|SinglePartition|article:", plan)


@pytest.mark.parametrize(
    "query", [indicators.macd, indicators.rsi, indicators.ticker_risk_metrics]
)
def test_window_functions_read_only_deduplicated_closes(plan_of, query):
    plan = plan_of(query)
    assert get_shuffle_keys(plan) == ["ticker, date", "ticker"]
    assert "partial_max_by" in plan and "volume" not in plan


def test_latest_quotes_uses_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of(market.latest_quotes)
    assert get_shuffle_keys(plan) == ["ticker"] and "partial_max_by" in plan
    assert "SortAggregate" not in plan


def test_price_merge_avoids_sort_aggregate(plan_of):
    plan = plan_of(
        lambda spark, landing: inputs.build_price_merge(spark, landing).bars()
    )
    assert "partial_max_by" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "query", [scores.scored_outcomes, scores.roc_auc, scores.recent_performance]
)
def test_date_filters_are_pushed_down_to_every_vendor_bars_scan(plan_of, query):
    pushed_filters = re.findall(r"vendor_bars.parquet\]\n(.*)", plan_of(query))
    assert pushed_filters and all(
        "GreaterThanOrEqual(ts," in filters for filters in pushed_filters
    )


def test_exact_roc_auc_avoids_single_partition_per_horizon(plan_of):
    last_shuffles = get_shuffle_keys(plan_of(scores.roc_auc))[-3:]
    assert last_shuffles == ["horizon, probability", "horizon, score_range", "horizon"]


@pytest.mark.parametrize(
    "query",
    [news.daily_sentiment, news.news_cleaning_audit, alignment.alignment_report],
)
def test_unused_article_column_is_pruned(plan_of, query):
    assert "article:string" not in plan_of(query)


@pytest.mark.parametrize("query", [features.feature_drift, features.class_weights])
def test_feature_reports_scan_bars_once_without_cross_joins(plan_of, query):
    plan = plan_of(query)
    assert plan.count("vendor_bars.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|article:string", plan)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
