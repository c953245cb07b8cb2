"""Test text sentiment scoring on synthetic Latin and CJK headlines with known sentiment."""

import math
import random

import numpy as np
import pytest

from market_signals.jobs.sentiment import score_news
from market_signals.models.text_sentiment import SentimentModel
from market_signals.operators.sentiment import daily_sentiment
from market_signals.plans import news, news_sql
from market_signals.sources.datasets import news_dataset
from tests.support import (
    assert_close,
    day,
    collect_sorted_rows,
    run_sql,
    get_sample_tables_dir,
    table,
)

SCHEMA = (
    "date DATE, ticker STRING, title STRING, article STRING, sentiment_score DOUBLE"
)
PHRASE_SCORES = {
    "beats": 0.8,
    "misses": -0.8,
    "not bad": 0.5,
    "not good": -0.5,
    "株高騰": 0.7,
    "株暴落": -0.7,
}


def generate_headlines():
    rng = random.Random(2)
    for i in range(400):
        phrase, score = rng.choice(list(PHRASE_SCORES.items()))
        yield day(i % 10), f"T{i}", f"Firm {phrase} {rng.choice('xyz')}", None, score


def test_missing_scores_are_imputed_from_text_and_included_in_daily_sentiment(
    spark, tmp_path
):
    edge_cases = [
        ("null", "Other firm BEATS", None, None),
        ("empty", "Other firm BEATS", "", None),
        ("long", "filler " * 50_000 + "misses", "word " * 50_000, None),
        ("script", "今日株暴落", None, None),
        ("blank", "", None, None),
        ("outside", "Firm misses", None, 7.0),
    ]
    rows = [*generate_headlines(), *((day(20), *row) for row in edge_cases)]
    news_dataset(spark, tmp_path / "news").publish(table(spark, SCHEMA, rows))
    report = score_news(spark, tmp_path / "news", tmp_path / "scored")
    assert (report.n_rows, report.train_rows, report.holdout_rows) == (406, 320, 80)
    assert report.filled_rows == 5 and report.holdout_correlation > 0.99

    scored_df = news_dataset(spark, tmp_path / "scored").read()
    by_ticker = {
        row.ticker: row for row in scored_df.filter("side = 'unlabelled'").collect()
    }
    assert by_ticker["null"].sentiment_score == by_ticker["empty"].text_score > 0.3
    assert by_ticker["long"].text_score < -0.2 and by_ticker["script"].text_score < -0.2
    assert (
        by_ticker["outside"].sentiment_score,
        by_ticker["outside"].supplied_score,
    ) == (7.0, 7.0)
    assert all(-1 <= row.text_score <= 1 for row in by_ticker.values())
    assert daily_sentiment(scored_df).selectExpr("sum(news_count)").first()[0] == 406


def test_holdout_does_not_leak_into_training(spark):
    rows = list(generate_headlines())
    altered_rows = [
        row if row[0] < day(8) else (*row[:2], "beats", "x", -1.0) for row in rows
    ]
    articles_df = table(spark, SCHEMA, rows)
    models = [
        SentimentModel.fit(table(spark, SCHEMA, dataset))
        for dataset in (rows, altered_rows)
    ]
    assert_close(*(collect_sorted_rows(model.score(articles_df)) for model in models))


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([], []),
        ([None, math.inf], [("unlabelled", None)] * 2),
        ([0.5, None], [("holdout", None), ("unlabelled", None)]),
        ([0.5, -1.0], [("holdout", 0.5), ("train", 0.5)]),
    ],
)
def test_handles_too_few_labels(spark, scores, expected):
    articles_df = table(
        spark, SCHEMA, [(day(n), "A", "x", None, s) for n, s in enumerate(scores)]
    )
    assert (
        collect_sorted_rows(
            SentimentModel.fit(articles_df)
            .score(articles_df)
            .select("side", "text_score")
        )
        == expected
    )


def test_scoring_sample_news_keeps_all_rows_and_correlates_with_holdout_labels(spark):
    landing = get_sample_tables_dir("sf0.01")
    scored_df = news.score_news_sentiment(spark, landing)
    expected = run_sql(news_sql.BUILD_NEWS, landing).drop_columns(
        ["article", "publisher", "url"]
    )
    assert collect_sorted_rows(
        scored_df.select("date", "ticker", "title", "supplied_score")
    ) == collect_sorted_rows(expected)
    holdout_rows = collect_sorted_rows(
        scored_df.filter("side = 'holdout'").select("supplied_score", "text_score")
    )
    assert np.corrcoef(*zip(*holdout_rows))[0, 1] > 0.6
