"""Queries that read, merge, store, audit and search news."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import ARTICLE_COLUMNS, NEWS_COLUMNS
from market_signals.functions import constant_rows, named
from market_signals.jobs import news as jobs
from market_signals.jobs.sentiment import score_news
from market_signals.operators import explore, sentiment
from market_signals.plans.inputs import (
    load_export_articles,
    load_export_candidates,
    build_news_merge,
    read_raw_table,
)
from market_signals.session import make_scratch_path
from market_signals.sources import news
from market_signals.sources.datasets import news_dataset


def flatten_articles(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten the news API responses into one row per complete article."""
    responses = read_raw_table(spark, landing, "article_payloads")
    news.report_unparsable(responses)
    return news.filter_complete_articles(news.parse_service_candidates(responses))


def reply_outcomes(spark: SparkSession, landing: str) -> DataFrame:
    """Count news API responses per day by outcome: ok, refused or unparsable."""
    outcomes = news.classify_replies(read_raw_table(spark, landing, "article_payloads"))
    return outcomes.groupBy("fetched_on", "outcome").agg(
        *named({"n_replies": "count(*)"})
    )


def build_news(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Build the news dataset from both sources and read it back."""
    output = output or make_scratch_path(spark, "news")
    if jobs.build_news(spark, landing, output).location is None:
        return constant_rows(spark, [], news.NEWS_SCHEMA)
    return news_dataset(spark, output).read()


def score_news_sentiment(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Build the news dataset, score every article from its text, and read the scores back."""
    output = output or make_scratch_path(spark, "news")
    clean_dataset = news_dataset(spark, f"{output}/news")
    scored_dataset = news_dataset(spark, f"{output}/scored")
    if jobs.build_news(spark, landing, clean_dataset.path).location is None:
        clean_dataset.publish(constant_rows(spark, [], news.NEWS_SCHEMA))
    score_news(spark, clean_dataset.path, scored_dataset.path)
    score_columns = "side", "supplied_score", "text_score", "sentiment_score"
    return scored_dataset.read().select("date", "ticker", "title", *score_columns)


def news_cleaning_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Count raw articles by source and cleaning outcome (kept, or the rejection reason)."""
    return build_news_merge(spark, landing).audit()


def append_recent_articles(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Seed a dataset from the export, append recent API articles, and return the new rows."""
    output = output or make_scratch_path(spark, "news")
    dataset = news_dataset(spark, output)
    export_articles = load_export_articles(spark, landing)
    dataset.publish(
        export_articles.selectExpr(*NEWS_COLUMNS, "bigint(NULL) AS request_id")
    )
    new_articles = jobs.append_articles(
        spark, dataset.path, read_raw_table(spark, landing, "article_payloads")
    )
    return new_articles.select(*ARTICLE_COLUMNS, "request_id")


def daily_sentiment(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate sentiment per ticker and day over the export's deduplicated articles."""
    return sentiment.daily_sentiment(load_export_articles(spark, landing))


def search_news(
    spark: SparkSession,
    landing: str,
    pattern: str = "recall|downgrad(e|ed)",
    column: str | None = None,
    tickers: str | None = None,
) -> DataFrame:
    """Return the export's cleaned articles that match ``pattern``, listing the matched columns."""
    return explore.search_candidates(
        load_export_candidates(spark, landing), pattern, column, tickers
    )


def news_head(spark: SparkSession, landing: str, rows: int = 1000) -> DataFrame:
    """Return the first ``rows`` cleaned articles in the export."""
    return explore.head_articles(load_export_candidates(spark, landing), rows)
