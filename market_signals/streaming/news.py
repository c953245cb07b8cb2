"""Streaming jobs for news service responses and the news export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from market_signals.columns import ARTICLE_COLUMNS, BAR_KEY, NEWS_KEY
from market_signals.operators.news import deduplicate_articles
from market_signals.operators.sentiment import daily_sentiment
from market_signals.sources import news
from market_signals.sources.datasets import Dataset
from market_signals.streaming.runner import cached, create_streaming_dataset, start


def maintain_articles(
    replies: DataFrame, output: str, interval: str | None = None, period: str = "day"
) -> StreamingQuery:
    """Upsert articles, keeping the record from the earliest request for each one.

    Responses that cannot be parsed are logged.
    """
    table = create_streaming_dataset(replies, output, NEWS_KEY, period)

    def apply_batch(batch: DataFrame) -> None:
        news.report_unparsable(batch)
        with cached(
            news.filter_complete_articles(news.parse_service_candidates(batch))
        ) as articles:
            table.merge(articles, _merge_articles)

    return start(replies, apply_batch, output, interval)


def read_articles(spark: SparkSession, output: str) -> DataFrame:
    """Read the articles written by ``maintain_articles``."""
    return Dataset(spark, output).read().select(*ARTICLE_COLUMNS, "request_id")


def maintain_sentiment(
    records: DataFrame, output: str, interval: str | None = None, period: str = "day"
) -> StreamingQuery:
    """Maintain daily sentiment per ticker, using only the earliest record of each article.

    An earlier record can arrive late and replace a score that was already aggregated. Scores are
    therefore stored per article, without the body, and each batch re-aggregates the date partitions
    it affects.
    """
    article_scores = create_streaming_dataset(
        records, f"{output}/stories", NEWS_KEY, period
    )
    table = create_streaming_dataset(
        records, output, BAR_KEY, article_scores.version().period
    )

    def apply_batch(batch: DataFrame) -> None:
        periods = article_scores.merge(batch, _merge_articles)
        table.replace_periods(
            periods, daily_sentiment(article_scores.read_periods(periods))
        )

    articles = news.filter_complete_articles(news.parse_export_candidates(records))
    scores = articles.select("line_id", *NEWS_KEY, "sentiment_score")
    return start(scores, apply_batch, output, interval)


def read_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily sentiment written by ``maintain_sentiment``."""
    return Dataset(spark, output).read()


def _merge_articles(stored: DataFrame, new: DataFrame) -> DataFrame:
    return deduplicate_articles(stored.unionByName(new))
