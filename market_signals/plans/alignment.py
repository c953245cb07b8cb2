"""Queries that join and compare the news export with the broker's bars."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import (
    ARTICLE_COLUMNS,
    BAR_KEY,
    NEWS_COLUMNS,
    SENTIMENT_FEATURES,
)
from market_signals.operators import alignment, explore, sentiment
from market_signals.operators.news import deduplicate_articles
from market_signals.operators.prices import filter_valid_bars
from market_signals.plans.inputs import (
    load_export_articles,
    load_export_candidates,
    read_raw_table,
    vendor_panel,
)
from market_signals.sources.news import filter_complete_articles
from market_signals.sources.prices import vendor_candidates


def join_news_prices(spark: SparkSession, landing: str) -> DataFrame:
    """Inner join articles to bars on ticker and date."""
    return join_news_prices_outer(spark, landing, "inner").drop("side")


def join_news_prices_outer(
    spark: SparkSession, landing: str, how: str = "outer"
) -> DataFrame:
    """Join articles to bars on ticker and date, using the join type ``how``."""
    complete_articles = filter_complete_articles(load_export_candidates(spark, landing))
    return alignment.join_news_prices(
        deduplicate_articles(complete_articles).select(*ARTICLE_COLUMNS),
        vendor_panel(spark, landing),
        how,
        normalized=True,
        busy=alignment.find_skewed_keys(complete_articles),
    )


def alignment_report(spark: SparkSession, landing: str) -> DataFrame:
    """Return a one-row summary of join key overlap between news and prices."""
    return alignment.alignment_report(
        load_export_articles(spark, landing), vendor_panel(spark, landing)
    )


def alignment_report_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate the distinct and shared (ticker, date) keys in raw news and prices, per year."""
    bars = filter_valid_bars(
        vendor_candidates(read_raw_table(spark, landing, "vendor_bars"))
    )
    return alignment.estimate_alignment(load_export_candidates(spark, landing), bars)


def matched_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Return the (ticker, date) keys that have both news and a bar, with their article counts."""
    return alignment.matched_keys(
        load_export_articles(spark, landing), vendor_panel(spark, landing)
    )


def ticker_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Report whether each ticker has news, prices or both, and on how many days."""
    complete_articles = filter_complete_articles(load_export_candidates(spark, landing))
    return alignment.ticker_coverage(
        complete_articles, vendor_panel(spark, landing)
    ).drop("articles", "bars")


def dataset_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Return the size and date range of the cleaned bars and articles."""
    stocks_summary = explore.dataset_summary(vendor_panel(spark, landing), "stocks")
    news_summary = explore.dataset_summary(
        load_export_articles(spark, landing).select(*NEWS_COLUMNS), "news"
    )
    return stocks_summary.unionByName(news_summary)


def sentiment_features(spark: SparkSession, landing: str) -> DataFrame:
    """Compute news sentiment and sentiment momentum for each bar."""
    bars = sentiment.add_sentiment(
        vendor_panel(spark, landing), load_export_articles(spark, landing)
    )
    return bars.select(*BAR_KEY, *SENTIMENT_FEATURES)


def sentiment_direction_report(spark: SparkSession, landing: str) -> DataFrame:
    """Report how often the next close rose after an article, by year and sentiment category."""
    bars = vendor_panel(spark, landing)
    news = load_export_articles(spark, landing)
    return sentiment.summarize_direction_by_sentiment(news, bars)


def momentum_leaders(spark: SparkSession, landing: str, top: int = 10) -> DataFrame:
    """Return the ``top`` tickers by 21-bar return, with their volatility and sentiment."""
    bars = vendor_panel(spark, landing)
    news = load_export_articles(spark, landing)
    return explore.momentum_leaders(bars, news, top)
