"""Cleaned input tables shared by the queries, defined as lazy plans over the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from market_signals.jobs.prices import EXPORT_TABLES, get_news_tickers, read_sources
from market_signals.operators.features import build_feature_table
from market_signals.operators.news import NewsMerge, deduplicate_articles
from market_signals.operators.prices import PriceMerge, clean_bars
from market_signals.sources.news import (
    parse_export_candidates,
    parse_service_candidates,
)
from market_signals.sources.prices import vendor_candidates
from market_signals.sources.tables import LandingTables


def read_raw_table(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read a raw table from the landing directory."""
    return LandingTables(spark, landing).read(table)


def vendor_panel(
    spark: SparkSession, landing: str, start: date | None = None
) -> DataFrame:
    """Load cleaned bars from the broker source only, from ``start`` onward."""
    return clean_bars(
        vendor_candidates(read_raw_table(spark, landing, "vendor_bars"), start)
    )


def load_export_candidates(spark: SparkSession, landing: str) -> DataFrame:
    """Load candidate articles from the news export."""
    return parse_export_candidates(read_raw_table(spark, landing, "raw_news"))


def load_export_articles(spark: SparkSession, landing: str) -> DataFrame:
    """Load cleaned, deduplicated articles from the news export only."""
    return deduplicate_articles(load_export_candidates(spark, landing))


def build_price_merge(spark: SparkSession, landing: str) -> PriceMerge:
    """Build the merge of all price sources, restricting downloads to tickers in the news."""
    tables = LandingTables(spark, landing)
    return PriceMerge(
        read_sources(tables), get_news_tickers(tables), unscoped=EXPORT_TABLES
    )


def build_news_merge(spark: SparkSession, landing: str) -> NewsMerge:
    """Build the merge of the news export and the news service responses, in that order."""
    service_candidates = parse_service_candidates(
        read_raw_table(spark, landing, "article_payloads")
    )
    return NewsMerge(
        {
            "export": load_export_candidates(spark, landing),
            "service": service_candidates,
        }
    )


def load_features(spark: SparkSession, landing: str) -> DataFrame:
    """Build the feature table from all price and news sources."""
    return build_feature_table(
        build_price_merge(spark, landing).bars(),
        build_news_merge(spark, landing).articles(),
    )


def load_labelled_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Build the feature table without sentiment. Its rows and labels do not depend on news."""
    return build_feature_table(build_price_merge(spark, landing).bars(), None)
