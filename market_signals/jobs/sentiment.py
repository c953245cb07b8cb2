"""Impute missing sentiment scores so that every stored article contributes to the features."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from market_signals.functions import named, ratio, with_columns
from market_signals.models.text_sentiment import SentimentModel
from market_signals.sources.datasets import DEFAULT_PERIOD, news_dataset
from market_signals.sources.stored import read_dataset_or_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SentimentReport:
    """Total, training, holdout and imputed row counts, and the correlation on the holdout set."""

    n_rows: int
    train_rows: int
    holdout_rows: int
    filled_rows: int
    holdout_correlation: float | None


def score_news(
    spark: SparkSession, news: str, output: str, period: str = DEFAULT_PERIOD
) -> SentimentReport:
    """Publish a copy of a news dataset with missing sentiment scores imputed by a text model.

    The model is trained on articles up to its cutoff date, so scores imputed before that date have
    some look-ahead bias from the learned word sentiment. No price information is leaked.
    """
    news_df = read_dataset_or_parquet(spark, news)
    defaults = {"article": "string(NULL)", "sentiment_score": "double(NULL)"}
    articles_df = with_columns(
        news_df,
        {name: expr for name, expr in defaults.items() if name not in news_df.columns},
    )
    dataset = news_dataset(spark, output, period)
    # Stored news is already partitioned by period and key, so avoid shuffling the article text.
    dataset.publish(SentimentModel.fit(articles_df).score(articles_df), arranged=True)

    holdout_filter = "FILTER (WHERE side = 'holdout')"
    stddev_product = f"stddev_pop(text_score) {holdout_filter} * stddev_pop(supplied_score) {holdout_filter}"
    metrics = {
        "n_rows": "count(*)",
        "train_rows": "count_if(side = 'train')",
        "holdout_rows": "count_if(side = 'holdout')",
        "filled_rows": "count(sentiment_score) - count(supplied_score)",
        "holdout_correlation": ratio(
            f"covar_pop(text_score, supplied_score) {holdout_filter}", stddev_product
        ),
    }
    report = SentimentReport(*dataset.read().agg(*named(metrics)).first())
    log.info("%s: %s", output, report)
    return report
