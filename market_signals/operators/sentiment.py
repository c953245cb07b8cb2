"""Aggregate daily news sentiment and relate it to prices. Scores are supplied with the articles."""

import logging

from pyspark.sql import DataFrame

from market_signals.columns import BAR_KEY, SENTIMENT_FEATURES
from market_signals.functions import finite, named, with_columns
from market_signals.functions.series import rolling_mean
from market_signals.operators.indicators import add_indicators, next_return

log = logging.getLogger(__name__)

MOMENTUM_BARS = 5

_FINITE_SCORE_EXPR = finite("sentiment_score")
_DAILY_AGGREGATES = {
    "sentiment_mean": f"avg({_FINITE_SCORE_EXPR})",
    "sentiment_std": f"coalesce(stddev_samp({_FINITE_SCORE_EXPR}), 0)",
    "news_count": f"count({_FINITE_SCORE_EXPR})",
}


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and count of the scores per ticker and date."""
    return news.groupBy(*BAR_KEY).agg(*named(_DAILY_AGGREGATES))


def add_sentiment(
    bars: DataFrame, news: DataFrame | None, num_partitions: int | None = None
) -> DataFrame:
    """Add same-day sentiment and sentiment momentum to every bar, filling missing values with 0.

    News on a date without a bar is dropped. Without news or scores, all four columns are 0.

    Daily aggregates are unioned with the bars, sorted just before them and read with ``lag``. This
    reuses the shuffle by ticker that all windows share, whereas a join would add one by ticker and
    date. ``num_partitions`` sets that shuffle's partition count; None leaves it to Spark.
    """

    def repartition_by_ticker(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "ticker") if num_partitions else df

    if news is not None and "sentiment_score" not in news.columns:
        log.warning(
            "The news has no sentiment_score column, so all sentiment features are 0"
        )
        news = None
    if news is None:
        return with_columns(
            repartition_by_ticker(bars), dict.fromkeys(SENTIMENT_FEATURES, "0D")
        )

    daily_df = daily_sentiment(news).selectExpr(
        *BAR_KEY,
        f"struct(date, {', '.join(_DAILY_AGGREGATES)}) AS _day",
        "false AS _is_bar",
    )
    union_df = bars.selectExpr("*", "true AS _is_bar").unionByName(
        daily_df, allowMissingColumns=True
    )
    previous_row = {
        "_ahead": "lag(_day) OVER (PARTITION BY ticker ORDER BY date, _is_bar)"
    }
    same_day_exprs = {
        name: f"coalesce(if(_ahead.date = date, double(_ahead.{name}), NULL), 0)"
        for name in _DAILY_AGGREGATES
    }
    enriched_df = with_columns(
        with_columns(repartition_by_ticker(union_df), previous_row).filter("_is_bar"),
        same_day_exprs,
    )
    moving_average = rolling_mean("sentiment_mean", MOMENTUM_BARS)
    momentum = {"sentiment_momentum": f"coalesce(sentiment_mean - {moving_average}, 0)"}
    return with_columns(enriched_df.drop("_day", "_is_bar", "_ahead"), momentum)


def summarize_direction_by_sentiment(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the share of positive next-bar returns and the mean return, per year and article tone.

    Articles are pre-aggregated by ticker, date and tone, so each bar joins to at most four rows.
    """
    tone_expr = f"""CASE sign({_FINITE_SCORE_EXPR}) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
        WHEN 0 THEN 'neutral' ELSE 'unscored' END"""
    tone_counts = news.groupBy(*BAR_KEY, *named({"tone": tone_expr})).agg(
        *named({"articles": "count(*)"})
    )
    forward_returns = add_indicators(bars, next_return()).filter(
        "next_return IS NOT NULL"
    )
    aggregates = {
        "n_articles": "sum(articles)",
        "up_share": "sum(if(next_return > 0, articles, 0)) / sum(articles)",
        "mean_next_return": "sum(next_return * articles) / sum(articles)",
    }
    return (
        tone_counts.join(forward_returns, list(BAR_KEY))
        .groupBy(*named({"news_year": "year(date)"}), "tone")
        .agg(*named(aggregates))
    )
