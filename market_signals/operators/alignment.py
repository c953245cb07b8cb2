"""Join news and prices on ticker and date, and report their key coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.columns import BAR_KEY
from market_signals.functions import constant_rows, named, quoted, with_columns
from market_signals.operators.normalize import normalize_keys

JOIN_MODES = ("inner", "left", "right", "outer")

# A ticker-day with more articles than this is salted across several buckets. The bucket limit
# exceeds any cluster's parallelism; once it is reached, each bucket simply holds more articles.
ARTICLES_PER_SALT_BUCKET = 1000
_MAX_SALT_BUCKETS = 100_000

# Maximum number of salted keys, which bounds their broadcast size. Any other key holds under a
# ten-thousandth of the news and is still joined in full, just without salting.
_MAX_SKEWED_KEYS = 10_000


def find_skewed_keys(
    news: DataFrame, articles_per_bucket: int = ARTICLES_PER_SALT_BUCKET
) -> list[dict]:
    """Return the ticker-days that could overload a task, with their salt bucket count as ``lanes``."""
    bucket_count_expr = (
        f"int(least(ceil(count / {articles_per_bucket}), {_MAX_SALT_BUCKETS})) AS lanes"
    )
    skewed_df = (
        news.groupBy(*BAR_KEY)
        .count()
        .filter(F.col("count") > articles_per_bucket)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
    )
    return [
        row.asDict()
        for row in skewed_df.selectExpr(*BAR_KEY, bucket_count_expr).collect()
    ]


def join_news_prices(
    news: DataFrame,
    bars: DataFrame,
    how: str = "inner",
    *,
    normalized: bool = False,
    busy: list[dict] | None = None,
) -> DataFrame:
    """Join articles and bars on ticker and date; ``side`` is ``both``, ``news`` or ``stocks``.

    Null keys never match, and price columns whose names collide with news columns get the suffix
    ``_stock``. Set ``normalized`` if the join keys are already normalized.

    Adaptive execution cannot split a skewed full outer join, so the keys from ``find_skewed_keys``
    are salted: their articles are spread across buckets and their bar is replicated to each.
    Callers that can find the skewed keys more cheaply than from ``news`` can pass them as ``busy``.
    """
    if how not in JOIN_MODES:
        raise ValueError(f"Unknown join mode {how!r}; choose from {list(JOIN_MODES)}")
    if not normalized:
        news, bars = normalize_keys(news), normalize_keys(bars, shift_to_utc=False)
    news_columns = [name for name in news.columns if name not in BAR_KEY]
    bars = bars.withColumnsRenamed({name: f"{name}_stock" for name in news_columns})
    bar_columns = [name for name in bars.columns if name not in BAR_KEY]
    news, bars = news.selectExpr("*", "true AS _article"), bars.selectExpr(
        "*", "true AS _bar"
    )

    busy = find_skewed_keys(news) if busy is None else busy
    if busy:
        joined = _salted_join(news, bars, how, busy)
    else:
        joined = news.join(bars, list(BAR_KEY), how)
    side_expr = "CASE WHEN _article AND _bar THEN 'both' WHEN _article THEN 'news' ELSE 'stocks' END"
    return joined.selectExpr(
        "date",
        "ticker",
        *map(quoted, news_columns + bar_columns),
        f"{side_expr} AS side",
    )


def _salted_join(
    news: DataFrame, bars: DataFrame, how: str, busy: list[dict]
) -> DataFrame:
    skewed_df = constant_rows(
        news.sparkSession, busy, "ticker STRING, date DATE, lanes INT"
    )
    bucket_counts = F.broadcast(skewed_df.withColumnRenamed("lanes", "_lanes"))
    salt_expr = f"int(pmod(xxhash64({', '.join(map(quoted, news.columns))}), _lanes))"
    salted_news = with_columns(
        news.join(bucket_counts, list(BAR_KEY), "left"),
        {"_lane": f"if(_lanes IS NULL, 0, {salt_expr})"},
    )
    replicated_bars = with_columns(
        bars.join(bucket_counts, list(BAR_KEY), "left"),
        {"_lane": "explode(sequence(0, coalesce(_lanes, 1) - 1))"},
    )
    joined = salted_news.drop("_lanes").join(replicated_bars, [*BAR_KEY, "_lane"], how)
    # A skewed key always has articles, so a bar replicated to an empty bucket is not unmatched.
    return joined.filter("_article OR _lanes IS NULL")


def count_rows_by_key(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Count ``news_rows`` and ``stock_rows`` for every ticker and date in either dataset."""
    news_counts, bar_counts = (
        df.dropna(subset=list(BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(*named({name: "count(*)"}))
        for df, name in ((news, "news_rows"), (bars, "stock_rows"))
    )
    return news_counts.join(bar_counts, list(BAR_KEY), "outer").fillna(0)


def matched_keys(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ticker-days that have both news and a price, with their article counts."""
    matched = count_rows_by_key(news, bars).filter("news_rows > 0 AND stock_rows > 0")
    return matched.select(*BAR_KEY, "news_rows")


def ticker_coverage(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each ticker's ``coverage``, its news, price and matched day counts, and row counts."""
    agg_exprs = {
        "coverage": """CASE WHEN sum(stock_rows) = 0 THEN 'news_only'
            WHEN sum(news_rows) = 0 THEN 'stocks_only' ELSE 'both' END""",
        "news_days": "count_if(news_rows > 0)",
        "stock_days": "count_if(stock_rows > 0)",
        "matched_days": "count_if(news_rows > 0 AND stock_rows > 0)",
        "articles": "sum(news_rows)",
        "bars": "sum(stock_rows)",
    }
    return count_rows_by_key(news, bars).groupBy("ticker").agg(*named(agg_exprs))


def alignment_report(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Return a one-row summary of the overlap between the datasets, by ticker-day and by ticker."""
    match_rate_expr = "100 * sum(matched_days) / sum(news_days)"
    agg_exprs = {
        "news_rows": "coalesce(sum(articles), 0)",
        "stock_rows": "coalesce(sum(bars), 0)",
        "news_unique_keys": "coalesce(sum(news_days), 0)",
        "stock_unique_keys": "coalesce(sum(stock_days), 0)",
        "matched_keys": "coalesce(sum(matched_days), 0)",
        "match_rate": f"if(sum(news_days) > 0, format_string('%.1f%%', {match_rate_expr}), 'N/A')",
        "tickers_in_both": "count_if(coverage = 'both')",
        "tickers_news_only": "count_if(coverage = 'news_only')",
        "tickers_stocks_only": "count_if(coverage = 'stocks_only')",
    }
    return ticker_coverage(news, bars).agg(*named(agg_exprs))


def estimate_alignment(
    news: DataFrame, bars: DataFrame, precision: int = 14
) -> DataFrame:
    """Return exact row counts and approximate distinct and matched ticker-day counts per year.

    Only theta sketches of 2^``precision`` entries are shuffled. The default gives about 1% error.
    """
    key_hash = "xxhash64(ticker, date)"
    agg_exprs = {
        "news_rows": "count_if(is_news)",
        "stock_rows": "count_if(NOT is_news)",
        "news": f"theta_sketch_agg(if(is_news, {key_hash}, NULL), {precision})",
        "stocks": f"theta_sketch_agg(if(is_news, NULL, {key_hash}), {precision})",
    }
    news_estimate = "theta_sketch_estimate(news)"
    stock_estimate = "theta_sketch_estimate(stocks)"
    overlap_estimate = "theta_sketch_estimate(theta_intersection(news, stocks))"
    estimate_exprs = {
        "news_keys": news_estimate,
        "stock_keys": stock_estimate,
        "matched_keys": f"least({overlap_estimate}, {news_estimate}, {stock_estimate})",
    }
    by_year = _union_tagged_keys(news, bars).groupBy(*named({"key_year": "year(date)"}))
    return with_columns(by_year.agg(*named(agg_exprs)), estimate_exprs).drop(
        "news", "stocks"
    )


def _union_tagged_keys(news: DataFrame, bars: DataFrame) -> DataFrame:
    news_keys = news.selectExpr(*BAR_KEY, "true AS is_news")
    return news_keys.unionByName(bars.selectExpr(*BAR_KEY, "false AS is_news")).dropna()
