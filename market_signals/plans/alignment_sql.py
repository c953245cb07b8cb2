"""DuckDB SQL equivalents of the news and price alignment queries."""

from market_signals.columns import ARTICLE_COLUMNS
from market_signals.plans.inputs_sql import OHLCV_COLUMNS_SQL, build_query

_JOINED_COLUMNS = f"{', '.join(ARTICLE_COLUMNS)}, {OHLCV_COLUMNS_SQL}"

_COVERAGE_SQL = """SELECT ticker,
        CASE WHEN count(close) = 0 THEN 'news_only' WHEN count(news_rows) = 0 THEN 'stocks_only'
            ELSE 'both' END AS coverage,
        count(news_rows) AS news_days, count(close) AS stock_days,
        count(news_rows + close) AS matched_days
    FROM (SELECT ticker, date, count(*) AS news_rows FROM articles GROUP BY ALL)
    FULL JOIN panel USING (ticker, date) GROUP BY ALL"""

JOIN_NEWS_PRICES = build_query(
    f"SELECT {_JOINED_COLUMNS} FROM articles JOIN panel USING (ticker, date)"
)

JOIN_NEWS_PRICES_OUTER = build_query(f"""SELECT {_JOINED_COLUMNS},
        CASE WHEN title IS NULL THEN 'stocks' WHEN close IS NULL THEN 'news' ELSE 'both' END AS side
    FROM articles FULL JOIN panel USING (ticker, date)""")

MATCHED_KEYS = build_query("""SELECT ticker, date, count(*) AS news_rows
    FROM articles JOIN panel USING (ticker, date) GROUP BY ALL""")

TICKER_COVERAGE = build_query(_COVERAGE_SQL)

ALIGNMENT_REPORT = build_query(
    """SELECT (SELECT count(*) FROM articles) AS news_rows,
        (SELECT count(*) FROM panel) AS stock_rows,
        coalesce(sum(news_days), 0)::BIGINT AS news_unique_keys,
        coalesce(sum(stock_days), 0)::BIGINT AS stock_unique_keys,
        coalesce(sum(matched_days), 0)::BIGINT AS matched_keys,
        if(news_unique_keys = 0, 'N/A', printf('%.1f%%', 100 * matched_keys / news_unique_keys))
            AS match_rate,
        count(*) FILTER (coverage = 'both') AS tickers_in_both,
        count(*) FILTER (coverage = 'news_only') AS tickers_news_only,
        count(*) FILTER (coverage = 'stocks_only') AS tickers_stocks_only
    FROM covered""",
    covered=_COVERAGE_SQL,
)

EXACT_YEARLY_ALIGNMENT = build_query("""SELECT year(date)::INT AS key_year,
        coalesce(sum(n.copies), 0)::BIGINT AS news_rows,
        coalesce(sum(s.copies), 0)::BIGINT AS stock_rows,
        count(n.copies) AS news_keys, count(s.copies) AS stock_keys,
        count(n.copies + s.copies) AS matched_keys
    FROM (SELECT ticker, date, count(*) AS copies FROM exported GROUP BY ALL) n
    FULL JOIN (SELECT ticker, date, count(*) AS copies FROM vendor WHERE close > 0 GROUP BY ALL) s
        USING (ticker, date)
    WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL""")

DATASET_SUMMARY = build_query(
    """SELECT 'stocks' AS dataset, count(*) AS n_rows, 7 AS n_columns,
        count(DISTINCT ticker) AS n_tickers, min(date) AS first_date, max(date) AS last_date
    FROM panel
    UNION ALL SELECT 'news', count(*), 7, count(DISTINCT ticker), min(date), max(date)
    FROM articles"""
)

SENTIMENT_FEATURES = build_query(
    """SELECT ticker, date, sentiment_mean, sentiment_std, news_count, sentiment_momentum
    FROM panel_indicators"""
)

SENTIMENT_DIRECTION_REPORT = build_query("""SELECT year(date)::INT AS news_year,
        CASE WHEN sentiment_score > 0 THEN 'positive' WHEN sentiment_score < 0 THEN 'negative'
            WHEN sentiment_score = 0 THEN 'neutral' ELSE 'unscored' END AS tone,
        count(*) AS n_articles, avg((next_return > 0)::INT) AS up_share,
        avg(next_return) AS mean_next_return
    FROM articles JOIN panel_indicators USING (ticker, date)
    WHERE next_return IS NOT NULL GROUP BY ALL""")

MOMENTUM_LEADERS = build_query(
    """SELECT (row_number() OVER (ORDER BY return_21d DESC, ticker))::INT AS place, ticker, date,
        return_21d, volatility_21d, sentiment_mean, news_count::BIGINT AS news_count
    FROM panel_indicators WHERE bar = n_bars AND n_bars >= 22 QUALIFY place <= 10"""
)
