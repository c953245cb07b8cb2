"""DuckDB SQL equivalents of the news queries."""

from market_signals.columns import ARTICLE_COLUMNS
from market_signals.plans.inputs_sql import (
    IS_COMPLETE_ARTICLE,
    expand_template,
    build_query,
)

_ARTICLE_COLUMNS_SQL = ", ".join(ARTICLE_COLUMNS)
_MATCH_TEMPLATE = (
    "CASE WHEN regexp_matches(#::VARCHAR, 'recall|downgrad(e|ed)', 'i') THEN '#' END"
)

FLATTEN_ARTICLES = build_query(
    f"SELECT * EXCLUDE (fetched_on) FROM served WHERE {IS_COMPLETE_ARTICLE}"
)

REPLY_OUTCOMES = build_query(
    """SELECT fetched_on, CASE WHEN reply IS NULL THEN 'unparsable'
        WHEN (reply ->> '$.status') = 'ok' THEN 'ok' ELSE 'refused' END AS outcome,
        count(*) AS n_replies
    FROM replies GROUP BY ALL"""
)

BUILD_NEWS = build_query("SELECT * FROM news")

NEWS_CLEANING_AUDIT = build_query(
    "SELECT news_source, outcome, count(*) AS n_rows FROM news_outcomes GROUP BY ALL"
)

APPEND_RECENT_ARTICLES = build_query(
    f"""SELECT {_ARTICLE_COLUMNS_SQL}, request_id FROM served ANTI JOIN articles USING (ticker, date, title)
    WHERE {IS_COMPLETE_ARTICLE} AND date >= fetched_on - 25
    QUALIFY row_number() OVER (PARTITION BY ticker, date, title ORDER BY request_id, slot) = 1"""
)

DAILY_SENTIMENT = build_query("SELECT * FROM export_sentiment")

SEARCH_NEWS = build_query(
    f"""SELECT {_ARTICLE_COLUMNS_SQL}, concat_ws(',', {expand_template(_MATCH_TEMPLATE, ARTICLE_COLUMNS)}) AS matched_columns
    FROM articles WHERE matched_columns != ''"""
)

NEWS_HEAD = build_query(
    f"""SELECT (row_number() OVER (ORDER BY line_id))::INT AS place, line_id, {_ARTICLE_COLUMNS_SQL}
    FROM articles QUALIFY place <= 1000"""
)
