"""DuckDB SQL equivalents of the price queries."""

from market_signals.plans.inputs_sql import (
    IS_COMPLETE_BAR,
    OHLCV_COLUMNS_SQL,
    build_query,
)

PARSE_ARCHIVE_PRICES = build_query(f"SELECT * FROM archive WHERE {IS_COMPLETE_BAR}")

UNPIVOT_WIDE_PRICES = build_query(f"SELECT * FROM wide WHERE {IS_COMPLETE_BAR}")

NORMALIZE_BARS = build_query(f"SELECT * FROM vendor WHERE {IS_COMPLETE_BAR}")

SYMBOL_LIST = build_query("SELECT * FROM members")

TICKER_UNIVERSE = build_query(
    """SELECT ticker, 'news' AS origin FROM in_news
    UNION ALL SELECT ticker, 'index' FROM members WHERE NOT EXISTS (FROM in_news)""",
    in_news="SELECT DISTINCT ticker FROM exported WHERE ticker IS NOT NULL",
)

BUILD_PRICES = build_query("SELECT * FROM stocks")

PRICE_CLEANING_AUDIT = build_query(
    "SELECT price_source, outcome, count(*) AS n_rows FROM price_outcomes GROUP BY ALL"
)

PRICE_SOURCE_CONFLICTS = build_query(
    """SELECT ticker, a.price_source AS weaker, b.price_source AS stronger,
        count(*) AS shared_days, avg(abs(a.close - b.close) / b.close) AS mean_gap,
        max(abs(a.close - b.close) / b.close) AS max_gap
    FROM closes a JOIN closes b USING (ticker, date) WHERE a.strength < b.strength GROUP BY ALL""",
    closes=f"""SELECT * FROM price_outcomes WHERE {IS_COMPLETE_BAR} QUALIFY close > 0
        AND 1 = row_number()
            OVER (PARTITION BY strength, ticker, date ORDER BY id DESC, slot DESC)""",
)

STORE_AND_READ_PRICES = build_query(
    f"""SELECT date, ticker, {OHLCV_COLUMNS_SQL} FROM panel
    WHERE year(date) = 2023 AND ticker IN (SELECT ticker FROM members)"""
)

UPSERT_PRICES = build_query(
    """SELECT d.*, if(s.close IS NULL, 'inserted', 'replaced') AS action
    FROM delivered d LEFT JOIN held s USING (ticker, date) WHERE d.close > 0
    UNION ALL SELECT *, 'kept' FROM held ANTI JOIN delivered USING (ticker, date)""",
    held=f"""SELECT date, ticker, {OHLCV_COLUMNS_SQL} FROM archive WHERE {IS_COMPLETE_BAR}
        QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker, date) AND close > 0""",
    delivered=f"""SELECT date, ticker, {OHLCV_COLUMNS_SQL} FROM vendor WHERE {IS_COMPLETE_BAR}
        QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, date)""",
)

PRICE_TAIL_RETURNS = build_query(
    f"""SELECT (row_number() OVER (ORDER BY ticker, date))::INT AS place, ticker,
        date::VARCHAR AS date, {OHLCV_COLUMNS_SQL}, return_1d AS daily_return
    FROM (SELECT * FROM panel_indicators ORDER BY ticker DESC, date DESC LIMIT 1000)"""
)
