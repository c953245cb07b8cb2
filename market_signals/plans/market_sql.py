"""DuckDB SQL equivalents of the live feed queries."""

from market_signals.columns import OHLCV
from market_signals.plans.inputs_sql import (
    expand_template,
    finite,
    build_query,
    ticker,
    utc_day,
)

_CTES = {
    "quotes": f"""SELECT * EXCLUDE (quote_id) FROM (
            SELECT quote_id, {ticker("ticker")} AS ticker,
                {expand_template(f"{finite('#')} AS #", ("bid_price", "bid_size", "ask_price", "ask_size"))},
                timezone('UTC', ts) AS ts
            FROM quote_ticks)
        WHERE ticker IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, quote_id DESC) = 1""",
    "trades": f"""SELECT DISTINCT * FROM (
            SELECT trade_id, {ticker("ticker")} AS ticker, {utc_day("ts")} AS date,
                timezone('UTC', ts) AS ts, {expand_template(f"{finite('#')} AS #", ("price", "size"))}
            FROM trade_ticks)
        WHERE ticker IS NOT NULL AND ts IS NOT NULL AND price > 0""",
    "trading_days": """SELECT ticker, date, first(price ORDER BY ts, trade_id) AS open,
            max(price) AS high, min(price) AS low, last(price ORDER BY ts, trade_id) AS close,
            coalesce(sum(size), 0) AS volume, count(*) AS n_trades,
            last(size ORDER BY ts, trade_id) AS last_size, max(ts) AS last_ts
        FROM trades GROUP BY ALL""",
    "snapshots": f"""SELECT ticker, close AS latest_trade_price, last_size AS latest_trade_size,
            {expand_template("# AS today_#", OHLCV)},
            lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close, last_ts AS ts
        FROM trading_days QUALIFY date = max(date) OVER (PARTITION BY ticker)""",
}

LATEST_QUOTES = build_query("SELECT * FROM quotes", **_CTES)

DAILY_TRADE_BARS = build_query(
    "SELECT * EXCLUDE (last_size, last_ts) FROM trading_days", **_CTES
)

MARKET_SNAPSHOTS = build_query("SELECT * FROM snapshots", **_CTES)

FLATTEN_SNAPSHOTS = build_query(
    f"""SELECT ticker, timezone('UTC', fetched_at) AS fetched_at,
        {expand_template(f"{finite('latest_trade.#')} AS latest_trade_#", ("price", "size"))},
        {expand_template(f"{finite('daily_bar.#')} AS today_#", OHLCV)},
        {finite("previous_daily_bar.close")} AS prev_close, timezone('UTC', latest_trade.ts) AS ts
    FROM (SELECT * REPLACE ({ticker("ticker")} AS ticker) FROM vendor_snapshots)
    WHERE ticker IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY ticker ORDER BY fetched_at DESC, snapshot_id DESC)"""
)

EXACT_FEED_SUMMARY = build_query(
    f"""SELECT feed, {utc_day("ts")} AS date, count(*) AS n_rows,
        timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts,
        count(DISTINCT {ticker("ticker")}) AS n_tickers, count(DISTINCT id) AS n_ticks
    FROM (SELECT 'quotes' AS feed, quote_id AS id, ticker, ts FROM quote_ticks
        UNION ALL SELECT 'trades', trade_id, ticker, ts FROM trade_ticks)
    WHERE ts IS NOT NULL GROUP BY ALL"""
)

LIVE_SIGNAL_BOARD = build_query(
    """SELECT ticker, bid_price, ask_price, q.ts AS quote_ts, latest_trade_price, prev_close,
        latest_trade_price / prev_close - 1 AS day_change, date AS score_date, probability
    FROM quotes q FULL JOIN snapshots USING (ticker) LEFT JOIN next_day USING (ticker)""",
    **_CTES,
    next_day="""SELECT * FROM scores WHERE horizon = 'target_1d'
        QUALIFY date = max(date) OVER (PARTITION BY ticker)""",
)
