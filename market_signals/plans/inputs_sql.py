"""DuckDB SQL for the shared cleaned tables, implemented independently of the Spark plans."""

from market_signals.columns import FEATURE_TABLE_COLUMNS, FEATURES, HORIZONS, OHLCV


def strip(text: str) -> str:
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def ticker(symbol: str) -> str:
    return f"nullif(upper({strip(symbol)}), '')"


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def utc_day(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def parse_iso_date(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{date_pattern}({time_pattern})?') THEN try_cast({text} AS TIMESTAMP)::DATE
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z| UTC|[+-]\d\d:\d\d)')
            THEN {utc_day(f"try_cast({text} AS TIMESTAMPTZ)")} END"""


def expand_template(template: str, names) -> str:
    """Substitute each name for ``#`` in the template and join the results with commas."""
    return ", ".join(template.replace("#", str(name)) for name in names)


def _parse_number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({strip(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN {finite(f"try_cast({strip(text)} AS DOUBLE)")} END"""


def _rolling(aggregate: str, value: str, window_size: int) -> str:
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {window_size} THEN {aggregate}({value}) {frame} END"


def _rolling_stddev(value: str, window_size: int) -> str:
    is_constant = (
        f"{_rolling('min', value, window_size)} = {_rolling('max', value, window_size)}"
    )
    return f"CASE WHEN {is_constant} THEN 0 ELSE {_rolling('stddev_samp', value, window_size)} END"


def _exponential_mean(value: str, span: int) -> str:
    """Return SQL for a closed-form exponential moving average, valid up to about 6,000 bars."""
    weight = f"pow(1 - 2 / ({span} + 1), n_bars / 2 - bar)"
    return f"sum({value} * {weight}) OVER w / sum({weight}) OVER w"


def _rsi(period: int) -> str:
    relative_strength = f"{_rolling('avg', 'gain', period)} / nullif({_rolling('avg', 'loss', period)}, 0)"
    return f"100 - 100 / (1 + {relative_strength})"


def _build_daily_sentiment_sql(news_table: str) -> str:
    return f"""SELECT ticker, date, avg(sentiment_score) AS sentiment_mean,
        coalesce(stddev_samp(sentiment_score), 0) AS sentiment_std,
        count(sentiment_score) AS news_count FROM {news_table} GROUP BY ALL"""


def _build_indicators_sql(bars_table: str, news_table: str) -> str:
    window = "WINDOW w AS (PARTITION BY ticker ORDER BY date)"
    label_template = "coalesce(lead(close, #) OVER w > close, false)::INT AS target_#d"
    return f"""WITH first_pass AS (
        SELECT b.*, row_number() OVER w AS bar, count(*) OVER (PARTITION BY ticker) AS n_bars,
            {expand_template("close / lag(close, #) OVER w - 1 AS return_#d", (1, 3, 5, 10, 21))},
            {expand_template(label_template, HORIZONS.values())},
            close - lag(close) OVER w AS move, lead(close) OVER w / close - 1 AS next_return,
            (abs(move) + move) / 2 AS gain, (abs(move) - move) / 2 AS loss,
            coalesce(sentiment_mean, 0) AS sentiment_mean,
            coalesce(sentiment_std, 0) AS sentiment_std,
            coalesce(news_count, 0)::DOUBLE AS news_count
        FROM {bars_table} b LEFT JOIN ({_build_daily_sentiment_sql(news_table)}) USING (ticker, date) {window}
    ), second_pass AS (
        SELECT *,
            {", ".join(f"{_rolling('avg', 'close', n)} AS sma_{n}" for n in (5, 20, 50))},
            {", ".join(f"{_rolling('avg', 'volume', n)} AS volume_sma_{n}" for n in (5, 21))},
            {", ".join(f"{_rolling_stddev('return_1d', n)} AS volatility_{n}d" for n in (5, 21))},
            {", ".join(f"{_exponential_mean('close', n)} AS ewm_{n}" for n in (9, 12, 26))},
            {_rolling("max", "close", 252)} AS high_52w, {_rolling("min", "close", 252)} AS low_52w,
            {_rsi(14)} AS rsi_14, {_rsi(28)} AS rsi_28, {_rolling_stddev("close", 20)} AS std_20,
            coalesce(sentiment_mean - {_rolling("avg", "sentiment_mean", 5)}, 0)
                AS sentiment_momentum
        FROM first_pass {window}
    )
    SELECT *, sma_5 / sma_20 AS sma_ratio_5_20, sma_5 / sma_50 AS sma_ratio_5_50,
        sma_20 / sma_50 AS sma_ratio_20_50,
        close / high_52w AS price_vs_52w_high, close / low_52w AS price_vs_52w_low,
        volatility_5d / nullif(volatility_21d, 0) AS volatility_ratio,
        {expand_template("volume / nullif(volume_sma_#, 0) AS volume_ratio_#d", (5, 21))},
        (high - low) / close AS high_low_range, (close - open) / nullif(open, 0) AS close_open_diff,
        ewm_12 - ewm_26 AS macd, {_exponential_mean("(ewm_12 - ewm_26)", 9)} AS macd_signal,
        if(std_20 = 0, 0, (close - sma_20 + 2 * std_20) / (4 * std_20 + 1e-9)) AS bb_position,
        4 * std_20 / sma_20 AS bb_width
    FROM second_pass {window}"""


OHLCV_COLUMNS_SQL = ", ".join(OHLCV)
IS_COMPLETE_BAR = "ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL"
IS_COMPLETE_ARTICLE = "ticker IS NOT NULL AND date IS NOT NULL AND title IS NOT NULL"

_TEXT_OR_EMPTY_TEMPLATE = "if(json_exists(item, '$.#'), item ->> '$.#', '')"

_CTES = {
    "archive": rf"""SELECT line_id,
            try_cast(regexp_extract(date, '^\d{{4}}-\d\d-\d\d') AS DATE) AS date,
            {ticker("symbol")} AS ticker, {expand_template(f"{_parse_number('#')} AS #", OHLCV)}
        FROM archive_prices""",
    "wide": f"""SELECT row_id, slot::INT AS slot, date, {ticker("tickers[slot]")} AS ticker,
            {expand_template(f"{finite('bars[slot].#')} AS #", OHLCV)}
        FROM (SELECT *, generate_subscripts(tickers, 1) AS slot FROM wide_prices)""",
    "vendor": f"""SELECT bar_id, {utc_day("ts")} AS date, {ticker("symbol")} AS ticker,
            {expand_template(f"{finite('#')} AS #", OHLCV)}
        FROM vendor_bars""",
    "panel": f"""SELECT * FROM vendor WHERE {IS_COMPLETE_BAR}
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
            AND close > 0""",
    "members": f"""SELECT replace({ticker("symbol")}, '.', '-') AS ticker, count(*) AS n_listings
        FROM index_members WHERE ticker IS NOT NULL GROUP BY ALL""",
    "exported": f"""SELECT line_id, {parse_iso_date("date")} AS date, {ticker("stock_symbol")} AS ticker,
            nullif(article_title, '') AS title,
            {expand_template("nullif(#, '') AS #", ("article", "publisher", "url"))},
            {finite("sentiment_score")} AS sentiment_score
        FROM raw_news""",
    "articles": f"""SELECT * FROM exported WHERE {IS_COMPLETE_ARTICLE}
        QUALIFY row_number() OVER (PARTITION BY ticker, date, title ORDER BY line_id) = 1""",
    "replies": f"""SELECT request_id, {ticker("ticker")} AS ticker,
            {utc_day("fetched_at")} AS fetched_on, if(json_valid(body), body, NULL) AS reply
        FROM article_payloads""",
    "served": f"""SELECT request_id, slot::INT AS slot, fetched_on,
            {parse_iso_date("(item ->> '$.publishedAt')")} AS date, ticker,
            {expand_template(_TEXT_OR_EMPTY_TEMPLATE, ["title"])} AS title,
            coalesce(nullif(item ->> '$.description', ''), item ->> '$.content', '') AS article,
            {expand_template(_TEXT_OR_EMPTY_TEMPLATE, ["source.name"])} AS publisher,
            {expand_template(_TEXT_OR_EMPTY_TEMPLATE, ["url"])} AS url
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS slot
            FROM (SELECT * EXCLUDE (reply), json_extract(reply, '$.articles[*]') AS items
                FROM replies WHERE (reply ->> '$.status') = 'ok'))""",
    "price_outcomes": f"""SELECT *, coalesce(flaw, CASE
            WHEN row_number() OVER (
                PARTITION BY flaw, ticker, date ORDER BY strength DESC, id DESC, slot DESC) > 1
                THEN 'duplicate'
            WHEN close <= 0 THEN 'non_positive_close' ELSE 'kept' END) AS outcome
        FROM (SELECT *, CASE WHEN NOT ({IS_COMPLETE_BAR}) THEN 'incomplete'
                WHEN strength > 0 AND (date < DATE '1999-01-01'
                    OR ticker NOT IN (SELECT ticker FROM exported WHERE ticker IS NOT NULL))
                    THEN 'out_of_scope' END AS flaw
            FROM (SELECT 'archive' AS price_source, 0 AS strength, line_id AS id, * FROM archive
                UNION ALL BY NAME
                SELECT 'wide' AS price_source, 1 AS strength, row_id AS id, * FROM wide
                UNION ALL BY NAME
                SELECT 'vendor' AS price_source, 2 AS strength, bar_id AS id, * FROM vendor))""",
    "stocks": f"SELECT date, ticker, {OHLCV_COLUMNS_SQL} FROM price_outcomes WHERE outcome = 'kept'",
    "news_outcomes": """SELECT *, CASE WHEN date IS NULL THEN 'no_date'
            WHEN ticker IS NULL THEN 'no_ticker' WHEN title IS NULL THEN 'no_title'
            WHEN row_number() OVER (PARTITION BY ticker, date, title
                ORDER BY line_id NULLS LAST, request_id, slot) > 1 THEN 'duplicate'
            ELSE 'kept' END AS outcome
        FROM (SELECT 'export' AS news_source, * FROM exported
            UNION ALL BY NAME SELECT 'service' AS news_source, * FROM served)""",
    "news": """SELECT date, ticker, title, article, publisher, url, sentiment_score
        FROM news_outcomes WHERE outcome = 'kept'""",
    "export_sentiment": _build_daily_sentiment_sql("articles"),
    "panel_indicators": _build_indicators_sql("panel", "articles"),
    "stock_indicators": _build_indicators_sql("stocks", "news"),
    "features": f"""SELECT {", ".join(FEATURE_TABLE_COLUMNS)} FROM stock_indicators
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}""",
    "horizons": f"SELECT unnest({list(HORIZONS)}) AS horizon",
    "scores": """SELECT * FROM score_log
        WHERE isfinite(probability) AND probability BETWEEN 0 AND 1
        QUALIFY 1 = row_number()
            OVER (PARTITION BY ticker, date, horizon ORDER BY score_id DESC)""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Prefix ``select`` with a WITH clause defining the shared CTEs and ``extra_ctes``."""
    definitions = ",\n".join(
        f"{name} AS ({sql})" for name, sql in (_CTES | extra_ctes).items()
    )
    return f"WITH {definitions}\n{select}"
