"""Normalize news exports and news API responses to the article schema.

Like the price readers, the parsers return unvalidated candidates: rows with a missing date, ticker
or title are retained, and the leading columns give the source's ingestion order.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from market_signals.columns import NEWS_KEY
from market_signals.functions import (
    computed_once,
    iso_utc_day,
    named,
    non_empty,
    ticker,
    utc_day,
    with_columns,
)
from market_signals.operators.normalize import (
    coerce_numbers,
    normalize_columns,
    normalize_keys,
)
from market_signals.sources.exports import QUOTED_CSV

log = logging.getLogger(__name__)

NEWS_SCHEMA = """date DATE, ticker STRING, title STRING, article STRING, publisher STRING,
    url STRING, sentiment_score DOUBLE"""

# The news export header, and renames for columns that differ from the schema by more than case.
EXPORT_HEADER = (
    "Date",
    "Stock_symbol",
    "Article_title",
    "Article",
    "Publisher",
    "Author",
    "Url",
    "Lsa_summary",
    "Luhn_summary",
    "Textrank_summary",
    "Lexrank_summary",
)
EXPORT_RENAMES = {"stock_symbol": "ticker", "article_title": "title"}

# Lookback window, in days, within which news API responses are assumed to be complete.
SERVICE_WINDOW_DAYS = 25

_TEXT_COLUMNS = ("title", "article", "publisher", "url")

# Spark's JSON parser ignores anything after the first value. Parsing the body as the first of two
# array elements makes trailing text an error, as it is in strict JSON.
_ENVELOPE_EXPR = "try_parse_json(concat('[', body, ',', octet_length(body), ']'))"
_IS_VALID_JSON = """coalesce(try_variant_get(envelope, '$[1]', 'bigint') = body_bytes, false)
    AND try_variant_get(envelope, '$[2]') IS NULL"""
_STATUS_EXPR = "try_variant_get(envelope, '$[0].status', 'string')"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def filter_complete_articles(candidates_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ticker, date and title."""
    return candidates_df.dropna(subset=list(NEWS_KEY))


def read_news_csv(
    spark: SparkSession, path: str, header: tuple[str, ...] | None = None
) -> DataFrame:
    """Read raw news CSV records, supporting multiline fields and quotes escaped by doubling.

    ``header`` declares the columns and defaults to the first file's header. All columns except
    ``line_id`` are strings. A file that does not match the declared header raises an error instead
    of silently misaligning columns. Multiline CSV is not splittable, so deliver large exports as
    multiple files.
    """
    reader = spark.read.options(**QUOTED_CSV, enforceSchema=header is None)
    columns = header or reader.csv(path).columns
    fields = [
        StructField(name, LongType() if name == "line_id" else StringType())
        for name in columns
    ]
    return reader.schema(StructType(fields)).csv(path)


def scan_news_csv(
    spark: SparkSession, path: str, header: tuple[str, ...] | None = None
) -> DataFrame:
    """Read and normalize news CSV records, dropping those without a date or ticker."""
    return normalize_export_records(read_news_csv(spark, path, header)).dropna(
        subset=["date", "ticker"]
    )


def add_line_id(df: DataFrame) -> DataFrame:
    """Add a ``line_id``, if absent, that orders rows by file and then position.

    ``df`` must come directly from a file scan.
    """
    if "line_id" in df.columns:
        return df
    position_expr = """struct(
        _metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"""
    return df.selectExpr(f"{position_expr} AS line_id", "*")


def normalize_export_records(raw_df: DataFrame) -> DataFrame:
    """Standardize a news export's column names, cast its keys and convert empty strings to null."""
    typed_df = normalize_keys(normalize_columns(raw_df, EXPORT_RENAMES))
    text_columns = [name.lower() for name in EXPORT_HEADER[3:]] + ["title"]
    return with_columns(
        typed_df,
        {name: non_empty(name) for name in text_columns if name in typed_df.columns},
    )


def parse_export_candidates(raw_df: DataFrame) -> DataFrame:
    """Parse articles from a news export. Missing columns are null; existing scores are kept."""
    typed_df = coerce_numbers(normalize_export_records(raw_df), ["sentiment_score"])
    text_exprs = [
        name if name in typed_df.columns else f"string(NULL) AS {name}"
        for name in _TEXT_COLUMNS
    ]
    return typed_df.selectExpr(
        "line_id", "date", "ticker", *text_exprs, "sentiment_score"
    )


def parse_service_candidates(
    responses_df: DataFrame,
    max_age_days: int | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Explode API responses that are valid JSON with status ``ok`` into one row per article.

    A missing title, URL or source name becomes an empty string, while an explicit null stays null.
    ``max_age_days`` keeps only articles published at most that many days before the fetch date.
    ``observation`` records the number of malformed responses in its ``replies`` metric.
    """
    articles_expr = "try_variant_get(envelope, '$[0].articles', 'array<variant>')"
    parsed_df = _parse_replies(responses_df)
    if observation:
        parsed_df = parsed_df.observe(
            observation, *named({"replies": f"count_if(NOT ({_IS_VALID_JSON}))"})
        )
    exploded_df = parsed_df.selectExpr(
        "request_id",
        "ticker",
        "fetched_on",
        f"posexplode(CASE WHEN {_IS_VALID_JSON} AND {_STATUS_EXPR} = 'ok' THEN {articles_expr} END) AS (at, item)",
    )
    keys_expr = computed_once(
        date=iso_utc_day("published"), title=_extract_text_or_empty("title")
    )
    articles_df = with_columns(
        exploded_df, {"published": _extract_text("publishedAt")}
    ).selectExpr("*", keys_expr)
    if max_age_days is not None:
        articles_df = articles_df.filter(
            f"date >= date_sub(fetched_on, {max_age_days})"
        )
    return articles_df.selectExpr(
        "request_id",
        "at + 1 AS slot",
        "date",
        "ticker",
        "title",
        f"coalesce({non_empty(_extract_text('description'))}, {_extract_text('content')}, '') AS article",
        f"{_extract_text_or_empty('source.name')} AS publisher",
        f"{_extract_text_or_empty('url')} AS url",
    )


def classify_replies(responses_df: DataFrame) -> DataFrame:
    """Label each response's ``outcome``: ``ok``, ``refused`` (other status) or ``unparsable``."""
    outcome_expr = f"""CASE WHEN NOT ({_IS_VALID_JSON}) THEN 'unparsable'
        WHEN {_STATUS_EXPR} = 'ok' THEN 'ok' ELSE 'refused' END"""
    return _parse_replies(responses_df).selectExpr(
        "request_id", "ticker", "fetched_on", f"{outcome_expr} AS outcome"
    )


def report_unparsable(responses_df: DataFrame) -> int:
    """Count the responses that are not valid JSON, and log a warning if there are any."""
    malformed_df = classify_replies(responses_df).filter("outcome = 'unparsable'")
    count, min_id, max_id = malformed_df.selectExpr(
        "count(*)", "min(request_id)", "max(request_id)"
    ).first()
    if count:
        log.warning(
            "Skipped %d unparsable replies among requests %d to %d",
            count,
            min_id,
            max_id,
        )
    return count


def _parse_replies(responses_df: DataFrame) -> DataFrame:
    """Parse response bodies as JSON.

    Modifies the session config, which is the only way to make Spark accept duplicate JSON keys.
    """
    responses_df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return responses_df.selectExpr(
        "request_id",
        f"{ticker('ticker')} AS ticker",
        f"{utc_day('fetched_at')} AS fetched_on",
        "octet_length(body) AS body_bytes",
        f"{_ENVELOPE_EXPR} AS envelope",
    )


def _extract_text(key: str) -> str:
    return f"try_variant_get(item, '$.{key}', 'string')"


def _extract_text_or_empty(key: str) -> str:
    return f"if(try_variant_get(item, '$.{key}') IS NULL, '', {_extract_text(key)})"
