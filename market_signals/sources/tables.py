"""Schemas and readers for the raw tables that fetchers write to the landing zone.

A table's first ID column gives its ingestion order: higher IDs were ingested later.
"""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from market_signals.sources.files import Files

log = logging.getLogger(__name__)

# Exception types raised by a failed Spark action.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_BAR_STRUCT = (
    "STRUCT<open: DOUBLE, high: DOUBLE, low: DOUBLE, close: DOUBLE, volume: DOUBLE>"
)

SCHEMAS = {
    "archive_prices": """line_id BIGINT, date STRING, symbol STRING, open STRING, high STRING,
        low STRING, close STRING, volume STRING""",
    "price_zips": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
    "wide_prices": f"""row_id BIGINT, batch_id BIGINT, date DATE, tickers ARRAY<STRING>,
        bars ARRAY<{_BAR_STRUCT}>""",
    "vendor_bars": """bar_id BIGINT, symbol STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE,
        low DOUBLE, close DOUBLE, volume DOUBLE, trade_count BIGINT""",
    "raw_news": """line_id BIGINT, date STRING, stock_symbol STRING, article_title STRING,
        article STRING, publisher STRING, author STRING, url STRING, lsa_summary STRING,
        luhn_summary STRING, textrank_summary STRING, lexrank_summary STRING,
        sentiment_score DOUBLE""",
    "article_payloads": "request_id BIGINT, ticker STRING, fetched_at TIMESTAMP, body STRING",
    "index_members": "symbol STRING, company STRING, sector STRING",
    "quote_ticks": """quote_id BIGINT, ticker STRING, ts TIMESTAMP, bid_price DOUBLE,
        bid_size DOUBLE, ask_price DOUBLE, ask_size DOUBLE""",
    "trade_ticks": "trade_id BIGINT, ticker STRING, ts TIMESTAMP, price DOUBLE, size DOUBLE",
    "trade_deliveries": """delivery_id BIGINT, landed_at TIMESTAMP, trade_id BIGINT, ticker STRING,
        ts TIMESTAMP, price DOUBLE, size DOUBLE""",
    "vendor_snapshots": f"""snapshot_id BIGINT, ticker STRING, fetched_at TIMESTAMP,
        latest_trade STRUCT<price: DOUBLE, size: DOUBLE, ts: TIMESTAMP>, daily_bar {_BAR_STRUCT},
        previous_daily_bar STRUCT<close: DOUBLE>""",
    "score_log": """score_id BIGINT, run_id BIGINT, ticker STRING, date DATE, horizon STRING,
        probability DOUBLE, scored_at TIMESTAMP""",
    "model_fits": """fit_id BIGINT, run_id BIGINT, horizon STRING, model_type STRING,
        accuracy DOUBLE, roc_auc DOUBLE, precision_up DOUBLE, recall_up DOUBLE, f1 DOUBLE,
        confidence_threshold DOUBLE, train_rows BIGINT, test_rows BIGINT, train_from DATE,
        train_to DATE, test_from DATE, test_to DATE, trained_at TIMESTAMP""",
}


@dataclass(frozen=True)
class LandingTables:
    """A landing directory that stores each raw table as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def exists(self, table_name: str) -> bool:
        return Files(self.spark, self.folder).exists(f"{table_name}.parquet")

    def is_readable(self, table_name: str) -> bool:
        """Return whether a full table scan succeeds. Jobs call this only after a failure."""
        try:
            self.read(table_name).write.format("noop").mode("append").save()
        except SPARK_ERRORS as error:
            log.warning(
                "%s cannot be read: %s", self.path(table_name), summarize_error(error)
            )
            return False
        return True


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
