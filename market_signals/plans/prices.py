"""Queries that read, merge, store and audit prices, and that select the ticker universe."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from market_signals.functions import constant_rows
from market_signals.jobs import prices as jobs
from market_signals.jobs import refresh
from market_signals.operators import explore, selection
from market_signals.operators.prices import clean_bars, summarize_source_conflicts
from market_signals.plans.inputs import build_price_merge, read_raw_table, vendor_panel
from market_signals.session import make_scratch_path
from market_signals.sources import exports, prices, zip_archives
from market_signals.sources.datasets import Dataset, panel_dataset
from market_signals.sources.tables import LandingTables


def parse_archive_prices(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the historical price export into typed bars, dropping incomplete rows."""
    return prices.filter_complete_bars(
        prices.archive_candidates(read_raw_table(spark, landing, "archive_prices"))
    )


def scan_prices_zip(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the CSV files in the landed ZIP archives into typed bars, dropping incomplete rows."""
    candidates, _ = zip_archives.read_archives(
        read_raw_table(spark, landing, "price_zips")
    )
    return prices.filter_complete_bars(candidates)


def zip_archive_report(spark: SparkSession, landing: str) -> DataFrame:
    """Report the contents of each landed ZIP archive, or why it cannot be read."""
    return zip_archives.archive_report(read_raw_table(spark, landing, "price_zips"))


def unpivot_wide_prices(spark: SparkSession, landing: str) -> DataFrame:
    """Unpivot the multi-ticker downloads into one row per download, ticker and day."""
    return prices.filter_complete_bars(
        prices.wide_candidates(read_raw_table(spark, landing, "wide_prices"))
    )


def normalize_bars(spark: SparkSession, landing: str) -> DataFrame:
    """Normalize complete vendor bars to UTC dates, without deduplicating them."""
    return prices.filter_complete_bars(
        prices.vendor_candidates(read_raw_table(spark, landing, "vendor_bars"))
    )


def symbol_list(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Export the index members' tickers to CSV for later runs and read them back."""
    tickers = selection.index_tickers(read_raw_table(spark, landing, "index_members"))
    path = exports.export_symbol_list(
        tickers, output or make_scratch_path(spark, "symbols")
    )
    return exports.read_text(spark, path, tickers.schema)


def ticker_universe(
    spark: SparkSession, landing: str, tickers: str | None = None
) -> DataFrame:
    """Return the tickers to fetch: a comma-separated list, else news tickers, else the index."""
    tables = LandingTables(spark, landing)
    return selection.ticker_universe(
        jobs.get_news_tickers(tables), tables.read("index_members"), tickers
    )


def build_prices(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Build the stocks dataset from the export and the downloads, and read it back."""
    return _build_and_read_prices(spark, landing, output)


def build_price_history(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Build the full-history stocks dataset, giving the landed ZIP archives lowest priority."""
    return _build_and_read_prices(spark, landing, output, history=True)


def history_from_archive(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Build and read the stocks dataset from one ZIP file; return no rows if it is corrupt."""
    dataset = _create_stocks_dataset(spark, output)
    if jobs.load_history(spark, archive, dataset.path).location is None:
        return constant_rows(spark, [], prices.PRICE_SCHEMA)
    return dataset.read()


def refresh_datasets(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Run the daily refresh and report the status of each dataset."""
    output = output or make_scratch_path(spark, "refresh")
    return refresh.refresh_datasets(spark, landing, output).table(spark)


def price_cleaning_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Count raw price rows by source and cleaning outcome (kept, or the rejection reason)."""
    return build_price_merge(spark, landing).audit()


def price_source_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize close price differences per ticker where one source overrides another."""
    return summarize_source_conflicts(jobs.read_sources(LandingTables(spark, landing)))


def store_and_read_prices(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    *,
    tickers: selection.Tickers = None,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 1, 1),
    overwrite: bool = True,
) -> DataFrame:
    """Store the vendor panel, then read the bars for ``tickers`` with dates in ``[start, end)``.

    ``tickers`` defaults to the index members; an empty selection returns all tickers.
    """
    dataset = _create_stocks_dataset(spark, output)
    dataset.publish(vendor_panel(spark, landing), overwrite=overwrite)
    if tickers is None:
        tickers = selection.index_tickers(
            read_raw_table(spark, landing, "index_members")
        )
    return selection.filter_tickers(dataset.read(start, end), tickers)


def upsert_prices(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Seed a dataset from the export, upsert vendor bars, and return each bar's merge action."""
    dataset = _create_stocks_dataset(spark, output)
    export_bars = clean_bars(
        prices.archive_candidates(read_raw_table(spark, landing, "archive_prices"))
    )
    dataset.publish(export_bars.selectExpr("*", "'kept' AS action"))
    jobs.upsert_prices(
        spark, dataset.path, read_raw_table(spark, landing, "vendor_bars")
    )
    return dataset.read()


def price_tail_returns(
    spark: SparkSession, landing: str, rows: int = 1000
) -> DataFrame:
    """Return the last ``rows`` bars of the sorted vendor panel, with daily returns."""
    return explore.tail_with_returns(vendor_panel(spark, landing), rows)


def _build_and_read_prices(
    spark: SparkSession, landing: str, output: str | None, **options
) -> DataFrame:
    dataset = _create_stocks_dataset(spark, output)
    if jobs.build_prices(spark, landing, dataset.path, **options).location is None:
        return constant_rows(spark, [], prices.PRICE_SCHEMA)
    return dataset.read()


def _create_stocks_dataset(spark: SparkSession, output: str | None) -> Dataset:
    return panel_dataset(spark, output or make_scratch_path(spark, "stocks"))
