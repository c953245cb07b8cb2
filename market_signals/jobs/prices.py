"""Build the stocks dataset from the landed price sources, and upsert later batches into it."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from market_signals.jobs.reports import BuildReport, publish_with_report
from market_signals.operators import selection
from market_signals.operators.prices import HISTORY_START, PriceMerge, apply_delivery
from market_signals.sources import prices
from market_signals.sources.datasets import DEFAULT_PERIOD, panel_dataset
from market_signals.sources.files import Files
from market_signals.sources.tables import SPARK_ERRORS, LandingTables
from market_signals.sources.zip_archives import read_archives
from market_signals.sources.zip_members import read_zip_files

log = logging.getLogger(__name__)

# Maps each price source to its landing table and reader, in ascending order of priority.
SOURCES = {
    "archive": ("archive_prices", prices.archive_candidates),
    "wide": ("wide_prices", prices.wide_candidates),
    "vendor": ("vendor_bars", prices.vendor_candidates),
}

# Historical exports are loaded in full. Downloads are filtered to the requested tickers and dates.
EXPORT_TABLES = ("zips", "archive")


def read_sources(
    tables: LandingTables, excluded_tables: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Read each source's candidate bars, lowest priority first, skipping ``excluded_tables``."""
    return {
        name: to_candidates(tables.read(table))
        for name, (table, to_candidates) in SOURCES.items()
        if table not in excluded_tables
    }


def get_news_tickers(tables: LandingTables) -> DataFrame:
    """Return the distinct tickers in the news export."""
    return selection.distinct_tickers(tables.read("raw_news"), "stock_symbol")


def build_prices(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    tickers: str | Iterable[str] | None = None,
    start: date | None = HISTORY_START,
    end: date | None = None,
    skip: Collection[str] = (),
    optional: Collection[str] = ("archive",),
    zips: str | None = None,
    history: bool = False,
    period: str = DEFAULT_PERIOD,
    allow_empty: bool = False,
) -> BuildReport:
    """Merge the price sources under ``landing`` and publish one bar per ticker and day.

    Downloads are filtered to dates in ``[start, end)`` and to ``tickers``, which defaults to the
    tickers in the news, or to the index members if the news is unreadable. Sources in ``skip`` are
    excluded, as are ``optional`` sources that are missing or corrupt. ZIP archives have the lowest
    priority. They are read from the ``zips`` directory if given, or else from the landing table if
    ``history`` is set.
    """
    if unknown := sorted({*skip, *optional} - set(SOURCES)):
        raise ValueError(
            f"Unknown price sources {unknown}; choose from {list(SOURCES)}"
        )
    tables = LandingTables(spark, landing)
    dataset = panel_dataset(spark, output, period)
    requested_tickers = selection.parse_tickers(tickers)

    zip_sources, statuses = {}, {}
    if zips or history:
        archives_df = read_zip_files(spark, zips) if zips else tables.read("price_zips")
        zip_sources["zips"], statuses = read_archives(archives_df)

    def get_universe(excluded_tables: set[str]) -> DataFrame:
        if requested_tickers:
            return selection.create_ticker_df(spark, requested_tickers)
        if "raw_news" in excluded_tables:
            return selection.index_tickers(tables.read("index_members"))
        return get_news_tickers(tables)

    def merge_and_publish(excluded_tables: set[str]) -> BuildReport:
        sources = zip_sources | read_sources(tables, excluded_tables)
        if not sources:
            return BuildReport()
        downloads = set(sources) - set(EXPORT_TABLES)
        if requested_tickers or end or start != HISTORY_START:
            # Push the date filter down to the scans and filter tickers before the shuffle.
            if "vendor" in sources:
                sources["vendor"] = prices.vendor_candidates(
                    tables.read("vendor_bars"), start, end
                )
            for name in downloads:
                in_range_df = selection.filter_date_range(sources[name], start, end)
                sources[name] = selection.filter_tickers(in_range_df, requested_tickers)
        merge = PriceMerge(
            sources,
            get_universe(excluded_tables) if downloads else None,
            start,
            end,
            EXPORT_TABLES,
        )
        report = publish_with_report(
            dataset, merge.days, merge.bars, merge.losses(), allow_empty
        )
        return replace(report, archives=statuses)

    skipped = {SOURCES[name][0] for name in skip}
    optional_tables = {"raw_news", *(SOURCES[name][0] for name in optional)} - skipped
    if missing := {table for table in optional_tables if not tables.exists(table)}:
        log.warning("Building prices without the missing tables %s", sorted(missing))
    try:
        return merge_and_publish(skipped | missing)
    except SPARK_ERRORS:
        corrupt = {
            table
            for table in optional_tables - missing
            if not tables.is_readable(table)
        }
        if not corrupt:
            raise
        log.warning("Building prices without the damaged tables %s", sorted(corrupt))
        return merge_and_publish(skipped | missing | corrupt)


def load_history(
    spark: SparkSession, archive: str, output: str, period: str = DEFAULT_PERIOD
) -> BuildReport:
    """Publish the bars in a single ZIP archive of any size as a stocks dataset.

    Records are deduplicated by ticker and date, keeping the last one, with members ordered by name.
    The report's ``archives`` status is ``skipped`` if the archive is missing or any part of it is
    corrupt, and ``error`` if it has no CSV member. In those cases, or if no rows remain, the dataset
    is left unchanged.
    """
    parent_dir, _, filename = str(archive).rpartition("/")
    if not Files(spark, parent_dir or ".").size(filename):
        log.warning("Skipped %s, which is missing or empty", archive)
        return BuildReport(archives={"skipped": 1})
    files_df = read_zip_files(spark, archive, "*")
    candidates_df, statuses = read_archives(files_df, ("member_no", "record_no"))
    if "read" not in statuses:
        return BuildReport(archives=statuses)
    merge = PriceMerge({"zips": candidates_df}, None, unscoped=EXPORT_TABLES)
    dataset = panel_dataset(spark, output, period)
    report = publish_with_report(
        dataset, merge.days, merge.bars, merge.losses(), allow_empty=False
    )
    return replace(report, archives=statuses)


def upsert_prices(
    spark: SparkSession, stocks: str, vendor_bars: DataFrame
) -> list[str]:
    """Upsert a batch of vendor bars into the stocks dataset and return the rewritten periods.

    New bars are inserted, revised bars updated and voided bars deleted. Replaying a batch changes
    no bars. If the dataset has an ``action`` column, it records the operation applied to each bar
    in the rewritten periods.
    """
    updates_df = prices.filter_complete_bars(prices.vendor_candidates(vendor_bars))
    return panel_dataset(spark, stocks).merge(updates_df, apply_delivery)
