"""Query that exports the datasets and refreshes the exports after an incremental update."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import NEWS_COLUMNS
from market_signals.functions import named
from market_signals.jobs.news import append_articles
from market_signals.jobs.portable import DATASET_LAYOUTS, Exporter
from market_signals.jobs.prices import upsert_prices
from market_signals.operators.prices import clean_bars
from market_signals.plans.inputs import load_export_articles, read_raw_table
from market_signals.session import run_concurrently, make_scratch_path
from market_signals.sources.datasets import news_dataset, panel_dataset
from market_signals.sources.prices import archive_candidates


def export_datasets(
    spark: SparkSession, landing: str, export_dir: str | None = None
) -> DataFrame:
    """Publish and export both datasets, update and re-export them, then summarize the exports."""
    data_dir = make_scratch_path(spark, "datasets")
    exporter = Exporter(
        spark, data_dir, export_dir or make_scratch_path(spark, "portable")
    )
    stocks = panel_dataset(spark, f"{data_dir}/stocks")
    news = news_dataset(spark, f"{data_dir}/news")

    stocks.publish(
        clean_bars(archive_candidates(read_raw_table(spark, landing, "archive_prices")))
    )
    news.publish(load_export_articles(spark, landing).select(*NEWS_COLUMNS))
    run_concurrently(spark, exporter.export, DATASET_LAYOUTS)

    upsert_prices(spark, stocks.path, read_raw_table(spark, landing, "vendor_bars"))
    append_articles(
        spark, news.path, read_raw_table(spark, landing, "article_payloads")
    )
    bars, articles = (
        spark.read.parquet(export.location).selectExpr(
            "*", f"'{export.dataset}' AS dataset"
        )
        for export in run_concurrently(spark, exporter.export, DATASET_LAYOUTS)
    )
    aggregates = {
        "n_rows": "count(*)",
        "n_dates": "count(DISTINCT date)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        "mean_close": "avg(close)",
    }
    exported_df = bars.unionByName(articles, allowMissingColumns=True)
    return exported_df.groupBy("dataset", "ticker").agg(*named(aggregates))
