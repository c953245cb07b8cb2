"""Daily refresh of the stocks and news datasets."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from market_signals.functions import constant_rows
from market_signals.jobs.news import build_news
from market_signals.jobs.prices import build_prices
from market_signals.jobs.reports import BuildReport
from market_signals.session import run_concurrently
from market_signals.sources.datasets import DEFAULT_PERIOD
from market_signals.sources.tables import summarize_error

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetStatus:
    """Outcome of refreshing one dataset: ``success``, ``error`` or ``skipped``."""

    dataset: str
    status: str
    n_rows: int | None = None
    n_tickers: int | None = None
    location: str | None = None
    message: str | None = None


@dataclass(frozen=True)
class RefreshRun:
    """Trigger, start time and per-dataset statuses of a refresh run."""

    trigger: str
    started_at: datetime
    datasets: list[DatasetStatus]

    @property
    def failed(self) -> bool:
        return any(dataset.status == "error" for dataset in self.datasets)

    def table(self, spark: SparkSession) -> DataFrame:
        schema = """dataset STRING, status STRING, n_rows BIGINT, n_tickers BIGINT,
            location STRING, message STRING"""
        return constant_rows(spark, map(asdict, self.datasets), schema)


def refresh_datasets(
    spark: SparkSession,
    landing: str,
    output: str,
    trigger: str = "manual",
    period: str = DEFAULT_PERIOD,
) -> RefreshRun:
    """Rebuild ``stocks`` from the downloads and ``news`` from both sources, under ``output``.

    The builds run concurrently and fail independently. A failed build leaves its published dataset
    unchanged. Prices are built without the vendor bars if those are unreadable.
    """
    common_kwargs = {"period": period, "allow_empty": True}
    builders = {
        "stocks": lambda path: build_prices(
            spark, landing, path, skip=["archive"], optional=["vendor"], **common_kwargs
        ),
        "news": lambda path: build_news(spark, landing, path, **common_kwargs),
    }
    started_at = datetime.now(UTC)
    statuses = run_concurrently(
        spark, lambda name: _refresh_dataset(name, builders[name], output), builders
    )
    run = RefreshRun(trigger, started_at, statuses)
    log.log(logging.ERROR if run.failed else logging.INFO, "%s", run)
    return run


def _refresh_dataset(
    name: str, build_fn: Callable[[str], BuildReport], output: str
) -> DatasetStatus:
    try:
        report = build_fn(f"{output}/{name}")
    except Exception as error:
        log.debug("The %s build failed", name, exc_info=True)
        return DatasetStatus(name, "error", message=summarize_error(error))
    if report.location is None:
        return DatasetStatus(name, "skipped", message="No source has any rows")
    return DatasetStatus(
        name, "success", report.n_rows, report.n_tickers, report.location
    )
