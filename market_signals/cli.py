"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import HORIZONS
from market_signals.jobs import (
    features,
    modelling,
    monitoring,
    news,
    portable,
    prices,
    refresh,
    research,
    sentiment,
)
from market_signals.jobs.reports import BuildReport
from market_signals.models.training import TrainingOptions
from market_signals.models.walk_forward import HistoryTooShort
from market_signals.operators import alignment, explore, selection
from market_signals.operators.versions import FAMILY_ORDER
from market_signals.plans import market
from market_signals.session import build_session
from market_signals.sources.datasets import PERIOD_PREFIX_LENGTHS
from market_signals.sources.exports import FORMATS
from market_signals.sources.stored import read_dataset_or_parquet
from market_signals.sources.tables import LandingTables
from market_signals.streaming import market as market_streams
from market_signals.streaming import news as news_streams
from market_signals.streaming.intraday import maintain_intraday_bars
from market_signals.streaming.live_bars import maintain_live_bars
from market_signals.streaming.runner import read_landing_stream

log = logging.getLogger(__name__)

# Maps each stream to its raw source table and the job that consumes it.
_STREAMS = {
    "quotes": ("quote_ticks", market_streams.maintain_quotes),
    "daily-bars": ("trade_ticks", market_streams.maintain_daily_bars),
    "live-bars": ("trade_deliveries", maintain_live_bars),
    "intraday-bars": ("trade_deliveries", maintain_intraday_bars),
    "snapshots": ("trade_ticks", market_streams.maintain_snapshots),
    "prices": ("vendor_bars", market_streams.maintain_prices),
    "articles": ("article_payloads", news_streams.maintain_articles),
    "sentiment": ("raw_news", news_streams.maintain_sentiment),
}

_LIVE_VIEW_BUILDERS = {
    "quotes": market.latest_quotes,
    "snapshots": market.market_snapshots,
    "board": market.live_signal_board,
}

# Argument definitions shared by all commands. Omitted options fall back to the job's defaults.
_ARGUMENTS = {
    "landing": {"help": "folder of the raw tables"},
    "output": {"help": "folder to write to"},
    "archive": {"help": "a ZIP file of price CSV files"},
    "stocks": {"help": "the stocks dataset"},
    "news": {"help": "the news dataset"},
    "features": {"help": "the features dataset"},
    "registry": {"help": "folder of the saved models"},
    "reports": {"help": "folder of the health reports"},
    "data": {"help": "folder that holds the stocks and news datasets"},
    "dataset": {"help": "any stored dataset"},
    "kind": {"choices": _STREAMS},
    "source": {"help": "folder in which the raw table's files land"},
    "view": {"choices": _LIVE_VIEW_BUILDERS},
    "--tickers": {"help": "comma-separated tickers"},
    "--start": {"type": date.fromisoformat, "help": "first day of downloaded prices"},
    "--end": {
        "type": date.fromisoformat,
        "help": "day after the last of downloaded prices",
    },
    "--since": {"type": date.fromisoformat, "help": "first new day"},
    "--skip": {
        "nargs": "+",
        "choices": prices.SOURCES,
        "help": "price sources to leave out",
    },
    "--zips": {"help": "folder of ZIP files with older prices"},
    "--history": {"action": "store_true", "help": "include the landed ZIP archives"},
    "--sources": {"nargs": "+", "choices": news.SOURCES, "help": "news sources to use"},
    "--fallback-csv": {
        "help": "CSV export to read if the landed export is missing or empty"
    },
    "--first": {"type": int, "help": "keep only the first so many articles"},
    "--period": {
        "choices": PERIOD_PREFIX_LENGTHS,
        "help": "split the dataset by this instead of by year",
    },
    "--datasets": {"nargs": "+", "choices": portable.DATASET_LAYOUTS},
    "--trigger": {"help": "what started this run, for the report"},
    "--null-unknown-labels": {
        "dest": "unknown_label",
        "action": "store_const",
        "const": None,
        "help": "label bars without a known future null instead of 0",
    },
    "--horizons": {"nargs": "+", "choices": HORIZONS},
    "--families": {"nargs": "+", "choices": FAMILY_ORDER},
    "--tune": {"action": "store_true", "help": "search each family's settings first"},
    "--tree-share": {"type": float, "help": "share of each model's trees to grow"},
    "--shards": {
        "type": int,
        "help": "tasks that share each fit's rows; changes no result",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep what a stopped run has scored on folds",
    },
    "--gap": {"type": int, "help": "dates to leave out before each test period"},
    "--folds": {"type": int, "help": "number of test periods"},
    "--threshold": {"type": float, "help": "probability from which a ticker is held"},
    "--exports": {"help": "folder to export the signals to"},
    "--export-format": {"choices": FORMATS},
    "--top": {"type": int, "help": "keep only the likeliest so many tickers"},
    "--no-hold": {
        "dest": "hold",
        "action": "store_false",
        "help": "always say UP or DOWN",
    },
    "--lookback-days": {"type": int, "help": "how many days count as recent"},
    "--retrain": {"action": "store_true", "help": "retrain the degraded horizons"},
    "--search": {"help": "regular expression to look for"},
    "--column": {"help": "the only column to search"},
    "--interval": {
        "help": "keep running with this trigger interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int},
}


def _run_upsert_prices(spark: SparkSession, landing: str, stocks: str) -> list[str]:
    """Upsert vendor bars from the landing directory into a stocks dataset."""
    return prices.upsert_prices(
        spark, stocks, LandingTables(spark, landing).read("vendor_bars")
    )


def _run_append_articles(spark: SparkSession, landing: str, dataset: str) -> DataFrame:
    """Append recent articles from the landed API responses to a news dataset."""
    return news.append_articles(
        spark, dataset, LandingTables(spark, landing).read("article_payloads")
    )


def _run_train(
    spark: SparkSession,
    features: str,
    registry: str,
    horizons: list[str] | None = None,
    **options,
) -> DataFrame:
    """Train every model family for each horizon and register the best model."""
    return modelling.train(
        spark, features, registry, horizons, TrainingOptions(**options)
    )


def _run_research(
    spark: SparkSession,
    landing: str,
    output: str,
    horizons: list[str] | None = None,
    **options,
) -> DataFrame:
    """Build the datasets and features, then train and backtest models for each horizon."""
    return research.research_run(
        spark, landing, output, horizons, TrainingOptions(**options)
    )


def _run_monitor(
    spark: SparkSession,
    retrain: bool = False,
    tree_share: float = 1.0,
    shards: int | None = None,
    **arguments,
) -> DataFrame:
    """Check the health of the current models and features, and optionally retrain degraded models."""
    report = monitoring.monitor(spark, **arguments)
    if not retrain:
        return report
    options = TrainingOptions(tree_share=tree_share, shards=shards)
    paths = arguments["features"], arguments["registry"]
    return monitoring.retrain_degraded(report, *paths, options)


def _inspect(
    spark: SparkSession,
    dataset: str,
    search: str | None = None,
    column: str | None = None,
    tickers: str | None = None,
) -> DataFrame:
    """Summarise or search a dataset."""
    df = selection.filter_tickers(read_dataset_or_parquet(spark, dataset), tickers)
    if search is None:
        return explore.dataset_summary(df, dataset)
    return explore.search_rows(df, search, column)


def _run_align(spark: SparkSession, stocks: str, news: str) -> DataFrame:
    """Report the alignment between a news dataset and a stocks dataset."""
    return alignment.alignment_report(
        read_dataset_or_parquet(spark, news), read_dataset_or_parquet(spark, stocks)
    )


def _run_live(
    spark: SparkSession, view: str, landing: str, tickers: str | None = None
) -> DataFrame:
    """Show the latest quotes, snapshots or signal board computed from the landed ticks."""
    return selection.filter_tickers(
        _LIVE_VIEW_BUILDERS[view](spark, landing), tickers
    ).orderBy("ticker")


def _run_stream(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming query that updates a dataset from a landing directory."""
    table, start_query = _STREAMS[kind]
    stream_df = read_landing_stream(spark, table, source, files_per_batch)
    start_query(stream_df, output, interval).awaitTermination()


_TRAINING_ARGUMENTS = (
    "--horizons --families --tune --tree-share --gap --shards --resume"
)

# Maps each command to its handler and the arguments it takes in addition to the SparkSession.
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "build-prices": (
        prices.build_prices,
        "landing output --tickers --start --end --skip --zips --history --period",
    ),
    "build-news": (
        news.build_news,
        "landing output --sources --fallback-csv --tickers --first --period",
    ),
    "load-history": (prices.load_history, "archive output --period"),
    "score-news": (sentiment.score_news, "news output --period"),
    "refresh": (refresh.refresh_datasets, "landing output --trigger --period"),
    "upsert-prices": (_run_upsert_prices, "landing stocks"),
    "append-articles": (_run_append_articles, "landing dataset"),
    "export": (portable.export_datasets, "data output --datasets"),
    "build-features": (
        features.build_features,
        "stocks news output --null-unknown-labels --period",
    ),
    "update-features": (
        features.update_features,
        "stocks news features --since --null-unknown-labels",
    ),
    "train": (_run_train, f"features registry {_TRAINING_ARGUMENTS}"),
    "predict": (
        modelling.predict,
        "features registry --exports --export-format --tickers --top --no-hold",
    ),
    "backtest": (
        modelling.backtest,
        "features output --horizons --folds --threshold --tree-share --gap --shards --resume",
    ),
    "monitor": (
        _run_monitor,
        "features registry reports --horizons --lookback-days --retrain --tree-share --shards",
    ),
    "research": (_run_research, f"landing output {_TRAINING_ARGUMENTS}"),
    "inspect": (_inspect, "dataset --search --column --tickers"),
    "align": (_run_align, "stocks news"),
    "live": (_run_live, "view landing --tickers"),
    "stream": (_run_stream, "kind source output --interval --files-per-batch"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="market_signals")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        summary = job.__doc__.partition("\n")[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    job, master, max_rows = (arguments.pop(name) for name in ("job", "master", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("market_signals").setLevel(logging.INFO)
    try:
        result = job(spark or build_session(master), **arguments)
    except HistoryTooShort as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=60)
    elif result is not None:
        print(result)
    if isinstance(result, BuildReport):
        return int(result.location is None and "error" in result.archives)
    return int(isinstance(result, refresh.RefreshRun) and result.failed)
