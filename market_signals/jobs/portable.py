"""Export stored datasets as plain Parquet directories that any tool can read.

Each export is written to a staging directory and then renamed into place::

    target/stocks/                    the current rows, and a marker file listing their files
    target/_staged/stocks-ID/         an export in progress
    target/_superseded/stocks-ID/     an unmodified backup of an earlier run's export

If a run is interrupted, readers see the complete old export, the complete new export or, between
the two renames, no directory. This requires atomic directory renames, which plain object stores
do not provide.
"""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import BAR_KEY, NEWS_COLUMNS, NEWS_KEY, PRICE_COLUMNS
from market_signals.operators.normalize import select_existing_columns
from market_signals.sources.datasets import Dataset
from market_signals.sources.files import Files

log = logging.getLogger(__name__)

# Maps each dataset to its exported columns and sort key.
DATASET_LAYOUTS = {"stocks": (PRICE_COLUMNS, BAR_KEY), "news": (NEWS_COLUMNS, NEWS_KEY)}

# Written to marker files so that a run can identify its own exports.
RUN_ID = uuid.uuid4().hex

_EXPORT_MARKER = "_EXPORTED"
_VISIBLE_FILES_GLOB = "[^.]*"


@dataclass(frozen=True)
class ExportResult:
    """Location and row count of an exported dataset."""

    dataset: str
    location: str
    n_rows: int


class Exporter:
    """Syncs ``target/stocks`` and ``target/news`` with the datasets under ``source``.

    Only exports from the current run are deleted. Exports from earlier runs are backed up intact,
    and a directory containing unrecognized files raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, source: str, target: str):
        self._spark = spark
        self._source = source
        self._target = target
        self._files = Files(spark, target)

    def export(self, name: str) -> ExportResult:
        """Export the dataset's current rows sorted by key, unless the export is already up to date."""
        columns, sort_key = DATASET_LAYOUTS[name]
        dataset = Dataset(self._spark, f"{self._source}/{name}")
        location = f"{self._target}/{name}"
        version = dataset.version().identity
        df = select_existing_columns(dataset.read(), columns)
        exported_version, export_run_id = self._inspect(name)
        if exported_version != version:
            sorted_df = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
            self._swap(
                name,
                self._stage(name, sorted_df, version),
                is_own=export_run_id == RUN_ID,
            )
        result = ExportResult(
            name, location, self._spark.read.parquet(location).count()
        )
        log.info("%s", result)
        return result

    def _inspect(self, name: str) -> tuple[str | None, str | None]:
        """Return the existing export's dataset version (None if missing or incomplete) and run ID."""
        version, run_id, expected_files = None, None, []
        if self._files.exists(f"{name}/{_EXPORT_MARKER}"):
            version, run_id, *expected_files = self._files.read_text(
                f"{name}/{_EXPORT_MARKER}"
            ).splitlines()
        actual_files = set(self._files.names(f"{name}/{_VISIBLE_FILES_GLOB}")) - {
            _EXPORT_MARKER
        }
        if unexpected_files := sorted(actual_files - set(expected_files)):
            raise FileExistsError(
                f"{self._target}/{name} holds {unexpected_files[0]}, which is no export's"
            )
        return version if actual_files == set(expected_files) else None, run_id

    def _stage(self, name: str, rows: DataFrame, version: str) -> str:
        staging_dir = f"_staged/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._target}/{staging_dir}")
        written_files = self._files.names(f"{staging_dir}/{_VISIBLE_FILES_GLOB}")
        self._files.create_text(
            f"{staging_dir}/{_EXPORT_MARKER}",
            "\n".join([version, RUN_ID, *written_files]),
        )
        return staging_dir

    def _swap(self, name: str, staging_dir: str, is_own: bool) -> None:
        if not self._files.exists(name):
            self._files.rename(staging_dir, name)
            return
        backup_dir = f"_superseded/{name}-{uuid.uuid4().hex}"
        self._files.rename(name, backup_dir)
        try:
            self._files.rename(staging_dir, name)
        except Exception:
            self._files.rename(backup_dir, name)
            raise
        if is_own:
            self._files.remove(backup_dir)
        else:
            log.info(
                "What %s held before is kept in %s/%s", name, self._target, backup_dir
            )


def export_datasets(
    spark: SparkSession,
    data: str,
    output: str,
    datasets: Iterable[str] = tuple(DATASET_LAYOUTS),
) -> list[ExportResult]:
    """Export the current snapshot of the stocks and news datasets as plain Parquet."""
    return list(map(Exporter(spark, data, output).export, datasets))
