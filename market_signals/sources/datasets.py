"""Versioned Parquet datasets with atomic overwrites and merges.

Spark's overwrite mode deletes existing files first, so a failed job loses the data and a job cannot
overwrite its own input. Here each write goes to a new directory and is committed by writing a small
manifest that lists the directories in the dataset::

    stocks/data/000002-9f1c0b7e/period=2024/part-*.parquet
    stocks/versions/000002.json

An interrupted write therefore leaves either the old or the new version. Merges rewrite only the
affected partitions. Concurrent writers are not supported, and a writer may delete only the files
that it created.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from market_signals.columns import BAR_KEY, NEWS_KEY
from market_signals.functions import constant_rows
from market_signals.operators.selection import filter_date_range
from market_signals.sources.files import Files

# Maps each partition granularity to the length of the ISO date prefix used as the partition value.
PERIOD_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
_UNPARTITIONED_KEY = "all"
DEFAULT_PERIOD = "year"


@dataclass(frozen=True)
class Version:
    """A dataset snapshot: its schema and the data directories of each partition."""

    number: int = 0
    period: str | None = None
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    @property
    def identity(self) -> str:
        """A fingerprint of the data directories that this version references."""
        paths = sorted(path for dirs in self.folders.values() for path in dirs)
        return uuid.uuid5(uuid.NAMESPACE_URL, " ".join(paths)).hex

    @cached_property
    def data_folders(self) -> set[str]:
        """The top-level data directories, one per write, that this version fully or partly uses."""
        return {
            path.partition("/period=")[0]
            for dirs in self.folders.values()
            for path in dirs
        }


class Dataset:
    """A versioned table, partitioned by periods of ``date`` and sorted within each partition.

    ``period`` is a key of ``PERIOD_PREFIX_LENGTHS``, or None for an unpartitioned table. It takes
    effect when the dataset is published; appends and merges preserve the existing partitioning.

    ``keep_versions`` limits how many of its own commits a long-running writer, such as a streaming
    query, retains. The writer deletes its data directories once no retained version uses them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sort_columns: Sequence[str] = (),
        period: str | None = None,
        keep_versions: int | None = None,
    ):
        if period is not None and period not in PERIOD_PREFIX_LENGTHS:
            raise ValueError(
                f"Unknown period {period!r}; choose from {list(PERIOD_PREFIX_LENGTHS)}"
            )
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least the newest version must be kept")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.order = tuple(sort_columns)
        self.period = period
        self._files = Files(spark, self.path)
        self._keep_versions = keep_versions
        self._own_versions: deque[Version] = deque()
        self._own_folders: set[str] = set()
        self._first_own: int | None = None

    def version(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed.

        Skips the directory listing when this instance committed the latest version.
        """
        if self._own_versions:
            latest = self._own_versions[-1]
            if not self._files.exists(_version_file_path(latest.number + 1)):
                return latest
        manifest_name = self._files.last_name("versions/*.json")
        if manifest_name is None:
            return Version(period=self.period)
        return Version(**json.loads(self._files.read_text(f"versions/{manifest_name}")))

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read rows dated in ``[start, end)``, pruning partitions outside that range."""
        version = self.version()
        first = str(start or date.min)
        last = str(end - timedelta(days=1) if end else date.max)
        periods = [
            name
            for name in version.folders
            if name == _UNPARTITIONED_KEY
            or first[: len(name)] <= name <= last[: len(name)]
        ]
        return filter_date_range(self._scan(version, periods), start, end)

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        return self._scan(self.version(), periods)

    def written_since(self, version_number: int) -> DataFrame:
        """Read the rows appended or rewritten after the given version."""
        version = self.version()
        return self._scan(version, version.folders, after=version_number)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in ``df``. The date range bounds the collected size."""
        period = self.version().period
        if period is None:
            return [_UNPARTITIONED_KEY]
        periods_df = df.selectExpr(_build_partition_expr(period)).distinct()
        return sorted(name for (name,) in periods_df.collect())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition by period and sort columns, so files cover disjoint key ranges."""
        return self._arrange(df, self.period)

    def publish(
        self,
        df: DataFrame,
        *,
        overwrite: bool = True,
        allow_empty: bool = True,
        arranged: bool = False,
    ) -> str | None:
        """Overwrite the dataset and return the path of the new plain Parquet directory.

        If ``allow_empty`` is False, empty input leaves the dataset unchanged and returns None. Set
        ``arranged`` to skip the shuffle when ``df`` is already well partitioned.
        """
        current_number = self.version().number
        if current_number and not overwrite:
            raise FileExistsError(
                f"{self.path} already holds a dataset and overwriting is off"
            )
        base = Version(current_number, self.period)
        folder, written_dirs = self._write(df if arranged else self.arrange(df), base)
        version = Version(
            current_number + 1, self.period, df.schema.jsonValue(), written_dirs
        )
        if not allow_empty and self._is_empty(version):
            return None
        self._commit(version)
        return f"{self.path}/{folder}"

    def replace_periods(
        self,
        periods: Collection[str],
        df: DataFrame,
        metadata: dict[str, int] | None = None,
    ) -> None:
        """Atomically drop the given partitions, append ``df`` and record ``metadata``."""
        base = self.version()
        retained_dirs = {
            name: dirs for name, dirs in base.folders.items() if name not in periods
        }
        self._add(
            replace(
                base, folders=retained_dirs, notes={**base.notes, **(metadata or {})}
            ),
            df,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        self.replace_periods((), df)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        metadata: dict[str, int] | None = None,
    ) -> list[str]:
        """Rewrite affected partitions as ``merge_fn(existing_df, changes)``; return their names."""
        periods = self.periods_of(changes)
        existing_df = self.read_periods(periods) if self.exists() else changes.limit(0)
        self.replace_periods(periods, merge_fn(existing_df, changes), metadata)
        return periods

    def compact(self, max_folders: int = 32) -> list[str]:
        """Compact the small, recent directories of partitions that exceed ``max_folders``.

        Returns the names of the compacted partitions.
        """
        base = self.version()
        to_compact = {
            name: _select_folders_to_compact(dirs)
            for name, dirs in base.folders.items()
            if len(dirs) > max_folders
        }
        if to_compact:
            to_keep = {
                name: base.folders[name][: -len(dirs)]
                for name, dirs in to_compact.items()
            }
            df = self._scan(replace(base, folders=to_compact), to_compact)
            self._add(replace(base, folders=base.folders | to_keep), df)
        return list(to_compact)

    def unused_folders(self) -> list[str]:
        """List directories the latest version does not reference, for a retention job to delete."""
        version = self.version()
        live_dirs = version.data_folders
        return [
            f"{self.path}/data/{name}"
            for name in self._files.names("data/*")
            if f"data/{name}" not in live_dirs
            and _parse_folder_version(f"data/{name}") <= version.number
        ]

    def _add(self, base: Version, df: DataFrame) -> None:
        if base.schema:
            df = df.to(StructType.fromJson(base.schema).toNullable())
        _, written_dirs = self._write(self._arrange(df, base.period), base)
        updated_dirs = {
            name: base.folders.get(name, []) + dirs
            for name, dirs in written_dirs.items()
        }
        schema = df.schema.jsonValue()
        folders = base.folders | updated_dirs
        self._commit(Version(base.number + 1, base.period, schema, folders, base.notes))

    def _arrange(self, df: DataFrame, period: str | None) -> DataFrame:
        partition_keys = [F.expr(_build_partition_expr(period))] if period else []
        return df.repartitionByRange(*partition_keys, *self.order) if self.order else df

    def _write(self, df: DataFrame, base: Version) -> tuple[str, dict[str, list[str]]]:
        folder = f"data/{base.number + 1:09d}-{uuid.uuid4().hex[:8]}"
        output_path = f"{self.path}/{folder}"
        self._own_folders.add(folder)
        if base.period is None:
            sorted_df = df.sortWithinPartitions(*self.order) if self.order else df
            sorted_df.write.parquet(output_path)
            return folder, {_UNPARTITIONED_KEY: [folder]}
        with_period_df = df.selectExpr(
            "*", f"{_build_partition_expr(base.period)} AS period"
        )
        with_period_df.sortWithinPartitions("period", *self.order).write.parquet(
            output_path, partitionBy="period"
        )
        dir_names = self._files.names(f"{folder}/period=*")
        return folder, {
            name.removeprefix("period="): [f"{folder}/{name}"] for name in dir_names
        }

    def _is_empty(self, version: Version) -> bool:
        if version.period:
            return not version.folders
        return self._scan(version, version.folders).isEmpty()

    def _commit(self, version: Version) -> None:
        self._files.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._first_own = self._first_own or version.number
        self._own_versions.append(version)
        if len(self._own_versions) > (self._keep_versions or 1):
            oldest = self._own_versions.popleft()
            if self._keep_versions:
                self._retire(oldest)

    def _retire(self, version: Version) -> None:
        # Keep this writer's first manifest: a previous writer needs it to detect a stale version.
        if version.number != self._first_own:
            self._files.remove(_version_file_path(version.number))
        live_dirs = set().union(
            *(retained.data_folders for retained in self._own_versions)
        )
        for folder in self._own_folders - live_dirs:
            self._files.remove(folder)
        self._own_folders &= live_dirs

    def _scan(
        self, version: Version, periods: Collection[str], after: int = 0
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No dataset has been published at {self.path}")
        schema = StructType.fromJson(version.schema).toNullable()
        paths = [
            f"{self.path}/{folder}"
            for name in sorted(periods)
            for folder in version.folders.get(name, [])
            if _parse_folder_version(folder) > after
        ]
        if not paths:
            return constant_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _build_partition_expr(period: str) -> str:
    return f"left(string(date), {PERIOD_PREFIX_LENGTHS[period]})"


def _parse_folder_version(folder: str) -> int:
    """Parse the version number from a data directory path."""
    return int(folder.removeprefix("data/").partition("-")[0])


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:09d}.json"


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    """Select the trailing directories to compact, using a size-tiered policy.

    The selection starts at the first directory that spans no more versions than all later ones
    combined. A directory is thus rewritten only when its span at least doubles, which limits write
    amplification. Falls back to the last two directories if none qualifies.
    """
    versions = [0, *map(_parse_folder_version, folders)]
    for i in range(len(folders)):
        if versions[i + 1] - versions[i] <= versions[-1] - versions[i + 1]:
            return folders[i:]
    return folders[-2:]


def panel_dataset(
    spark: SparkSession, path: str, period: str | None = DEFAULT_PERIOD
) -> Dataset:
    """Return a dataset with one row per ticker and date, such as prices or features."""
    return Dataset(spark, path, BAR_KEY, period)


def news_dataset(
    spark: SparkSession, path: str, period: str | None = DEFAULT_PERIOD
) -> Dataset:
    """Return an article dataset. Sorting also by title lets a skewed ticker-day span many files."""
    return Dataset(spark, path, NEWS_KEY, period)
