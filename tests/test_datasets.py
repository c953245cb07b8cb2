"""Tests for publishing, merging and compacting versioned datasets."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from market_signals.sources.datasets import Dataset, panel_dataset
from market_signals.sources.files import Files
from market_signals.sources.tables import SPARK_ERRORS
from tests.support import collect_sorted_rows, table

SCHEMA = "ticker STRING, date DATE, close DOUBLE"
ROWS = [
    ("A", date(2022, 12, 31), 1.0),
    ("A", date(2023, 1, 1), 2.0),
    ("B", date(2023, 6, 1), None),
    ("B", date(2024, 1, 1), 4.0),
]


@pytest.fixture
def dataset(spark, tmp_path):
    dataset = panel_dataset(spark, tmp_path / "stocks")
    dataset.publish(table(spark, SCHEMA, reversed(ROWS)))
    return dataset


def test_republish_overwrites_rows_with_sorted_plain_parquet(spark, dataset):
    location = dataset.publish(dataset.read().filter("close IS NULL OR close > 1"))
    assert collect_sorted_rows(dataset.read()) == ROWS[1:]
    files = sorted(Path(location).glob("*/*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [tuple(row.values()) for row in written_rows] == ROWS[1:]
    assert (
        len(dataset.unused_folders()) == 1 and location not in dataset.unused_folders()
    )


def test_rejected_failed_or_empty_write_leaves_dataset_unchanged(spark, dataset):
    with pytest.raises(FileExistsError):
        dataset.publish(table(spark, SCHEMA, []), overwrite=False)
    with pytest.raises(SPARK_ERRORS):
        dataset.publish(
            dataset.read().filter("assert_true(close < 3) IS NULL"), arranged=True
        )
    assert dataset.publish(table(spark, SCHEMA, []), allow_empty=False) is None
    assert collect_sorted_rows(dataset.read()) == ROWS


def test_date_range_read_prunes_partitions(dataset):
    result_df = dataset.read(date(2023, 1, 1), date(2024, 1, 1))
    assert collect_sorted_rows(result_df) == ROWS[1:3]
    assert all("period=2023" in file for file in result_df.inputFiles())


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(spark, dataset):
    unaffected_files = set(dataset.read_periods(["2022", "2023"]).inputFiles())
    reopened = panel_dataset(spark, dataset.path, period="day")
    periods = reopened.merge(
        table(spark, SCHEMA, ROWS[3:]), lambda old, new: old.subtract(new)
    )
    assert periods == ["2024"]
    assert collect_sorted_rows(dataset.read()) == ROWS[:3]
    assert set(dataset.read().inputFiles()) == unaffected_files


def test_append_conforms_to_stored_schema_and_can_be_compacted(spark, dataset):
    previous_version = dataset.version().number
    mismatched_schema = "date DATE, ticker STRING, extra INT"
    dataset.append(table(spark, mismatched_schema, [(date(2023, 2, 1), "C", 1)]))
    assert collect_sorted_rows(dataset.written_since(previous_version)) == [
        ("C", date(2023, 2, 1), None)
    ]
    assert [dataset.compact(max_folders=1) for _ in range(2)] == [["2023"], []]
    assert dataset.read().count() == 5


def test_compaction_skips_large_old_folders(spark, tmp_path):
    daily_dataset = Dataset(spark, tmp_path, period="day")
    for num_appends in (4, 2):
        compacted_files = (
            set(daily_dataset.read().inputFiles()) if daily_dataset.exists() else set()
        )
        for _ in range(num_appends):
            daily_dataset.append(table(spark, SCHEMA, ROWS[:1]))
        assert daily_dataset.compact(max_folders=2) == ["2022-12-31"]
    assert compacted_files and compacted_files < set(daily_dataset.read().inputFiles())
    assert (
        len(daily_dataset.version().data_folders) == 2
        and daily_dataset.read().count() == 6
    )


def test_writer_lists_versions_once_and_deletes_only_its_own_files(
    spark, dataset, monkeypatch
):
    existing_paths = set(Path(dataset.path).rglob("*"))
    writer = Dataset(spark, dataset.path, keep_versions=2)
    writer.append(table(spark, SCHEMA, [("C", date(2021, 1, 1), 0.0)]))
    with monkeypatch.context() as patch:
        patch.setattr(
            Files, "last_name", lambda *_: pytest.fail("The versions were listed")
        )
        for close in range(4):
            writer.merge(
                table(spark, SCHEMA, [(*ROWS[3][:2], close + 1.0)]), lambda _, new: new
            )
    assert collect_sorted_rows(dataset.read()) == [*ROWS, ("C", date(2021, 1, 1), 0.0)]
    assert existing_paths < set(Path(dataset.path).rglob("*"))
    assert [int(file.stem) for file in sorted(Path(dataset.path).glob("*/*.json"))] == [
        1,
        2,
        5,
        6,
    ]
    assert len(list(Path(dataset.path).glob("data/*"))) == 4


def test_empty_dataset_keeps_schema_and_missing_dataset_raises(spark, tmp_path):
    dataset = panel_dataset(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.publish(table(spark, SCHEMA, []))
    assert dataset.read().columns == ["ticker", "date", "close"]
    assert dataset.read().isEmpty()
    with pytest.raises(ValueError, match="Unknown period"):
        Dataset(spark, tmp_path, period="week")
