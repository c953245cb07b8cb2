"""Tests for reading one ZIP archive in parallel. All prices and corrupt files are synthetic."""

import io
import zipfile

import pytest

from market_signals.cli import main
from market_signals.jobs.prices import load_history
from market_signals.sources import zip_members
from market_signals.sources.stored import read_dataset_or_parquet
from tests.support import day, collect_sorted_rows, table, make_zip_bytes


def make_price_csv(*closes):
    return "date,close\n" + "".join(
        f"{day(n)},{close}\n" for n, close in enumerate(closes)
    )


@pytest.fixture
def many_members(tmp_path):
    path = tmp_path / "price history 100%.zip"
    path.write_bytes(
        make_zip_bytes(
            {f"t{n}.csv": make_price_csv(n + 1, 7000 + n) for n in range(40)}, 0
        )
    )
    return path


def test_archive_members_are_distributed_across_partitions_as_byte_ranges(
    spark, many_members
):
    members_df = zip_members.list_archive_members(
        zip_members.read_zip_files(spark, many_members.parent)
    )
    rows = members_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 40 and {row.content for row in rows} == {None}
    assert len({row.task for row in rows}) == min(
        40, spark.sparkContext.defaultParallelism
    )
    assert sum(row.length for row in rows) == zipfile.ZipFile(many_members).start_dir


def test_deduplication_keeps_last_record_and_reports_duplicates(spark, tmp_path):
    quoted_csv = (
        f'date,symbol,close,volume\n{day(0)}," a\n",1,10\n{day(0)},A,2,"1,""0"""\n'
    )
    quoted_csv += f"{day(0)},a,,3"
    zero_close_csv = make_price_csv(5, 6) + f"{day(1)},0\n"
    (tmp_path / "history").write_bytes(
        make_zip_bytes({"b.csv": zero_close_csv, "a.csv": quoted_csv, "x.txt": "no"})
    )
    for _ in range(2):
        report = load_history(spark, tmp_path / "history", tmp_path / "stocks")
    bars_df = read_dataset_or_parquet(spark, tmp_path / "stocks").select(
        "ticker", "date", "close", "volume"
    )
    assert collect_sorted_rows(bars_df) == [
        ("A", day(0), 2.0, None),
        ("B", day(0), 5.0, None),
    ]
    assert (report.n_rows, report.n_tickers, report.duplicates) == (2, 2, 2)
    assert (report.first_date, report.last_date, report.archives) == (
        day(0),
        day(0),
        {"read": 1},
    )


def test_corrupt_archive_is_skipped_and_leaves_dataset_unchanged(
    spark, many_members, tmp_path
):
    valid_bytes = many_members.read_bytes()
    stocks_dir = tmp_path / "stocks"
    assert load_history(spark, many_members, stocks_dir).n_rows == 80
    for i, content in enumerate(
        [valid_bytes.replace(b",7033", b",7034"), valid_bytes[:-30], b""]
    ):
        (tmp_path / f"{i}.zip").write_bytes(content)
    for name in ("0.zip", "1.zip", "2.zip", "absent.zip"):
        report = load_history(spark, tmp_path / name, stocks_dir)
        assert (report.location, report.archives) == (None, {"skipped": 1})
    (tmp_path / "bare.zip").write_bytes(make_zip_bytes({}))
    assert (
        main(["load-history", str(tmp_path / "bare.zip"), str(stocks_dir)], spark) == 1
    )
    assert read_dataset_or_parquet(spark, stocks_dir).count() == 80


def test_reads_archive_larger_than_4gb_by_byte_range(spark, tmp_path):
    with open(tmp_path / "large.zip", "wb") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        archive.writestr("near.csv", make_price_csv(1))
        # Skipping ahead creates a sparse file, so the gap uses no disk space.
        archive.start_dir = 5 << 30
        archive.writestr("far.csv", make_price_csv(2, 3), zipfile.ZIP_DEFLATED)
    assert (tmp_path / "large.zip").stat().st_size > 5 << 30
    assert load_history(spark, tmp_path / "large.zip", tmp_path / "stocks").n_rows == 3
