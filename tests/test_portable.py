"""Test portable exports across dataset updates, subsequent runs and crashes."""

import pyarrow.parquet as pq
import pytest

from market_signals.jobs import portable
from market_signals.sources.datasets import panel_dataset
from market_signals.sources.files import Files
from market_signals.sources.prices import PRICE_SCHEMA
from tests.support import day, table


class SimulatedCrash(BaseException):
    """Simulates process termination, after which no cleanup runs."""


@pytest.fixture
def export(spark, tmp_path):
    def run_export(close=None):
        if close:
            bar = {"date": day(0), "ticker": "A", "close": close}
            panel_dataset(spark, tmp_path / "stocks").publish(
                table(spark, PRICE_SCHEMA, [bar])
            )
        return portable.export_datasets(
            spark, str(tmp_path), str(tmp_path / "out"), ["stocks"]
        )

    return run_export


def read_closes(directory):
    """Return the sorted close prices from all Parquet files under a directory, recursively."""
    files = directory.rglob("*.parquet")
    return sorted(
        close for file in files for close in pq.read_table(file)["close"].to_pylist()
    )


def test_missing_dataset_raises_and_empty_dataset_keeps_schema(spark, export, tmp_path):
    with pytest.raises(FileNotFoundError):
        export()
    panel_dataset(spark, tmp_path / "stocks").publish(table(spark, PRICE_SCHEMA, []))
    assert export() == export() and export()[0].n_rows == 0
    assert pq.read_table(tmp_path / "out/stocks").shape == (0, 7)


def test_same_run_overwrites_export_and_skips_unchanged_data(export, tmp_path):
    export(1.0)
    export(2.0)
    paths_before = sorted(tmp_path.rglob("*"))
    assert export()[0].n_rows == 1 and sorted(tmp_path.rglob("*")) == paths_before
    assert read_closes(tmp_path / "out") == [2.0]


def test_export_never_deletes_files_from_other_runs(export, tmp_path, monkeypatch):
    export(1.0)
    monkeypatch.setattr(portable, "RUN_ID", "tomorrow")
    export(2.0)
    assert read_closes(tmp_path / "out/stocks") == [2.0]
    assert read_closes(tmp_path / "out/_superseded") == [1.0]

    (tmp_path / "out/stocks/notes.txt").write_text("someone else's")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export(3.0)
    assert read_closes(tmp_path / "out/stocks") == [2.0]


@pytest.mark.parametrize(
    ("step", "calls", "error", "visible"),
    [
        ("create_text", 0, SimulatedCrash, [1.0]),
        ("rename", 0, SimulatedCrash, [1.0]),
        ("rename", 1, SimulatedCrash, []),
        ("rename", 1, OSError, [1.0]),
        ("remove", 0, SimulatedCrash, [2.0]),
    ],
)
def test_failure_at_any_step_never_exposes_duplicate_rows(
    export, tmp_path, monkeypatch, step, calls, error, visible
):
    export(1.0)
    original_step = getattr(Files, step)
    recorded_calls = []

    def failing_step(directory, name, *args):
        if not name.startswith("versions/"):
            recorded_calls.append(name)
            if len(recorded_calls) == calls + 1:
                raise error
        original_step(directory, name, *args)

    with monkeypatch.context() as patch, pytest.raises(error):
        patch.setattr(Files, step, failing_step)
        export(2.0)
    assert read_closes(tmp_path / "out/stocks") == visible
    export()
    assert read_closes(tmp_path / "out/stocks") == [2.0]
