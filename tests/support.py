"""Helpers for building test data and comparing results."""

import io
import math
import os
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from market_signals.functions import constant_rows
from market_signals.sources.tables import SCHEMAS


def get_sample_tables_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date `offset` days after 2020-01-01."""
    return date(2020, 1, 1) + timedelta(days=offset)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_records(
    column_names: list[str], rows: Iterable[tuple | Mapping]
) -> list[Mapping]:
    return [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings keyed by column name. Omitted columns are null."""
    struct_type = StructType.fromDDL(schema)
    return constant_rows(spark, _to_records(struct_type.names, rows), struct_type)


def write_table(path: Path, table_name: str, rows: Iterable[tuple | Mapping]) -> None:
    """Write rows to a single Parquet file using the schema of the named raw table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(_to_records(schema.names, rows), schema), path)


def write_landing_tables(landing_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write each table to the landing directory as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_table(landing_dir / f"{table_name}.parquet", table_name, rows)
    return str(landing_dir)


def make_zip_bytes(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: [(row[i] is None, row[i]) for i in sort_indices],
    )


def assert_close(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in order, comparing floats within a relative or absolute tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True)):
            is_float = isinstance(a, float) and isinstance(b, int | float)
            is_match = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if is_float
                else a == b
            )
            assert (
                is_match
            ), f"column {i}: {a!r} != {b!r}\n   got {actual_row}\nwanted {expected_row}"


def reference_roc_auc(labels: Iterable[int], probabilities: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive (UP) row with every negative (DOWN) row."""
    labels = np.asarray(labels)
    probabilities = np.asarray(probabilities)
    pairwise_diffs = probabilities[labels == 1, None] - probabilities[None, labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


@cache
def _connect_duckdb(landing: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        if Path(f"{landing}/{table_name}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{landing}/{table_name}.parquet'"
            )
    return connection


def run_sql(sql: str, landing: str) -> pa.Table:
    return pa.table(_connect_duckdb(landing).sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, landing: str) -> None:
    expected = run_sql(sql, landing)
    assert result_df.columns == expected.column_names
    assert_close(collect_sorted_rows(result_df), collect_sorted_rows(expected))
