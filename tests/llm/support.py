"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_tables_dir, table

# Column names that the operators use internally, for testing collisions with input columns.
CLASHING_NAMES = (
    "lane row maybe kept keep_id group_size bits node root count key home block score rate "
    "n_copies copy item_id coverage domain label digest text_sha256"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in [*CLASHING_NAMES, "odd.name"] if name not in df.columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def random_text(seed: int, n_words: int) -> str:
    """Generate seeded random words. Different seeds are unlikely to share long word sequences."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tus",
        "é",
        "ba",
        "dor",
        "ñe",
        "vi",
        "sha",
        "pu",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_sample_tables_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "InArrow", "ExistingRDD")
    ), plan
