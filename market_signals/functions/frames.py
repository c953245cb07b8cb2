"""Helpers for using SQL expression strings with DataFrames."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote and escape an arbitrary column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of alias to expression."""
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build columns for ``agg`` or ``observe`` from a mapping of alias to expression."""
    return [F.expr(expr) for expr in aliased(expressions)]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection, so their window functions run in a single pass."""
    columns = {name: quoted(name) for name in df.columns}
    if columns.keys().isdisjoint(expressions):
        return df.selectExpr("*", *aliased(expressions))
    return df.selectExpr(
        *(columns | dict(zip(expressions, aliased(expressions)))).values()
    )


def computed_once(**expressions: str) -> str:
    """Build a ``selectExpr`` argument that evaluates expensive columns once, even if filtered later.

    Predicate pushdown inlines a projection's expressions into the filter, so every value would be
    parsed two or three times. Spark cannot push such a filter below a generator like ``stack``.
    """
    return f"stack(1, {', '.join(expressions.values())}) AS ({', '.join(expressions)})"


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame of parameter or report rows without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
