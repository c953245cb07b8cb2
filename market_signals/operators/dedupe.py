"""Deduplicate to one row per key, using an explicit ordering.

These are aggregations, so duplicates are combined within each input partition before the shuffle:
even a key with a third of all rows shuffles one row per partition. They also work on streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from market_signals.functions import named


def keep_last(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep each key's row with the highest ``order_by``, nulls included. Ties must be identical."""
    return _deduplicate("max", df, key, order_by)


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep each key's row with the lowest ``order_by``, nulls included. Ties must be identical."""
    return _deduplicate("min", df, key, order_by)


def build_scalar_sort_key(df: DataFrame, order_by: Sequence[str]) -> str | None:
    """Return a scalar SQL expression that sorts like ``order_by``, or None for unsupported types.

    Spark can use hash aggregation with a scalar, whereas a struct forces it to sort every row.
    """
    dtypes = dict(df.dtypes)
    match [dtypes[name] for name in order_by]:
        case [_]:
            return order_by[0]
        case ["bigint", "int"]:
            return f"CAST({order_by[0]} AS DECIMAL(19)) * {2**32}BD + {order_by[1]}"
        case ["timestamp", "bigint"]:
            return f"CAST(unix_micros({order_by[0]}) AS DECIMAL(19)) * {2**64}BD + {order_by[1]}"
    return None


def _deduplicate(
    agg_func: str, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    columns = df.columns
    value_columns = [name for name in columns if name not in key]
    if sort_key := build_scalar_sort_key(df, order_by):
        # One aggregate per column lets Spark hash-aggregate numeric columns and prune unused ones.
        grouped = df.selectExpr("*", f"{sort_key} AS _position").groupBy(*key)
        deduplicated = grouped.agg(
            *named(
                {name: f"{agg_func}_by({name}, _position)" for name in value_columns}
            )
        )
        return deduplicated.selectExpr(*columns)
    agg_expr = f"{agg_func}_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    deduplicated = df.groupBy(*key).agg(*named({"_winner": agg_expr}))
    return deduplicated.selectExpr(
        *(name if name in key else f"_winner.{name}" for name in columns)
    )
