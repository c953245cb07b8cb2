"""Normalise external tables to the library's column names and types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from market_signals.columns import BAR_KEY, OHLCV
from market_signals.functions import (
    computed_once,
    decimal_text,
    finite,
    iso_utc_day,
    leading_day,
    quoted,
    ticker,
    utc_day,
    with_columns,
)


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip and lower-case every column name, then apply any matching ``renames``."""
    names = [name.strip().lower() for name in df.columns]
    return df.toDF(*((renames or {}).get(name, name) for name in names))


def normalize_date(df: DataFrame, *, shift_to_utc: bool = True) -> DataFrame:
    """Cast ``date`` from a string, timestamp or local timestamp to a date; invalid values are null.

    If ``shift_to_utc`` is False, UTC offsets in strings are ignored.
    """
    return with_columns(df, {"date": _build_date_expr(df, shift_to_utc)})


def normalize_keys(df: DataFrame, *, shift_to_utc: bool = True) -> DataFrame:
    """Normalise the ``ticker`` symbol and cast ``date`` to a date."""
    keys_expr = computed_once(
        _date=_build_date_expr(df, shift_to_utc), _ticker=ticker("string(ticker)")
    )
    return df.selectExpr("*", keys_expr).selectExpr(
        *(
            f"_{name} AS {name}" if name in BAR_KEY else quoted(name)
            for name in df.columns
        )
    )


def _build_date_expr(df: DataFrame, shift_to_utc: bool) -> str:
    parse_date = iso_utc_day if shift_to_utc else leading_day
    expr_by_dtype = {"string": parse_date("date"), "timestamp": utc_day("date")}
    return expr_by_dtype.get(dict(df.dtypes)["date"], "date(date)")


def coerce_numbers(df: DataFrame, columns: Iterable[str] = OHLCV) -> DataFrame:
    """Cast the columns to finite doubles. Invalid values and missing columns become null."""
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str) -> str:
        if name not in dtypes:
            return "double(NULL)"
        if dtypes[name] == "string":
            return decimal_text(quoted(name))
        return finite(f"double({quoted(name)})")

    return with_columns(df, {name: build_cast_expr(name) for name in columns})


def normalize_prices(df: DataFrame) -> DataFrame:
    """Normalise the key columns and cast the OHLCV columns of a daily price table."""
    return coerce_numbers(normalize_keys(df, shift_to_utc=False))


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*(name for name in columns if name in df.columns))
