"""Spark SQL expression builders.

Each takes and returns SQL strings for use with ``selectExpr``, ``filter`` or ``with_columns``. A
SQL string needs only one JVM call regardless of nesting depth, which matters for tables with dozens
of derived columns. No expression depends on the session time zone or ANSI mode.
"""

from market_signals.functions.frames import (
    aliased,
    computed_once,
    constant_rows,
    named,
    quoted,
    with_columns,
)
from market_signals.functions.numbers import decimal_text, finite, ratio, share
from market_signals.functions.text import listed_ticker, non_empty, stripped, ticker
from market_signals.functions.time import iso_utc_day, leading_day, utc_day

__all__ = [
    "aliased",
    "computed_once",
    "constant_rows",
    "decimal_text",
    "finite",
    "iso_utc_day",
    "leading_day",
    "listed_ticker",
    "named",
    "non_empty",
    "quoted",
    "ratio",
    "share",
    "stripped",
    "ticker",
    "utc_day",
    "with_columns",
]
