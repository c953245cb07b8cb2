"""Exponentially weighted means over each ticker's full history, using native window functions.

The mean of span s weights the value k bars back by d^k, with d = 1 - 2 / (s + 1). Weighting bar j
by d^-j instead turns that into a running sum, but d^-j overflows after a few thousand bars. So the
exponent resets in blocks, and each block carries over the final sum of the previous one.

Blocks are as long as ``_MAX_WEIGHT_RATIO`` allows, about 2,700 bars for span 12. Earlier blocks
then have a weight below 1e-30, which is negligible at double precision.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from market_signals.functions import with_columns
from market_signals.functions.series import BAR_NUMBER

# Weights rise from 1 / _MAX_WEIGHT_RATIO to at most 1 within a block. Scaling by a power of two
# adds no rounding error.
_MAX_WEIGHT_RATIO = 2.0**664
_NEGLIGIBLE_WEIGHT = 1e-30

# Both windows share one shuffle on ticker and one sort on ticker, block and date.
_BLOCK_CUMULATIVE_WINDOW = (
    "PARTITION BY ticker, _block ORDER BY date ROWS UNBOUNDED PRECEDING"
)
_PRECEDING_BARS_WINDOW = """PARTITION BY ticker ORDER BY _block, date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""


def add_exponential_means(
    bars: DataFrame, column: str, spans: Mapping[str, float]
) -> DataFrame:
    """Add an exponential mean of a non-null column for each output name and span in ``spans``."""
    indexed = with_columns(bars, {"_index": f"{BAR_NUMBER} - 1"})
    return _add_blockwise_means(indexed, column, spans, min(spans.values())).drop(
        "_index", "_block"
    )


def add_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add ``macd``, the close's fast EMA minus its slow EMA, and ``macd_signal``, the EMA of that."""
    shortest_span = min(fast, slow, signal)
    df = with_columns(bars, {"_index": f"{BAR_NUMBER} - 1"})
    df = _add_blockwise_means(
        df, "close", {"_fast": fast, "_slow": slow}, shortest_span
    )
    df = with_columns(df, {"macd": "_fast - _slow"})
    df = _add_blockwise_means(df, "macd", {"macd_signal": signal}, shortest_span)
    return df.drop("_index", "_block", "_fast", "_slow")


def _decay_factor(span: float) -> float:
    if span <= 1:
        raise ValueError(f"A span must be greater than 1, not {span}")
    return 1 - 2 / (span + 1)


def _add_blockwise_means(
    df: DataFrame, column: str, spans: Mapping[str, float], shortest_span: float
) -> DataFrame:
    block_size = int(
        math.log(_MAX_WEIGHT_RATIO) / -math.log(_decay_factor(shortest_span))
    )
    decays = {name: _decay_factor(span) for name, span in spans.items()}
    if max(decays.values()) ** block_size > _NEGLIGIBLE_WEIGHT:
        raise ValueError(
            "These spans are too far apart to share a pass; add them separately"
        )

    weight_exprs, sum_exprs, mean_exprs = {}, {}, {}
    if "_block" not in df.columns:
        weight_exprs["_block"] = f"_index div {block_size}"
    for name, decay in decays.items():
        weight_col = f"_weight_{name}"
        sum_col = f"_sum_{name}"
        weight_exprs[weight_col] = (
            f"{1 / _MAX_WEIGHT_RATIO}D * pow({decay}D, -(_index % {block_size}))"
        )
        sum_exprs[sum_col] = (
            f"sum({column} * {weight_col}) OVER ({_BLOCK_CUMULATIVE_WINDOW})"
        )
        block_end_sum = f"if(_index % {block_size} = {block_size - 1}, {sum_col}, NULL)"
        prev_block_sum = (
            f"coalesce(last({block_end_sum}, true) OVER ({_PRECEDING_BARS_WINDOW}), 0)"
        )
        total_weight = (
            f"if(_block = 0, 1 - pow({decay}D, _index + 1), 1) / {1 - decay}D"
        )
        mean_exprs[name] = (
            f"({sum_col} + {decay**block_size}D * {prev_block_sum}) / ({weight_col} * ({total_weight}))"
        )
    df = with_columns(
        with_columns(with_columns(df, weight_exprs), sum_exprs), mean_exprs
    )
    return df.drop(*(set(weight_exprs) - {"_block"}), *sum_exprs)
