"""Merge price sources into one bar per ticker and date, and audit the dropped rows."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.columns import BAR_KEY, OHLCV, PRICE_COLUMNS
from market_signals.functions import named, with_columns
from market_signals.operators.dedupe import keep_last, build_scalar_sort_key
from market_signals.sources.prices import IS_COMPLETE_BAR, filter_complete_bars

# Default start date for downloaded price history.
HISTORY_START = date(1999, 1, 1)


def get_ingestion_order_columns(raw_bars: DataFrame) -> list[str]:
    """Return the columns that define a source's ingestion order: all those not in ``PRICE_COLUMNS``."""
    return [name for name in raw_bars.columns if name not in PRICE_COLUMNS]


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep a single source's last complete bar per ticker and date.

    That bar is kept even if its close is 0 or less, so ``filter_valid_bars`` then drops the day.
    """
    return keep_last(
        filter_complete_bars(raw_bars),
        BAR_KEY,
        get_ingestion_order_columns(raw_bars) or OHLCV,
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars with a positive close. No other value is range-checked."""
    return bars.filter("close > 0")


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate and validate a single source's bars to produce a price panel."""
    return filter_valid_bars(deduplicate_bars(raw_bars)).selectExpr(*PRICE_COLUMNS)


def pivot_bars_by_source(
    sources: Mapping[str, DataFrame], value_columns: Sequence[str] = OHLCV
) -> DataFrame:
    """Return each source's last bar (a struct) and row count (``NAME_rows``) per ticker and date.

    This is the only shuffle of raw rows, and it uses map-side aggregation. Incomplete rows are
    grouped under a null key so that they can still be counted.
    """
    tagged_dfs = [
        raw_bars.selectExpr(
            *(
                f"CASE WHEN {IS_COMPLETE_BAR} THEN {key} END AS {key}"
                for key in BAR_KEY
            ),
            *value_columns,
            f"{_position(raw_bars)} AS {name}_order",
        )
        for name, raw_bars in sources.items()
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )

    def build_last_bar_expr(name: str) -> str:
        fields = ", ".join(
            f"max_by({column}, {name}_order) AS {column}" for column in value_columns
        )
        return f"if(count({name}_order) > 0, struct({fields}), NULL)"

    return union_df.groupBy(*BAR_KEY).agg(
        *named({name: build_last_bar_expr(name) for name in sources}),
        *named({f"{name}_rows": f"count({name}_order)" for name in sources}),
    )


def _position(raw_bars: DataFrame) -> str:
    order_columns = get_ingestion_order_columns(raw_bars) or OHLCV
    return (
        build_scalar_sort_key(raw_bars, order_columns)
        or f"struct({', '.join(order_columns)})"
    )


class PriceMerge:
    """Merge raw bars by ticker and date from several sources, given lowest priority first.

    All values come from the highest-priority source's last bar. If its close is not positive, the
    day is dropped with no fallback to another source. Sources not listed in ``unscoped`` are
    restricted to the tickers in ``universe`` and dates from ``start`` (inclusive) to ``end``
    (exclusive).

    The universe is joined after aggregating to one row per ticker and date, so a ticker with a
    disproportionate number of raw rows cannot skew the join.
    """

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        universe: DataFrame | None = None,
        start: date | None = HISTORY_START,
        end: date | None = None,
        unscoped: Collection[str] = (),
    ):
        self._names = list(sources)
        self._unscoped = set(unscoped)
        pivoted_df = pivot_bars_by_source(sources)
        scope_conditions = ["true"]
        if universe is not None:
            pivoted_df = pivoted_df.join(
                universe.selectExpr("ticker", "true AS listed"), "ticker", "left"
            )
            scope_conditions.append("listed IS NOT NULL")
        if start:
            scope_conditions.append(f"date >= DATE '{start}'")
        if end:
            scope_conditions.append(f"date < DATE '{end}'")
        pivoted_df = with_columns(
            pivoted_df, {"in_scope": " AND ".join(scope_conditions)}
        )
        bars_by_priority = ", ".join(
            f"if({self._offers(name)}, {name}, NULL)" for name in reversed(sources)
        )
        self.days = with_columns(pivoted_df, {"bar": f"coalesce({bars_by_priority})"})

    def _offers(self, source: str) -> str:
        """Return a predicate over ``self.days`` for whether the source has a complete, in-scope bar."""
        in_scope = "true" if source in self._unscoped else "in_scope"
        return f"(date IS NOT NULL AND {source} IS NOT NULL AND {in_scope})"

    def bars(self, days: DataFrame | None = None) -> DataFrame:
        """Return the clean panel. ``days`` may be a repartitioned or observed ``self.days``."""
        days = self.days if days is None else days
        return filter_valid_bars(days.selectExpr("date", "ticker", "bar.*"))

    def losses(self) -> dict[str, str]:
        """Return aggregates over ``self.days`` that count the incomplete and duplicate raw rows."""
        counts = self._outcome_counts()
        return {
            metric: " + ".join(counts[name, outcome] for name in self._names)
            for metric, outcome in (
                ("incomplete", "incomplete"),
                ("duplicates", "duplicate"),
            )
        }

    def _outcome_counts(self) -> dict[tuple[str, str], str]:
        """Return aggregates over ``self.days`` that count raw rows, keyed by source and outcome."""
        counts = {}
        for rank, name in enumerate(self._names):
            row_count = f"{name}_rows"
            has_bar = self._offers(name)
            higher_priority = self._names[rank + 1 :]
            is_selected = " AND ".join(
                [has_bar, *(f"NOT {self._offers(other)}" for other in higher_priority)]
            )
            daily_counts = {
                "incomplete": f"if(date IS NULL, {row_count}, 0)",
                "out_of_scope": f"if(date IS NULL OR {has_bar}, 0, {row_count})",
                "duplicate": f"if({has_bar}, {row_count} - int({is_selected}), 0)",
                "non_positive_close": f"int({is_selected} AND bar.close <= 0)",
                "kept": f"int({is_selected} AND bar.close > 0)",
            }
            counts |= {
                (name, outcome): f"sum({count})"
                for outcome, count in daily_counts.items()
            }
        return counts

    def audit(self) -> DataFrame:
        """Count raw rows by ``price_source`` and ``outcome``."""
        outcome_structs = ", ".join(
            f"named_struct('price_source', '{name}', 'outcome', '{outcome}', 'n_rows', {count})"
            for (name, outcome), count in self._outcome_counts().items()
        )
        totals = self.days.agg(*named({"cells": f"array({outcome_structs})"}))
        return totals.selectExpr("inline(cells)").filter("n_rows > 0")


def summarize_source_conflicts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise differences in the close on overlapping dates, per ticker and pair of sources.

    Each gap is the absolute difference divided by the higher-priority source's close.
    """
    gap_structs = ", ".join(
        f"""named_struct('weaker', '{secondary}', 'stronger', '{primary}', 'gap',
            CASE WHEN {secondary}.close > 0 AND {primary}.close > 0
                THEN abs({secondary}.close - {primary}.close) / {primary}.close END)"""
        for secondary, primary in combinations(sources, 2)
    )
    return (
        pivot_bars_by_source(sources, ["close"])
        .selectExpr("ticker", f"inline(array({gap_structs}))")
        .filter("ticker IS NOT NULL AND gap IS NOT NULL")
        .groupBy("ticker", "weaker", "stronger")
        .agg(
            *named(
                {
                    "shared_days": "count(*)",
                    "mean_gap": "avg(gap)",
                    "max_gap": "max(gap)",
                }
            )
        )
    )


def apply_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a batch of raw bars into the stored panel and tag each bar with its ``action``.

    An incoming bar is ``inserted``, or ``replaced`` if it overwrites all values of a stored bar.
    Other bars are ``kept``. An incoming close of 0 or less deletes the bar for that ticker and date.
    """
    existing_df = stored.selectExpr("0 AS position", *PRICE_COLUMNS)
    pivoted_df = pivot_bars_by_source({"stored": existing_df, "delivered": delivery})
    action = """CASE WHEN delivered IS NULL THEN 'kept'
        WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END"""
    merged_df = with_columns(
        pivoted_df, {"bar": "coalesce(delivered, stored)", "action": action}
    )
    bars = merged_df.filter(F.col("date").isNotNull()).select(
        "date", "ticker", "bar.*", "action"
    )
    return filter_valid_bars(bars)
