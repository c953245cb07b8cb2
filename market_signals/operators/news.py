"""Merge news sources into one article per ticker, date and title, and audit the dropped rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from market_signals.columns import NEWS_COLUMNS, NEWS_KEY
from market_signals.functions import named
from market_signals.operators.dedupe import keep_first
from market_signals.sources.news import filter_complete_articles

_REQUIRED_COLUMN_BY_REJECT_REASON = {
    "no_date": "date",
    "no_ticker": "ticker",
    "no_title": "title",
}
_VALUE_COLUMNS = [name for name in NEWS_COLUMNS if name not in NEWS_KEY]


def get_ingestion_order_columns(raw_articles: DataFrame) -> list[str]:
    """Return the columns that define a source's ingestion order: all those not in ``NEWS_COLUMNS``."""
    return [name for name in raw_articles.columns if name not in NEWS_COLUMNS]


def deduplicate_articles(raw_articles: DataFrame) -> DataFrame:
    """Keep a single source's first complete article per ticker, date and exact title."""
    return keep_first(
        filter_complete_articles(raw_articles),
        NEWS_KEY,
        get_ingestion_order_columns(raw_articles),
    )


class NewsMerge:
    """Merge and deduplicate raw articles from several sources, given highest priority first.

    A story is identified by ticker, date and exact title, and its first occurrence is kept.
    ``stories`` has one row per story and one per reject reason (``defect``). It takes a single
    shuffle, with map-side aggregation.
    """

    def __init__(self, sources: Mapping[str, DataFrame]):
        self._names = list(sources)
        tagged_dfs = [
            raw_articles.selectExpr(
                *(column for column in NEWS_COLUMNS if column in raw_articles.columns),
                f"{rank} AS source",
                f"struct({', '.join(get_ingestion_order_columns(raw_articles))}) AS {name}_order",
            )
            for rank, (name, raw_articles) in enumerate(sources.items())
        ]
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        null_checks = " ".join(
            f"WHEN {key} IS NULL THEN '{reason}'"
            for reason, key in _REQUIRED_COLUMN_BY_REJECT_REASON.items()
        )
        default_score = (
            []
            if "sentiment_score" in union_df.columns
            else ["double(NULL) AS sentiment_score"]
        )
        flagged_df = union_df.selectExpr(
            "*", *default_score, f"CASE {null_checks} END AS defect"
        )
        keyed_df = flagged_df.selectExpr(
            "defect",
            *(f"if(defect IS NULL, {key}, NULL) AS {key}" for key in NEWS_KEY),
            f"struct(source, {', '.join(f'{name}_order' for name in sources)}) AS position",
            *_VALUE_COLUMNS,
        )
        # One aggregate per column lets Spark prune article bodies when only scores are selected.
        aggregates = {
            **{name: f"min_by({name}, position)" for name in _VALUE_COLUMNS},
            "first_position": "min(position)",
            "first_source": "min(position.source)",
            "copies": "count(*)",
        }
        for rank, name in enumerate(sources):
            aggregates[f"{name}_rows"] = f"count_if(position.source = {rank})"
        self.stories = keyed_df.groupBy(*NEWS_KEY, "defect").agg(*named(aggregates))

    def articles(
        self, stories: DataFrame | None = None, limit: int | None = None
    ) -> DataFrame:
        """Return the valid, deduplicated articles, or only the first ``limit`` in source order.

        ``stories`` may be a repartitioned or observed version of ``self.stories``.
        """
        valid_df = (self.stories if stories is None else stories).filter(
            "defect IS NULL"
        )
        if limit is not None:
            valid_df = valid_df.orderBy("first_position").limit(limit)
        return valid_df.selectExpr(*NEWS_COLUMNS)

    @staticmethod
    def losses() -> dict[str, str]:
        """Return aggregates over ``stories`` that count the incomplete and duplicate raw rows."""
        return {
            "incomplete": "sum(if(defect IS NULL, 0, copies))",
            "duplicates": "sum(if(defect IS NULL, copies - 1, 0))",
        }

    def audit(self) -> DataFrame:
        """Count raw rows by ``news_source`` and ``outcome``."""
        stack_rows = []
        for rank, name in enumerate(self._names):
            kept_count = f"bigint(defect IS NULL AND first_source = {rank})"
            stack_rows.append(f"'{name}', 'kept', {kept_count}")
            stack_rows.append(
                f"'{name}', coalesce(defect, 'duplicate'), {name}_rows - {kept_count}"
            )
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (news_source, outcome, n_rows)"
        return (
            self.stories.selectExpr(stack_expr)
            .filter("n_rows > 0")
            .groupBy("news_source", "outcome")
            .agg(*named({"n_rows": "sum(n_rows)"}))
        )
