"""Grouped classification metrics for any table with a ``probability`` and a 0/1 ``label``.

Every metric is derived from a few sums. Each summed term is an expression over ``probability`` and
the counts ``up`` and ``down``, so it works on both individual rows and rows pre-aggregated by score.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from market_signals.functions import aliased, named, ratio, with_columns

# Candidate probability thresholds for acting on UP predictions. The highest one that meets the
# minimum prediction count and precision is chosen, falling back to the lowest.
THRESHOLDS = tuple(percent / 100 for percent in range(52, 71, 2))
DEFAULT_THRESHOLD = THRESHOLDS[0]
MIN_CONFIDENT_CALLS = 100
MIN_PRECISION = 0.54

DECIMALS = 4

_LABEL_COUNT_TERMS = {"n_up": "up", "n_down": "down"}
_TIED_PAIRS_EXPR = "up * (down / 2)"
_TOTAL_PAIRS_EXPR = "double(n_up) * n_down"
CONFUSION_TERMS = {
    **_LABEL_COUNT_TERMS,
    "true_up": "if(probability > 0.5D, up, 0)",
    "false_up": "if(probability > 0.5D, down, 0)",
}
ACCURACY_EXPR = ratio("true_up + n_down - false_up", "n_up + n_down")
_CLASSIFICATION_EXPRS = {
    "accuracy": ACCURACY_EXPR,
    "precision_up": ratio("true_up", "true_up + false_up"),
    "recall_up": ratio("true_up", "n_up"),
    "f1": ratio("2 * true_up", "true_up + false_up + n_up"),
}
_THRESHOLD_COUNT_TERMS = {
    f"{name}_{index}": f"if(probability >= {threshold}D, {count_expr}, 0)"
    for index, threshold in enumerate(THRESHOLDS)
    for name, count_expr in (("calls", "up + down"), ("hits", "up"))
}


def round_metric(expr: str, decimals: int = DECIMALS) -> str:
    """Return an expression that rounds a metric for reporting. Adding 0 normalises negative zero."""
    return f"(bround({expr}, {decimals}) + 0D)"


def sum_by_group(
    scores: DataFrame, group_by: Sequence[str], terms: Mapping[str, str]
) -> DataFrame:
    """Sum each of the terms per group."""
    counts = scores.selectExpr("*", "label AS up", "1 - label AS down")
    return counts.groupBy(*group_by).agg(*named(_sums(terms)))


def sum_by_group_with_auc(
    scores: DataFrame, group_by: Sequence[str], terms: Mapping[str, str]
) -> DataFrame:
    """Return ``sum_by_group`` plus ``n_up``, ``n_down`` and the exact, unrounded ``roc_auc``.

    The AUC is the share of (UP, DOWN) row pairs that the scores rank correctly, with ties counting
    as half. To avoid sorting a whole group in one task, equal scores are aggregated map-side, the
    counts are range-partitioned, and pairs are counted within and then across partitions.
    """
    score_counts = sum_by_group(
        scores, [*group_by, "probability"], {"up": "up", "down": "down"}
    )
    partitioned_df = score_counts.repartitionByRange(
        *group_by, "probability"
    ).selectExpr("*", "spark_partition_id() AS score_range")
    terms = {**_LABEL_COUNT_TERMS, **terms}
    partition_sums = _count_concordant_pairs(
        partitioned_df,
        [*group_by, "score_range"],
        "probability",
        terms,
        _TIED_PAIRS_EXPR,
    )
    partition_counts = partition_sums.selectExpr("*", "n_up AS up", "n_down AS down")
    return _add_roc_auc(
        _count_concordant_pairs(
            partition_counts, group_by, "score_range", {n: n for n in terms}, "pairs"
        )
    )


def _sums(terms: Mapping[str, str]) -> dict[str, str]:
    return {name: f"sum({term})" for name, term in terms.items()}


def _count_concordant_pairs(
    counts: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    terms: Mapping[str, str],
    within_pairs_expr: str,
) -> DataFrame:
    """Sum the terms and count concordant pairs over ordered buckets of label counts.

    Each bucket contributes ``within_pairs_expr``, plus a pair for each of its UP rows with each
    DOWN row in a preceding bucket.
    """
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    preceding_down = f"sum(down) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - down"
    cumulative_df = with_columns(counts, {"down_below": f"double({preceding_down})"})
    sums = _sums({**terms, "pairs": f"{within_pairs_expr} + up * down_below"})
    return cumulative_df.groupBy(*group_by).agg(*named(sums))


def _add_roc_auc(sums: DataFrame) -> DataFrame:
    return with_columns(sums, {"roc_auc": ratio("pairs", _TOTAL_PAIRS_EXPR)}).drop(
        "pairs"
    )


def roc_auc(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group; null if the group contains only one class."""
    return with_columns(
        sum_by_group_with_auc(scores, group_by, {}),
        {"roc_auc": round_metric("roc_auc")},
    )


def binned_roc_auc(
    scores: DataFrame, group_by: Sequence[str], bins: int = 4096
) -> DataFrame:
    """Approximate the ROC AUC using equal-width probability bins, and report its ``max_error``.

    Only histograms are shuffled. Pairs within a bin count as ties, which adds an error of at most
    0.5 per pair, and only if the bin contains distinct probabilities.
    """
    bin_aggregates = {
        "up": "sum(label)",
        "down": "sum(1 - label)",
        "is_mixed": "min(probability) < max(probability)",
    }
    binned = scores.groupBy(*group_by, *named({"bin": f"floor(probability * {bins})"}))
    terms = {**_LABEL_COUNT_TERMS, "max_error": f"if(is_mixed, {_TIED_PAIRS_EXPR}, 0)"}
    sums = _count_concordant_pairs(
        binned.agg(*named(bin_aggregates)), group_by, "bin", terms, _TIED_PAIRS_EXPR
    )
    return with_columns(
        _add_roc_auc(sums), {"max_error": ratio("max_error", _TOTAL_PAIRS_EXPR)}
    )


def classification_metrics(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute accuracy and UP-class precision, recall and F1, predicting UP above 0.5."""
    metric_exprs = {"n_rows": "n_up + n_down", **_build_classification_exprs()}
    return sum_by_group(scores, group_by, CONFUSION_TERMS).selectExpr(
        *group_by, *aliased(metric_exprs)
    )


def confidence_threshold(
    scores: DataFrame,
    group_by: Sequence[str],
    min_precision: float = MIN_PRECISION,
    min_calls: int = MIN_CONFIDENT_CALLS,
) -> DataFrame:
    """Return each group's threshold, a fallback flag, and the prediction counts at or above it."""
    threshold_expr = _build_threshold_expr(min_precision, min_calls)
    thresholds = sum_by_group(scores, group_by, _THRESHOLD_COUNT_TERMS).selectExpr(
        *group_by, f"{threshold_expr} AS choice"
    )
    return thresholds.select(*group_by, "choice.*")


def holdout_metrics(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute all metrics recorded for a fitted model in a single pass over its scores."""
    threshold_expr = _build_threshold_expr(MIN_PRECISION, MIN_CONFIDENT_CALLS)
    metric_exprs = {
        **_build_classification_exprs(),
        "roc_auc": round_metric("roc_auc"),
        "confidence_threshold": f"({threshold_expr}).confidence_threshold",
    }
    return sum_by_group_with_auc(
        scores, group_by, CONFUSION_TERMS | _THRESHOLD_COUNT_TERMS
    ).selectExpr(*group_by, *aliased(metric_exprs))


def _build_classification_exprs() -> dict[str, str]:
    return {
        name: round_metric(f"coalesce({expr}, 0)")
        for name, expr in _CLASSIFICATION_EXPRS.items()
    }


def _build_threshold_expr(min_precision: float, min_calls: int) -> str:
    def build_result_struct(index: int, is_fallback: bool) -> str:
        return f"""named_struct('confidence_threshold', {THRESHOLDS[index]}D,
            'is_fallback', {is_fallback}, 'n_confident', calls_{index}, 'n_confident_up', hits_{index})"""

    when_clauses = " ".join(
        f"""WHEN calls_{index} >= {min_calls}
            AND {ratio(f"hits_{index}", f"calls_{index}")} >= {min_precision}D
            THEN {build_result_struct(index, is_fallback=False)}"""
        for index in reversed(range(len(THRESHOLDS)))
    )
    return f"CASE {when_clauses} ELSE {build_result_struct(0, is_fallback=True)} END"
