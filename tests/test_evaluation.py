"""Tests for splits, metrics and signals against hand-computed or brute-force results."""

import math
import random

import pytest

from market_signals.columns import FEATURES
from market_signals.operators import metrics, signals, splits
from tests.support import assert_close, day, collect_sorted_rows, table

SCORE_SCHEMA = "horizon STRING, probability DOUBLE, label INT"
FOLD_COLUMNS = ["fold", "train_to", "test_from", "test_to", "train_rows", "test_rows"]


def scores(spark, **groups):
    return table(
        spark,
        SCORE_SCHEMA,
        [(name, *row) for name, rows in groups.items() for row in rows],
    )


@pytest.fixture(scope="module")
def calendar(spark):
    """Return a calendar of 25 dates, the first of which has 101 rows."""
    return splits.build_calendar(
        table(spark, "date DATE", [(day(n),) for n in [*range(25), *[0] * 100]])
    )


def test_holdout_splits_by_date_count_not_row_count(calendar):
    [split] = collect_sorted_rows(
        splits.build_holdout_split(calendar).select(FOLD_COLUMNS)
    )
    assert split == (1, day(19), day(20), day(24), 120, 5)


def test_folds_expand_and_gap_shortens_only_training_window(calendar):
    assert collect_sorted_rows(
        splits.expanding_folds(calendar, 3).select(FOLD_COLUMNS)
    ) == [
        (1, day(6), day(7), day(12), 107, 6),
        (2, day(12), day(13), day(18), 113, 6),
        (3, day(18), day(19), day(24), 119, 6),
    ]
    first_fold, *_ = collect_sorted_rows(
        splits.expanding_folds(calendar, 3, gap=2).select(FOLD_COLUMNS)
    )
    assert first_fold == (1, day(4), day(7), day(12), 105, 6)
    assert splits.expanding_folds(calendar, 25).isEmpty()


def test_metrics_match_hand_computed_values(spark):
    mixed = [(0.9, 1), (0.6, 1), (0.6, 0), (0.4, 1), (0.2, 0)]
    metrics_df = metrics.holdout_metrics(
        scores(spark, mixed=mixed, falls=[(0.5, 0)]), ["horizon"]
    )
    assert collect_sorted_rows(metrics_df) == [
        ("falls", 1.0, 0.0, 0.0, 0.0, None, 0.52),
        ("mixed", 0.6, 0.6667, 0.6667, 0.6667, 0.75, 0.52),
    ]


def test_exact_auc_matches_pairwise_auc_across_range_partitions(spark):
    rng = random.Random(1)

    def sample_scores(probability_fn):
        return [(probability_fn(), rng.randrange(2)) for _ in range(300)]

    groups = {
        "spread": sample_scores(rng.random),
        "tied": sample_scores(lambda: rng.choice([0.0, 0.5, 0.5, 1.0])),
        "narrow": sample_scores(lambda: 0.5 + rng.random() * 1e-13),
    }

    def compute_pairwise_auc(rows):
        positives, negatives = (
            [p for p, label in rows if label == target] for target in (1, 0)
        )
        return (
            sum(
                (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
            )
            / len(positives)
            / len(negatives)
        )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    auc_df = metrics.sum_by_group_with_auc(scores(session, **groups), ["horizon"], {})
    expected = sorted(
        (name, compute_pairwise_auc(rows)) for name, rows in groups.items()
    )
    assert_close(
        collect_sorted_rows(auc_df.select("horizon", "roc_auc")),
        expected,
        tolerance=1e-12,
    )


def test_selects_highest_qualifying_threshold(spark):
    groups = {
        "enough": [(0.65, 1)] * 100,
        "few": [(0.65, 1)] * 99,
        "just": [(0.7, 1)] * 54 + [(0.7, 0)] * 46,
        "wrong": [(0.7, 1)] * 53 + [(0.7, 0)] * 47,
    }
    assert collect_sorted_rows(
        metrics.confidence_threshold(scores(spark, **groups), ["horizon"])
    ) == [
        ("enough", 0.64, False, 100, 100),
        ("few", 0.52, True, 99, 99),
        ("just", 0.70, False, 100, 54),
        ("wrong", 0.52, True, 100, 53),
    ]


def test_signal_is_hold_between_thresholds(spark):
    rows = [
        ("A", day(0), 0.75),
        ("B", day(0), 0.74999),
        ("C", day(0), 0.5),
        ("D", day(0), 0.25),
    ]
    latest_df = table(
        spark, "ticker STRING, date DATE, probability_target_1d DOUBLE", rows
    )
    with_hold = collect_sorted_rows(
        signals.horizon_signals(latest_df, {"target_1d": 0.75})
    )
    assert [row[2] for row in with_hold] == ["UP", "HOLD", "HOLD", "DOWN"]
    assert with_hold[1][2:8] == ("HOLD", 0.75, 0.75, "NO_MODEL", None, None)
    without_hold = collect_sorted_rows(
        signals.horizon_signals(latest_df, {}, hold=False)
    )
    assert [(row[2], row[4]) for row in without_hold] == [
        *[("UP", 0.52)] * 3,
        ("DOWN", 0.52),
    ]


def make_feature_df(spark, rows):
    """Create a feature DataFrame from (date, first feature, second feature) rows.

    The remaining features are constant.
    """
    schema = ", ".join(
        ["ticker STRING, date DATE", *(f"{name} DOUBLE" for name in FEATURES)]
    )
    return table(spark, schema, [("A", *row, *[0.1] * 25) for row in rows])
