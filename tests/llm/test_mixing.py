import random

import numpy as np
import pytest

from market_signals.llm import joins, mixing
from market_signals.llm.mixing import fit_rates, compute_mixing_rates, resample
from market_signals.llm.queries import LANGUAGE_WEIGHTS, language_mix, read_table
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir, table

LABEL_SCHEMA = "doc_id BIGINT, domain STRING"
EQUAL_WEIGHTS = {"code": 1, "news": 1}


def make_domain_text(domain, n_words, seed=0):
    return " ".join(
        random.Random(seed).choices([f"{domain}{n}" for n in range(9)], k=n_words)
    )


def fit_sampling_rates(spark, token_counts, shares, weights, max_rate=None):
    rows = zip(range(len(token_counts)), token_counts.tolist(), shares.tolist())
    posteriors_df = table(spark, "n INT, n_tokens BIGINT, shares ARRAY<DOUBLE>", rows)
    fit = fit_rates(posteriors_df.coalesce(1), weights, 1.0, max_rate)
    rates = np.array(
        [rate for _, rate in collect_sorted_rows(posteriors_df.select("n", fit.rate))]
    )
    residuals = (rates * token_counts) @ shares / token_counts.sum() - np.divide(
        weights, sum(weights)
    )
    assert fit.error == pytest.approx(np.abs(residuals).max(), abs=1e-6)
    return rates


def reference_gradient_descent(token_counts, shares, weights, max_rate):
    """Fit rates by projected gradient descent without momentum, running well past convergence."""
    rates = np.ones(len(token_counts))
    domain_tokens = token_counts @ shares
    for _ in range(20_000):
        errors = (
            (rates * token_counts) @ shares - np.multiply(weights, token_counts.sum())
        ) / domain_tokens
        rates = np.clip(rates - shares @ errors, 0, max_rate)
    return rates


@pytest.mark.parametrize(
    ("weights", "max_rate"), [([0.428, 0.367, 0.205], None), ([0.1, 0.8, 0.1], 3.0)]
)
def test_overlapping_domains_match_reference_gradient_descent(spark, weights, max_rate):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 500, 400)
    shares = rng.dirichlet([12, 6, 6], 400)
    expected = reference_gradient_descent(token_counts, shares, weights, max_rate)
    rates = fit_sampling_rates(spark, token_counts, shares, weights, max_rate)
    mix, expected_mix = (
        (r * token_counts) @ shares / token_counts.sum() for r in (rates, expected)
    )
    assert mix == pytest.approx(expected_mix if max_rate else weights, abs=1e-3)
    assert np.abs(rates - expected).mean() < 0.05


def test_soft_memberships_reach_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 500, 400)
    shares = rng.dirichlet([0.4, 0.1, 0.1], 400)
    rates = fit_sampling_rates(spark, token_counts, shares, [0.2, 0.5, 0.3])
    assert (rates * token_counts) @ shares / token_counts.sum() == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-3
    )
    assert rates.min() == 0 and len(set(rates)) > 100


def test_infeasible_target_is_approximated_and_logged(spark, caplog):
    rates = fit_sampling_rates(
        spark, np.array([90, 10]), np.eye(2), [1, 1], max_rate=2.0
    )
    assert rates == pytest.approx([50 / 90, 2.0])
    assert "closest mix" in caplog.text


def test_handles_edge_case_rows_and_mixed_domain_document(spark):
    rows = [
        (1, make_domain_text("code", 300)),
        (2, make_domain_text("news", 300)),
        (3, make_domain_text("news", 90_000)),
    ]
    rows += [
        (4, "code1\tnews1\n"),
        (5, None),
        (6, " \n"),
        (None, "code1"),
        (8, "unheard"),
    ]
    rows += [(7, make_domain_text("code", 15_000))] * 2
    labels = [
        (1, "code"),
        (1, "code"),
        (2, "news"),
        (2, "news"),
        (3, None),
        (4, "x"),
        (99, "art"),
    ]
    input_df = with_clashing_columns(make_documents(spark, rows))
    rates_df = compute_mixing_rates(
        input_df,
        table(spark, LABEL_SCHEMA, labels),
        EQUAL_WEIGHTS | {"art": 5},
        budget=2.0,
    )
    rows_by_id = {row.doc_id: row for row in rates_df.collect()}
    assert [rows_by_id[n].n_tokens for n in sorted(rows_by_id)] == [
        300,
        300,
        90_000,
        2,
        0,
        0,
        30_000,
        1,
    ]
    assert (
        rows_by_id[4].posteriors
        == rows_by_id[8].posteriors
        == {"code": 0.5, "news": 0.5}
    )
    assert [rows_by_id[n].domain for n in (3, 4, 7)] == ["news", "code", "code"]
    assert [rows_by_id[n].rate for n in (3, 5, 6, 7)] == pytest.approx(
        [4 / 3, 0, 0, 4], abs=0.03
    )
    assert all(abs(row.n_copies - row.rate) < 1 for row in rows_by_id.values())
    resampled_df = resample(input_df, rates_df)
    assert resampled_df.columns == input_df.columns
    expected = [
        row for row in rows if row[0] for _ in range(rows_by_id[row[0]].n_copies)
    ]
    assert collect_sorted_rows(resampled_df.select("doc_id", "text")) == sorted(
        expected
    )


@pytest.mark.parametrize("alike", [None, "group"])
def test_resample_honors_copy_counts_despite_wrong_estimates(spark, either_join, alike):
    rows = [(n, f"text {n}", ["a", "b", None][n % 3]) for n in range(30)]
    rows += [
        (7, "text 7", "b"),
        (7, None, "other"),
        (50, "no rate", "a"),
        (None, "no id", "a"),
    ]
    input_df = with_clashing_columns(
        table(spark, "doc_id INT, text STRING, group STRING", rows)
    )
    copy_counts = {n: n % 4 for n in [*range(30), 99]}
    rate_rows = [(n, float(count), count) for n, count in copy_counts.items()]
    resampled_df = resample(
        input_df,
        table(spark, "doc_id LONG, rate DOUBLE, n_copies LONG", rate_rows),
        alike,
    )
    assert resampled_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(resampled_df) == [
        row
        for row in collect_sorted_rows(input_df)
        for _ in range(copy_counts.get(row[0], 0))
    ]
    assert_native_plan(resampled_df)


def test_resample_uses_small_lookup_table_on_sample_corpus(spark, monkeypatch):
    data_dir = get_sample_tables_dir("sf0.01")
    lookup_sizes = []

    def spy_annotated(df, lookup_df):
        lookup_sizes.append(lookup_df.count())
        return joins.annotated(df, lookup_df)

    monkeypatch.setattr(mixing, "annotated", spy_annotated)
    corpus_df = read_table(spark, data_dir, "documents")
    rates_df = language_mix(spark, data_dir)
    copy_counts_df = (
        resample(corpus_df, rates_df, alike="lang").groupBy("doc_id").count()
    )
    assert collect_sorted_rows(copy_counts_df) == collect_sorted_rows(
        rates_df.filter("n_copies > 0").select("doc_id", "n_copies")
    )
    assert lookup_sizes[0] < 0.03 * corpus_df.count()


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    empty_labels_df = table(spark, LABEL_SCHEMA, [])
    rates_df = compute_mixing_rates(
        make_documents(spark, [(1, "a b"), (2, "")]), empty_labels_df, EQUAL_WEIGHTS
    )
    assert collect_sorted_rows(rates_df) == [
        (1, 2, None, [], 1.0, 1, 0.0),
        (2, 0, None, [], 0.0, 0, 0.0),
    ]
    assert (
        collect_sorted_rows(
            compute_mixing_rates(
                make_documents(spark, []), empty_labels_df, EQUAL_WEIGHTS
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        compute_mixing_rates(
            make_documents(spark, []), empty_labels_df, {"code": 2, "news": -1}
        )


def test_sample_corpus_reaches_target_shares_by_true_language(spark):
    languages = dict(load_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    labels = dict(load_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    rates_df = language_mix(spark, get_sample_tables_dir("sf0.01"))
    rows = rates_df.collect()
    held_out_correct = [
        row.domain == languages[row.doc_id] for row in rows if row.doc_id not in labels
    ]
    assert len(rows) == len(languages) and np.mean(held_out_correct) > 0.95
    total_tokens = sum(row.n_tokens for row in rows)
    for language, weight in LANGUAGE_WEIGHTS.items():
        sampled_tokens = sum(
            row.rate * row.n_tokens for row in rows if languages[row.doc_id] == language
        )
        assert sampled_tokens / total_tokens == pytest.approx(weight, abs=0.01)
    assert_native_plan(rates_df)
