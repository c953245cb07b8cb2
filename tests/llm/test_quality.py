"""Tests for the quality classifier. All spam text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from market_signals.llm import quality
from market_signals.llm.quality import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    score_quality,
)
from market_signals.llm.quality_views import (
    VIEW_PENALTIES,
    extract_view_features,
    unpack_features,
)
from market_signals.llm.queries import read_table
from market_signals.session import materialize
from tests.llm.support import make_documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows, get_sample_tables_dir, table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def make_spam_text(seed, repeats=40):
    return f"{random_text(seed, 2).upper()}!!! " * repeats


def test_classifies_held_out_documents_with_calibrated_scores(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(corpus_df, labels_df.where("doc_id % 2 = 0"))
    held_out = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    is_positive = held_out.quality == 1
    assert scores_df.count() == corpus_df.count()
    assert (
        held_out.kept[is_positive].mean() > 0.98
        and held_out.kept[~is_positive].mean() < 0.1
    )
    # The sample's metadata has no quality signal, so that view can only match the base rate.
    for score_col, max_brier_ratio in {
        "content_score": 0.1,
        "metadata_score": 1.03,
        "score": 0.1,
    }.items():
        assert (
            np.mean((held_out[score_col] - is_positive) ** 2)
            < max_brier_ratio * is_positive.var()
        )
        assert held_out[score_col].mean() == pytest.approx(is_positive.mean(), abs=0.05)


def make_crawl(spark):
    """Build synthetic pages and labels, where even ids are high quality and odd ids are low quality.

    Each class has its own host, except that host is null for ids of 400 and above. Only plain
    prose and uppercase spam are labeled. Unlabeled pages also include high-quality uppercase
    tables and low-quality strings of single letters, both of which resemble the opposite class.
    """

    def make_text(n):
        if n < 60 or n % 4 < 2:
            return make_spam_text(n) if n % 2 else random_text(n, 80)
        return (
            " ".join(random_text(n, 70))
            if n % 2
            else f"{random_text(n, 3).upper()} | 1234 |\n" * 30
        )

    rows = [
        (n, make_text(n), ["journal", "farm"][n % 2] if n < 400 else None)
        for n in range(480)
    ]
    labels_df = table(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(60)])
    return table(spark, "doc_id BIGINT, text STRING, host STRING", rows), labels_df


HOST_COTRAINING = CoTrainingConfig(
    iterations=2, picks=30, confidence=0.9, metadata=("host",)
)


def test_content_and_metadata_views_are_independent(spark):
    rows = [
        (1, "a text", "x", 5),
        (2, "a text", "y", 5000),
        (3, "ANOTHER\n\none!", "x", 5),
    ]
    input_df = table(
        spark, "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT", rows
    )
    baseline, same_text, same_metadata = sorted(
        extract_view_features(input_df).collect()
    )
    assert baseline.content == same_text.content != same_metadata.content
    assert baseline.metadata == same_metadata.metadata != same_text.metadata


def test_unlabeled_text_types_are_learned_only_from_pseudo_labels(spark, monkeypatch):
    def compute_accuracy():
        null_host_rows = (
            score_quality(*make_crawl(spark), HOST_COTRAINING)
            .where("doc_id >= 400")
            .collect()
        )
        return np.mean([row.kept != row.doc_id % 2 for row in null_host_rows])

    assert compute_accuracy() == 1
    monkeypatch.setattr(quality, "_PSEUDO_LABEL_WEIGHT", 0.0)
    assert compute_accuracy() < 0.8


def test_co_training_matches_in_memory_reference(spark):
    pages_df, labels_df = make_crawl(spark)
    views_df = materialize(
        extract_view_features(pages_df, HOST_COTRAINING.metadata), "views"
    )
    features = (
        views_df.selectExpr("*", "xxhash64(doc_id) AS lot").toArrow().sort_by("doc_id")
    )

    def build_examples(assignments):
        labels, ids, teachers = map(list, zip(*sorted(assignments)))
        return (
            features.take(ids)
            .append_column("label", [labels])
            .append_column("teacher", [teachers])
        )

    batches, unlabeled_ids = [
        build_examples((1.0 - n % 2, n, "") for n in range(60))
    ], set(range(60, 480))
    for _ in range(HOST_COTRAINING.iterations):
        pseudo_labels = []
        for view in VIEW_PENALTIES:
            scaling, _ = quality._fit_platt_scaling(batches[0], view)
            view_model = quality._fit_view(pa.concat_tables(batches), view).scaled(
                scaling
            )
            log_odds = view_model.log_odds(unpack_features(features, view)).round(6)
            for label, confidence in ((0.0, -log_odds), (1.0, log_odds)):
                confident_ids = [n for n in unlabeled_ids if confidence[n] >= np.log(9)]
                confident_ids.sort(
                    key=lambda n: (-confidence[n], features["lot"][n].as_py())
                )
                pseudo_labels += [
                    (label, n, view) for n in confident_ids[: HOST_COTRAINING.picks]
                ]
        batches.append(build_examples(pseudo_labels))
        unlabeled_ids -= {n for _, n, _ in pseudo_labels}
    model = co_train(views_df, labels_df, HOST_COTRAINING)
    expected = quality._fit_calibrated_model(pa.concat_tables(batches))
    assert model.n_pseudo_labels == {"content": 120, "metadata": 120}
    np.testing.assert_allclose(
        model.probabilities(features), expected.probabilities(features), atol=1e-9
    )


def test_handles_edge_case_rows_and_labels(spark):
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    texts = [
        make_spam_text(n, 5 + n * 9) if n % 2 else random_text(n, 20 + n * 9)
        for n in range(60)
    ]
    rows = [(n, text, "en", "a") for n, text in enumerate(texts)]
    rows += [
        (70, None),
        (71, " \n", None, None, -5),
        (None, random_text(1, 50)),
        (73, make_spam_text(3, 50_000)),
    ]
    rows += [(74, random_text(2, 100_000))] * 2
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (1, 1),
        (40, None),
        (42, 7),
        (None, 0),
    ]
    input_df = with_clashing_columns(table(spark, schema, rows))
    filtered_df = drop_low_quality(
        input_df, table(spark, LABEL_SCHEMA, labels), CoTrainingConfig(iterations=1)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        input_df.where("doc_id % 2 = 0 AND doc_id != 70")
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_rejects_only_blank_texts_when_a_class_is_missing(spark, labels):
    corpus_df = make_documents(spark, [(1, "text"), (2, "")])
    scores_df = score_quality(corpus_df, table(spark, LABEL_SCHEMA, labels))
    assert collect_sorted_rows(scores_df) == [
        (1, 1.0, 1.0, 1.0, True),
        (2, 0.0, 0.0, 0.0, False),
    ]


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_sorted_rows(
            score_quality(
                make_documents(spark, []), table(spark, LABEL_SCHEMA, [(1, 1)])
            )
        )
        == []
    )
