import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from market_signals.llm.decontamination import tokenize_words
from market_signals.llm.queries import LANGUAGE_WEIGHTS, read_table
from market_signals.session import materialize
from tests.llm.support import random_text, load_sample_rows, with_clashing_columns
from tests.llm.test_simhash import reference_connected_components, reference_simhash
from tests.support import collect_sorted_rows, get_sample_tables_dir, table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
parametrize_stages = pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)


@pytest.fixture
def folder(tmp_path):
    """Return a directory with the sample corpus plus a synthetic near-duplicate of its longest high-quality document."""
    sample_dir = get_sample_tables_dir("sf0.01")
    corpus, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_rows = (
        corpus.join(labels, "doc_id").filter(pc.field("quality") == 1).to_pylist()
    )
    longest = max(high_quality_rows, key=lambda row: row["n_chars"])
    near_duplicate = {**longest, "doc_id": 10_000, "text": f"{longest['text']} End."}
    extra_rows = pa.Table.from_pylist([near_duplicate], corpus.schema)
    pq.write_table(
        pa.concat_tables([corpus, extra_rows]), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    return str(tmp_path)


def test_each_stage_processes_full_output_of_previous_stage(spark, folder, monkeypatch):
    stage_outputs = []

    def spy_materialize(df, purpose):
        materialized_df = materialize(df, purpose)
        stage_outputs.append(collect_sorted_rows(materialized_df))
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    result_df = corpus_pipeline.run(spark, folder)
    high_quality, exact_deduped, near_deduped, decontaminated, resampled = stage_outputs
    assert result_df.schema == read_table(spark, folder, "documents").schema

    labels = load_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    kept_ids = {r[0] for r in high_quality}
    assert sum(
        (doc_id in kept_ids) != quality for doc_id, quality in labels
    ) <= 0.01 * len(labels)
    assert exact_deduped == sorted(
        {row[1].encode().lower(): row for row in high_quality}.values()
    )
    roots = reference_connected_components(
        {row[0]: reference_simhash(row[1]) for row in exact_deduped}
    )
    assert near_deduped == [row for row in exact_deduped if roots[row[0]] == row[0]]
    benchmark_texts = [
        " ".join(tokenize_words(t))
        for (t,) in load_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    normalized_texts = {row: " ".join(tokenize_words(row[1])) for row in near_deduped}
    assert decontaminated == [
        row
        for row, text in normalized_texts.items()
        if not any(item in text for item in benchmark_texts)
    ]
    assert len(high_quality) > len(exact_deduped) > len(near_deduped) > len(
        decontaminated
    ) and set(resampled) < set(decontaminated)

    token_counts = Counter()
    for _, text, lang, *_ in resampled:
        token_counts[lang] += len(text.split())
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.05)


@parametrize_stages
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, name, stage):
    rows = [
        (1001, None),
        (1002, ""),
        (None, "no id"),
        (1003, random_text(1, 60_000), "en"),
    ]
    rows += [(1004, random_text(2, 30), None, "a", None)] * 2
    input_df = with_clashing_columns(table(spark, SCHEMA, rows))
    result_df = stage(spark, input_df, get_sample_tables_dir("sf0.001"))
    expected_ids = {
        "quality_classifier": [1003, 1004, 1004],
        "exact_dedup": [1002, 1003, 1004],
        "simhash_near_dedup": [1001, 1003, 1004, 1004],
        "decontamination": [1001, 1002, 1003, 1004, 1004],
        "mixing": [1003, 1004, 1004],
    }
    rows_by_id = {row[0]: row for row in collect_sorted_rows(input_df)}
    assert result_df.columns == input_df.columns
    assert collect_sorted_rows(result_df) == [
        rows_by_id[doc_id] for doc_id in expected_ids[name]
    ]


@parametrize_stages
def test_stage_handles_empty_input(spark, name, stage):
    empty_df = table(spark, SCHEMA, [])
    result_df = stage(spark, empty_df, get_sample_tables_dir("sf0.001"))
    assert (result_df.columns, result_df.count()) == (empty_df.columns, 0), name
