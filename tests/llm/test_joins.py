import pytest
from pyspark.sql import functions as F

from market_signals.llm import joins
from tests.llm.support import assert_native_plan, with_clashing_columns
from tests.support import collect_sorted_rows, table


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def every_join(request, monkeypatch):
    """Run a test once per join strategy: broadcast, Bloom-filtered, and plain shuffle."""
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "FILTERED_IDS", -1)


@pytest.fixture
def corpus(spark):
    """Return documents with duplicate and null ids, and a narrower join key type than the other side."""
    rows = [(n, f"text {n}") for n in range(40)] + [
        (3, None),
        (4, "text 4"),
        (None, "no id"),
    ]
    return table(spark, "doc_id INT, text STRING", rows)


@pytest.mark.parametrize("ids", [[], [3, 3, 7, 99, None]])
def test_anti_join_drops_listed_ids_and_preserves_columns(
    spark, corpus, every_join, ids
):
    input_df = with_clashing_columns(corpus).withColumn("bloom_hash", F.lit(1))
    result_df = joins.without(
        input_df, table(spark, "doc_id BIGINT", [(n,) for n in ids])
    )
    assert result_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(result_df) == [
        row for row in collect_sorted_rows(input_df) if row[0] not in (*ids, None)
    ]
    assert_native_plan(result_df)


def test_inner_join_returns_all_matching_rows(spark, corpus, every_join):
    notes_df = table(
        spark, "doc_id BIGINT, note STRING", [(3, "a"), (7, "b"), (7, "c"), (99, "d")]
    )
    joined_df = joins.join_document_attributes(corpus, notes_df).selectExpr(
        "doc_id", "note", "ifnull(text, '')"
    )
    assert collect_sorted_rows(joined_df) == [
        (3, "a", ""),
        (3, "a", "text 3"),
        (7, "b", "text 7"),
        (7, "c", "text 7"),
    ]


def test_left_join_keeps_unmatched_rows(spark, corpus, every_join):
    notes = {3: "a", 7: "b", 99: "d"}
    joined_df = joins.annotated(
        corpus, table(spark, "doc_id BIGINT, note STRING", notes.items())
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, notes.get(row[0])) for row in collect_sorted_rows(corpus)
    ]
