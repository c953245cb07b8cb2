import hashlib
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from market_signals.llm.bloom import BloomFilter
from market_signals.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from market_signals.llm.queries import exact_duplicate_groups
from market_signals.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir

LONG = "Long é " * 200_000
ROWS = [
    (1, "Café"),
    (5, "cAFé"),
    (3, "CAFÉ"),
    (2, None),
    (4, ""),
    (None, "café"),
    (6, "twice"),
]
ROWS += [(6, "twice"), (7, LONG), (8, LONG + "."), (9, "café ")]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_duplicate_groups_handle_edge_cases(spark):
    result = exact_duplicates(with_clashing_columns(make_documents(spark, ROWS)))
    assert collect_sorted_rows(result) == [
        (1, 5, 2, False, digest("café")),
        (2, 4, 2, False, digest("")),
        (3, 3, 1, True, digest("cafÉ")),
        (4, 4, 2, True, digest("")),
        (5, 5, 2, True, digest("café")),
        (6, 6, 2, True, digest("twice")),
        (6, 6, 2, True, digest("twice")),
        (7, 7, 1, True, digest(LONG.lower())),
        (8, 8, 1, True, digest(LONG.lower() + ".")),
        (9, 9, 1, True, digest("café ")),
    ]


def test_random_short_texts_match_pairwise_comparison(spark):
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices("aAéÉ ", k=rng.randrange(6)))) for n in range(500)]
    expected = []
    for doc_id, text in rows:
        normalized = text.encode().lower()
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if other_text.encode().lower() == normalized
        ]
        group_fields = max(matching_ids), len(matching_ids), doc_id == max(matching_ids)
        expected.append((doc_id, *group_fields, digest(normalized.decode())))
    assert (
        collect_sorted_rows(exact_duplicates(make_documents(spark, rows))) == expected
    )
    expected_deduplicated = [
        row for row, expected_row in zip(rows, expected) if expected_row[3]
    ]
    assert (
        collect_sorted_rows(drop_exact_duplicates(make_documents(spark, rows)))
        == expected_deduplicated
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    corpus = with_clashing_columns(make_documents(spark, ROWS))
    deduplicated = drop_exact_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        corpus.filter("doc_id > 2").distinct()
    )


def test_drop_duplicates_shuffles_once_and_breaks_ties_deterministically(spark):
    rows = [(1, "same"), (2, "SAME"), (2, "Same"), (2, "samE")]
    tags = F.expr("map('first', left(text, 1))")
    forward_result, reversed_result = (
        drop_exact_duplicates(
            make_documents(spark, ordered_rows).withColumn("tags", tags)
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert get_executed_plan(forward_result).count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in get_executed_plan(forward_result)
    [retained_row] = forward_result.collect()
    assert retained_row.doc_id == 2 and [retained_row] == reversed_result.collect()


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).count() == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("if(id < 3000, id DIV 3, id) AS value")
    probed = BloomFilter.of_repeats(df, F.col("value")).probe(df, F.col("value"))
    assert probed.filter("value < 1000 AND NOT maybe").count() == 0
    assert probed.filter("value >= 3000 AND maybe").count() < 170


def test_saturated_bloom_filter_and_hot_key_do_not_affect_results(spark):
    corpus = spark.range(6_000).selectExpr(
        "id doc_id", "string(if(id % 3 = 0, 0, id % 5000)) text"
    )
    result = collect_sorted_rows(exact_duplicates(corpus, max_blocks=1))
    assert result == collect_sorted_rows(exact_duplicates(corpus))
    assert result[0][:4] == (0, 5_997, 2_001, False)


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = get_sample_tables_dir("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    result = exact_duplicate_groups(spark, data_dir)
    assert collect_sorted_rows(result) == sorted(
        connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )
    assert_native_plan(result)
