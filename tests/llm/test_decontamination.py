import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from market_signals.llm.decontamination import (
    SeedIndex,
    find_benchmark_matches,
    flag_contamination,
    drop_contaminated,
    greedy_string_tiling,
    tokenize_words,
)
from market_signals.llm.queries import contaminated_documents
from tests.llm.support import (
    make_documents,
    random_text,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir, table

ITEM_WORDS = [f"w{n}" for n in range(20)]


def make_benchmark(spark, rows):
    return table(spark, "item_id BIGINT, text STRING", rows)


def brute_force_tiling(item, text, min_tile):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = 0
                while (
                    i + length < len(item)
                    and j + length < len(text)
                    and item[i + length] == text[j + length]
                ):
                    length += 1
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_tile:
            return tiles
        item[i : i + length], text[j : j + length] = [0] * length, [1] * length
        tiles.append(longest_match)


@settings(deadline=None, max_examples=300)
@given(st.text("ab", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_tile):
    expected = brute_force_tiling(item, text, min_tile)
    assert greedy_string_tiling(list(item), list(text), min_tile) == expected
    assert SeedIndex(list(text), min_tile).tiles(list(item)) == expected


def test_tiles_do_not_span_words_missing_from_item():
    text = [*ITEM_WORDS[:4], "and", "then", *ITEM_WORDS[4:8]]
    assert SeedIndex(text, 4).tiles(ITEM_WORDS) == [(0, 0, 4), (4, 6, 4)]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, " ".join(f"q{n}{word}" for word in ITEM_WORDS)) for n in range(1_000)]
    corpus = make_documents(spark, [(1, "\n".join(text for _, text in items))])
    result = find_benchmark_matches(corpus, make_benchmark(spark, items)).selectExpr(
        "item_id", "inline(tiles)"
    )
    assert collect_sorted_rows(result) == [
        (n, 0, n * len(ITEM_WORDS), len(ITEM_WORDS)) for n, _ in items
    ]


def test_handles_reordered_passages_and_edge_cases(spark, either_join):
    reordered = ", and so ".join(
        " ".join(ITEM_WORDS[start : start + 5]) for start in (15, 5, 0, 10)
    ).upper()
    rows = [
        (1, reordered),
        (2, " ".join(ITEM_WORDS[:10])),
        (3, " ".join(ITEM_WORDS[:9] * 3)),
        (4, None),
    ]
    rows += [(5, " ".join(reversed(ITEM_WORDS))), (6, ""), (None, " ".join(ITEM_WORDS))]
    rows += [(7, f"{random_text(1, 100_000)} {' '.join(ITEM_WORDS)}")] * 2
    items = make_benchmark(
        spark,
        [
            (9, " ".join(ITEM_WORDS)),
            (8, "-".join(ITEM_WORDS)),
            (None, None),
            (1, "w1 w2"),
        ],
    )
    corpus = with_clashing_columns(make_documents(spark, rows))
    assert collect_sorted_rows(
        flag_contamination(corpus, with_clashing_columns(items))
    ) == [
        (1, True, 8, 1.0, 4),
        (2, True, 8, 0.5, 1),
        *((n, False, None, None, None) for n in (3, 4, 5, 6)),
        *[(7, True, 8, 1.0, 1)] * 2,
    ]
    assert collect_sorted_rows(drop_contaminated(corpus, items)) == collect_sorted_rows(
        corpus.filter("doc_id IN (3,4,5,6)")
    )


def test_detects_items_embedded_in_cjk_text(spark):
    items = make_benchmark(
        spark,
        [(1, "世界上最高的山峰是哪一座？"), (2, "日本でいちばん長い川はどれですか")],
    )
    rows = [
        (1, "请问世界上最高的山峰是哪一座呢"),
        (2, "問1日本でいちばん長い川はどれですかね"),
        (3, "世界上的山很高"),
    ]
    result = flag_contamination(make_documents(spark, rows), items).select(
        "item_id", "coverage"
    )
    assert collect_sorted_rows(result) == [(1, 1.0), (2, 1.0), (None, None)]


def test_finds_all_matches_when_items_share_a_template(spark):
    template = "choose the best answer to this question"
    items = [(n, f"{template} {random_text(n, 4 + n % 9)}") for n in range(30)]
    rows = [(n, " ".join(items[n][1].split()[: 7 + n % 4])) for n in range(30)]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = brute_force_tiling(tokenize_words(item), tokenize_words(text), 4)
            if (
                coverage := sum(tile[2] for tile in tiles) / len(tokenize_words(item))
            ) >= 0.5:
                expected.append((doc_id, item_id, coverage))
    result = find_benchmark_matches(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert collect_sorted_rows(result.drop("tiles")) == expected


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, " ".join(ITEM_WORDS))]), ([(1, "a b c d")], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert (
        collect_sorted_rows(
            drop_contaminated(make_documents(spark, rows), make_benchmark(spark, items))
        )
        == rows
    )


def test_sample_corpus_flags_match_substring_search(spark):
    items = [
        " ".join(tokenize_words(text))
        for (text,) in load_sample_rows("benchmark", "text")
    ]
    expected = [
        (doc_id, any(item in " ".join(tokenize_words(text)) for item in items))
        for doc_id, text in load_sample_rows("documents", "doc_id", "text")
    ]
    result = contaminated_documents(spark, get_sample_tables_dir("sf0.001"))
    assert collect_sorted_rows(result.select("doc_id", "contaminated")) == sorted(
        expected
    )
    assert any(flagged for _, flagged in expected)
