"""Compare token counts with the reference tokenizer libraries. Edge-case and malformed texts are synthetic."""

import json
import os
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from market_signals.llm import token_counts
from market_signals.llm.queries import TOKENIZER_FILE, document_tokens
from market_signals.llm.token_counts import (
    SentencePieceSplitter,
    TokenCounter,
    Vocabulary,
    count_tokens,
)
from tests.llm.support import (
    make_documents,
    get_executed_plan,
    random_text,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\r\n",
    "\t",
    "\0",
    "▁",
    "the",
    "ing",
    "É",
    "'s",
    "12",
    ");",
    "株価",
]
FRAGMENTS += [
    "🚀",
    "ﬁ",
    "́",
    "<s>",
    "<unk>",
    "<0x41>",
    "</w>",
    "<|endoftext|>",
    "<|EndOfText|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=14
).map("".join)


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def counter(name):
    return TokenCounter(Vocabulary.prove(name))


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_counts_match_reference_tokenizer(name, texts):
    assert counter(name).count(texts)[0].tolist() == [
        len(library(name)(text)) for text in texts
    ]


def test_counts_are_independent_of_chunk_boundaries(monkeypatch):
    texts = ["", "a" * 40, "", "naïve 株価 🚀  end ", "x", ""]
    for chunk_bytes in (1, 2, 7):
        monkeypatch.setattr(token_counts, "_CHUNK_BYTES", chunk_bytes)
        assert list(counter(TOKENIZER_FILE).count(texts)[0]) == list(
            map(len, library(TOKENIZER_FILE)(texts))
        )


@pytest.mark.parametrize(("room", "merges_again"), [(10_000, False), (5, True)])
def test_merge_results_are_reused_while_cache_has_capacity(
    monkeypatch, room, merges_again
):
    token_counter = TokenCounter(Vocabulary.prove(TOKENIZER_FILE))
    text = random_text(1, 200)
    merge_calls = []
    original_merged_lengths = SentencePieceSplitter.merged_lengths

    def spy_merged_lengths(splitter, pre_tokens):
        merge_calls.append(pre_tokens)
        return original_merged_lengths(splitter, pre_tokens)

    monkeypatch.setattr(token_counts, "_REMEMBERED", room)
    monkeypatch.setattr(SentencePieceSplitter, "merged_lengths", spy_merged_lengths)
    assert [token_counter.count([text])[0, 0] for _ in range(2)] == [
        len(library(TOKENIZER_FILE)(text))
    ] * 2
    assert merge_calls[0] and merge_calls[1] == (merge_calls[0] if merges_again else [])


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = {"type": "BPE", "vocab": token_ids, "merges": ["b c", "a b", "ab c"]}
    tokenizer_config = {"model": model, "pre_tokenizer": {"type": "WhitespaceSplit"}}
    (tmp_path / "tiny.json").write_text(json.dumps(tokenizer_config))
    vocabulary = Vocabulary.prove("tiny.json", tmp_path)
    assert vocabulary.whole_tokens.to_pylist() == ["a", "ab", "b", "bc", "c"]
    assert TokenCounter(vocabulary).count(["ab abc"]).tolist() == [[3], [1]]


@parametrize_tokenizers
def test_handles_edge_case_rows(spark, name):
    rows = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (4, "one two three")]
    rows += [
        (5, random_text(1, 300_000 if name == TOKENIZER_FILE else 20_000)),
        (6, "a" * 20_000),
    ]
    corpus_df = with_clashing_columns(make_documents(spark, [*rows, (None, "no id")]))
    counts_df = count_tokens(corpus_df, Vocabulary.prove(name), limit=2)
    expected_counts = [
        (n, len((text or "").encode()), len(library(name)(text or "")))
        for n, text in rows
    ]
    assert collect_sorted_rows(counts_df.drop("n_shortcut")) == [
        (*row, row[2] > 2) for row in expected_counts
    ]


def test_handles_invalid_utf8_empty_input_and_unknown_formats(spark):
    vocabulary = Vocabulary.prove(TOKENIZER_FILE)
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    [(_, n_bytes, n_tokens, *_)] = collect_sorted_rows(
        count_tokens(invalid_utf8_df, vocabulary)
    )
    assert (n_bytes, n_tokens) == (
        3,
        len(library(TOKENIZER_FILE)("a\N{REPLACEMENT CHARACTER}b")),
    )
    assert count_tokens(make_documents(spark, []), vocabulary).count() == 0
    with pytest.raises(ValueError, match="formats"):
        Vocabulary.prove("ranks.txt")


def test_sample_corpus_is_counted_without_shuffle_and_uses_fast_path(spark):
    counts_df = document_tokens(spark, get_sample_tables_dir("sf0.01"))
    rows = collect_sorted_rows(counts_df)
    texts = sorted(load_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    assert [(r[0], r[2]) for r in rows] == [
        (n, len(library(TOKENIZER_FILE)(text))) for n, text in texts
    ]
    assert sum(row[4] for row in rows) > 0.1 * sum(row[2] for row in rows)
    assert "Exchange" not in get_executed_plan(counts_df)
