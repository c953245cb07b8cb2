import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from market_signals.llm.deep_shallow import SuffixArray
from market_signals.llm.queries import repeated_passages
from market_signals.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    make_documents,
    random_text,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir


def brute_force_dedup(rows, length=50):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_ids.setdefault(text[start : start + length], doc_id) < doc_id:
                removed_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append((doc_id, len(text), sum(removed_mask), spans, kept_bytes))
    return sorted(results)


def collect_results(result_df):
    return sorted(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            [tuple(s) for s in row.spans],
            bytes(row.kept),
        )
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"a", b"b", b"\0", b"\xff"])),
    st.integers(1, 40),
)
def test_deep_shallow_sort_matches_builtin_sort(fragments, depth):
    data = b"".join(fragments)
    starts = np.arange(max(len(data) - depth + 1, 0))
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), starts, starts % 2, depth)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    assert [keys[i] for i in suffix_array.order] == sorted(keys)
    assert suffix_array.ranks().tolist() == [
        sorted(set(keys)).index(key) for key in keys
    ]


def test_removes_repeated_passages_of_at_least_fifty_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage})"),
        (3, f"({passage[:49]}!"),
        (4, passage * 2),
    ]
    assert collect_results(remove_repeated_passages(make_documents(spark, rows))) == [
        (1, 52, 0, [], f"<{passage}>".encode()),
        (2, 52, 50, [(1, 51)], b"()"),
        (3, 51, 50, [(0, 50)], b"!"),
        (4, 100, 100, [(0, 100)], b""),
    ]


@pytest.mark.parametrize(
    "bounds", [{}, {"crowded_runs": 2}, {"crowded_runs": 2, "fan_out": 8}]
)
def test_edge_case_rows_match_brute_force(spark, bounds):
    shared_line = random_text(1, 14)
    long_text = random_text(2, 30_000)
    rows = [
        (n, f"{random_text(n, n % 9)} {shared_line} {random_text(n + 500, n % 7)}")
        for n in range(10, 200)
    ]
    rows += [
        (-5, None),
        (-4, ""),
        (None, shared_line),
        (0, "\0" * 70),
        (1, "\0" * 55),
        (2, "ab" * 900),
    ]
    rows += [
        (3, "ba" * 40),
        (4, long_text),
        (5, f"{long_text[70_000:]}|{long_text[:99]}"),
    ]
    rows += [
        (6, random_text(3, 40)),
        (6, random_text(3, 40)),
        (6, random_text(3, 50)),
        (2**63 - 1, random_text(3, 45)),
    ]
    input_df = with_clashing_columns(make_documents(spark, rows))
    result_df = remove_repeated_passages(input_df, block_bytes=9_000, **bounds)
    assert collect_results(result_df) == brute_force_dedup(rows)


@pytest.mark.parametrize("length", [8, 13, 33])
def test_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("aé", [9, 1], k=rng.randrange(150))))
        for n in range(150)
    ]
    result_df = remove_repeated_passages(
        make_documents(spark, rows), length, crowded_runs=20
    )
    assert collect_results(result_df) == brute_force_dedup(rows, length)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "short"), (2, random_text(1, 99))]]
)
def test_removes_nothing_without_repeated_passages(spark, rows):
    assert collect_results(
        remove_repeated_passages(make_documents(spark, rows))
    ) == brute_force_dedup(rows)


def test_sample_corpus_matches_brute_force(spark):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_dedup(
            load_sample_rows("documents", "doc_id", "text", scale="sf0.01")
        )
    ]
    assert (
        collect_sorted_rows(repeated_passages(spark, get_sample_tables_dir("sf0.01")))
        == expected
    )
