import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from market_signals.llm.components import connected_components
from market_signals.llm.queries import near_duplicate_groups
from market_signals.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from tests.llm.support import (
    make_documents,
    random_text,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir, table


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=2):
    roots = {node: node for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and roots[
            a
        ] != roots[b]:
            low, high = sorted([roots[a], roots[b]])
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_dedup(rows):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in rows if doc_id is not None
    }
    roots = reference_connected_components(fingerprints)
    return sorted(
        (n, f"{fingerprints[n]:016x}", roots[n], roots[n] == n)
        for n, _ in rows
        if n in fingerprints
    )


def make_clustered_fingerprints(count):
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        if (candidate := rng.choice(fingerprints) ^ flip_mask) not in fingerprints:
            fingerprints.append(candidate)
    return fingerprints


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_search_finds_exactly_the_pairs_within_hamming_distance(budget):
    fingerprints = make_clustered_fingerprints(400)
    actual = sorted(
        map(sorted, zip(*find_close_pairs(np.array(fingerprints, np.uint64), budget)))
    )
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        [a, b]
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= budget
    ]


def test_splitting_oversized_subtries_preserves_components(spark, either_join):
    fingerprints = make_clustered_fingerprints(150)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    leaves_df = table(spark, "node BIGINT, bits BIGINT", enumerate(signed))
    expected = [
        pair
        for pair in reference_connected_components(
            dict(enumerate(fingerprints))
        ).items()
        if pair[0] != pair[1]
    ]
    assert (
        collect_sorted_rows(
            connected_components(build_similarity_edges(leaves_df, 2, max_leaves=16))
        )
        == expected
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(-20, 40), 60)
    edges_df = table(
        spark, "node BIGINT, other BIGINT", [*zip(nodes, nodes[1:]), (99, 99), (71, 70)]
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (n, -20) for n in range(-19, 40)
    ] + [(71, 70)]


def test_edge_case_rows_match_brute_force(spark, either_join):
    base_text = random_text(1, 4_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b\n"),
        (4, "One"),
        (5, "oNE\r"),
        (6, "É b"),
        (7, "é B"),
    ]
    rows += [
        (8, "a b c d"),
        (9, "a b c d"),
        (9, "a b c d"),
        (None, "One"),
        (10, "x " * 90_000),
    ]
    rows += [(20 + n, f"{base_text} {random_text(n, n)}") for n in range(8)]
    result_df = find_near_duplicates(with_clashing_columns(make_documents(spark, rows)))
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    base_text = random_text(1, 5_000)
    input_df = with_clashing_columns(
        make_documents(spark, [(3, base_text), (2, f"{base_text} end"), (9, "other")])
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        input_df.filter("doc_id != 3")
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_dedup(load_sample_rows("documents", "doc_id", "text"))
    assert (
        collect_sorted_rows(
            near_duplicate_groups(spark, get_sample_tables_dir("sf0.001"))
        )
        == expected
    )
