import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from market_signals.llm import hard_negatives as mining_module
from market_signals.llm.four_russians import BitPlanes, SubsetSumTables
from market_signals.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import get_executed_plan, with_clashing_columns
from tests.support import collect_sorted_rows, table

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def reference_triples(rows, is_anchor, config=MiningConfig()):
    """Mine triples by brute force: rank all rows by inner product per anchor and take the top eligible ones."""
    ids, embeddings, labels = zip(*rows)
    vectors = np.floor(config.scale * np.array(embeddings, float)).astype(int)
    triples = []
    for anchor, vector, label in zip(ids, vectors, labels):
        if not is_anchor(anchor):
            continue
        ranked = sorted(zip((-vectors @ vector).tolist(), ids, labels))
        positives = [
            (n, -cost)
            for cost, n, other_label in ranked
            if other_label == label and n != anchor
        ]
        negatives = [
            (n, -cost) for cost, n, other_label in ranked if other_label != label
        ]
        for positive, positive_score in positives[: config.positives]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            in_band = [
                (n, score) for n, score in negatives if low <= 100 * score <= high
            ]
            for rank, (negative, score) in enumerate(in_band[: config.negatives], 1):
                triples.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sorted(triples)


@settings(deadline=None)
@given(
    st.integers(1, 70),
    st.integers(0, 24),
    st.sampled_from([-1, -0.5, 0, 1]),
    st.integers(0),
)
def test_lookup_tables_compute_exact_inner_products(
    dimensions, bits, offset_factor, seed
):
    low = int(offset_factor * 2**bits)
    bit_planes = BitPlanes(dimensions, low, low + 2**bits - 1)
    vectors = np.random.default_rng(seed).integers(
        low, bit_planes.high + 1, (9, dimensions)
    )
    vectors[0], vectors[1] = low, bit_planes.high
    packed = bit_planes.pack(vectors)
    assert np.array_equal(bit_planes.unpack(packed), vectors)
    assert np.array_equal(
        SubsetSumTables(vectors[:4], bit_planes).scores(packed), vectors @ vectors[:4].T
    )


@pytest.mark.parametrize("cell_bytes", [None, 3_000])
def test_matches_brute_force_with_ties_and_skewed_labels_and_vectors(
    spark, monkeypatch, cell_bytes
):
    if cell_bytes:
        monkeypatch.setattr(mining_module, "BLOCK_BYTES", cell_bytes)
        monkeypatch.setattr(mining_module, "SHARD_BYTES", 4 * cell_bytes)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-3, 4, (2000, 11)) / 256
    labels = rng.geometric(0.5, 2000)
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(2000) - 50, vectors.tolist(), labels))
    triples_df = mine_hard_negatives(
        table(spark, SCHEMA, rows), F.col("vec_id") % 7 == 0
    )
    assert collect_sorted_rows(triples_df) == reference_triples(
        rows, lambda n: n % 7 == 0
    )
    assert not any(
        operator in get_executed_plan(triples_df)
        for operator in ("Cartesian", "NestedLoop")
    )


def test_later_waves_prune_candidates_without_dropping_ties(spark, monkeypatch):
    overrides = {"BLOCK_BYTES": 900, "SHARD_BYTES": 20_000, "WAVE_TASKS_PER_CORE": 1}
    for name, value in overrides.items():
        monkeypatch.setattr(mining_module, name, value)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    original_offers = mining_module._Search._offers
    wave_dfs = []
    monkeypatch.setattr(
        mining_module._Search,
        "_offers",
        lambda *args: wave_dfs.append(original_offers(*args)) or wave_dfs[-1],
    )
    rng = np.random.default_rng(9)
    vectors = rng.integers(-3, 4, (2000, 11)) / 256
    labels = rng.geometric(0.5, 2000)
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(2000), vectors.tolist(), labels))
    triples_df = mine_hard_negatives(
        table(spark, SCHEMA, rows), F.col("vec_id") % 40 == 0
    )
    assert collect_sorted_rows(triples_df) == reference_triples(
        rows, lambda n: n % 40 == 0
    )
    # Three waves search for positives, then three for negatives.
    assert len(wave_dfs) == 6 and wave_dfs[5].count() < 0.9 * wave_dfs[3].count()


def test_score_band_boundaries_and_invalid_rows(spark):
    rows = [
        (0, [1, 0], 1),
        (1, [10, 0], 1),
        (1, [10, 0], 1),
        (2, [0, 5], 1),
        (3, [-4, 0], 1),
    ]
    rows += [(10 + score, [score, 1], 2) for score in (-2, 0, 2, 3, 9, 10)]
    rows += [(100, [1, 1], 3), (None, [5, 0], 2), (31, [5, 0], None)]
    invalid_embeddings = [
        None,
        [],
        [5],
        [5, None],
        [5, math.nan],
        [5, math.inf],
        [5, 1e30],
        [5, 1e9],
    ]
    rows += [(40 + i, embedding, 2) for i, embedding in enumerate(invalid_embeddings)]
    input_df = with_clashing_columns(table(spark, SCHEMA, rows)).withColumn(
        "vector", F.lit(1)
    )
    assert collect_sorted_rows(
        mine_hard_negatives(input_df, F.col("vec_id") % 100 == 0, MiningConfig(scale=1))
    ) == [
        (0, 1, 1, 19, 10, 9),
        (0, 1, 2, 13, 10, 3),
        (0, 2, 1, 10, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (2, [1.0], 1)], [(0, [1.0], 1)]])
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    triples_df = mine_hard_negatives(table(spark, SCHEMA, rows), F.col("vec_id") == 0)
    assert triples_df.count() == 0
    assert triples_df.dtypes == table(spark, mining_module.TRIPLE_SCHEMA, []).dtypes


def test_config_rejects_invalid_percentages():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(min_percent=95)
