import math

import numpy as np
import pytest

from market_signals.llm.vectors import quantise_embeddings
from market_signals.llm.whitening import (
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
    apply_whitening,
    whitened_components,
)
from tests.llm.support import get_executed_plan, with_clashing_columns
from tests.support import collect_sorted_rows, table


def make_vectors(spark, matrix):
    return table(
        spark,
        "vec_id BIGINT, vector ARRAY<BIGINT>",
        enumerate(np.array(matrix).tolist()),
    )


def assert_matches_reference_whitening(result_df, ids, matrix, components):
    """Assert that the result matches a NumPy SVD of the vectors, centred in exact arithmetic."""
    n = len(matrix)
    exact_matrix = np.array(matrix).astype(object)
    scaled = n * exact_matrix - exact_matrix.sum(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        (scaled / n).astype(float), full_matrices=False
    )
    deviations = [value if value < 2**63 else None for value in (scaled**2).sum(axis=1)]
    rows = collect_sorted_rows(result_df)
    component_ids = range(1, components + 1)
    assert [r[:4] for r in rows] == [
        (i, c, n, d) for i, d in zip(ids, deviations) for c in component_ids
    ]
    whitened, explained, errors = np.array([row[4:] for row in rows]).T.reshape(
        3, n, components
    )
    expected = left_vectors[:, :components] * math.sqrt(n)
    signs = np.sign((whitened * expected).sum(axis=0))
    np.testing.assert_allclose(whitened * signs, expected, atol=1e-7)
    assert np.allclose(
        explained,
        (singular_values**2 / (singular_values**2).sum())[:components],
        1e-9,
        0,
    )
    assert errors.min() == errors.max() < 1e-9


def make_correlated_matrix(spread, offset):
    rng = np.random.default_rng(4)
    return (
        rng.normal(size=(200, 7)) @ rng.normal(size=(7, 7)) * spread + offset
    ).astype(int)


@pytest.mark.parametrize(
    ("spread", "offset"), [(3, 0), (3, -(10**12)), (10**10, 10**11)]
)
def test_whitening_is_numerically_stable_for_large_offset_and_spread(
    spark, spread, offset
):
    matrix = make_correlated_matrix(spread, offset)
    result_df = whitened_components(
        with_clashing_columns(make_vectors(spark, matrix)), components=5
    )
    assert_matches_reference_whitening(result_df, range(200), matrix, 5)


def test_fit_is_bitwise_identical_across_partitionings(spark):
    vectors_df = make_vectors(spark, make_correlated_matrix(50, 10**6))
    (_, single_fit), (_, multi_fit) = whiten(vectors_df.coalesce(1)), whiten(
        vectors_df.repartition(13)
    )
    assert np.array_equal(single_fit.axes, multi_fit.axes) and np.array_equal(
        single_fit.variances, multi_fit.variances
    )
    assert single_fit.axes.shape == (
        7,
        7,
    ) and single_fit.explained.sum() == pytest.approx(1)


def test_drops_invalid_vectors_and_keeps_duplicates_and_ties(spark, caplog):
    valid = [(1, [0.6, 0.0]), (1, [0.6, 0.0]), (2, [-0.1, 0.0]), (None, [-0.1, 0.0])]
    valid += [(3, [0.0, 0.5]), (4, [0.0, 0.5]), (5, [0.0, -0.5]), (6, [0.0, -0.5])]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        *([1.0, x] for x in (None, math.nan, -math.inf, 1e30)),
    ]
    embeddings_df = table(
        spark,
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        [*valid, *enumerate(invalid, 10)],
    )
    actual = collect_sorted_rows(
        whitened_components(
            quantise_embeddings(with_clashing_columns(embeddings_df), 2)
        )
    )
    assert [row[0] for row in actual if row[1] == 1] == [1, 1, 2, 3, 4, 5, 6, None]
    assert {(row[1:4], row[5]) for row in actual} == {
        ((1, 8, 64), 0.5),
        ((2, 8, 64), 0.5),
    }
    assert actual[0][6] < 1e-12 and "Left out 2 vectors" in caplog.text


def test_zero_variance_components_are_zero(spark):
    assert collect_sorted_rows(whitened_components(make_vectors(spark, [[5]]))) == [
        (0, 1, 1, 0, 0.0, 0.0, 1.0)
    ]
    collinear_df, _ = whiten(make_vectors(spark, [[1, 3], [3, 9]]))
    assert np.allclose(
        [row[2] for row in collect_sorted_rows(collinear_df)], [[-1, 0], [1, 0]]
    )


def test_identity_error_is_computed_from_whitened_rows(spark):
    whitened_df = table(
        spark, "whitened ARRAY<DOUBLE>", [([4.0, 2.0],), ([6.0, -2.0],)]
    )
    assert identity_error(whitened_df) == 3.0


def test_empty_input_returns_no_rows_with_same_schema(spark):
    empty_df, non_empty_df = (
        whitened_components(make_vectors(spark, rows)) for rows in ([], [[1]])
    )
    assert empty_df.count() == 0 and empty_df.dtypes == non_empty_df.dtypes


def test_saved_fit_yields_mahalanobis_inner_products_for_new_vectors(spark, tmp_path):
    train_matrix, new_matrix = np.split(make_correlated_matrix(50, 10**9), [150])
    save_whitening(spark, whiten(make_vectors(spark, train_matrix))[1], tmp_path)
    fit = load_whitening(spark, tmp_path)
    invalid_rows = enumerate([None, [], [1] * 8, [1] * 6 + [None]], 900)
    input_df = make_vectors(spark, new_matrix).union(
        table(spark, "vec_id BIGINT, vector ARRAY<BIGINT>", invalid_rows)
    )
    result_df = apply_whitening(with_clashing_columns(input_df), fit)
    ids, deviations, whitened = map(np.array, zip(*collect_sorted_rows(result_df)))

    scaled = 150 * new_matrix - train_matrix.sum(axis=0)
    inner_products = (
        scaled
        @ np.linalg.inv(np.cov((train_matrix - 10**9).T, bias=True))
        @ scaled.T
        / 150**2
    )
    assert (
        list(ids) == list(range(50))
        and list(deviations) == (scaled**2).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(whitened @ whitened.T, inner_products, atol=1e-7)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and apply_whitening(input_df.limit(0), fit).count() == 0
    )
    with pytest.raises(FileExistsError):
        save_whitening(spark, fit, tmp_path)


def test_streaming_whitening_matches_batch(spark, tmp_path):
    df = make_vectors(spark, make_correlated_matrix(9, 0))
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    df.write.parquet(input_dir)
    expected_df, fit = whiten(df)
    writer = apply_whitening(
        spark.readStream.schema(df.schema).parquet(input_dir), fit
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    actual = [row[2] for row in collect_sorted_rows(spark.read.parquet(output_dir))]
    np.testing.assert_allclose(
        actual, [row[2] for row in collect_sorted_rows(expected_df)], atol=1e-12
    )
