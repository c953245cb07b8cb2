"""PCA whitening of embeddings, using a covariance matrix that is exact until the final division.

Cross products between dimensions are never computed. Tasks sum the squares of each centred
dimension and of each pairwise sum, and the polarisation identity gives the covariances::

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

In floating point this would suffer catastrophic cancellation. The vectors are integers, so all
sums are exact and order-independent. Only one value per pair of dimensions is collected.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_signals.functions import constant_rows
from market_signals.llm.vectors import (
    StoredVectors,
    as_matrix,
    materialize_valid_vectors,
)
from market_signals.sources.files import Files

NUM_COMPONENTS = 32

MODEL_FILE = "whitening.npz"

_WHITENED_SCHEMA = "vec_id BIGINT, deviation DECIMAL(38, 0), whitened ARRAY<DOUBLE>"
_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``n`` vectors, whose mean is ``pivot + remainders / n``.

    ``axes`` has one unit-length column per component, with its largest-magnitude entry positive.
    ``variances`` are in descending order, and are 0 for components along which no vector varies.
    """

    n: int
    pivot: np.ndarray
    remainders: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1.0)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors to unit-variance coordinates; zero-variance components give 0."""
        scales = np.where(self.variances > 0, self.variances, np.inf) ** -0.5
        return (vectors - self.pivot - self.remainders / self.n) @ (self.axes * scales)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's exact squared distance from the mean, scaled by ``n`` squared."""
        offsets = vectors - self.pivot
        offset_bound = int(np.abs(offsets).max(initial=0)) + 1
        centred = (
            _upcast_if_needed(offsets, len(self.pivot) * (self.n * offset_bound) ** 2)
            * self.n
        )
        return ((centred - self.remainders) ** 2).sum(axis=1)


def whiten(
    vectors: DataFrame, components: int = NUM_COMPONENTS
) -> tuple[DataFrame, WhiteningModel | None]:
    """Fit a whitening model on integer vectors and return the whitened rows and the model.

    The output columns are ``vec_id``, ``deviation`` and ``whitened``. The model is fitted on all
    valid rows, using the population covariance. Vectors are dropped only if they are null or empty,
    contain a null, or differ from the most common length. Duplicate rows each count, a null
    ``vec_id`` stays null, and other columns are ignored.

    The number of components is capped at the number of dimensions. Zero-variance components (all of
    them, for a single row) give 0, and components of equal variance form an arbitrary orthonormal
    basis of their subspace. Empty input returns an empty DataFrame and no model.
    """
    if components < 1:
        raise ValueError("There must be at least one component")
    stored = materialize_valid_vectors(
        _select_id_and_vector(vectors), "whitening-vectors"
    )
    if not stored.n_rows:
        return constant_rows(vectors.sparkSession, [], _WHITENED_SCHEMA), None
    model = fit_whitening(stored, components)
    return _transform_vectors(stored.rows, model), model


def apply_whitening(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Whiten new vectors, such as queries or streaming rows, with a previously fitted model.

    Returns the same columns as ``whiten``, without materializing or shuffling. Vectors that are
    null, contain a null or do not match the model's dimensionality are dropped. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    is_valid = f"size(vector) = {len(model.pivot)} AND NOT exists(vector, entry -> entry IS NULL)"
    return _transform_vectors(_select_id_and_vector(vectors).filter(is_valid), model)


def save_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save the model as a single data-only NumPy archive. An existing one is never overwritten."""
    buffer = io.BytesIO()
    np.savez(buffer, **vars(model))
    Files(spark, folder).create_bytes(MODEL_FILE, buffer.getvalue())


def load_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a model saved by ``save_whitening``."""
    with np.load(io.BytesIO(Files(spark, folder).read_bytes(MODEL_FILE))) as archive:
        return WhiteningModel(
            **{
                name: value if value.ndim else value.item()
                for name, value in archive.items()
            }
        )


def _select_id_and_vector(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) vec_id", "CAST(vector AS ARRAY<BIGINT>) vector"
    )


def _transform_vectors(df: DataFrame, model: WhiteningModel) -> DataFrame:
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch, len(model.pivot))
            deviations = [
                value if value < 10**38 else None
                for value in model.deviations(matrix).tolist()
            ]
            columns = [
                batch["vec_id"],
                pa.array(deviations, _EXACT_DECIMAL_TYPE),
                _to_list_array(model.apply(matrix)),
            ]
            yield pa.record_batch(columns, ["vec_id", "deviation", "whitened"])

    return df.mapInArrow(transform, _WHITENED_SCHEMA)


def whitened_components(
    vectors: DataFrame, components: int = NUM_COMPONENTS
) -> DataFrame:
    """Explode ``whiten``'s output to one row per vector and 1-based ``component``, with metrics.

    ``explained`` is the component's explained variance ratio, and ``identity_error`` is measured on
    the whitened rows. A ``deviation`` that overflows 64 bits is null.
    """
    whitened, model = whiten(vectors, components)
    explained = F.lit(model.explained.tolist() if model else []).cast("ARRAY<DOUBLE>")
    exploded = whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model and model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(model and identity_error(whitened))
        .cast("double")
        .alias("identity_error"),
    )


def fit_whitening(
    stored: StoredVectors, components: int = NUM_COMPONENTS
) -> WhiteningModel:
    """Fit the model by centring on the floor of the mean and correcting exactly for the remainder."""
    n, dimensions = stored.n_rows, stored.dimensions
    entries = stored.rows.selectExpr("posexplode(vector) AS (at, entry)")
    totals = (
        entries.groupBy("at")
        .agg(F.sum(F.col("entry").cast("DECIMAL(19, 0)")))
        .collect()
    )
    pivot, remainders = np.array(
        [divmod(int(total), n) for _, total in sorted(totals)]
    ).T

    offset_sums = remainders.astype(object)
    pair_sums = np.add.outer(offset_sums, offset_sums) - np.diag(offset_sums)
    scaled_pair_variances = n * _aggregate_pair_squares(stored, pivot) - pair_sums**2
    scaled_variances = scaled_pair_variances.diagonal()
    scaled_covariance = scaled_pair_variances - np.add.outer(
        scaled_variances, scaled_variances
    )
    np.fill_diagonal(scaled_covariance, 2 * scaled_variances)
    covariance = (scaled_covariance / (2 * n * n)).astype(np.float64)

    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:components]
    axes = axes[:, ::-1][:, :components]
    tolerance = variances[0] * dimensions * np.finfo(np.float64).eps
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    variances = np.where(variances > tolerance, variances, 0.0)
    return WhiteningModel(
        n, pivot, remainders, axes * signs, variances, covariance.trace()
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
            augmented = np.column_stack([np.ones(len(batch)), values])
            total = augmented.T @ augmented + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "total": total.ravel()}
            )

    partial_sums = whitened.select("whitened").mapInArrow(
        compute_gram_matrix, "cell BIGINT, total DOUBLE"
    )
    flat_gram = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("cell").sum("total").collect())
        ]
    )
    moments = flat_gram.reshape(round(len(flat_gram) ** 0.5), -1) / flat_gram[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _aggregate_pair_squares(stored: StoredVectors, pivot: np.ndarray) -> np.ndarray:
    """Sum the squares of the offsets from the pivot (diagonal) and of their pairwise sums."""
    dimensions = stored.dimensions

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset_batches = (as_matrix(batch, dimensions) - pivot for batch in batches)
        total = sum(
            _batch_pair_squares(offsets).astype(object) for offsets in offset_batches
        )
        if np.ndim(total):
            columns = [
                np.arange(len(total)),
                pa.array(total.tolist(), _EXACT_DECIMAL_TYPE),
            ]
            yield pa.record_batch(columns, ["pair", "total"])

    partial_sums = stored.rows.select("vector").mapInArrow(
        sum_partition, "pair BIGINT, total DECIMAL(38, 0)"
    )
    totals = (
        partial_sums.groupBy("pair")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("pair")
    )
    squares = np.zeros((dimensions, dimensions), object)
    upper = np.triu_indices(dimensions)
    squares[upper] = squares.T[upper] = np.array(
        [int(t.as_py()) for t in totals["total"]], object
    )
    return squares


def _batch_pair_squares(offsets: np.ndarray) -> np.ndarray:
    """Return one batch's partial sums for ``_aggregate_pair_squares``, as a row-major upper triangle."""
    bound = len(offsets) * (2 * int(np.abs(offsets).max(initial=0))) ** 2
    columns = _upcast_if_needed(offsets.T.copy(), bound)
    triangle = []
    for i, column in enumerate(columns):
        pair_sums = columns[i:] + column
        pair_sums[0] = column
        triangle.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(triangle)


def _upcast_if_needed(values: np.ndarray, bound: int) -> np.ndarray:
    """Upcast to arbitrary-precision integers if results up to ``bound`` would overflow int64."""
    return values if bound < 1 << 63 else values.astype(object)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
