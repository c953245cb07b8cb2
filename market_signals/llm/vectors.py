"""Shared helpers that convert embeddings to fixed-length integer vectors."""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.functions import computed_once
from market_signals.session import materialize

log = logging.getLogger(__name__)

# Exclusive bound on entry magnitude, which keeps sums of squares exact over a trillion rows.
MAX_ENTRY = 1 << 40


class StoredVectors(NamedTuple):
    """Rows materialized in shared storage, each with a ``vector`` of length ``dimensions``."""

    rows: DataFrame
    n_rows: int
    dimensions: int


def quantise_embeddings(
    embeddings: DataFrame, scale: float, *passthrough_cols: str
) -> DataFrame:
    """Return ``vec_id``, ``passthrough_cols`` and ``embedding`` quantised to an integer ``vector``.

    Entries are multiplied by ``scale`` as doubles and floored. Non-finite values, and those whose
    magnitude would reach ``MAX_ENTRY``, become null.
    """
    scaled_sql = f"{float(scale)}D * double(entry)"
    quantised_sql = f"if(abs({scaled_sql}) < {MAX_ENTRY}, floor({scaled_sql}), NULL)"
    vector = F.expr(
        computed_once(vector=f"transform(embedding, entry -> {quantised_sql})")
    )
    return embeddings.select("vec_id", *passthrough_cols, vector)


def materialize_valid_vectors(vectors: DataFrame, label: str) -> StoredVectors:
    """Materialize the rows whose vector is non-empty, has no nulls and has the most common length.

    Ties go to the greatest length. The number of rows dropped for having another length is logged.
    """
    valid_vectors = vectors.filter(
        "size(vector) > 0 AND NOT exists(vector, entry -> entry IS NULL)"
    )
    materialized = materialize(valid_vectors, label)
    length_counts = materialized.groupBy(F.size("vector").alias("length")).count()
    most_common, total_rows = length_counts.agg(
        F.max(F.struct("count", "length")), F.sum("count")
    ).first()
    n_rows, dimensions = most_common or (0, 0)
    if n_dropped := (total_rows or 0) - n_rows:
        log.warning(
            "Left out %d vectors that do not have %d dimensions", n_dropped, dimensions
        )
    return StoredVectors(
        materialized.filter(F.size("vector") == dimensions), n_rows, dimensions
    )


def as_matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
