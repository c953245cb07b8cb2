"""Shared helpers that normalise document IDs and text for the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coalesce_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot reference them."""
    return documents.filter(F.col("doc_id").isNotNull())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and treating null text as empty."""
    return drop_null_ids(documents).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        coalesce_to_empty("text").alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII strings use the much faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
