"""Join helpers that handle skewed keys and minimise shuffling of document text.

Each key's rows are salted by the hash of another column. The other side of the join is replicated
only to the salt buckets that the key occupies, so rare keys add no overhead and no single task
receives all rows of a hot key.

Joins on ``doc_id`` are not skewed, but their rows carry text. They avoid shuffling unmatched
documents by broadcasting the other side, or else by pre-filtering with a Bloom filter of its ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.functions import quoted
from market_signals.llm.bloom import BloomFilter
from market_signals.llm.texts import drop_null_ids
from market_signals.session import materialize

SALT_BUCKETS = 1024

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_BYTES = 16 << 20

# Maximum number of ids in a Bloom filter. At this size the false positive rate is about 1/6.
FILTERED_IDS = 64 << 20


def with_group_summary(
    rows: DataFrame, key: str, spread: str, rank: Column
) -> DataFrame:
    """Add each key's row count as ``group_size`` and its maximum ``rank`` as ``group_best``."""
    salted = rows.withColumn("lane", _lane(spread))
    aggregates = F.count("*").alias("group_size"), F.max(rank).alias("group_best")
    return _salted_join(
        salted, _aggregate_salts_by_key(salted, key, *aggregates), key, "inner"
    )


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Hash-join ``rows``, which may be skewed on ``key``, to a lookup table of any size."""
    lookup, can_broadcast = _materialize_and_check_broadcast(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), key, how)
    # Pack each side's non-key columns into a struct to avoid name collisions with the salt column.
    left_struct, right_struct = (
        F.struct(*map(quoted, df.drop(key).columns)) for df in (rows, lookup)
    )
    salted = rows.select(key, left_struct.alias("own"), _lane(spread).alias("lane"))
    right = lookup.select(key, right_struct.alias("offered")).hint("shuffle_hash")
    joined = _salted_join(
        salted, _aggregate_salts_by_key(salted, key).join(right, key), key, how
    )
    return joined.select(key, "own.*", "offered.*")


def join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a non-skewed join, adding a broadcast hint if it is small enough."""
    df, can_broadcast = _materialize_and_check_broadcast(df)
    return F.broadcast(df) if can_broadcast else df


def join_document_attributes(texts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Inner-join ``doc_id`` and ``text`` rows to a document attribute table of any size."""
    attributes, can_broadcast = _materialize_and_check_broadcast(attributes)
    if not can_broadcast and attributes.count() <= FILTERED_IDS:
        texts = _filter_by_matching_ids(texts, attributes).filter("maybe").drop("maybe")
    return texts.join(
        F.broadcast(attributes) if can_broadcast else attributes, "doc_id"
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded`` on ``doc_id``, preserving all columns."""
    rows = drop_null_ids(documents)
    ids, can_broadcast = _materialize_and_check_broadcast(excluded.select("doc_id"))
    if not can_broadcast and ids.count() <= FILTERED_IDS:
        probed = _filter_by_matching_ids(
            rows.select("doc_id", F.struct("*").alias("row")), ids
        )
        false_positives = probed.filter("maybe").join(ids, "doc_id", "left_anti")
        return probed.filter("NOT maybe").unionByName(false_positives).select("row.*")
    ids = F.broadcast(ids) if can_broadcast else ids
    return rows.join(ids, rows["doc_id"] == ids["doc_id"], "left_anti")


def annotated(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join ``rows`` on ``doc_id`` to a document attribute table of any size."""
    attributes, can_broadcast = _materialize_and_check_broadcast(attributes)
    if not can_broadcast and attributes.count() <= FILTERED_IDS:
        probed = _filter_by_matching_ids(rows, attributes)
        joined = probed.filter("maybe").join(attributes, "doc_id", "left")
        unmatched = probed.filter("NOT maybe")
        return joined.unionByName(unmatched, allowMissingColumns=True).drop("maybe")
    return rows.join(
        F.broadcast(attributes) if can_broadcast else attributes, "doc_id", "left"
    )


def _filter_by_matching_ids(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add a ``maybe`` flag by probing a Bloom filter of the ids in ``lookup``.

    Ids are cast to long first, since equal numbers of different types hash differently.
    """
    doc_id = F.col("doc_id").cast("long")
    return BloomFilter.of(lookup, doc_id).probe(rows, doc_id)


def _lane(spread: str) -> Column:
    return F.xxhash64(spread).bitwiseAND(SALT_BUCKETS - 1)


def _aggregate_salts_by_key(
    salted: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key with its salts (at most ``SALT_BUCKETS``), combined map-side."""
    return salted.groupBy(key).agg(F.collect_set("lane").alias("lane"), *aggregates)


def _salted_join(salted: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    return salted.join(
        lookup.withColumn("lane", F.explode("lane")), [key, "lane"], how
    ).drop("lane")


def _materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    materialized = materialize(df, "join-side")
    size_bytes = materialized.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return materialized, (size_bytes or 0) <= BROADCAST_BYTES
