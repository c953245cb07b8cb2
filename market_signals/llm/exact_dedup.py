"""Two-pass exact deduplication that avoids shuffling unique documents.

The first pass builds a Bloom filter of the hashes that may be duplicated. In the second, rows that
miss the filter are known to be unique and skip the shuffle; the rest are grouped by SHA-256.

Texts are duplicates if they are identical after ASCII lower-casing, with null treated as empty.
Among duplicates, the largest ``doc_id`` is kept. Rows with a null ``doc_id`` are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.llm.bloom import MAX_BLOCKS, BloomFilter
from market_signals.llm.joins import with_group_summary
from market_signals.llm.texts import drop_null_ids, lower_ascii, coalesce_to_empty
from market_signals.session import materialize


def exact_duplicates(documents: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Identical rows each count toward ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows. Texts are read once and never truncated.
    """
    digests_df = drop_null_ids(documents).select(
        "doc_id", _text_digest(coalesce_to_empty("text")).alias("text_sha256")
    )
    digests_df = materialize(digests_df, "text-digests")
    key = F.col("text_sha256")
    probed_df = BloomFilter.of_repeats(digests_df, key, max_blocks).probe(
        digests_df, key
    )
    unique_df = probed_df.filter("NOT maybe").selectExpr(
        "*", "1L AS group_size", "doc_id AS group_best"
    )
    grouped_df = with_group_summary(
        probed_df.filter("maybe"), "text_sha256", "doc_id", F.col("doc_id")
    )
    return unique_df.unionByName(grouped_df).selectExpr(
        "doc_id",
        "group_best keep_id",
        "group_size",
        "doc_id = group_best AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Return one row per distinct text with all its columns, even if entire rows are duplicated.

    Partial aggregation keeps only each task's best row for a text, so a group shuffles at most one
    row per task. Ties on the largest ``doc_id`` are broken by a hash of the whole row.
    """
    unique_df, candidates_df = _split_duplicate_candidates(documents, max_blocks)
    sort_key = F.struct("doc_id", F.xxhash64(F.col("row").cast("string")))
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(
        F.max_by("row", sort_key).alias("row")
    )
    return unique_df.select("row").union(deduplicated_df.select("row")).select("row.*")


def _text_digest(text: Column) -> Column:
    return F.sha2(lower_ascii(text), 256)


def _split_duplicate_candidates(
    documents: DataFrame, max_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those the Bloom filter proves unique and those that may be duplicates."""
    row_struct = F.struct("*").alias("row")
    rows_df = drop_null_ids(documents).select(
        "doc_id", coalesce_to_empty("text").alias("text"), row_struct
    )
    # Unicode lower-casing is cheaper than ASCII-only and still gives all duplicates the same key.
    bloom_key = F.lower("text")
    probed_df = BloomFilter.of_repeats(rows_df, bloom_key, max_blocks).probe(
        rows_df, bloom_key
    )
    probed_df = probed_df.withColumn("text_sha256", _text_digest(F.col("text"))).drop(
        "text"
    )
    # A non-nullable key stops a join from hashing every text just for its null check.
    candidates_df = probed_df.filter("maybe").withColumn(
        "text_sha256", coalesce_to_empty("text_sha256")
    )
    return probed_df.filter("NOT maybe"), candidates_df
