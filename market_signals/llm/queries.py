"""Queries that run the corpus operators with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.llm import (
    decontamination,
    exact_dedup,
    licenses,
    mixing,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
)

# Each language's share of the tokens in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

# Tokenizer model in $TOKENIZER_DIR used to count tokens.
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table stored as ``NAME.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document repeats an earlier one, and a hash of the remaining text."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is kept."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the best coverage."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(documents, benchmark)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences detected in each document and their most restrictive terms."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is kept."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(documents, labels)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = token_counts.Vocabulary.prove(TOKENIZER_FILE)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each document is sampled to reach the target language mix."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return compute_language_rates(documents, labels)


def compute_language_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute mixing rates by language, trusting ``lang`` only where ``quality`` is labelled 1."""
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    labelled = documents.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return mixing.compute_mixing_rates(documents, labelled, LANGUAGE_WEIGHTS)
