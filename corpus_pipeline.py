"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and
preserves the columns of ``docs``, including any extra ones. Rows with a null ``doc_id`` are
dropped, and empty input produces empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from market_signals.llm import decontamination, exact_dedup, mixing, quality, simhash
from market_signals.llm.queries import compute_language_rates, read_table
from market_signals.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including null and blank texts.

    Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Null and blank texts form one cluster.

    Duplicates of the retained row are also kept.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts never match.

    Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each language to its target share. Documents with no words are dropped.

    Duplicate rows count as one document with their combined tokens, and are sampled equally often.
    """
    rates = compute_language_rates(docs, read_table(spark, sf_dir, "labels"))
    return mixing.resample(docs, rates, alike="lang")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
