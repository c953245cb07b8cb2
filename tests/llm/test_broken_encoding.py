"""Tests for invalid UTF-8, which can occur in crawled text. All corrupt text here is synthetic."""

import pytest

from market_signals.llm.decontamination import flag_contamination
from market_signals.llm.exact_dedup import exact_duplicates
from market_signals.llm.licenses import scan_licenses
from market_signals.llm.quality import score_quality
from market_signals.llm.simhash import compute_fingerprints
from tests.llm.support import random_text
from tests.support import collect_sorted_rows, table

INVALID_UTF8_BYTES = (
    random_text(1, 20).encode() + b" \xff\xc3 " + random_text(2, 20).encode()
)


def make_text_df_from_bytes(spark, id_column, rows):
    return table(spark, f"{id_column} BIGINT, raw BINARY", rows).selectExpr(
        id_column, "string(raw) AS text"
    )


@pytest.fixture
def corpus(spark):
    rows = [
        (1, b"\xed\xa0\x80 " + INVALID_UTF8_BYTES),
        (2, b"cut off \xe2\x82"),
        (3, b"cut off \xe2\x82"),
    ]
    return make_text_df_from_bytes(spark, "doc_id", rows).selectExpr(
        "*", "text AS source", "text AS lang"
    )


def test_detects_contamination_in_invalid_utf8(spark, corpus):
    result = flag_contamination(
        corpus, make_text_df_from_bytes(spark, "item_id", [(9, INVALID_UTF8_BYTES)])
    )
    assert collect_sorted_rows(result.select("doc_id", "item_id", "coverage")) == [
        (1, 9, 1.0),
        (2, None, None),
        (3, None, None),
    ]


def test_scores_quality_with_invalid_utf8_in_text_and_metadata(spark, corpus):
    scores = score_quality(corpus, table(spark, "doc_id BIGINT, quality INT", []))
    assert collect_sorted_rows(scores.select("doc_id", "kept")) == [
        (1, True),
        (2, True),
        (3, True),
    ]


def test_detects_duplicates_with_invalid_utf8(corpus):
    assert collect_sorted_rows(
        exact_duplicates(corpus).select("doc_id", "keep_id")
    ) == [(1, 1), (2, 3), (3, 3)]
    assert compute_fingerprints(corpus).select("bits").distinct().count() == 2
    assert scan_licenses(corpus).select("canonical_sha256").distinct().count() == 2
