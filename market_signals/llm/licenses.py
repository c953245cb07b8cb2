"""Detect licences by matching digests of canonicalized text.

Canonicalization loosely follows the SPDX matching guidelines: case, punctuation, layout, list
numbering, copyright lines and spelling variants are ignored, while all other words must match.
Each document's full-text digest is hash-joined to the digests of known licences. Since a notice
is usually embedded in a longer document, the join also covers every paragraph and line, and every
sequence of lines with the same prefix and length as a long licence.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.functions import named
from market_signals.llm.joins import skew_safe_join
from market_signals.llm.license_catalog import LICENSE_CATEGORIES, build_license_catalog
from market_signals.llm.texts import select_id_and_text, coalesce_to_empty
from market_signals.session import materialize

# Maps spelling variants found in licences to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "sublicences": "sublicenses",
    "whilst": "while",
    "wilful": "willful",
}

# Comment markers and bullets at the start of a line.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_YEAR_PATTERN = r"(?:\d{4}|[<\[{](?:year|yyyy))"
_COPYRIGHT_PATTERN = (
    rf"(?:copyright:? *(?:\(c\)|©|{_YEAR_PATTERN})|\(c\) *{_YEAR_PATTERN}|©)"
)
_RIGHTS_RESERVED = "all rights reserved"

# A copyright statement ends at the end of the line, or before a sentence of four or more words.
_COPYRIGHT_LINE_PATTERN = (
    rf"{_COPYRIGHT_PATTERN}.*?(?:\.(?=(?: +\(?[\p{{L}}\p{{N}}][^\s.]*){{4}})|$)"
    rf"(?:\n{_LINE_PREFIX_PATTERN}{_RIGHTS_RESERVED}\.?)?"
)
_RIGHTS_RESERVED_LINE_PATTERN = rf"(?md)^{_LINE_PREFIX_PATTERN}{_COPYRIGHT_PATTERN}.*?(?:\n{_LINE_PREFIX_PATTERN})?{_RIGHTS_RESERVED}"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}\.|\d{1,2}\)|[a-z]\))[ \t]"
_SPDX_TAG_PREFIX = "spdx license identifier "

# Licence texts of at least this many characters may span paragraphs, so they are located by prefix.
_LONG_TEXT_THRESHOLD = 150
_PREFIX_LENGTH = 30


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect the licences that each document contains or declares.

    ``license`` is the licence that matches the full text, ``licenses`` lists all that match the
    text, a paragraph, a line or a sequence of lines, and ``terms`` is their most restrictive
    category. Every licence in an SPDX tag is listed. An "all rights reserved" copyright statement
    counts only if nothing else matches, since one precedes many open licences. The last column is
    the text's ``canonical_sha256``. ``catalog`` has ``license``, ``terms`` and ``text`` columns; a
    row may supply ``canonical_sha256`` instead of the text, but is then excluded from the search
    for sequences of lines.

    If nothing matches, as with null and empty texts, ``license`` and ``terms`` are null and
    ``licenses`` is empty. If two licences share the same text, both are listed and ``license`` is
    the first by name. Duplicate rows produce one output row. Rows with a null ``doc_id`` are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    catalog = (
        build_license_catalog(documents.sparkSession) if catalog is None else catalog
    )
    signatures = materialize(_build_license_signatures(catalog), "known-licenses")
    text = F.lower("text")
    has_rights_reserved = text.contains(_RIGHTS_RESERVED) & text.rlike(
        _RIGHTS_RESERVED_LINE_PATTERN
    )
    texts = select_id_and_text(documents).withColumn("reserves", has_rights_reserved)
    lines = F.split("lines", "\n")
    paragraphs = F.transform(F.split("lines", "\n\n"), _unwrap_lines)
    parts = (
        paragraphs,
        lines,
        _extract_spdx_tags(lines),
        _extract_candidate_passages(lines, signatures),
    )
    segments = F.array_distinct(
        F.concat(F.array(_unwrap_lines(F.col("lines"))), *parts)
    )
    digests = F.transform(segments, lambda segment: F.sha2(segment, 256))
    # Position 0 holds the "all rights reserved" digest, if any, and position 1 the full-text digest.
    rights_reserved_expr = f"array(if(reserves, sha2('{_RIGHTS_RESERVED}', 256), ''))"
    hashed = (
        _with_canonical_lines(texts, "doc_id", "reserves")
        .select("doc_id", "reserves", F.explode(F.array(digests)).alias("digests"))
        .selectExpr(
            "doc_id",
            "digests[0] AS canonical_sha256",
            f"posexplode({rights_reserved_expr} || digests) AS (at, digest)",
        )
    )
    lookup = signatures.select("digest", "license", "terms").distinct()
    matches = skew_safe_join(hashed, lookup, "digest", "doc_id", "left").filter(
        "at = 1 OR license IS NOT NULL"
    )

    def with_rights_reserved_fallback(aggregate: str) -> str:
        segment_filter = "FILTER (WHERE at > 0)"
        return f"if(count(license) {segment_filter} > 0, {aggregate} {segment_filter}, {aggregate})"

    is_full_text = "at = 1 OR canonical_sha256 = sha2('', 256)"
    most_restrictive = (
        f"max(struct(array_position(array{LICENSE_CATEGORIES}, terms), terms))"
    )
    agg_exprs = {
        "license": f"min(license) FILTER (WHERE {is_full_text})",
        "licenses": f"sort_array({with_rights_reserved_fallback('collect_set(license)')})",
        "terms": f"{with_rights_reserved_fallback(most_restrictive)}.terms",
    }
    results = matches.groupBy("doc_id", "canonical_sha256").agg(*named(agg_exprs))
    return results.select("doc_id", *agg_exprs, "canonical_sha256")


def _build_license_signatures(catalog: DataFrame) -> DataFrame:
    """Return each entry's ``digest`` and, if it has text, its prefix (``opening``) and ``length``."""
    supplied_digest = (
        F.col("canonical_sha256")
        if "canonical_sha256" in catalog.columns
        else F.lit(None)
    )
    entries = catalog.filter("license IS NOT NULL").withColumn(
        "given", supplied_digest.cast("string")
    )
    canonical_text = F.nullif(_unwrap_lines(F.col("lines")), F.lit(""))
    return (
        _with_canonical_lines(entries, "license", "terms", "given")
        .select(
            "license",
            "terms",
            F.coalesce(F.sha2(canonical_text, 256), "given").alias("digest"),
            F.left(canonical_text, F.lit(_PREFIX_LENGTH)).alias("opening"),
            F.length(canonical_text).alias("length"),
        )
        .filter("digest IS NOT NULL")
    )


def _extract_candidate_passages(lines: Column, signatures: DataFrame) -> Column:
    """Extract and unwrap sequences of whole lines that match a long licence's prefix and length.

    Building the expression collects one small row per long catalog entry to the driver.
    """
    long_entries = signatures.filter(F.col("length") >= _LONG_TEXT_THRESHOLD).select(
        "opening", "length"
    )
    if not (specs := sorted(long_entries.distinct().collect())):
        return F.array().cast("ARRAY<STRING>")
    prefix_pattern = "|".join(
        sorted({prefix.replace(" ", r"\s") for prefix, _ in specs})
    )
    max_length = max(length for _, length in specs)
    text = F.concat(
        F.lit("\n"), F.array_join(F.array_remove(lines, ""), "\n"), F.lit("\n")
    )
    excerpts = F.regexp_extract_all(
        text, F.lit(rf"(?s)\n(?=((?:{prefix_pattern}).{{0,{max_length}}}))")
    )
    specs_sql = ", ".join(
        f"struct('{prefix}' AS opening, {n} AS length)" for prefix, n in specs
    )

    def extract_passages(excerpt: Column) -> Column:
        unwrapped = F.replace(excerpt, F.lit("\n"), F.lit(" "))
        matching_specs = F.filter(
            F.expr(f"array({specs_sql})"),
            lambda spec: (F.substring(excerpt, spec["length"] + 1, 1) == "\n")
            & unwrapped.startswith(spec["opening"]),
        )
        return F.transform(
            matching_specs, lambda spec: F.left(unwrapped, spec["length"])
        )

    return F.flatten(F.transform(excerpts, extract_passages))


def _extract_spdx_tags(lines: Column) -> Column:
    """Extract SPDX tags, splitting expressions like ``MIT OR Apache-2.0`` into one tag per licence."""

    def split_tag(tag: Column) -> Column:
        stripped = F.regexp_replace(tag, r" (?:only|or later)\b", "")
        return F.split(
            F.regexp_replace(stripped, " (?:or|and|with) ", f"\n{_SPDX_TAG_PREFIX}"),
            "\n",
        )

    return F.flatten(
        F.transform(
            F.filter(lines, lambda line: line.startswith(_SPDX_TAG_PREFIX)), split_tag
        )
    )


def _with_canonical_lines(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Replace ``text`` with ``lines``: canonical, single-spaced words with line breaks preserved."""
    ignored_pattern = rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
    text = F.regexp_replace(F.lower(coalesce_to_empty("text")), ignored_pattern, "")
    text = F.replace(text, F.lit("&"), F.lit(" and "))
    words = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    # Each explode makes Spark evaluate an expensive expression once, however often it is referenced.
    cleaned = df.select(*keep_cols, F.explode(F.array(words)).alias("words"))
    lines = F.transform(
        F.split(_normalize_spelling(F.col("words")), "\n"), lambda line: F.trim(line)
    )
    return cleaned.select(
        *keep_cols, F.explode(F.array(F.array_join(lines, "\n"))).alias("lines")
    )


def _normalize_spelling(words: Column) -> Column:
    """Replace spelling variants with their canonical form.

    Few texts contain a variant, so a single regex check lets most skip the replacements.
    """
    variants = {
        old.replace(" ", r"\s+"): new for old, new in EQUIVALENT_SPELLINGS.items()
    }
    normalized = reduce(
        lambda text, pair: F.regexp_replace(text, rf"(?<!\S){pair[0]}(?!\S)", pair[1]),
        variants.items(),
        words,
    )
    has_variant = F.concat(F.lit(" "), words).rlike(rf"\s(?:{'|'.join(variants)})")
    return F.when(has_variant, normalized).otherwise(words)


def _unwrap_lines(lines: Column) -> Column:
    return F.array_join(F.array_remove(F.split(lines, "\n"), ""), " ")
