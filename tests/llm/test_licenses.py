"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import random
import textwrap
from pathlib import Path

import pytest

from market_signals.llm.license_catalog import (
    CATALOG_SCHEMA,
    LICENSE_DIGESTS,
    LICENSE_TEXTS,
)
from market_signals.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from market_signals.llm.queries import document_licenses
from tests.llm.support import (
    assert_native_plan,
    make_documents,
    random_text,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, get_sample_tables_dir, table

RESERVED = "LicenseRef-All-Rights-Reserved"
NO_LICENSE_RESULT = (None, [], None)

# Location of the published license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def run_license_scan(spark, texts, catalog_df=None):
    input_df = with_clashing_columns(make_documents(spark, enumerate(texts)))
    return [row[1:] for row in collect_sorted_rows(scan_licenses(input_df, catalog_df))]


def restyled(text):
    """Reformat a license as a wrapped, uppercase comment with British spelling and CRLF line endings."""
    respelled = (
        text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("HOLDER", "OWNER")
    )
    paragraphs = [
        textwrap.wrap(paragraph, 57, break_long_words=False)
        for paragraph in respelled.split("\n\n")
    ]
    lines = [
        "Copyright (c) 2019-2024 Jo Example",
        "All rights reserved.",
        *sum(paragraphs, []),
    ]
    return "\r\n".join(f" * {line}" for line in lines).upper().replace('"', "”")


def test_detects_full_licenses_regardless_of_formatting(spark, either_join):
    texts = [*LICENSE_TEXTS.values(), *map(restyled, LICENSE_TEXTS.values())]
    assert [row[:2] for row in run_license_scan(spark, texts)] == [
        (name, [name]) for name in LICENSE_TEXTS
    ] * 2


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no published licence texts",
)
def test_published_long_licenses_match_with_or_without_appendix(spark):
    cases = {}
    for name in LICENSE_DIGESTS:
        [path] = {
            SYSTEM_LICENSES_DIR / name,
            SYSTEM_LICENSES_DIR / name.removesuffix(".0"),
        } & {*SYSTEM_LICENSES_DIR.iterdir()}
        text = path.read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        variant = (
            text.replace("icense", "icence")
            .replace("[yyyy]", "{yyyy}")
            .replace("\n", "\r\n")
        )
        cases |= {
            text: name,
            terms: name,
            variant.upper(): name,
            text.replace(" not ", " "): None,
        }
    assert [row[0] for row in run_license_scan(spark, cases)] == list(cases.values())


def test_handles_notices_modified_licenses_and_edge_cases(spark):
    mit = LICENSE_TEXTS["MIT"]
    cases = {
        f"MIT License\n\n© 2020 Jo Example\n\n{mit}": ("MIT", ["MIT"], "permissive"),
        mit.replace("and/or sell ", "but not sell "): NO_LICENSE_RESULT,
        "This is not released under the MIT License.": NO_LICENSE_RESULT,
        f"Intro\n\n{LICENSE_TEXTS['GPL-2.0']}\n \n\nMore": (
            None,
            ["GPL-2.0"],
            "copyleft",
        ),
        f"released under the MIT licence\n{random_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.": (
            None,
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
        ),
        "ALL RIGHTS RESERVED!": (RESERVED, [RESERVED], "proprietary"),
        "...": NO_LICENSE_RESULT,
        "": NO_LICENSE_RESULT,
        None: NO_LICENSE_RESULT,
    }
    assert [row[:3] for row in run_license_scan(spark, cases)] == list(cases.values())


def test_detects_licenses_in_source_files_and_next_to_copyright_statements(spark):
    mit, bsd, apache = (
        LICENSE_TEXTS[name] for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
    )
    code = "int main() {\n\n  return 0;\n}"
    cases = {
        f"{mit}\n\n{code}": (None, ["MIT"]),
        f"About this library.\n{bsd}": (None, ["BSD-3-Clause"]),
        f"/*\n{restyled(apache)}\n */\n{code}\n{restyled(mit)}": (
            None,
            ["Apache-2.0", "MIT"],
        ),
        f"Copyright (c) 2020 J. Foo, Inc. {' '.join(mit.split())}": ("MIT", ["MIT"]),
        f"Copyright 2020 Foo. All rights reserved.\n{bsd}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        "Copyright 2020 Foo. Released under the MIT License.": ("MIT", ["MIT"]),
        "Copyright 2020 Foo. All rights reserved.": (RESERVED, [RESERVED]),
        f"# (c) 2020 Foo\n# All rights reserved.\n{code}": (None, [RESERVED]),
        "Copyright 2020 Foo.": (None, []),
        "// SPDX-License-Identifier: GPL-3.0": ("GPL-3.0", ["GPL-3.0"]),
        f"# SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)\n{code}": (
            None,
            ["GPL-2.0", "MIT"],
        ),
        f"{mit.replace('free of', 'with no')}\n\n{code}": (None, []),
        f"{mit} Not for use on Sundays.\n{code}": (None, []),
    }
    assert [row[:2] for row in run_license_scan(spark, cases)] == list(cases.values())


def plain_words(line):
    if (
        line.lstrip(" *")
        .lower()
        .startswith(("copyright (c) 20", "all rights reserved"))
    ):
        return []
    first, _, rest = line.lstrip(" *").partition(" ")
    line = (rest if first in ("1.", "2.", "3.") else line).lower().replace("&", " and ")
    return "".join(char if char.isalnum() else " " for char in line).split()


def plain_wording(words):
    text = f" {' '.join(words)} "
    for old, new in [*EQUIVALENT_SPELLINGS.items()] * 2:
        text = text.replace(f" {old} ", f" {new} ")
    return text.strip()


def test_generated_files_match_brute_force_search_of_line_spans(spark):
    rng, texts = random.Random(3), []
    for seed in range(40):
        text = rng.choice(list(LICENSE_TEXTS.values()))
        text = text.replace(" the ", " any ", rng.random() < 0.3)
        padding = [
            rng.choice(["", f"\n{random_text(seed, 9)}\n", " and so on "])
            for _ in range(2)
        ]
        texts.append(
            rng.choice([str, restyled])(text).join([padding[0] + "\n", padding[1]])
        )
    license_by_text = {
        plain_wording(sum(map(plain_words, text.split("\n")), [])): name
        for name, text in LICENSE_TEXTS.items()
    }
    expected = []
    for text in texts:
        lines = list(map(plain_words, text.split("\n")))
        spans = [
            sum(lines[start : end + 1], [])
            for end in range(len(lines))
            for start in range(end + 1)
        ]
        names = sorted(
            {
                license_by_text[span]
                for span in map(plain_wording, spans)
                if span in license_by_text
            }
        )
        normalized_text = plain_wording(sum(lines, []))
        fallback = [RESERVED] * ("RESERVED" in text)
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.append(
            (license_by_text.get(normalized_text), names or fallback, digest)
        )
    assert [(*row[:2], row[3]) for row in run_license_scan(spark, texts)] == expected


def test_custom_catalog_with_ties_and_nulls(spark):
    rows = [
        ("B", "copyleft", "Use it."),
        ("A", "permissive", "use  IT"),
        ("C", None, None),
    ]
    assert run_license_scan(
        spark, ["1. Use\nit", None], table(spark, CATALOG_SCHEMA, rows)
    ) == [
        ("A", ["A", "B"], "copyleft", hashlib.sha256(b"use it").hexdigest()),
        (*NO_LICENSE_RESULT, hashlib.sha256(b"").hexdigest()),
    ]


def test_accepts_digest_only_and_text_only_catalogs(spark):
    digest = hashlib.sha256(b"use it").hexdigest()
    digest_only_df = table(spark, CATALOG_SCHEMA, [("A", "permissive", None, digest)])
    text_only_df = table(spark, CATALOG_SCHEMA, [("A", "permissive", "Use it")]).drop(
        "canonical_sha256"
    )
    for catalog_df in (digest_only_df, text_only_df):
        assert run_license_scan(spark, ["USE IT!"], catalog_df) == [
            ("A", ["A"], "permissive", digest)
        ]


def test_handles_duplicate_rows_and_empty_tables(spark):
    empty_catalog_df = table(spark, CATALOG_SCHEMA, [])
    input_df = make_documents(spark, [(1, "text"), (1, "text"), (None, "text")])
    assert [
        row[:4]
        for row in collect_sorted_rows(scan_licenses(input_df, empty_catalog_df))
    ] == [(1, *NO_LICENSE_RESULT)]
    assert run_license_scan(spark, []) == []


def test_detects_all_notices_in_sample_corpus(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (doc_id, [name for line, name in notices.items() if line in text.split("\n")])
        for doc_id, text in load_sample_rows(
            "documents", "doc_id", "text", scale="sf0.01"
        )
    ]
    result_df = document_licenses(spark, get_sample_tables_dir("sf0.01"))
    assert collect_sorted_rows(result_df.select("doc_id", "licenses")) == sorted(
        expected
    )
    assert_native_plan(result_df)
