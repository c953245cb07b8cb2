"""Default catalog for licence scans: full texts, standard headers and short notices."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.functions import constant_rows

CATALOG_SCHEMA = "license STRING, terms STRING, text STRING, canonical_sha256 STRING"

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Maps each SPDX identifier to its category, followed by the aliases used in notices.
_LICENSES = {
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "New BSD License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal", "CC0"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "ISC": ("permissive",),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("permissive", "Expat License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public_domain",),
}

# Phrases that combine to form the prefix before the licence name in a one-line notice.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")

# Published text of the short licences, and standard headers of the longer ones.
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GPL_HEADER.format(version=2),
    "GPL-3.0": _GPL_HEADER.format(version=3),
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "MIT": _MIT_TEXT,
    "MPL-2.0": _MPL_HEADER,
}

# The ``canonical_sha256`` that a scan computes for the published text of each long licence. A
# second digest covers the text up to "END OF TERMS AND CONDITIONS", without the optional appendix.
LICENSE_DIGESTS = {
    "Apache-2.0": (
        "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
        "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe",
    ),
    "CC0-1.0": ("adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a",),
    "GFDL-1.3": ("afbd30b83b4a0b39e95a17994223c769e7597645ed6ee6ff2d5553ccff8750a4",),
    "GPL-2.0": (
        "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    "GPL-3.0": (
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    "LGPL-2.1": (
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    "LGPL-3.0": ("cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",),
    "MPL-2.0": ("8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b",),
}


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalog, with one row per licence text variant. Append rows to recognise more."""
    variants = [
        ("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved")
    ]
    alias_rows = []
    for spdx_id, (category, *aliases) in _LICENSES.items():
        aliases = [spdx_id, f"{spdx_id} License", *aliases]
        alias_rows += [(spdx_id, category, alias) for alias in aliases]
        variants += [(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")]
        variants += [
            (spdx_id, category, None, digest)
            for digest in LICENSE_DIGESTS.get(spdx_id, ())
        ]
        if text := LICENSE_TEXTS.get(spdx_id):
            headings = [
                "",
                *aliases,
                f"The {spdx_id} License",
                f"The {spdx_id} License ({spdx_id})",
            ]
            variants += [
                (spdx_id, category, f"{heading}\n{text}") for heading in headings
            ]
    notices = _create_catalog_df(spark, alias_rows)
    for prefixes in (_NOTICE_CONNECTORS, _NOTICE_VERBS, _NOTICE_SUBJECTS):
        exploded = notices.selectExpr("*", f"explode(array{prefixes}) AS lead")
        notices = exploded.selectExpr(
            "license", "terms", "concat(lead, ' ', text) AS text"
        )
    return _create_catalog_df(spark, variants).unionByName(
        notices, allowMissingColumns=True
    )


def _create_catalog_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    records = (
        dict(zip(("license", "terms", "text", "canonical_sha256"), row)) for row in rows
    )
    return constant_rows(spark, records, CATALOG_SCHEMA)
