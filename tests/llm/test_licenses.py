"""License detection ignores formatting differences but requires matching wording."""

import hashlib
import textwrap
from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F

from signyard.llm import licenses, queries
from signyard.llm.license_texts import (
    BSD_DISCLAIMER,
    BSD_TERMS,
    BSD_THIRD_TERM,
    GPL_HEADER,
    MIT,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df, sample_dir, read_sample_rows, values

NONE = [], "unknown", None
# Location of the official license texts on Debian-based systems, and their SPDX identifiers.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SPDX_ID_BY_FILENAME = {
    "Apache-2.0": "Apache-2.0",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}
CODE = "\n\ndef main():\n    return 0\n"


def reference_canonical_text(text):
    """Canonicalize line by line, assuming no notice shares a line with a copyright statement."""
    canonical_lines = []
    for line in (text or "").lower().replace("&", "and").split("\n"):
        line = regex.sub(r"^[^\pL\pN(©]*", "", regex.sub(r"(\d)\+", r"\1orlater", line))
        if not regex.match(
            r"copyright *(\(c\)|©|\d{4}|[<\[{]y)|©|\(c\) *(\d{4}|copyright)", line
        ):
            without_list_marker = regex.sub(
                r"^\(?(\d\d?|[a-z]|[ivx]{2,4})[.)][ \t]", "", line
            )
            canonical_lines.append(
                "".join(regex.findall(r"[\pL\pN]", without_list_marker))
            )
    canonical_text = "\n".join(canonical_lines)
    for variant, standard in licenses.SPELLING_VARIANTS.items():
        canonical_text = canonical_text.replace(variant, standard)
    return canonical_text.replace("\n", "")


def scan_texts(spark, texts):
    results_by_id = values(
        licenses.scan(documents(spark, texts)), "doc_id", "licenses", "usage", "matched"
    )
    return [results_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.exists(), reason="the official texts are not installed"
)
def test_detects_standalone_and_embedded_official_texts(spark):
    texts = [
        (SYSTEM_LICENSES_DIR / name).read_text(encoding="utf-8")
        for name in SPDX_ID_BY_FILENAME
    ]
    results = scan_texts(
        spark, [*texts, *(f"Read this.\n{text}{CODE}" for text in texts)]
    )
    for spdx_id, standalone, embedded in zip(
        SPDX_ID_BY_FILENAME.values(), results, results[len(texts) :]
    ):
        assert (standalone[0], standalone[2]) == (
            [spdx_id],
            "text",
        ) and spdx_id in embedded[0]


def test_detects_licenses_in_code_headers_and_copyright_lines(spark):
    # The copyright holders are fictional.
    bsd_2_clause = BSD_TERMS + BSD_DISCLAIMER
    bsd_3_clause = BSD_TERMS + BSD_THIRD_TERM + BSD_DISCLAIMER
    all_rights_reserved = ["LicenseRef-All-Rights-Reserved"], "proprietary", "text"
    expected = {
        f"All rights reserved.\n{bsd_3_clause}{CODE}": (
            ["BSD-3-Clause"],
            "permissive",
            "passage",
        ),
        bsd_2_clause
        + bsd_3_clause: (["BSD-2-Clause", "BSD-3-Clause"], "permissive", "passage"),
        MIT + CODE: (["MIT"], "permissive", "passage"),
        MIT.replace("sell", "rent") + CODE: NONE,
        f"Copyright 2020 A. N. Other, Inc. <a@example.org>\n{MIT}": (
            ["MIT"],
            "permissive",
            "text",
        ),
        "© 2020 Acme. Licensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0"],
            "restricted",
            "text",
        ),
        "© Acme. All rights reserved. License: ISC": (["ISC"], "permissive", "text"),
        "© 2020 Acme, not licensed under CC BY 4.0": NONE,
        "Copyright 2020 Acme. All rights reserved.": all_rights_reserved,
        "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft", "text"),
        "Released under LGPLv2.1+": (["LGPL-2.1-or-later"], "copyleft", "text"),
    }
    assert scan_texts(spark, expected) == list(expected.values())


def test_digests_match_reference_canonicalization(spark):
    texts = [
        row["text"] for row in read_sample_rows(sample_dir("sf0.001"), "documents")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        BSD_TERMS,
        MIT,
        *(path.read_text() for path in SYSTEM_LICENSES_DIR.glob("*")),
    ]
    assert values(
        licenses.scan(documents(spark, texts)), "doc_id", "canonical_sha256"
    ) == {
        doc_id: hashlib.sha256(reference_canonical_text(text).encode()).hexdigest()
        for doc_id, text in enumerate(texts)
    }


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders and modified license texts are fictional.
    rewrapped = textwrap.indent(textwrap.fill(MIT, 11, break_long_words=False), " * ")
    bulleted = BSD_TERMS.replace("1.", "*").replace("2.", "(b)")
    expected = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Ex Ample\r\n{MIT.upper()}": "MIT",
        "/* © Ex Ample\n" + rewrapped.replace("sublicense", "sub-licence"): "MIT",
        f"Copyright 1999 X\nAll rights reserved.\n{bulleted}"
        + BSD_DISCLAIMER.replace("HOLDER", "OWNER").replace(
            " AND ", " & "
        ): "BSD-2-Clause",
    }
    expected = {
        text: ([spdx_id], "permissive", "text") for text, spdx_id in expected.items()
    } | {
        f"x = 1\n{GPL_HEADER}\n\nimport y": (
            ["GPL-3.0-or-later"],
            "copyleft",
            "paragraph",
        ),
        "Prose.\n" * 100_000
        + "// SPDX-License-Identifier: ISC": (["ISC"], "permissive", "line"),
        "License: MIT\nAll rights reserved\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
            "line",
        ),
        "Tale\nAll rights reserved.": (
            ["LicenseRef-All-Rights-Reserved"],
            "proprietary",
            "line",
        ),
        MIT.replace("free of charge", "for a fee"): NONE,
        "This is not released under the MIT License.": NONE,
        "Copyright 2031 Ex Ample": NONE,
        "": NONE,
        None: NONE,
    }
    docs = with_conflicting_columns(
        documents(spark, expected), "license", "digest", "lines", "usage"
    )
    actual = values(licenses.scan(docs), "doc_id", "licenses", "usage", "matched")
    assert actual == dict(enumerate(expected.values()))


def test_custom_licenses_with_duplicate_rows_and_null_ids(spark):
    # Synthetic license data.
    entries = [
        {"license": "Own", "usage": "internal", "text": text}
        for text in ("Ask us!", None)
    ]
    custom_licenses = make_df(
        spark, "license string, usage string, text string", entries * 2
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, [{"text": "ask US"}, {"doc_id": 1}] * 2)
    actual = values(licenses.scan(docs, custom_licenses), "doc_id", "licenses", "usage")
    assert actual == {None: (["Own"], "internal"), 1: ([], "unknown")}


def test_built_in_licenses_have_distinct_canonical_texts(spark):
    canonical = licenses.canonicalize_lines(F.col("text"))
    license_counts = (
        licenses.known_licenses(spark)
        .groupBy(canonical)
        .agg(F.count_distinct("license"))
    )
    assert {count for _, count in license_counts.collect()} == {1}


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(documents(spark, [])).collect() == []


def test_detects_sample_notices_without_python_udfs(spark, capsys):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    data_dir = sample_dir("sf0.01")
    result = queries.scan_licenses(spark, data_dir)
    result.explain()
    assert "Python" not in capsys.readouterr().out
    assert values(result, "doc_id", "licenses") == {
        row["doc_id"]: [
            spdx_id
            for line, spdx_id in notices.items()
            if line in row["text"].split("\n")
        ]
        for row in read_sample_rows(data_dir, "documents")
    }
