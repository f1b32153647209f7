"""Test licence detection by digest of normalized text. The copyright holders are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from holdfast.llm import license_texts, queries
from holdfast.llm.license_texts import ALL_RIGHTS_RESERVED, MIT
from holdfast.llm.licenses import builtin_catalog, read_catalog, scan_licenses
from tests.compare import get_physical_plan, table
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

BSD = license_texts.TEXTS["BSD-3-Clause"][0]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
}


def test_full_text_match_ignores_insignificant_differences(spark):
    rewrapped = textwrap.fill(MIT.replace("sublicense", "sub-licence"), 14)
    assert "\ncopyright" in rewrapped
    bulleted = (
        re.sub(r"\d\. ", " * ", BSD)
        .replace("HOLDER OR", "OWNER OR")
        .replace(" AND ", " & ")
    )
    cases = {
        f"MIT License\r\n\r\nCopyright (c) 2031 Ada Example\r\n{MIT.upper()}": "MIT",
        textwrap.indent(f"© Example Ltd\n{rewrapped}", "// "): "MIT",
        f"Copyright 2030-2031, Example\nAll rights reserved.\n{bulleted}": "BSD-3-Clause",
        license_texts.APACHE_HEADER.replace("http:", "https:"): "Apache-2.0",
        MIT.replace("is hereby", "is not hereby"): None,
        f"{MIT}\nExcept on Sundays.": None,
        "Not released under the MIT License.": None,
    }
    result_df = scan_licenses(
        make_documents_df(spark, list(cases)), builtin_catalog(spark)
    )
    expected = [
        (n, name, [name] if name else []) for n, name in enumerate(cases.values())
    ]
    assert table(result_df, "doc_id", "license", "licenses") == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no copies of licences"
)
def test_matches_long_licenses_by_digest(spark):
    spdx_ids = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
    }
    texts = [(SYSTEM_LICENSES / filename).read_text() for filename in spdx_ids]
    variants = [
        text.replace("[yyyy]", "2031").replace("icense", "icence").upper()
        for text in texts
    ]
    result_df = scan_licenses(
        make_documents_df(spark, variants), builtin_catalog(spark)
    )
    assert table(result_df, "doc_id", "license") == list(enumerate(spdx_ids.values()))


def test_detects_corpus_notices_without_python_udfs(spark, corpus_dir, corpus):
    result_df = queries.detected_licenses(spark, corpus_dir)
    expected = {
        doc_id: [
            name
            for line, name in NOTICES.items()
            if line in (row["text"] or "").split("\n")
        ]
        for doc_id, row in corpus.items()
    }
    assert any(expected.values())
    assert table(result_df, "doc_id", "licenses") == sorted(expected.items())
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result_df))


def test_handles_edge_cases_with_file_based_catalog(spark, tmp_path, as_if_large):
    catalog_texts = {
        "Own 1.0+": "Share it\nkindly.",
        "Twin": "SHARE IT, KINDLY",
        "Blank": "--",
    }
    for name, text in catalog_texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    long_text = f"{generate_text(500, 0) * 300}\n\nShare\nit kindly\n\nThe end."
    rows = [(None, "share it kindly"), (1, None), (1, None), (2, "--"), (3, long_text)]
    docs_df = add_conflicting_columns(
        make_df(spark, rows), "license", "digest", "key", "lines"
    )
    result_df = scan_licenses(docs_df, read_catalog(spark, str(tmp_path)))
    *short_rows, long_row = table(result_df, "doc_id", "license", "licenses", "digest")
    assert short_rows == [
        (
            None,
            "Own 1.0+",
            ["Own 1.0+", "Twin"],
            hashlib.sha256(b"shareitkindly").hexdigest(),
        ),
        *((doc_id, None, [], hashlib.sha256().hexdigest()) for doc_id in (1, 2)),
    ]
    assert long_row[:3] == (3, None, ["Own 1.0+", "Twin"])


def test_empty_tables(spark):
    catalog_df = builtin_catalog(spark)
    assert scan_licenses(make_documents_df(spark, []), catalog_df).collect() == []
    unmatched_df = scan_licenses(make_documents_df(spark, [MIT]), catalog_df.limit(0))
    assert table(unmatched_df, "license") == [(None,)]
