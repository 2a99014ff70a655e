import hashlib
import textwrap

from starsift.llm import jobs, licenses
from starsift.llm.license_texts import FULL_TEXTS
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
)
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def run_license_scan(spark, texts, known_licenses=None):
    result_df = licenses.scan_licenses(documents(spark, texts), known_licenses)
    return [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "license", "licenses")
    ]


def test_matching_ignores_formatting_spelling_and_copyright_lines(spark):
    # The copyright holders are fictional.
    commented = textwrap.indent(textwrap.fill(MIT, 31), " * ")
    bsd_variant = BSD.replace("holder", "owner").replace("1.", "*").replace("2.", "(b)")
    texts = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 A. Nobody\r\n{MIT.upper()}",
        f"/* © Example Ltd\n{commented}\n */",
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”"),
        f"Copyright 1999-2001 Nobody\nAll rights reserved.\n{bsd_variant}",
        BSD.replace("above copyright", "above\ncopyright"),
    ]
    assert [license_id for license_id, _ in run_license_scan(spark, texts)] == [
        "MIT"
    ] * 3 + ["BSD-3-Clause"] * 2


def test_modified_truncated_or_extended_text_does_not_match(spark):
    texts = [
        MIT.replace("free of", "for a"),
        MIT[:-30],
        MIT + "Not for evil.",
        *EDGE_CASE_TEXTS,
    ]
    assert run_license_scan(spark, texts) == [(None, [])] * len(texts)


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        "Words.\nReleased under the MIT licence\nMore.\n// SPDX-License-Identifier: Apache-2.0",
        "Words.\n\nThis work is licensed under\nCC BY-SA 4.0.\n\nMore.",
        "It was never released under the MIT License.",
        "ALL RIGHTS RESERVED",
    ]
    expected = [["Apache-2.0", "MIT"], ["CC-BY-SA-4.0"], [], [ALL_RIGHTS_RESERVED]]
    assert run_license_scan(spark, texts) == [(None, names) for names in expected]


def test_custom_license_directory_replaces_built_in_licenses(spark, tmp_path):
    for name, text in [
        ("Tea-2.0", "Buy me\ntea."),
        ("Tea-1.0", "buy me tea"),
        ("Blank", ""),
    ]:
        (tmp_path / f"{name}.txt").write_text(text)
    actual = run_license_scan(
        spark, ["Buy me tea!", MIT, ""], licenses.read_licenses(spark, str(tmp_path))
    )
    assert actual == [("Tea-1.0", ["Tea-1.0"]), (None, []), (None, [])]


def test_deduplicates_rows_and_keeps_null_ids(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "A b."), (1, "a, B"), (None, None)])
    assert collect_sorted_tuples(licenses.scan_licenses(docs), "doc_id", "digest") == [
        (None, hashlib.sha256(b"").hexdigest()),
        (1, hashlib.sha256(b"ab").hexdigest()),
    ]


def test_job_finds_all_notices_without_python_udfs(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for line, name in notices.items() if line in text.split("\n")
            ),
        )
        for doc_id, text in read_document_texts(data_dir).items()
    ]
    report = jobs.license_report(spark, data_dir)
    assert collect_sorted_tuples(report, "doc_id", "licenses") == expected
    assert not any(
        keyword in get_physical_plan(report)
        for keyword in ("Python", "Arrow", "Pandas")
    )
