"""Tests for license scanning. The copyright holders and the custom license are fictional."""

from pyspark.sql import functions as F

from clipwise.llm import reports
from clipwise.llm.licenses.catalog import MIT, TEXTS, load_license_catalog
from clipwise.llm.licenses.scan import normalize_lines, scan_licenses
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD = TEXTS["BSD-3-Clause"]
CASES = [
    (
        f"The MIT Licence (MIT)\r\n\r\nCopyright © 2031 Ada Example\r\n\r\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    ("\n".join(f" * {line}" for line in MIT.upper().splitlines()), "MIT", ["MIT"]),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT", ["MIT"]),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT} It shall be used for good.", None, []),
    (
        "# Copyright (c) 2030, Example Ltd. All rights reserved.\n"
        + BSD.replace("HOLDER", "OWNER").replace("1. ", "* ").replace("2. ", "(b) "),
        "BSD-3-Clause",
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
    ),
    (
        f"{generate_text(1, 9)}\n\n{TEXTS['MPL-2.0'].replace('http', 'https')}\n \nmore",
        None,
        ["MPL-2.0"],
    ),
    (
        f"{generate_text(2, 9)}\nRELEASED under the MIT licence!\n{generate_text(3, 9)}",
        None,
        ["MIT"],
    ),
    (
        "// SPDX-License-Identifier: ISC\nLicensed under CC BY-SA 4.0",
        None,
        ["CC-BY-SA-4.0", "ISC"],
    ),
    ("This is not released under the MIT License.", None, []),
    ("Copyright 2030 Example", None, []),
]


def test_matches_only_whole_texts_paragraphs_or_lines(spark):
    result = scan_licenses(documents(spark, [text for text, _, _ in CASES]))
    expected = [(i, *case[1:]) for i, case in enumerate(CASES)]
    assert collect_sorted_rows(result, "doc_id", "text_license", "licenses") == expected


def test_normalizes_lines_to_canonical_form(spark):
    text = "(C) 2030 Example\n1. The Organisation & its\ncopyright notice: ÉTÉ 2.0"
    normalized = (
        documents(spark, [text]).select(normalize_lines(F.col("text"))).first()[0]
    )
    assert normalized.split() == ["theorganizationandits", "copyrightnoticeété20"]


def test_each_catalog_entry_matches_exactly_one_license(spark):
    entries = load_license_catalog(spark).collect()
    result = scan_licenses(documents(spark, [row.text for row in entries]))
    expected = [(i, row.license, [row.license]) for i, row in enumerate(entries)]
    assert collect_sorted_rows(result, "doc_id", "text_license", "licenses") == expected


def test_custom_catalog_with_ties_and_nulls(spark):
    entries = [
        ("B", "Do share."),
        ("A", "do share"),
        ("A", "do share"),
        ("C", None),
        (None, "x"),
    ]
    catalog = table(spark, entries, "license string, text string")
    result = scan_licenses(documents(spark, ["DO SHARE", "", "x"]), catalog)
    expected = [(0, "A", ["A", "B"]), (1, None, []), (2, None, [])]
    assert collect_sorted_rows(result, "doc_id", "text_license", "licenses") == expected


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    expected = sort_rows((doc_id, []) for doc_id, _ in set(EDGE_CASE_ROWS))
    assert (
        collect_sorted_rows(scan_licenses(odd_docs), "doc_id", "licenses") == expected
    )
    assert scan_licenses(no_docs).collect() == []


def test_report_finds_notice_lines_without_python_udfs(spark, medium_dir):
    result = reports.license_scan(spark, medium_dir)
    notice_predicate = (
        "list_contains(string_split(text, chr(10)), 'Released under the MIT License.')"
    )
    expected = query_duckdb(
        medium_dir, f"SELECT doc_id FROM documents WHERE {notice_predicate}"
    )["doc_id"]
    mit_doc_ids = {
        doc_id
        for doc_id, licenses in collect_sorted_rows(result, "doc_id", "licenses")
        if "MIT" in licenses
    }
    assert mit_doc_ids and mit_doc_ids == set(expected.to_pylist())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "RDD"))
