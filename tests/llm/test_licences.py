"""Licence digests ignore form and nothing else. The copyright holders are made up."""

import re
import textwrap
from collections import Counter

from gridledger.llm.corpus import read_corpus
from gridledger.llm.licence_texts import (
    APACHE_HEADER,
    END_OF_TERMS,
    FULL_TEXTS,
    MIT,
    long_texts,
)
from gridledger.llm.licences import builtin_licences, read_licences, scan_licences
from gridledger.llm.queries import document_licences
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    documents,
    make_text,
    table,
)

BSD = FULL_TEXTS["BSD-3-Clause"]


def scanned(spark, texts, catalogue=None):
    result = scan_licences(
        documents(spark, enumerate(texts)), catalogue or builtin_licences(spark)
    )
    return [(row.licence, row.stated) for row in sorted(result.collect())]


def test_matching_ignores_formatting_and_spelling_variants(spark):
    variants = [
        BSD.upper(),
        BSD.replace("\n", "\r\n"),
        textwrap.indent(BSD, " * "),
        BSD.replace('"AS IS"', "“AS IS”").replace(" and ", " & "),
        BSD.replace("copyright holder", "copyright\nowner"),
        re.sub(r"(?m)^\d\.", "  *", BSD),
        re.sub(r"(?m)^(\d)\.", lambda bullet: f"({' abc'[int(bullet[1])]})", BSD),
        f"Copyright (c) 2031 Ada Example\nAll rights reserved.\n\n{BSD}",
        f"# © Example & Sons\n# Copyright 1999-2031, Others\n{BSD}",
    ]
    assert {licence for licence, _ in scanned(spark, variants)} == {"BSD-3-Clause"}
    british_spelling = MIT.replace("sublicense", "sub-licence")
    with_title = f"The MIT Licence\n\nCopyright <year> Ada\n\n{british_spelling}"
    assert scanned(spark, [with_title]) == [("MIT", ["MIT"])]


def test_matching_ignores_line_wrapping(spark):
    cases = [(name, width) for name in FULL_TEXTS for width in range(20, 90)]
    matches = scanned(
        spark, [textwrap.fill(FULL_TEXTS[name], width) for name, width in cases]
    )
    assert [licence for licence, _ in matches] == [name for name, _ in cases]


def test_modified_wording_does_not_match(spark):
    modified_texts = [
        BSD.replace("must retain", "may retain"),
        f"{BSD} Not for resale.",
        BSD[:-40],
    ]
    modified_notices = [
        "Not licensed under the MIT License.",
        "Licensed under CC BY-NC 3.0.",
    ]
    assert scanned(spark, modified_texts + modified_notices) == [(None, [])] * 5


def test_detects_notices_in_lines_and_paragraphs(spark):
    texts = [
        f"{VERY_LONG_TEXT}\nReleased under the MIT licence!\nLicensed under CC BY-NC 4.0.",
        f"{textwrap.indent(APACHE_HEADER, '// ')}\n//\n// {make_text(1, 9)}",
        "/* SPDX-License-Identifier: MPL-2.0 */",
    ]
    assert scanned(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        (None, ["Apache-2.0"]),
        ("MPL-2.0", ["MPL-2.0"]),
    ]


def stated_by(name):
    """Return the expected `stated` IDs for a licence, including notices quoted in its appendix."""
    if name == "MPL-1.1":
        return ["LicenseRef-All-Rights-Reserved", name]
    return (
        [name, f"{name}-or-later"]
        if name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1")
        else [name]
    )


def test_long_licences_match_with_or_without_appendix(spark):
    texts = long_texts()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= texts.keys()
    terms = {
        n: t.partition(END_OF_TERMS)[0] for n, t in texts.items() if END_OF_TERMS in t
    }
    expected = [(name, stated_by(name)) for name in texts] + [
        (name, [name]) for name in terms
    ]
    assert scanned(spark, [*texts.values(), *terms.values()]) == expected


def test_detects_full_licences_embedded_in_longer_documents(spark):
    texts = FULL_TEXTS | long_texts()
    equivalent = BSD.replace("HOLDER OR", "OWNER OR")
    modified = BSD.replace("must", "may")
    embedded = [*texts.values(), equivalent, modified]
    matches = scanned(
        spark,
        [f"{make_text(1, 30)}\n\n{text}\n\n{make_text(2, 30)}" for text in embedded],
    )
    assert matches == [
        (None, stated) for stated in (*map(stated_by, texts), ["BSD-3-Clause"], [])
    ]


def test_custom_catalogue_loads_from_files_and_handles_edge_case_rows(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nas you like.")
    edge_cases = [
        ("Own-2.0", "use it as you like"),
        (None, "nameless"),
        ("Void", None),
        ("Dots", "..."),
    ]
    catalogue = read_licences(spark, str(tmp_path)).union(
        table(spark, edge_cases, "licence string, t string")
    )
    matches = scanned(spark, ["USE IT AS YOU LIKE", "nameless", ""], catalogue)
    assert matches == [("Own-1.0", ["Own-1.0"]), (None, []), (None, [])]
    assert scanned(spark, [MIT], catalogue.limit(0)) == [(None, [])]


def test_edge_case_rows_match_no_licence(spark):
    catalogue = builtin_licences(spark)
    rows = scan_licences(documents(spark, EDGE_CASE_DOCUMENTS), catalogue).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        n for n, _ in set(EDGE_CASE_DOCUMENTS)
    )
    assert all(
        (len(row.digest), row.licence, row.stated) == (64, None, []) for row in rows
    )
    assert scan_licences(documents(spark, []), catalogue).isEmpty()


def test_detects_all_notices_in_sample_corpus(spark, sample_dir):
    expected = read_corpus(spark, sample_dir).filter(
        "text rlike '(?i)licens|rights reserved'"
    )
    actual = document_licences(spark, sample_dir).filter("size(stated) > 0")
    assert (
        set(actual.select("doc_id").collect())
        == set(expected.select("doc_id").collect())
        != set()
    )
