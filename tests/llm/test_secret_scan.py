"""Tests for secret detection and redaction in code and configuration. All credentials are fake."""

import re
import time
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridledger.llm import secret_scan
from gridledger.llm.queries import secret_spans
from gridledger.llm.secret_scan import (
    find_secrets,
    redact,
    redact_secrets,
    scan_secrets,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, VERY_LONG_TEXT, documents

TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "'",
    "AKIA",
    "MADEUP12",
]
TEXT_FRAGMENTS += [
    "0a1b2c3d4e5f",
    "x",
    "+",
    "\n",
    "${x}",
    "🙂",
    "pwd",
    "<pwd>",
    "</",
    "f(",
    '"""',
    "\\",
]
PATTERNS = [
    (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
]


def get_findings(text):
    findings = (
        f for f in find_secrets(text) if f.kind not in secret_scan.PATTERN_KINDS
    )
    return [
        (finding.kind, text[finding.start : finding.end], finding.target)
        for finding in findings
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=500, deadline=None)
def test_pattern_findings_match_reference_regexes_and_are_fully_redacted(text):
    expected = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    findings = [
        (f.start, secret_scan.KINDS.index(f.kind), f.end) for f in find_secrets(text)
    ]
    assert [finding for finding in findings if finding[1] < len(PATTERNS)] == expected
    assert not findings or re.search(secret_scan.PREFILTER_PATTERN, text)
    assert not {f.kind for f in find_secrets(redact(text))} & set(
        secret_scan.PATTERN_KINDS
    )


@pytest.mark.parametrize(
    ("text", "target"),
    [
        ('db_pwd = "m@de-Up 9!"', "db_pwd"),
        ("const signingKey: string = `m@de-Up 9!`;", "signingKey"),
        ('{"user": "ada", "passphrase": "m@de-Up 9!"}', "passphrase"),
        ("$config['private_key'] => 'm@de-Up 9!',", "private_key"),
        ('it\'s set by self.pwd := r"m@de-Up 9!"', "self.pwd"),
        ('#define WIFI_PASSPHRASE "m@de-Up 9!"', "WIFI_PASSPHRASE"),
        ("<Password>m@de-Up 9!</Password>", "Password"),
        ('<add key="DbPassword" value="m@de-Up 9!"/>', "DbPassword"),
        ("- name: DB_PASSWORD\n  value: 'm@de-Up 9!'", "DB_PASSWORD"),
        ('pwd = os.environ.get("DB_PWD", "m@de-Up 9!")', "pwd"),
        ("dsn = \"host=db;Pwd='m@de-Up 9!'\"", "Pwd"),
    ],
)
def test_detects_literals_assigned_to_sensitive_names_across_syntaxes(text, target):
    assert get_findings(text) == [("literal", "m@de-Up 9!", target)]


def test_propagates_constants_through_variables():
    code = """
        head = "stale-1"; head = "m4de"; tail = 'Up-77'; other = "n0t-this"
        both = head + tail
        settings.pwd = f"{both}{LATER}"
        LATER = "l4ter-one"
    """
    constants = "m4de", "Up-77", "l4ter-one"
    assert get_findings(code) == [
        ("propagated", constant, "settings.pwd") for constant in constants
    ]
    assert get_findings("a = b\nb = a\npwd = a") == []


@pytest.mark.parametrize(
    "text",
    [
        'pwd = "<your password>"',
        'pwd = "********"',
        'pwd = os.getenv("DB_PWD_1")',
        'pwd = secrets["DB_PWD_1"]',
        "pwd: ${DB_PWD_1}",
        'password_file = "/etc/app/pw1"',
        'if pwd == "m@de-Up 9!":',
        'author = "m@de-Up 9!"; compass = "m@de-Up 9!"',
        "They let it pass: nothing happened.",
    ],
)
def test_ignores_placeholders_lookups_and_non_sensitive_names(text):
    assert find_secrets(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "a.", ".", "x = x + x\n", "x='", 'x="y=\\"', "f(", "<a>", " "]
)
def test_scans_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(f"pwd = {unit * 50_000}\npwd = x")
    assert time.process_time() - start_time < 10


def test_spans_use_code_point_offsets_and_are_hashed(spark, tmp_path):
    text = f'🙂 token = "{"0a" * 12}" AKIA{"MADEUP00" * 2}\npwd = "m@de-Up"'
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2:35,hex:11:35,access:37:57"
    assert sorted(secret_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},literal:65:72",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_scans_and_redacts_edge_case_rows_without_truncation(spark):
    with_secret = f"{VERY_LONG_TEXT} token='{'0a' * 12}'"
    redacted = f"{VERY_LONG_TEXT} token='[SECRET]'"
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, with_secret)]).withColumn(
        "n_chars", F.length("text")
    )
    counts = Counter(
        (row.doc_id, len(row.findings)) for row in scan_secrets(docs).collect()
    )
    assert counts == Counter(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS), (9, 2)]
    )

    result = redact_secrets(docs)
    assert result.dtypes == docs.dtypes
    assert Counter(row[:2] for row in result.collect()) == Counter(
        [*EDGE_CASE_DOCUMENTS, (9, redacted)]
    )
    assert result.filter("n_chars != length(text)").isEmpty()
    assert (
        scan_secrets(docs.limit(0)).isEmpty()
        and redact_secrets(docs.limit(0)).isEmpty()
    )
