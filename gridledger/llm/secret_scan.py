"""Detect and redact credentials using assignment-aware lexing.

Three fixed regexes cover the simple cases. In addition, each text is lexed into assignments, and
constants are propagated through the variables they are assigned to. Each constant is scored by
the most sensitive variable name it reaches and by how closely it resembles a real secret.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.assignments import Assignment, Literal, parse_assignments
from gridledger.llm.corpus import sanitize_text

FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, target: string, score: double>>"
)
MIN_SCORE = 0.5
MIN_LENGTH = 6
REDACTED = "[SECRET]"

# Fixed patterns, in tie-break order for findings with the same start offset.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
KEY_FORMATS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
PATTERN_KINDS = ("assign", *KEY_FORMATS)
KINDS = (*PATTERN_KINDS, "literal", "propagated")

# Confidence that a variable holds a secret when its name contains this word or key type.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "secretkey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "token": 0.9,
    "pwd": 0.9,
    "credential": 0.8,
    "credentials": 0.8,
    "authorization": 0.8,
    "pass": 0.7,
    "auth": 0.7,
}
# Names ending in one of these words hold metadata about a secret rather than its value.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint error expiry field file header hint id label length message name path "
    "policy prompt type uri url user".split()
)
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER = re.compile(
    r"(?i)[<\[{%].*[>\]}%]|\$\w+|(.)\1*|none|null|true|false|undefined|required|change_?me"
    r"|(your|example|dummy|placeholder|redacted).*"
)
WORDS_ONLY = re.compile(r"[^\W\d]+(?:[ .-]+[^\W\d]+)*\W*")

# Every finding requires one of these patterns, so texts with no match are skipped.
PREFILTER_PATTERN = "|".join(
    [
        *(pattern.pattern for pattern in KEY_FORMATS.values()),
        *(f"(?i:{word.removesuffix('key')})" for word in SENSITIVE_WORDS),
    ]
)


class Finding(NamedTuple):
    """A detected secret whose value spans `value_start` to `end`. Offsets are in code points."""

    kind: str
    start: int
    end: int
    target: str | None
    score: float
    value_start: int


def score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    key_bigrams = (
        first + second for first, second in zip(words, words[1:]) if second == "key"
    )
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *key_bigrams))


def score_secret_likelihood(value: str, is_quoted: bool) -> float:
    """Score how likely a constant is a secret: 0 for placeholders, 1 for long random strings."""
    if len(value) < (
        MIN_LENGTH // 2 if is_quoted else MIN_LENGTH
    ) or PLACEHOLDER.fullmatch(value):
        return 0.0
    if not is_quoted and WORDS_ONLY.fullmatch(value):
        return 0.4
    entropy_bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    return min(1.0, 0.55 + entropy_bits / 128)


def _pattern_findings(text: str) -> Iterator[Finding]:
    for match in ASSIGN.finditer(text):
        if len(match[2]) >= MIN_LENGTH:
            yield Finding("assign", *match.span(), match[1], 1.0, match.start(2))
    for kind, pattern in KEY_FORMATS.items():
        for match in pattern.finditer(text):
            yield Finding(kind, *match.span(), None, 1.0, match.start())


def _resolve_data_flow(
    statements: list[Assignment],
) -> Iterator[tuple[list[Literal], list[int]]]:
    """Yield each assignment's constants and the indices of the assignments it references.

    A name resolves to its most recent assignment or, for a forward reference, to its first one.
    """
    names = [statement.target.rpartition(".")[2] for statement in statements]
    bindings = {name: idx for idx, name in reversed(list(enumerate(names)))}
    for idx, statement in enumerate(statements):
        constants, sources = [], [
            bindings.get(n.rpartition(".")[2]) for n in statement.references
        ]
        for literal in statement.literals:
            source = (
                bindings.get(literal.variable.rpartition(".")[2])
                if literal.variable
                else None
            )
            if source is None:
                constants.append(literal)
            sources.append(source)
        yield constants, [source for source in sources if source is not None]
        bindings[names[idx]] = idx


def _assignment_findings(text: str) -> Iterator[Finding]:
    """Trace data flow back from each target, most sensitive first, scoring each constant once."""
    statements = list(parse_assignments(text))
    flows = list(_resolve_data_flow(statements))
    visited = set()
    weights = [score_name_sensitivity(statement.target) for statement in statements]
    for sink in sorted(
        filter(weights.__getitem__, range(len(weights))), key=lambda i: -weights[i]
    ):
        stack = [sink]
        while stack:
            if (idx := stack.pop()) in visited:
                continue
            visited.add(idx)
            constants, sources = flows[idx]
            stack += sources
            kind = "literal" if idx == sink else "propagated"
            target = statements[sink].target
            for const in constants:
                score = weights[sink] * score_secret_likelihood(
                    text[const.start : const.end], const.is_quoted
                )
                yield Finding(kind, const.start, const.end, target, score, const.start)


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return findings sorted by start, then kind, skipping constants a pattern matched exactly."""
    findings = list(_pattern_findings(text))
    seen_spans = {(finding.value_start, finding.end) for finding in findings}
    for finding in _assignment_findings(text):
        if (
            finding.score >= min_score
            and (finding.start, finding.end) not in seen_spans
        ):
            seen_spans.add((finding.start, finding.end))
            findings.append(finding)
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def redact(text: str, min_score: float = MIN_SCORE) -> str:
    """Replace each secret, or group of overlapping secrets, with the redaction marker."""
    parts, position = [], 0
    for start, end in sorted(
        (f.value_start, f.end) for f in find_secrets(text, min_score)
    ):
        if start >= position:
            parts += [text[position:start], REDACTED]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _map_candidate_texts(texts: pa.Array, func: Callable[[str], object]) -> list:
    """Apply `func` to each text that matches the prefilter, returning None for the others."""
    results = [None] * len(texts)
    for idx in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        results[idx] = func(texts[idx].as_py())
    return results


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Scan the full text of every row, including duplicates, and return `doc_id` and `findings`.

    A finding has a `kind`, `start` and exclusive `end` offsets in code points, the `target` name
    it is assigned to, and a `score`. The `assign` kind spans both name and value; other kinds span
    only the secret. Null and empty texts have no findings. Null ids are preserved, and other
    columns are ignored. Does not shuffle.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "target": pa.string(),
    }
    arrow_type = pa.list_(pa.struct({**fields, "score": pa.float64()}))

    @F.arrow_udf(FINDINGS_TYPE)
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        results = _map_candidate_texts(
            texts, lambda text: find_secrets(text, min_score)
        )
        return pa.array(
            [[f._asdict() for f in findings or []] for findings in results], arrow_type
        )

    return docs.select("doc_id", find_secrets_udf(sanitize_text()).alias("findings"))


def redact_column(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each secret in a text column with the redaction marker, preserving nulls."""

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_candidate_texts(texts, lambda s: redact(s, min_score)), pa.string()
        )

    return F.coalesce(redact_udf(sanitize_text(text)), text)


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact `text` and recompute `n_chars` if present, preserving all rows and columns."""
    redacted_docs = docs.withColumn("text", redact_column("text", min_score))
    if "n_chars" not in docs.columns:
        return redacted_docs
    redacted_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_docs.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))
