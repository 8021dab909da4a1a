"""Licence detection by canonical digest lookup.

Each text is normalized to its legally significant content, roughly following the SPDX matching
guidelines, and its digest is joined against those of known licences. Matching is exact: changing
one word prevents a match. To find notices embedded in other documents, each paragraph and line is
also looked up, as is each sequence of paragraphs with the prefix and length of a known text.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.corpus import sanitize_text
from gridledger.llm.licence_texts import known_texts
from gridledger.operators.joins import materialize_lookup

# Spelling variants treated as equivalent in licences. Stems cover all inflected forms.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

LINE_START = r"(?m)^[^\p{L}\p{N}\n]{0,40}?"
COPYRIGHT_SIGN = r"(?:\(c\)|©)"
RIGHTS_RESERVED = r"\n[^\p{L}\p{N}\n]{0,40}all rights reserved\.?"
# Lines that merely start with "copyright notice" or a "(c)" list marker must not match.
COPYRIGHT_LINE = (
    rf"(?:copyright[ \t:]*(?:{COPYRIGHT_SIGN}|\d{{4}}|[<\[{{])|©|\(c\)[ \t]*\d{{4}})[^\n]*"
    rf"(?:{RIGHTS_RESERVED})?"
)
# A bullet must start a line or a sentence, so the number in "version 3." does not match.
BULLET = r"(?:\d{1,2}|[a-z])[.)](?=\s+\p{L})"
IGNORED_TEXT_PATTERN = rf"{LINE_START}(?:{COPYRIGHT_LINE}|{BULLET})|[.:;] +\(?{BULLET}"
PUNCTUATION = r"[^a-z\n\p{L}\p{N}]+"
PREFIX_LENGTH = 16


def _canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase letters and digits in canonical spelling, keeping line breaks."""
    lowered = F.lower(F.replace(text, F.lit("&"), F.lit("and")))
    body = F.regexp_replace(lowered, IGNORED_TEXT_PATTERN, "")
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        EQUIVALENT_SPELLINGS.items(),
        F.regexp_replace(body, PUNCTUATION, ""),
    )


def _unwrap_lines(lines: Column | str) -> Column:
    unwrapped = F.replace(lines, F.lit("\n"), F.lit(""))
    return F.replace(unwrapped, F.lit("copyrightowner"), F.lit("copyrightholder"))


def _digest(lines: Column | str) -> Column:
    return F.sha2(_unwrap_lines(lines), 256)


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the normalized text.

    Case, whitespace, punctuation, bullets, copyright lines and spelling variants are ignored.
    """
    return _digest(_canonical_lines(sanitize_text(text)))


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return `licence` and `text` for common licences, file headers and one-line notices."""
    licences, texts = zip(*known_texts())
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read `licence` and `text` from a directory with one file per licence, e.g. `GPL-3.0.txt`."""
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(name.alias("licence"), F.col("value").alias("text"))


def _split_paragraphs(lines: Column | str) -> Column:
    """Split normalized text into non-empty paragraphs, each unwrapped to a single line."""
    unwrapped = F.transform(
        F.split(lines, "\n\n"), lambda p: F.replace(p, F.lit("\n"), F.lit(""))
    )
    return F.array_remove(unwrapped, "")


def _find_candidate_passages(paragraphs: Column, licences: DataFrame) -> Column:
    """Find passages that share a known multi-paragraph text's prefix, extended to its length."""
    texts = licences.select(
        _split_paragraphs(_canonical_lines(sanitize_text())).alias("parts")
    )
    unwrapped = _unwrap_lines(F.array_join("parts", ""))
    signatures_df = texts.filter(F.size("parts") > 1).select(
        F.substring(unwrapped, 1, PREFIX_LENGTH), F.octet_length(unwrapped)
    )
    signatures = sorted(set(signatures_df.collect()))
    if not signatures:
        return F.array()
    prefix_len = min(len(prefix) for prefix, _ in signatures)
    lengths = {}
    for prefix, length in signatures:
        lengths.setdefault(prefix[:prefix_len], []).append(length)
    length_map = F.create_map(
        *(F.lit(part) for pair in lengths.items() for part in pair)
    )

    def build_span(start: Column, length: Column) -> Column:
        def append_paragraph(acc: Column, paragraph: Column) -> Column:
            extended = F.concat(acc, _unwrap_lines(paragraph))
            return F.when(F.octet_length(acc) < length, extended).otherwise(acc)

        return F.aggregate(
            F.slice(paragraphs, start, length), F.lit(""), append_paragraph
        )

    def find_spans_at(paragraph: Column, index: Column) -> Column:
        lookahead = F.array_join(F.slice(paragraphs, index + 1, 2 * prefix_len), "")
        head = F.when(F.length(paragraph) < 2 * prefix_len, lookahead).otherwise(
            paragraph
        )
        prefix = F.substring(
            _unwrap_lines(F.substring(head, 1, 2 * prefix_len)), 1, prefix_len
        )
        return F.transform(
            F.try_element_at(length_map, prefix), lambda n: build_span(index + 1, n)
        )

    return F.flatten(F.array_compact(F.transform(paragraphs, find_spans_at)))


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Match each document against the reference texts in `licences` (`licence`, `text`).

    Returns `doc_id`, the full-text `digest`, the `licence` with that digest (or null), and
    `stated`: the sorted licences matching the full text, a line, or one or more paragraphs.

    Null texts are treated as empty and match nothing. Rows are deduplicated by id and text, and
    null ids are preserved. If reference texts share a digest, the name that sorts first is used.
    Reference texts with a null name are ignored, as are other columns of either table.
    """
    digests = (
        licences.select("licence", canonical_digest("text").alias("digest"))
        .filter(
            F.col("licence").isNotNull() & (F.col("digest") != F.sha2(F.lit(""), 256))
        )
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    canonical = docs.select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("version"),
        _canonical_lines(sanitize_text()).alias("lines"),
    ).withColumn("parts", _split_paragraphs("lines"))
    paragraphs = F.when(F.contains("lines", F.lit("\n\n")), F.split("lines", "\n\n"))
    candidates = F.concat(
        F.array("lines"), paragraphs.otherwise(F.array()), F.split("lines", "\n")
    )
    candidates = F.concat(
        candidates, _find_candidate_passages(F.col("parts"), licences)
    )
    is_full_text = F.col("pos") == 0
    return (
        canonical.select("doc_id", "version", F.posexplode_outer(candidates))
        .select("doc_id", "version", "pos", _digest("col").alias("digest"))
        .join(materialize_lookup(digests), "digest", "left")
        .filter(is_full_text | F.col("licence").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.max(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("stated"),
        )
        .drop("version")
    )
