"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block bucket class_id col contaminated copies copy count d0 digest domain findings found "
    "id_hash is_good licence n_tokens node pos quality rate row score segment sketch term text_hash"
).split()


def words(seed: object, count: int) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(count)
    ]


def make_text(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


VERY_LONG_TEXT = make_text("long", 150_000) + " " + "x" * 300_000

# Covers null IDs and texts, texts with no words, very long text, a duplicate row, and an ID with two texts.
EDGE_CASE_DOCUMENTS = [
    (None, make_text("no id", 30)),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "?! 12 ..."),
    (5, VERY_LONG_TEXT),
    (6, make_text("twice", 30)),
    (6, make_text("twice", 30)),
    (7, make_text("one", 30)),
    (7, make_text("other", 30)),
    (-(2**63), "Straße İstanbul 𝔘𝔫𝔦 漢字\x00かな 🙂"),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, adding CONFLICTING_COLUMN_NAMES as columns."""
    docs = table(spark, rows, "doc_id long, text string, lang string")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_shingles(text: str | None, size: int = 5) -> list[tuple[str, ...]]:
    tokens = split_words((text or "").lower())
    return [
        tuple(tokens[n : n + size])
        for n in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
