"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ["id_hash", "text_hash"]

# The JVM reuses small Arrow buffers, but maps new memory for every batch at the default 64 MB.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1m"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `conversations` with all their columns.

    Also sets a small Arrow batch size for the rest of the session, unless one is already set.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, None) or BATCH_BYTES
    )
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a join key."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def row_key() -> list[Column]:
    """Return the non-null `ROW_KEY` columns, which distinguish different texts with the same id."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    ]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct alongside its key, to avoid column name collisions."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
