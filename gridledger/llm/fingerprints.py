"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash that falls in the lowest fixed fraction of the hash range. Unlike
a fixed-size sketch it grows with its text, so it supports containment search for a short text in a
very long one, and the combined sketch of several texts is the union of their sketches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    KEY_BITS,
    KEY_MASK,
    pack_owner_keys,
    owner_offsets,
    unpack_owner_keys,
    run_offsets,
    sum_by_key,
    text_chunks,
    to_lists,
)
from gridledger.llm.corpus import sanitize_text
from gridledger.llm.words import SHINGLE_WORDS, hash_shingles

SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    keep_least: bool = False,
) -> Column:
    """Return the text's distinct shingle hashes below the threshold, in ascending order.

    Case and ASCII punctuation are ignored, and a text shorter than `shingle_words` is one shingle.
    A null, empty or wordless text has an empty sketch, and a text with few shingles may too.
    `keep_least` always retains the minimum hash, so `estimate_jaccard` can distinguish short texts.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    threshold = np.uint64(fraction * 2**KEY_BITS)

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        owners, hashes = hash_shingles(texts, shingle_words)
        hashes &= KEY_MASK
        is_sampled = hashes < threshold
        if keep_least:
            offsets = run_offsets(owners)
            min_hashes = np.minimum.reduceat(hashes, offsets[:-1])
            is_sampled |= hashes == np.repeat(min_hashes, np.diff(offsets))
        sampled = np.flatnonzero(is_sampled)
        owners, keys = unpack_owner_keys(
            sum_by_key(pack_owner_keys(owners[sampled], hashes[sampled]))[0]
        )
        return to_lists(keys, owner_offsets(owners, len(texts)))

    @F.arrow_udf("array<long>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(texts[chunk]) for chunk in text_chunks(texts)]
        )

    return scaled_sketch(sanitize_text(text))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as comma-separated hexadecimal numbers."""
    return F.lower(F.array_join(F.transform(hashes, F.hex), ","))


def downsample_sketch(hashes: Column | str, fraction: float) -> Column:
    """Downsample a sketch to a smaller `fraction`, to compare sketches of different scales."""
    return F.filter(hashes, lambda value: value < int(fraction * 2**KEY_BITS))


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if `query` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Equal sketches always give 1."""
    n_common = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_common, F.size(left) + F.size(right) - n_common), F.lit(1.0)
    )


def fingerprint_documents(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `doc_id` and `sketch` for every row, including duplicates, without a shuffle.

    Texts are not truncated, null ids are preserved, and other columns are ignored.
    """
    return docs.select(
        "doc_id", sketch("text", fraction, shingle_words).alias("sketch")
    )


def merge_groups(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by group, with one row per `hash` since a group may span most of a corpus."""
    return sketches.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def estimate_group_containment(
    groups: DataFrame, reference: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate each group's `containment` in all of `reference`. Both come from `merge_groups`."""
    reference_hashes = (
        reference.select("hash").distinct().withColumn("is_known", F.lit(1.0))
    )
    return (
        groups.join(reference_hashes, "hash", "left")
        .groupBy(*group_cols)
        .agg(F.avg(F.zeroifnull("is_known")).alias("containment"))
    )
