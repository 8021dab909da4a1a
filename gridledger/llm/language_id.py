"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, with spaces marking
word boundaries. Each document is assigned the language whose profile has the smallest
out-of-place distance from the document's own profile.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    CHUNK_BYTES,
    KEY_BITS,
    pack_owner_keys,
    unpack_owner_keys,
    rebatch_by_bytes,
    sum_by_key,
    text_chunks,
    flatten_indices,
)
from gridledger.llm.corpus import sanitize_text

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 256
# Random letters score about 0.25, while even very short natural-language texts score above 0.5.
MIN_SCORE = 0.35

# Every letter's code point fits in this many bits, so a trigram packs into a collision-free key.
LETTER_BITS = KEY_BITS // 3
SPACE = ord(" ")

# Bytes of text to pre-aggregate before emitting n-gram counts to Spark.
COUNT_BATCH_BYTES = 2**23

Profiles = Mapping[str, Sequence[str]]


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(letter) << (LETTER_BITS * pos) for pos, letter in enumerate(ngram[::-1])
    )


def _decode_ngram(key: int) -> str:
    codes = (key >> (LETTER_BITS * pos) & (2**LETTER_BITS - 1) for pos in (2, 1, 0))
    return "".join(chr(code) for code in codes if code)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased code points, the text index of each, and a mask of texts with a letter.
    Characters other than letters and combining marks are replaced with spaces."""
    joined = " ".join(["", *texts.to_pylist(), " "])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    present = np.flatnonzero(np.bincount(codes))
    folded = np.full(present[-1] + 1, SPACE, np.uint32)
    is_letter = np.zeros(present[-1] + 1, bool)
    for code in present[present < 2**LETTER_BITS]:
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            folded[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    sizes = np.asarray(pc.utf8_length(texts)) + 1
    has_letter = np.logical_or.reduceat(is_letter[codes], np.cumsum(sizes) - sizes)
    return (
        folded[codes],
        np.repeat(np.arange(len(texts), dtype=np.uint16), sizes),
        has_letter,
    )


def _count_ngrams(
    letters: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (owner, n-gram) keys, in `pack_owner_keys` format, and their counts."""
    partials = []
    for start in range(0, len(owners), CHUNK_BYTES):
        owner = owners[start : start + CHUNK_BYTES].astype(np.uint64) << np.uint64(
            KEY_BITS
        )
        codes = letters[start : start + len(owner) + 2].astype(np.uint64)
        bigrams = codes[:-2] << np.uint64(LETTER_BITS) | codes[1:-1]
        trigrams = bigrams << np.uint64(LETTER_BITS) | codes[2:]
        first_mask = codes[:-2] != SPACE
        second_mask = codes[1:-1] != SPACE
        # N-grams outside any word or spanning two words are zeroed, so they sort first.
        ngrams = [
            (owner | codes[:-2]) * first_mask,
            (owner | bigrams) * (first_mask | second_mask),
        ]
        keys, counts = sum_by_key(
            np.concatenate([*ngrams, (owner | trigrams) * second_mask])
        )
        partials.append((keys[keys > 0], counts[keys > 0]))
    return (
        partials[0]
        if len(partials) == 1
        else sum_by_key(*map(np.concatenate, zip(*partials)))
    )


def learn_profiles(
    docs: DataFrame,
    profile_size: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, list[str]]:
    """Return the most frequent n-grams per `lang`, counted over full texts, duplicates included.

    Ties are broken by shorter n-gram, then by code point. Rows with a null `lang` or `text` are
    ignored, and an empty table yields no profiles. Raises `ValueError` if there are more than
    `max_languages` labels.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, COUNT_BATCH_BYTES):
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                partials = []
                for chunk in text_chunks(texts):
                    letters, owners, _ = _extract_letters(texts[chunk])
                    partials.append(_count_ngrams(letters, np.zeros_like(owners)))
                ngrams, counts = sum_by_key(*map(np.concatenate, zip(*partials)))
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch(
                    {"lang": langs, "gram": ngrams.view(np.int64), "n": counts}
                )

    by_frequency = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        docs.where(F.col("lang").isNotNull())
        .select("lang", sanitize_text().alias("text"))
        .mapInArrow(count_partition, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_frequency))
        .where(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"].alias(
                "grams"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return {row.lang: [_decode_ngram(key) for key in row.grams] for row in rows}


def _document_profiles(
    letters: np.ndarray, owners: np.ndarray, profile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, key and rank of each document's most frequent n-grams."""
    packed_keys, counts = _count_ngrams(letters, owners)
    owners, keys = unpack_owner_keys(packed_keys)
    order = np.argsort(pack_owner_keys(owners, -counts), kind="stable")
    ranks = flatten_indices(np.bincount(owners))[1]
    top = np.flatnonzero(ranks < profile_size)
    return owners[top], keys[order[top]], ranks[top]


def predict_language(
    text: Column | str,
    profiles: Profiles,
    profile_size: int = DOCUMENT_PROFILE_SIZE,
    max_distance: int = LANGUAGE_PROFILE_SIZE,
) -> Column:
    """Return a struct of `lang_pred` and its `score`, which is 1 - mean distance / `max_distance`.

    An n-gram missing from a profile has distance `max_distance`. Ties go to the label that sorts
    first. Returns `und` with score 0 if the text is null or has no letters, or if there are no
    profiles.
    """
    languages = sorted(profiles) or [UNDETERMINED]
    keys = [
        [_encode_ngram(ngram) for ngram in profiles.get(lang, [])] for lang in languages
    ]

    @F.arrow_udf("lang_pred string, score double")
    def nearest_profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = pd.Index(sorted({key for profile in keys for key in profile}), np.int64)
        rank_rows = np.full(
            (len(languages), len(vocab) + 1), profile_size + max_distance, np.int32
        )
        for row, profile in zip(rank_rows, keys):
            row[vocab.get_indexer(profile)] = np.arange(len(profile))
        labels = pa.array([*languages, UNDETERMINED])

        def predict_chunk(texts: pa.Array) -> pa.Array:
            letters, owners, has_letter = _extract_letters(texts)
            owners, ngrams, ranks = _document_profiles(letters, owners, profile_size)
            columns = vocab.get_indexer(ngrams)
            diffs = (
                np.minimum(np.abs(row[columns] - ranks), max_distance)
                for row in rank_rows
            )
            distances = np.array(
                [np.bincount(owners, diff, len(texts)) for diff in diffs]
            )
            max_totals = max_distance * np.maximum(
                np.bincount(owners, minlength=len(texts)), 1
            )
            scores = np.where(has_letter, 1 - distances.min(axis=0) / max_totals, 0.0)
            best = labels.take(
                np.where(has_letter, distances.argmin(axis=0), len(languages))
            )
            return pa.StructArray.from_arrays(
                [best, pa.array(scores)], ["lang_pred", "score"]
            )

        for texts in batches:
            yield pa.concat_arrays(
                [predict_chunk(texts[chunk]) for chunk in text_chunks(texts)]
            )

    return nearest_profile(sanitize_text(text))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicates.

    Each row is classified independently from its full text, without a shuffle. Null ids are
    preserved, and other columns are ignored.
    """
    prediction = predict_language("text", profiles).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` with at least `min_score`, preserving all columns.

    `languages` defaults to every language with a profile. Null texts and texts without letters
    are always dropped. If there are no profiles and `languages` is unset, the remaining rows
    cannot be scored and are kept.
    """
    if not profiles and languages is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    preds = F.array(predict_language("text", profiles))
    labels = list(profiles if languages is None else languages)
    return docs.where(
        F.exists(preds, lambda x: x.lang_pred.isin(labels) & (x.score >= min_score))
    )
