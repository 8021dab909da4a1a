"""Tests for tokenization, corpus counts, sums and lookups against plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridledger.llm import counting
from gridledger.llm.arrays import MAX_OWNERS, text_chunks
from gridledger.llm.corpus import sanitize_text
from gridledger.llm.lookups import salted_join
from gridledger.llm.summing import sum_over_partitions
from gridledger.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts, hash_shingles
from gridledger.sinks.scratch import materialize
from tests.llm.texts import make_shingles, split_words, table

TEXTS = st.lists(st.text("abAB é🙂\x00\n.1", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts += [
        "a" * length + suffix for length in (7, 8, 9, 16, 17, 900) for suffix in "ab"
    ]
    tokenized = TokenizedTexts(pa.array(texts), ALPHANUMERIC_TRANSLATION)
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    hashes = tokenized.hashes().tolist()
    assert tokenized.strings().to_pylist() == all_words
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_shingles_do_not_cross_text_boundaries(texts):
    expected = [
        (i, shingle)
        for i, text in enumerate(texts)
        for shingle in make_shingles(text, 3)
    ]
    text_indices, hashes = hash_shingles(pa.array(texts), 3)
    shingles = [shingle for _, shingle in expected]
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    assert (
        len(set(zip(shingles, hashes.tolist())))
        == len(set(shingles))
        == len(set(hashes.tolist()))
    )


def test_chunks_cover_all_texts_within_size_limit():
    texts = pa.array([""] * 3_000 + ["x" * 10**6] + ["y"] * 10)
    chunks = [range(len(texts))[chunk] for chunk in text_chunks(texts)]
    assert [row for chunk in chunks for row in chunk] == list(range(len(texts)))
    assert max(map(len, chunks)) <= MAX_OWNERS


def test_invalid_utf8_is_replaced(spark):
    assert (
        spark.range(1).select(sanitize_text(F.lit(b"a\xff").cast("string"))).first()[0]
        == "a�"
    )


def keys_of(texts):
    return np.asarray(texts.cast(pa.int64()))


@pytest.mark.parametrize(("shards", "fan_out"), [(3, 100), (7, 3), (20, 3)])
def test_each_block_receives_corpus_counts_for_its_keys(spark, shards, fan_out):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    numbers = [n * n % 31 if n % 3 else 7 for n in range(300)]
    corpus = table(session, [(str(n),) for n in numbers], "text string")
    blocks = materialize(counting.assign_blocks(corpus, block_bytes=700))
    # Change the Arrow batch size so that batches no longer align with block boundaries.
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    def look_up_counts(chunk, get_counts):
        return pa.table(
            {"key": keys_of(chunk["text"]), "n": get_counts(keys_of(chunk["text"]))}
        )

    routing = counting.ShardRouting(key_bits=5, shards=shards, fan_out=fan_out)
    corpus_counts = counting.answers(
        counting.count_keys_by_block(blocks, keys_of, routing), routing, least=13
    )
    actual = counting.map_with_counts(
        blocks, corpus_counts, look_up_counts, "key long, n long"
    ).collect()
    totals = Counter(numbers)
    assert sorted(actual) == sorted(
        (n, totals[n] if totals[n] >= 13 else 0) for n in numbers
    )


@pytest.mark.parametrize(("counted_in", "asked_in"), [(1, 14), (14, 3)])
def test_precomputed_counts_can_be_queried_with_different_shard_count(
    spark, counted_in, asked_in
):
    numbers = [n * n % 101 for n in range(500)]
    routing = counting.ShardRouting(key_bits=7, shards=counted_in, fan_out=4)
    corpus = table(spark, [(str(n),) for n in numbers], "text string")
    corpus_counts = counting.aggregate_counts(
        counting.count_keys_by_block(corpus, keys_of, routing), routing, keys_per_row=10
    )

    routing = counting.ShardRouting(key_bits=7, shards=asked_in, fan_out=4)
    query_corpus = table(spark, [(str(n),) for n in range(128)], "text string")
    lookup_keys = counting.count_keys_by_block(
        materialize(counting.assign_blocks(query_corpus)), keys_of, routing, weight=0
    )
    rows = counting.answers(lookup_keys, routing, known=corpus_counts).collect()
    actual = [pair for row in rows for pair in zip(row["keys"], row["counts"])]
    assert sorted(actual) == sorted(Counter(numbers).items())


@pytest.mark.parametrize("shards", [1, 8, 9, 64, 300])
def test_fan_in_and_fan_out_are_bounded_when_every_block_has_every_key(shards):
    routing = counting.ShardRouting(key_bits=12, shards=shards, fan_out=8)
    keys_by_shard = dict.fromkeys(range(shards), np.arange(2**12))
    for span in routing.spans:
        sent = [
            routing.addressed(keys, keys, shard, span, shard)
            for shard, keys in keys_by_shard.items()
        ]
        received = pa.Table.from_batches(sent).to_pandas().groupby("shard")["keys"]
        assert max(map(len, sent)) <= 8 and received.size().max() <= 8
        keys_by_shard = {
            shard: np.unique(np.concatenate(list(keys))) for shard, keys in received
        }
    assert np.concatenate(list(keys_by_shard.values())).tolist() == list(range(2**12))


def test_tree_aggregation_sums_arrays_across_partitions(spark):
    def compute_histogram(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids * 7 % 40_000, minlength=40_000)

    df = spark.range(80_000, numPartitions=9)
    assert (
        sum_over_partitions(df, compute_histogram, (2, 20_000), np.int64, fan_in=3) == 2
    ).all()
    assert not sum_over_partitions(
        df.where("id < 0"), compute_histogram, (40_000,)
    ).any()


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(3_000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(2_000))
    )
    lookup_df = session.range(2_900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = salted_join(skewed_df, lookup_df, "key", "id", rows_per_slice=50)
    actual = joined.select("id", "value", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, -max(n, 2_000)) for n in range(2_900)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 800
