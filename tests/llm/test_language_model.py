"""Tests for language model token counts, probability normalisation and use of context."""

import math
import re
import tracemalloc
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridledger.llm import maxent
from gridledger.llm.corpus import read_corpus
from gridledger.llm.language_model import (
    WEIGHTS,
    WORDS,
    score_documents,
    train_language_model,
)
from gridledger.llm.model_shards import ShardLayout, Shard
from gridledger.llm.queries import language_model_scores
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, make_text, words


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def compute_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_tokens in map(tokens, texts):
        n_known = sum(token in counts for token in doc_tokens)
        yield len(doc_tokens), n_known, sum(
            math.log10((counts[token] + 1) / total) for token in doc_tokens
        )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    docs = sorted(read_corpus(spark, sample_dir).collect())
    rows = sorted(language_model_scores(spark, sample_dir).collect())
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    training_texts = [
        doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    expected = list(compute_unigram_scores([doc.text for doc in docs], training_texts))
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    np.testing.assert_allclose(actual, expected, 1e-9)
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in training_texts)
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(r.score - r.base_score for r in held_out_rows) > 0.1 * sum(
        r.n_tokens for r in held_out_rows
    )


def test_learns_word_order_and_skip_grams(spark):
    rng = Random(0)
    brackets = [("open", "close"), ("begin", "end")]
    texts = [
        f" {rng.randrange(10**9)} ".join(rng.choice(brackets)) for _ in range(60_000)
    ]
    model = train_language_model(documents(spark, enumerate(texts)).coalesce(2))
    eval_docs = documents(
        spark, enumerate(["open x close", "open x end", "close x open"])
    )
    correct, mismatched, reversed_ = sorted(score_documents(eval_docs, model).collect())
    assert correct.base_score == pytest.approx(reversed_.base_score)
    assert correct.score > max(mismatched.score, reversed_.score) + 0.5

    keys = np.full(maxent.UNITS, 77)
    (batch,) = maxent.batch_texts(
        keys, np.ones_like(keys), np.arange(len(keys)), len(model.weights)
    )
    probs = 10 ** maxent.log10_likelihoods(model.softmax, model.weights, batch)
    assert probs.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    "training", [EDGE_CASE_DOCUMENTS[2:], []], ids=["odd", "empty"]
)
def test_scores_every_edge_case_row(spark, training):
    model = train_language_model(documents(spark, training))
    rows = score_documents(documents(spark, EDGE_CASE_DOCUMENTS), model).collect()
    expected = compute_unigram_scores(
        (text for _, text in EDGE_CASE_DOCUMENTS), (text for _, text in training)
    )
    np.testing.assert_allclose(sorted(row[1:4] for row in rows), sorted(expected), 1e-9)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(-math.inf < row.score <= 0 for row in rows)


def test_untrained_model_matches_unigram_baseline(spark, small_dir):
    docs = read_corpus(spark, small_dir)
    model = train_language_model(docs.filter("doc_id < 100"), shares=0)
    for row in score_documents(docs, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)
    assert score_documents(docs.limit(0), model).isEmpty()


def test_context_distinguishes_rare_words_with_same_prefix_and_suffix(spark):
    filler_texts = [" ".join(f"filler{n}" for n in range(maxent.UNITS))] * 400
    pairs = [f"cue{n} re{n}ed" for n in range(40)] * 300
    model = train_language_model(
        documents(spark, enumerate(filler_texts + pairs)).coalesce(2)
    )
    eval_docs = documents(spark, enumerate(["cue7 re7ed", "cue7 re8ed"]))
    correct, mismatched = sorted(score_documents(eval_docs, model).collect())
    assert correct.base_score == pytest.approx(mismatched.base_score)
    assert correct.score > mismatched.score + 1


@pytest.mark.parametrize("n_words", [0, 1, 300, 50_000])
def test_word_probabilities_sum_to_one(n_words):
    rng = np.random.default_rng(0)
    softmax = maxent.HierarchicalSoftmax(np.arange(n_words), rng.zipf(2, n_words))
    assert len(set(softmax.branches)) == n_words + 1

    def compute_probs(weights):
        keys = np.full(n_words + 1, 77)
        batches = maxent.batch_texts(
            keys, np.ones_like(keys), softmax.branches, len(weights)
        )
        return 10 ** np.hstack(
            [maxent.log10_likelihoods(softmax, weights, b) for b in batches]
        )

    weights = rng.normal(0, 0.5, (2**10, maxent.WIDTH)).astype(np.float32)
    assert compute_probs(weights).sum() == pytest.approx(1, abs=1e-5)
    np.testing.assert_allclose(
        compute_probs(0 * weights), softmax.masses / softmax.masses.sum(), 1e-5
    )


def test_weight_table_grows_with_token_count_and_vocabulary_size():
    def get_table_bits(n_words, count):
        return maxent.HierarchicalSoftmax(
            np.arange(n_words), np.full(n_words, count)
        ).table_bits

    assert get_table_bits(1_000, 2**30) == get_table_bits(1_000, 2**20) + 10
    assert get_table_bits(500_000, 1) > get_table_bits(1_000, 1)


def test_larger_corpus_increases_shard_count_but_not_shard_size(spark):
    def get_shard_sizes(n_texts):
        docs = documents(spark, ((n, make_text(n, 100)) for n in range(n_texts)))
        model = train_language_model(docs, shares=1, shard_tokens=10_000)
        shards = (
            model.words.union(model.tables)
            .groupBy("shard")
            .agg(F.sum(F.length("data")))
        )
        assert len(model.softmax.keys) <= maxent.UNITS + model.layout.context_shards
        return [size for _, size in shards.collect()]

    small = get_shard_sizes(300)
    large = get_shard_sizes(2_400)
    assert len(large) > 6 * len(small)
    assert max(large) <= max(small) and sum(large) > sum(small)


def test_sharded_model_counts_exactly_is_normalised_and_learns_context(spark):
    rng = Random(0)
    texts = [f"the cue{n} re{n}ed" for n in range(200)] * 100
    texts += [f"the {word}" for word in words("rare", 1_000)]
    rng.shuffle(texts)
    model = train_language_model(documents(spark, enumerate(texts)), shard_tokens=8_000)
    assert model.layout.context_shards > 10 and len(set(model.layout.word_shards)) > 3

    eval_texts = ["the cue7 re7ed", "the cue7 re8ed", "the cue7 unheard", *texts[:300]]
    rows = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), model).collect()
    )
    expected = list(compute_unigram_scores(eval_texts, texts))
    np.testing.assert_allclose([row[1:4] for row in rows], expected, 1e-9)
    assert rows[0].score > rows[1].score + 1 > rows[2].score

    layout = model.layout
    chunks = sorted(model.words.union(model.tables).collect())
    vocabulary = {word for text in texts for word in text.split()}
    tokenized = layout.tokens_of(
        pa.array([f"the cue7 {word}" for word in ["", *vocabulary]])
    )
    third_token_indices = np.cumsum(tokenized.sizes) - tokenized.sizes + 2
    probs = np.full(len(third_token_indices), 1 - 1 / layout.total_mass)
    for shard_id in {chunk.shard for chunk in chunks}:
        shard_data = (
            [c.data for c in chunks if c[:2] == (shard_id, kind)]
            for kind in (WORDS, WEIGHTS)
        )
        shard = Shard(layout, shard_id, *map(b"".join, shard_data))
        shard_ids = (
            layout.word_shards[tokenized.groups]
            if shard.picks_word
            else tokenized.routes
        )
        targets = tokenized.keys if shard.picks_word else tokenized.groups
        if (in_shard := shard_ids[third_token_indices] == shard_id).any():
            requests = [
                (tokenized.contexts[n], targets[n])
                for n in third_token_indices[in_shard]
            ]
            responses = shard.answer(np.array(requests, shard.token_type).tobytes())
            probs[in_shard] *= 10 ** responses["log10"]
    assert probs.sum() + 1 / layout.total_mass == pytest.approx(1, abs=1e-5)


def test_shard_replication_does_not_change_scores(spark):
    model = train_language_model(documents(spark, [(0, make_text(0, 500))]), shares=1)
    docs = documents(
        spark, ((n, f"{make_text(n % 2, 500)} " * 80) for n in range(20))
    ).repartition(4)
    first_scores, second_scores = (
        sorted(score_documents(docs, model, n).collect()) for n in (1, 2)
    )
    np.testing.assert_allclose(first_scores, second_scores, 1e-9)


def test_most_rare_words_are_grouped_without_key_lookup(spark, monkeypatch):
    rng = np.random.default_rng(0)
    frequent_keys = rng.integers(2**62, size=maxent.UNITS - maxent.SHARED_UNITS)
    rare_keys = np.append(rng.integers(2**62, size=5_000), frequent_keys ^ 2**50)
    counts = [(key, 50) for key in frequent_keys.tolist()] + [
        (key, 1) for key in rare_keys.tolist()
    ]
    layout = ShardLayout(
        spark.createDataFrame(counts, "key long, count long"), None, 2**21
    )
    original_lookup = layout.softmax.words_of
    looked_up_keys = []
    assert list(layout.softmax.keys[layout.groups_of(frequent_keys)]) == list(
        frequent_keys
    )

    def lookup_spy(keys):
        looked_up_keys.extend(keys)
        return original_lookup(keys)

    monkeypatch.setattr(layout.softmax, "words_of", lookup_spy)
    group_keys = layout.softmax.keys[layout.groups_of(rare_keys)]
    assert list(group_keys) == [
        key % maxent.SHARED_UNITS - 2**63 for key in rare_keys.tolist()
    ]
    assert len(looked_up_keys) < len(rare_keys) / 10


@pytest.mark.parametrize("bits", [6, 16, 20])
def test_contexts_hash_preceding_words_within_same_text(bits):
    keys, sizes = maxent.tokenize(pa.array(["a b c d e f", "", "g", "h i"]))
    expected = []
    for text in np.split(keys, sizes.cumsum()[:-1]):
        for position in range(len(text)):
            for distances in maxent.CONTEXTS:
                context_hash = 0
                for d in distances:
                    word = int(text[position - d]) if d <= position else maxent.START
                    context_hash = (
                        (context_hash + word) * int(maxent.GOLDEN_GAMMA) % 2**64
                    )
                expected.append(context_hash >> 64 - bits)
    contexts = maxent.hash_contexts(keys, sizes, len(maxent.CONTEXTS) * 2**bits)
    assert contexts.T.ravel().tolist() == expected


def test_invalid_utf8_is_scored_as_replacement_character(spark):
    # The corrupted bytes are synthetic test data.
    rows = [(0, b"caf\xff au lait"), (1, "caf\ufffd au lait".encode())]
    docs = spark.createDataFrame(rows, "doc_id long, text binary")
    docs = docs.withColumn("text", F.col("text").cast("string")).coalesce(1)
    model = train_language_model(docs.filter("doc_id = 0"), shares=1)
    invalid, replaced = sorted(score_documents(docs, model).collect())
    assert invalid[1:] == replaced[1:] and invalid.n_known == 4


def test_gradient_step_accumulates_all_updates_with_bounded_memory():
    rng = np.random.default_rng(0)
    learning_rate = 0.05
    softmax = maxent.HierarchicalSoftmax(np.arange(9_000), rng.zipf(2, 9_000))
    keys = rng.zipf(1.2, maxent.BATCH_TOKENS) % 9_000
    weights = rng.normal(0, 0.5, (2**12, maxent.WIDTH)).astype(np.float32)
    (batch,) = maxent.batch_texts(
        keys, np.array([len(keys)]), softmax.branches[keys], len(weights)
    )

    choices = softmax.choices(batch)
    odds, totals = softmax.odds(weights, choices)
    gradients = odds.reshape(-1, maxent.WIDTH) / totals[:, None]
    gradients.flat[choices.answers] -= 1
    row_counts = np.bincount(choices.rows.ravel(), None, len(weights))
    expected = weights.astype(float)
    for rows in choices.rows:
        steps = np.minimum(
            learning_rate / np.sqrt(1 + row_counts[rows] / maxent.BATCH_TOKENS),
            1 / row_counts[rows],
        )
        np.subtract.at(expected, rows, gradients * steps[:, None])

    update_counts = np.zeros(len(weights), np.uint32)
    tracemalloc.start()
    maxent.apply_gradient_step(softmax, weights, update_counts, batch, learning_rate)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(weights, expected, atol=1e-5)
    assert list(update_counts) == list(row_counts)
    assert peak_bytes < 4 * odds.nbytes


def test_vocabulary_shards_are_materialized_once(spark, capsys):
    model = train_language_model(
        documents(spark, [(0, " ".join(words("rare", 500)))]), shares=0
    )
    model.words.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert not model.words.isEmpty()
