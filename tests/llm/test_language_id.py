"""Tests for rank-order language profiles against a reference implementation and held-out documents."""

from collections import Counter

import pytest

from gridledger.llm.corpus import read_corpus
from gridledger.llm.language_id import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from gridledger.llm.queries import document_languages
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents

LABELLED_DOCUMENTS = [
    (1, "The weather in the north is rather wet, and the wind is with us.", "en"),
    (2, "Das Wetter im Norden ist schön, und der Wind ist für uns.", "de"),
    (3, "Погода на севере сырая, и ветер с нами.", "ru"),
    (4, "qqq zzz", None),
    (5, None, "xx"),
]


def rank_ngrams(texts, top_k):
    counts = Counter()
    for word in "".join(
        c if c.isalpha() else " " for c in " ".join(texts).lower()
    ).split():
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def predict_language(text, profiles):
    doc_ngrams, scores = rank_ngrams([text], 300), {}
    for lang, ngrams in sorted(profiles.items()):
        ranks = {ngram: rank for rank, ngram in enumerate(ngrams)}
        distance = sum(
            abs(ranks[ngram] - i) if ngram in ranks else 1_000
            for i, ngram in enumerate(doc_ngrams)
        )
        scores[lang] = 1 - distance / (1_000 * len(doc_ngrams))
    return max(scores.items(), key=lambda pair: pair[1])


def test_profiles_and_scores_match_reference_implementation(spark, small_dir):
    rows = read_corpus(spark, small_dir).select("doc_id", "text", "lang").collect()
    rows.append((-1, " ".join(row.text for row in rows), "all"))
    docs = documents(spark, rows)
    profiles = learn_profiles(docs)
    assert profiles == {
        lang: rank_ngrams(
            [text for _, text, doc_lang in rows if doc_lang == lang], 1_000
        )
        for lang in {lang for *_, lang in rows}
    }
    predictions = {
        row.doc_id: row[1:] for row in identify_languages(docs, profiles).collect()
    }
    assert predictions == {
        doc_id: pytest.approx(predict_language(text, profiles))
        for doc_id, text, _ in rows
    }


def test_held_out_accuracy_exceeds_98_percent(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) > 0.98 * len(held_out) > 100
    )


def test_ties_are_broken_alphabetically_by_label(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions = identify_languages(docs, learn_profiles(docs))
    assert sorted(predictions.collect()) == [(1, "a", 1.0), (2, "a", 1.0)]
    with pytest.raises(ValueError, match="more than 1 values"):
        learn_profiles(docs, max_languages=1)


def test_only_texts_without_letters_are_undetermined(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (8, "́ ² Ⅷ")]
    predictions = identify_languages(
        documents(spark, rows), learn_profiles(documents(spark, LABELLED_DOCUMENTS))
    )
    expected = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred != "und") for row in predictions.collect())
        == expected
    )
    assert predictions.filter(
        "score not between 0 and 1 or lang_pred = 'und' and score != 0"
    ).isEmpty()


def test_handles_empty_profiles_and_empty_corpus(spark):
    docs = documents(spark, LABELLED_DOCUMENTS)
    empty_docs = documents(spark, [])
    assert learn_profiles(empty_docs) == {}
    assert {row[1:] for row in identify_languages(docs, {}).collect()} == {("und", 0.0)}
    assert filter_by_language(docs, {}).count() == 4
    assert identify_languages(empty_docs, learn_profiles(docs)).isEmpty()


def test_filter_drops_unknown_and_excluded_languages(spark):
    docs = documents(
        spark, [*LABELLED_DOCUMENTS, (6, "北の天気は雨です"), (7, "wet wind")]
    )
    profiles = learn_profiles(docs)
    filtered = filter_by_language(docs, profiles)
    assert filtered.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 2, 3, 7]
    assert [
        row.doc_id for row in filter_by_language(docs, profiles, ["de"]).collect()
    ] == [2]
