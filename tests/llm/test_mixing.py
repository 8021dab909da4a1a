"""Tests that fitted sampling rates produce the target token share for each domain."""

from collections import Counter

import numpy as np
import pytest

from gridledger.llm import mixing
from gridledger.llm.corpus import read_corpus
from gridledger.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mixture,
    train_domain_classifier,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, table

MEMBERSHIP_SCHEMA = "n_rows long, n_tokens long, d0 double, d1 double, d2 double"
LABELLED_DOCUMENTS = [
    (1, "sun moon star", "sky"),
    (2, "cod eel", "sea"),
    (3, "x", None),
    (4, None, "void"),
]


def fit_mixture(spark, rows, targets, **options):
    df = table(spark, rows, MEMBERSHIP_SCHEMA).coalesce(1)
    result = mixing.fit_sampling_rates(
        df, df.columns[2:], targets, MixtureConfig(**options)
    )
    values = np.array(result.collect())
    tokens = values[:, 0] * values[:, 1]
    posteriors = values[:, 2:5]
    rates = values[:, 5]
    return rates, tokens * rates @ posteriors / tokens.sum()


def test_soft_memberships_reach_target_shares(spark):
    rng = np.random.default_rng(0)
    rows = [
        (1 + n % 2, 1 + n, *p)
        for n, p in enumerate(rng.dirichlet([1.5, 0.6, 0.4], 300))
    ]
    rates, shares = fit_mixture(spark, rows, [0.25, 0.3, 0.45], tolerance=1e-3)
    assert shares == pytest.approx([0.25, 0.3, 0.45], abs=1e-3)
    assert 0 <= rates.min() < 0.01 and 5 < rates.max() <= 16


def test_rare_domain_is_upsampled_to_target_share(spark):
    rows = [(1, 900, 1.0, 0.0, 0.0), (1, 99, 0.0, 1.0, 0.0), (1, 1, 0.0, 0.0, 1.0)]
    rates, shares = fit_mixture(spark, rows, [0.4, 0.3, 0.3])
    assert shares == pytest.approx([0.4, 0.3, 0.3], abs=1e-4)
    assert rates.max() == pytest.approx(300, abs=0.1)


def test_infeasible_target_returns_closest_mixture(spark, caplog):
    # An exact fit would need the rates -0.125, 2 and 7.
    rows = [(1, 80, 1.0, 0.0, 0.0), (1, 10, 0.5, 0.5, 0.0), (1, 10, 0.0, 0.0, 1.0)]
    rates, _ = fit_mixture(spark, rows, [0.0, 0.1, 0.7], max_rate=3.0)
    assert rates == pytest.approx([0.0, 17 / 9, 3.0], abs=1e-2)
    assert "instead of" in caplog.text


def test_unlabelled_documents_are_sampled_to_target_language_shares(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    weights = {"en": 1, "de": 2, "fr": 1}
    classifier = train_domain_classifier(docs.filter("doc_id % 4 = 0"), "lang")
    held_out_docs = docs.filter("doc_id % 4 != 0")
    plan = plan_mixture(
        held_out_docs.drop("lang"), classifier, MixtureConfig(weights, size=2.0)
    )
    rows = plan.join(held_out_docs, "doc_id").collect()
    total_tokens = sum(len(row.text.split()) for row in rows)
    for lang in classifier.domains:
        target = 2 * weights.get(lang, 0) / 4
        expected_tokens = sum(
            row.n_tokens * row.rate * row.posterior[lang] for row in rows
        )
        sampled_tokens = sum(
            row.n_tokens * row.copies for row in rows if row.lang == lang
        )
        assert expected_tokens / total_tokens == pytest.approx(target, abs=1e-3)
        assert sampled_tokens / total_tokens == pytest.approx(target, abs=0.05)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)


def test_resamples_edge_case_rows_as_planned_and_preserves_schema(spark):
    classifier = train_domain_classifier(documents(spark, LABELLED_DOCUMENTS), "lang")
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    config = MixtureConfig({"sky": 3, "sea": 2}, 2.0, 2.0, 0.1)
    rows = plan_mixture(docs, classifier, config).collect()
    expected = Counter(
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected
    prior = pytest.approx({"sea": 0.4, "sky": 0.6})
    assert all(row.posterior == prior for row in rows if not row.n_tokens)

    mixed_docs = mix_documents(docs, classifier, config)
    assert mixed_docs.dtypes == docs.dtypes
    expected_copies = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_docs.collect()) == expected_copies
    assert mix_documents(documents(spark, []), classifier).isEmpty()


def test_keeps_every_row_once_without_domains(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    classifier = train_domain_classifier(docs, "lang")
    assert Counter(mix_documents(docs, classifier).collect()) == Counter(docs.collect())
    assert {len(row.posterior) for row in plan_mixture(docs, classifier).collect()} == {
        0
    }


@pytest.mark.parametrize(
    "weights", [{"land": 1}, {"sky": -1, "sea": 2}, {"sky": 0}, {}]
)
def test_rejects_invalid_weights(spark, weights):
    classifier = mixing.DomainClassifier(["sea", "sky"], [0.0, 0.0], spark.range(0))
    with pytest.raises(ValueError):
        plan_mixture(
            documents(spark, LABELLED_DOCUMENTS), classifier, MixtureConfig(weights)
        )
