"""Tests for solver convergence and quality classifier accuracy on held-out text."""

from collections import Counter

import numpy as np
import pytest

from gridledger.llm import quality
from gridledger.llm.corpus import read_corpus
from gridledger.llm.quality import score_quality, train_quality_model
from gridledger.llm.queries import quality_scores
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, make_text, table

LABEL_SCHEMA = "doc_id long, quality int, text string"


def test_log_count_ratios_are_signed_by_class_and_zero_for_uninformative_features():
    ratios = quality.log_count_ratios(np.array([[10, 0, 5, 1, 0], [0, 30, 15, 0, 3]]))
    assert ratios[0] < 0 < ratios[4] < ratios[1]
    assert ratios[2:4] == pytest.approx([0, 0], abs=0.05)


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2)).astype(np.float32)
    labels = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=60))

    def objective(weights):
        margins = weights[..., :2] @ points.T + weights[..., 2:]
        return (weights**2).sum(-1) / 2 + 0.5 * np.maximum(
            1 - labels * margins, 0
        ).sum(-1)

    rows = [(np.arange(2), point) for point in points]
    solution = quality.dual_coordinate_descent(
        rows, labels, 2, 0.5, max_epochs=2_000, tolerance=1e-5
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2.5, 2.5, 51)] * 3), axis=-1)
    assert objective(solution) <= objective(grid).min() + 1e-4


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_corpus(spark, sample_dir, "labels")
    rows = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.quality, row.predicted) for row in rows)
    assert all(
        confusion_matrix[label, label] >= 8 * confusion_matrix[label, 1 - label] + 1
        for label in (0, 1)
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    # The low-quality examples are synthetic: text with symbols inserted between words.
    texts = [
        (n, make_text(n, 40).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(10, 90)
    ]
    edge_case_labels = [
        (None, 0),
        (1, 0),
        (2, None),
        (5, 1),
        (6, 1),
        (6, 0),
        (7, 1),
        (404, 0),
    ]
    labels = table(
        spark, [*((n, n % 2) for n, _ in texts[2:]), *edge_case_labels], LABEL_SCHEMA
    )
    docs = documents(spark, [*texts, *EDGE_CASE_DOCUMENTS])
    rows = score_quality(docs, train_quality_model(docs, labels)).collect()
    scores = dict(rows)
    assert len(rows) == len(texts) + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        scores[10] < 0.3 < 0.7 < min(scores[11], scores[6]) and scores[1] == scores[2]
    )


def test_scores_are_neutral_without_labels(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    labels = table(spark, [(6, 1), (7, 0)], LABEL_SCHEMA)
    model = train_quality_model(docs, labels, max_labels=0)
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}
    empty_docs = documents(spark, [])
    assert score_quality(empty_docs, train_quality_model(empty_docs, labels)).isEmpty()
