"""Tests for scaled sketches against exact shingle sets."""

from collections import Counter

import pytest

from gridledger.llm import fingerprints
from gridledger.llm.fingerprints import (
    containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_text,
    make_shingles,
    table,
)


def compare_sketches(spark, text_a, text_b, fraction):
    pair = table(spark, [(text_a, text_b)], "a string, b string")
    sketches = pair.select(*(sketch(name, fraction).alias(name) for name in "ab"))
    return sketches.select(
        containment("a", "b"), containment("b", "a"), estimate_jaccard("a", "b")
    )


def test_unsampled_sketch_is_exact(spark):
    text_a = f"{make_text(1, 50)} {make_text(2, 50)}"
    text_b = f"{make_text(2, 50).upper()}, {make_text(3, 150)}"
    a = set(make_shingles(text_a))
    b = set(make_shingles(text_b))
    expected = len(a & b) / len(a), len(a & b) / len(b), len(a & b) / len(a | b)
    assert tuple(compare_sketches(spark, text_a, text_b, 1.0).first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("own_words", "expected"), [(0, 1.0), (1_000, 0.5)])
def test_containment_detects_short_text_in_much_longer_text(spark, own_words, expected):
    short_text = f"{make_text('quoted', 1_000)} {make_text('own', own_words)}"
    long_text = f"{make_text('before', 50_000)} {make_text('quoted', 1_000)} {make_text('after', 50_000)}"
    short_in_long, long_in_short, jaccard = compare_sketches(
        spark, short_text, long_text, fingerprints.SAMPLE_FRACTION
    ).first()
    assert short_in_long == pytest.approx(expected, abs=0.1 * bool(own_words))
    assert long_in_short == pytest.approx(0.01, abs=0.003) and jaccard <= long_in_short


def test_sketches_can_be_downsampled_and_merged(spark):
    docs = documents(
        spark, [(1, make_text(1, 4_000), "a"), (2, make_text(2, 4_000), "a")]
    )
    scaled_sketches = docs.select(
        sketch("text", 0.5).alias("fine"), sketch("text", 0.1).alias("coarse")
    )
    for coarse, downsampled in scaled_sketches.select(
        "coarse", fingerprints.downsample_sketch("fine", 0.1)
    ).collect():
        assert coarse == downsampled == sorted(set(coarse))
        assert len(coarse) == pytest.approx(400, rel=0.2)

    sketches = docs.select("doc_id", "lang", sketch("text").alias("sketch"))
    pair = [row.sketch for row in sketches.collect()]
    merged = table(spark, [pair], "a array<long>, b array<long>").select(
        fingerprints.merge_sketches(*"ab")
    )
    group_hashes = fingerprints.merge_groups(sketches, ["lang"])
    assert sorted(row.hash for row in group_hashes.collect()) == merged.first()[0]
    first_doc_hashes = fingerprints.merge_groups(sketches.filter("doc_id = 1"), [])
    group_containment = (
        fingerprints.estimate_group_containment(
            group_hashes, first_doc_hashes, ["lang"]
        )
        .first()
        .containment
    )
    assert group_containment == pytest.approx(0.5, abs=0.06)


def test_keeping_min_hash_distinguishes_short_texts(spark):
    docs = documents(spark, [(n, make_text(n, n)) for n in range(60)])
    rows = docs.select(sketch("text"), sketch("text", keep_least=True)).collect()
    assert (
        len({tuple(with_min) for _, with_min in rows})
        == 60
        > len({tuple(default) for default, _ in rows})
    )
    assert all(
        with_min == default or len(with_min) == 1 and not default
        for default, with_min in rows
    )


def test_every_edge_case_document_gets_a_sketch(spark):
    rows = fingerprint_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), fraction=1.0
    ).collect()
    expected = Counter(
        (doc_id, len(set(make_shingles(text)))) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, len(row.sketch)) for row in rows) == expected
    assert len({tuple(row.sketch) for row in rows if row.doc_id == 6}) == 1
    assert compare_sketches(spark, None, "", 0.5).first() == (None, None, 1.0)
    assert fingerprint_documents(documents(spark, [])).isEmpty()
