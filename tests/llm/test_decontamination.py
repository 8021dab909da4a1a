"""Tests for phrase search against a brute-force scan, and contamination against reference SQL."""

from collections import Counter
from random import Random

import pytest

from gridledger.llm.decontamination import (
    ContaminationRule,
    find_benchmark_matches,
    drop_contaminated,
)
from gridledger.llm.phrase_index import PhraseIndex, build_index, find_phrases
from gridledger.llm.queries import benchmark_contamination
from tests.compare import assert_same_table, run_sql_statement
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    documents,
    make_text,
    table,
    words,
)

ITEM_SCHEMA = "item_id long, text string, words string, start string"
QUESTION = make_text("question", 20)


def find_phrase_end(tokens, phrase, start):
    """Return the exclusive end of an in-order match beginning at `start` (gaps allowed), or None."""
    end = start
    for word in phrase:
        if word not in tokens[end:]:
            return None
        end = tokens.index(word, end) + 1
    return end if tokens[start] == phrase[0] else None


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force_scan(spark, tmp_path, slop):
    rng = Random(slop)
    tokenized_docs = [
        rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randrange(30)) for _ in range(80)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 5)) for _ in range(60)] + [
        ["a"] * 4
    ]
    docs = documents(
        spark,
        [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(tokenized_docs)],
    )
    build_index(docs, segment_bytes=1_500).table.write.parquet(str(tmp_path / "index"))
    index = PhraseIndex(spark.read.parquet(str(tmp_path / "index")))
    phrases_df = table(spark, enumerate(phrases), "phrase_id long, words array<string>")
    matches = find_phrases(index, phrases_df, slop, block_words=100)
    actual = matches.join(index.documents, ["segment", "first_word"])
    assert sorted(actual.select("doc_id", "phrase_id", "start", "end").collect()) == [
        (doc_id, phrase_id, start, end)
        for doc_id, tokens in enumerate(tokenized_docs)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(tokens))
        if (end := find_phrase_end(tokens, phrase, start))
        and end - start <= len(phrase) + slop
    ]


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql_statement(sample_dir, "benchmark_contamination")
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, sample_dir), expected)


def test_edge_case_documents_and_items_match_reference_sql(spark, tmp_path):
    injected_docs = [
        (20, f"{QUESTION.upper()}! İstanbul, 12. {QUESTION[:90]}"),
        (21, "la " * 40),
    ]
    docs = [
        row for row in EDGE_CASE_DOCUMENTS if row[1] != VERY_LONG_TEXT
    ] + injected_docs
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (None, "12"),
        (2, None),
        (3, "?"),
    ]
    items += [
        (4, "la " * 15),
        (5, "İstanbul"),
        (5, make_text("twice", 3)),
        (6, "istanbul"),
    ]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, items, ITEM_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = run_sql_statement(str(tmp_path), "benchmark_contamination")
    assert_same_table(benchmark_contamination(spark, str(tmp_path)), expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    clean = [
        (6, f"{QUESTION} {make_text(1, 381)}"),
        (31, f"{VERY_LONG_TEXT} {QUESTION}"),
    ]
    clean.append((32, " ".join(words("question", 12))))
    contaminated = [
        (7, f"{QUESTION} {make_text(1, 380)}"),
        (None, QUESTION),
        (33, QUESTION),
        (33, QUESTION),
    ]
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *clean, *contaminated])
    filtered = drop_contaminated(docs, table(spark, [(1, QUESTION)], ITEM_SCHEMA))
    assert filtered.dtypes == docs.dtypes
    assert Counter(row[:2] for row in filtered.collect()) == Counter(
        [*EDGE_CASE_DOCUMENTS, *clean]
    )


def test_proximity_search_finds_gapped_match_at_end_of_long_text(spark):
    index = build_index(
        documents(spark, [(1, f"{VERY_LONG_TEXT} one two, well, three")])
    )
    benchmark = table(spark, [(7, "One two three")], ITEM_SCHEMA)
    assert find_benchmark_matches(
        index, benchmark, ContaminationRule(slop=1)
    ).collect() == [(1, 7, 150_001, 150_005)]


def test_drop_contaminated_handles_empty_inputs(spark):
    docs = documents(spark, [(1, QUESTION)])
    benchmark = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
