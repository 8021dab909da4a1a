"""Tests for each stage of the corpus pipeline. The injected secret token is fake."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridledger.llm.corpus import read_corpus
from gridledger.sinks.scratch import materialize, get_shared_folder
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents,
    table,
)


def test_stages_remove_injected_bad_data_and_keep_clean_rows(spark, small_dir):
    sample = read_corpus(spark, small_dir)
    english_words = " ".join(
        row.text for row in sample.filter("lang = 'en'").collect()
    ).split()[::-1]
    first, second, third = (
        " ".join(english_words[n : n + 300]) for n in (0, 2_000, 4_000)
    )
    question = read_corpus(spark, small_dir, "benchmark").first().text
    injected_texts = {
        1_000: first,
        1_001: "12 + 34",
        1_002: "Погода на севере сырая",
        1_003: first,
        1_004: f"{first} and so on",
        1_005: f"{second[:200]} {question}",
        1_006: f'{third} token = "madeUp123456"',
    }
    injected_docs = table(
        spark,
        [*injected_texts.items(), *EDGE_CASE_DOCUMENTS],
        "doc_id long, text string",
    )
    docs = sample.unionByName(injected_docs, allowMissingColumns=True)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = {
            row.doc_id: row.text for row in docs.filter("doc_id >= 1000").collect()
        }

    assert stage_outputs["language_id"].keys() == {1_000, 1_003, 1_004, 1_005, 1_006}
    assert stage_outputs["near_dedup"].keys() == {1_000, 1_005, 1_006}
    assert stage_outputs["decontamination"].keys() == {1_000, 1_006}
    assert stage_outputs["secret_scan"] == {
        1_000: first,
        1_006: f'{third} token = "[SECRET]"',
    }


@pytest.mark.parametrize(
    ("stage", "rows_kept"),
    list(zip(dict(corpus_pipeline.STAGES), [7, 9, 12, 12, 12], strict=True)),
)
def test_stage_handles_edge_case_rows_in_isolation(spark, small_dir, stage, rows_kept):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, small_dir)
    assert result.dtypes == docs.dtypes
    assert len(output_rows := result.collect()) == rows_kept
    assert Counter(row[:2] for row in output_rows) <= Counter(EDGE_CASE_DOCUMENTS)


def test_run_balances_languages_and_frees_scratch_space(spark, sample_dir):
    scratch_dir = Path(get_shared_folder(spark))
    existing_paths = set(scratch_dir.iterdir())
    token_counts = Counter()
    for row in corpus_pipeline.run(spark, sample_dir).collect():
        token_counts[row.lang] += len(row.text.split())
    assert (
        len(token_counts) == 4
        and min(token_counts.values()) > 0.2 * token_counts.total()
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == len(
        corpus_pipeline.STAGES
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    docs = documents(spark, [])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.dtypes == docs.dtypes and result.isEmpty()
