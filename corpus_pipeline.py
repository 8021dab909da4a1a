"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes the session, the previous stage's output and the data directory, and returns
documents with the same columns as its input, including any extra ones. Nulls in columns that a
stage doesn't use are preserved, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridledger.llm.corpus import read_corpus
from gridledger.llm.decontamination import drop_contaminated
from gridledger.llm.language_id import filter_by_language, learn_profiles
from gridledger.llm.mixing import mix_documents, train_domain_classifier
from gridledger.llm.near_duplicates import drop_near_duplicates
from gridledger.llm.secret_scan import redact_secrets
from gridledger.session import build_session
from gridledger.sinks.scratch import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    `lang` is optional per document. If no document has one, all texts containing a letter are kept.
    """
    return filter_by_language(docs, learn_profiles(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated rows and exact and near duplicates, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with 5% or more word overlap with the benchmark. Keep those with no words."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. All rows are kept and null text stays null."""
    return redact_secrets(docs)


def balance_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample rows so that every language has the same expected token count.

    Rows without a `lang` are classified by their text. If no row has one, each row is kept once.
    """
    return mix_documents(docs, train_domain_classifier(docs, "lang"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", remove_secrets),
    ("mixing", balance_domains),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each output as Parquet."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
