"""Jobs that run each operator with its default settings on the full tables in a data directory.

Jobs that train a model hold out one fold of the documents and flag it in the output, so the
results can also be used to evaluate performance on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.corpus import in_fold, read_corpus
from gridledger.llm.decontamination import measure_contamination
from gridledger.llm.language_id import identify_languages, learn_profiles
from gridledger.llm.language_model import score_documents, train_language_model
from gridledger.llm.licences import builtin_licences, scan_licences
from gridledger.llm.mixing import plan_mixture, train_domain_classifier
from gridledger.llm.near_duplicates import cluster_near_duplicates
from gridledger.llm.phrase_index import build_index
from gridledger.llm.quality import score_quality, train_quality_model
from gridledger.llm.secret_scan import PATTERN_KINDS, scan_secrets


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licence that each document's text matches and the licences it declares."""
    return scan_licences(read_corpus(spark, data_dir), builtin_licences(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, training on 4/5 of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= min_score).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on 4/5 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    languages = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def mixture_rates(
    spark: SparkSession, data_dir: str, domain: str = "lang"
) -> DataFrame:
    """Compute sampling rates that equalize tokens across domains learned from column `domain`."""
    docs = read_corpus(spark, data_dir)
    return plan_mixture(docs, train_domain_classifier(docs, domain))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    index = build_index(read_corpus(spark, data_dir))
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


JOBS = (
    duplicate_classes,
    document_licences,
    language_model_scores,
    quality_scores,
    document_languages,
    secret_spans,
    mixture_rates,
    benchmark_contamination,
)
