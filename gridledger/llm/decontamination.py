"""Detect benchmark contamination in training documents using a positional inverted index.

By default, every 13-word sliding window of a benchmark item is searched for as a phrase, and
shorter items are searched for whole. A document is contaminated if matches cover at least 5% of
its words.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.corpus import ROW_KEY, pack_rows
from gridledger.llm.lookups import salted_join
from gridledger.llm.phrase_index import PhraseIndex, build_index, find_phrases, words_of
from gridledger.sinks.scratch import materialize, materialize_result

DOCUMENT_KEY = ["segment", "first_word"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matches cover at least `1 / one_in` of its words.

    `slop` allows up to that many extra words inside a matching window. They also count as matched.
    """

    window_words: int = 13
    one_in: int = 20
    slop: int = 0


def _find_window_matches(
    index: PhraseIndex, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each match of a benchmark window, with the `item_ids` that contain the window."""
    last_start = F.greatest(F.size("words") - rule.window_words + 1, F.lit(1))
    windows = materialize(
        benchmark.select("item_id", words_of("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            F.slice("words", F.col("start"), rule.window_words).alias("words"),
        )
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = find_phrases(index, windows, rule.slop)
    return salted_join(matches, windows.drop("words"), "phrase_id", "first_word")


def find_benchmark_matches(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, `item_id`, and word offsets `start` and `end` (exclusive) for each match."""
    return (
        _find_window_matches(index, benchmark, rule)
        .join(index.documents, DOCUMENT_KEY)
        .select("doc_id", F.explode_outer("item_ids").alias("item_id"), "start", "end")
    )


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure each indexed row's overlap with `benchmark` (`item_id`, `text`), keeping duplicates.

    Returns `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids`, `contaminated`, and the
    row key. Documents with null or empty text are clean, and items with null or empty text match
    nothing. Items with a null id count towards `n_hit` but aren't listed, and duplicate items are
    listed once. A null `doc_id` is preserved, and other columns are ignored.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    hits = (
        _find_window_matches(index, benchmark, rule)
        .withColumn("n_hit", n_new_hits)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("n_hit").alias("n_hit"), item_ids.alias("item_ids"))
    )
    n_hit = F.zeroifnull("n_hit")
    return index.documents.join(hits, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (rule.one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
        *ROW_KEY,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows flagged by `measure_contamination`, keeping all columns. The index is temporary."""

    def find_contaminated_keys() -> DataFrame:
        results = measure_contamination(build_index(docs), benchmark, rule)
        return results.filter("contaminated").select(*ROW_KEY).distinct()

    contaminated_keys = materialize_result(docs.sparkSession, find_contaminated_keys)
    return pack_rows(docs).join(contaminated_keys, ROW_KEY, "left_anti").select("row.*")
