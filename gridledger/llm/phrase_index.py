"""A distributed positional inverted index with phrase and proximity search.

The corpus is split into segments of a few megabytes. The index stores one posting list per segment
and term, so even the most frequent term's postings are spread across all segments. A search reads
only the query terms' posting lists, groups them by segment, and intersects them, rarest term
first, after subtracting each term's offset in the phrase.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridledger.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    rebatch_by_bytes,
    slice_by_size,
    text_chunks,
    to_lists,
    flatten_indices,
)
from gridledger.llm.corpus import ROW_KEY, row_key, sanitize_text
from gridledger.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from gridledger.sinks.scratch import materialize, materialize_result

SEGMENT_BYTES = 2**23
QUERY_BLOCK_WORDS = 2_000_000
CANDIDATE_BATCH_SIZE = 2**20

# A word is a run of digits, letters and non-ASCII characters. Only A-Z are lowercased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

INDEX_SCHEMA = (
    "segment long, term string, positions array<int>, first_word long, n_words long"
)
MATCH_SCHEMA = "segment long, first_word long, phrase_id long, start long, end long"


@dataclass(frozen=True)
class PhraseIndex:
    """An index backed by a single materialized `table`, which can be saved and reloaded.

    Positions are word offsets within a segment. Rows with a null term represent documents.
    """

    table: DataFrame

    @property
    def postings(self) -> DataFrame:
        return self.table.filter(F.col("term").isNotNull()).select(
            "segment", "term", "positions"
        )

    @property
    def documents(self) -> DataFrame:
        """One row per indexed input row, keyed by `segment` and `first_word`."""
        return self.table.filter(F.col("term").isNull()).drop("term", "positions")


def words_of(text: Column | str) -> Column:
    """Tokenize a text column using the same rules as the index."""
    lowercased = F.translate(sanitize_text(text), UPPER_CASE, UPPER_CASE.lower())
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> PhraseIndex:
    """Index every word of every row without a shuffle. Null text is treated as empty."""
    keyed_docs = docs.select("doc_id", *row_key(), sanitize_text().alias("text"))
    key_fields = [
        StructField(f.name, f.dataType) for f in keyed_docs.drop("text").schema
    ]

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = rebatch_by_bytes(batches, segment_bytes)
        for seg_id, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            table = _build_segment_index(segment)
            yield from table.add_column(
                0, "segment", pa.repeat(seg_id, len(table))
            ).to_batches()

    schema = StructType([*StructType.fromDDL(INDEX_SCHEMA), *key_fields])
    return PhraseIndex(materialize(keyed_docs.mapInArrow(index_partition, schema)))


def _build_segment_index(segment: pa.RecordBatch) -> pa.Table:
    texts, tokens, counts = segment["text"], [], []
    for words in (
        TokenizedTexts(texts[chunk], ALPHANUMERIC_TRANSLATION)
        for chunk in text_chunks(texts)
    ):
        tokens.append(words.strings())
        counts.append(words.counts)
    terms = pa.concat_arrays(tokens).dictionary_encode()
    n_words = np.concatenate(counts)
    # Pad each document by one position so that even empty documents get a unique `first_word`.
    positions = np.arange(len(terms)) + np.repeat(np.arange(len(texts)), n_words)
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions_by_term = np.sort(term_ids << 32 | positions).astype(np.int32)
    posting_lists = to_lists(positions_by_term, sizes_to_offsets(np.bincount(term_ids)))
    postings = pa.table({"term": terms.dictionary, "positions": posting_lists})
    doc_spans = {"first_word": sizes_to_offsets(n_words + 1)[:-1], "n_words": n_words}
    documents = pa.table(
        doc_spans | {name: segment[name] for name in ("doc_id", *ROW_KEY)}
    )
    return pa.concat_tables([postings, documents], promote_options="default")


def find_phrases(
    index: PhraseIndex,
    phrases: DataFrame,
    slop: int = 0,
    block_words: int = QUERY_BLOCK_WORDS,
) -> DataFrame:
    """Find all occurrences of the phrases, each given as a long `phrase_id` and non-empty `words`.

    `slop` is the total number of extra words allowed between a phrase's words, which must still
    appear in order. The shortest match is returned for each start position. A match contains its
    document's `segment` and `first_word`, the `phrase_id`, and `start` and exclusive `end` word
    offsets within the document.

    Phrases are broadcast in blocks of about `block_words` words, with one index scan per block.
    """
    spark = phrases.sparkSession
    n_blocks = (
        phrases.select(F.sum(F.size("words"))).first()[0] or 0
    ) // block_words + 1
    block_id_col = F.pmod(F.xxhash64("phrase_id"), n_blocks)

    def search_block(block_id: int) -> DataFrame:
        block = phrases.filter(block_id_col == block_id).select("phrase_id", "words")
        return materialize_result(spark, lambda: _search(index, block, slop))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _search(index: PhraseIndex, block: DataFrame, slop: int) -> DataFrame:
    spark = block.sparkSession
    phrases = block.toArrow()
    words = pc.list_flatten(phrases["words"]).combine_chunks().dictionary_encode()
    sizes = np.asarray(pc.list_value_length(phrases["words"]))
    phrases_bc = spark.sparkContext.broadcast(
        (phrases["phrase_id"].to_numpy(), words, sizes)
    )

    def search_segment(postings: pa.Table, documents: pa.Table) -> pa.Table:
        phrase_ids, words, sizes = phrases_bc.value
        posting_idx = pc.index_in(words.dictionary, postings["term"].combine_chunks())
        terms = posting_idx.fill_null(len(postings)).to_numpy()[
            words.indices.to_numpy()
        ]
        segment = _Segment(*from_lists(postings["positions"]))
        empty_matches = np.empty((3, 0), np.int64)
        phrase_idx, starts, ends = np.hstack(
            [empty_matches, *segment.matches(terms, sizes, slop)]
        )
        doc_starts = np.append(
            np.sort(documents["first_word"].to_numpy()), np.iinfo(np.int64).max
        )
        doc_idx = np.searchsorted(doc_starts, starts, side="right") - 1
        columns = {
            "segment": pa.repeat(documents["home"][0], len(phrase_idx)),
            "first_word": doc_starts[doc_idx],
            "phrase_id": phrase_ids[phrase_idx],
            "start": starts - doc_starts[doc_idx],
            "end": ends - doc_starts[doc_idx],
        }
        return pa.table(columns).filter(ends <= doc_starts[doc_idx + 1])

    terms = block.select(F.explode("words").alias("term")).distinct()
    postings = index.postings.join(F.broadcast(terms), "term", "left_semi").groupBy(
        "segment"
    )
    documents = index.documents.select(F.col("segment").alias("home"), "first_word")
    return postings.cogroup(documents.groupBy("home")).applyInArrow(
        search_segment, MATCH_SCHEMA
    )


class _Segment:
    """A segment's zero-indexed posting lists, plus a trailing empty list for missing terms."""

    def __init__(self, positions: np.ndarray, bounds: np.ndarray):
        self.positions, self.bounds = positions, bounds
        self.frequencies = np.append(np.diff(bounds), 0)
        term_ids = np.repeat(np.arange(len(self.frequencies)), self.frequencies)
        self._entries = np.append(term_ids << 32 | positions, np.iinfo(np.int64).max)

    def next_position(self, terms: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position >= `min_pos`, or a value past the segment if none."""
        term_keys = terms.astype(np.int64) << 32
        return (
            self._entries[np.searchsorted(self._entries, term_keys + min_pos)]
            - term_keys
        )

    def matches(
        self, terms: np.ndarray, sizes: np.ndarray, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield (phrase, start, end) batches. `terms` holds the phrases' flattened term ids."""
        (phrase_idx, offsets), phrase_offsets = (
            flatten_indices(sizes),
            sizes_to_offsets(sizes)[:-1],
        )
        rarest_first = np.argsort(
            phrase_idx << 32 | self.frequencies[terms], kind="stable"
        )
        n_candidates = self.frequencies[terms[rarest_first[phrase_offsets]]] * (
            slop + 1
        )
        for batch in slice_by_size(n_candidates, CANDIDATE_BATCH_SIZE):
            phrases, candidate_idx = flatten_indices(n_candidates[batch])
            phrases += batch.start
            anchors = rarest_first[phrase_offsets[phrases]]
            occurrences, gaps = np.divmod(candidate_idx, slop + 1)
            starts = (
                self.positions[self.bounds[terms[anchors]] + occurrences]
                - offsets[anchors]
            )
            candidate_keys = np.unique(
                (phrases << 32 | (starts - gaps))[starts >= gaps]
            )
            phrases, starts = np.divmod(candidate_keys, 2**32)
            for rank in range(1, sizes[phrases].max(initial=0)):
                words = rarest_first[
                    phrase_offsets[phrases] + np.minimum(rank, sizes[phrases] - 1)
                ]
                min_pos = starts + offsets[words]
                in_window = self.next_position(terms[words], min_pos) <= min_pos + slop
                phrases = phrases[in_window]
                starts = starts[in_window]
            ends = starts + sizes[phrases]
            if slop:
                ends = self._walk(
                    terms, phrase_offsets[phrases], sizes[phrases], starts, ends + slop
                )
            yield np.array([phrases, starts, ends])[
                :, ends <= starts + sizes[phrases] + slop
            ]

    def _walk(
        self,
        terms: np.ndarray,
        phrase_offsets: np.ndarray,
        sizes: np.ndarray,
        starts: np.ndarray,
        max_ends: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest match end for each exact start, or a value > `max_ends` if none."""
        is_start = self.next_position(terms[phrase_offsets], starts) == starts
        ends = np.where(is_start, starts, max_ends) + 1
        for i in range(1, sizes.max(initial=0)):
            active = np.flatnonzero((i < sizes) & (ends <= max_ends))
            ends[active] = (
                self.next_position(terms[phrase_offsets[active] + i], ends[active]) + 1
            )
        return ends
