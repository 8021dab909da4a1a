"""Score documents with a hashed maximum-entropy language model trained on the corpus.

    P(word | context) = P(class | context) * P(slot | class, context) * P(word | slot, context)

Each factor is a `maxent` softmax initialized from exact training word counts. All unseen words
share one extra vocabulary entry, so with zero weights the model reduces to the add-one unigram
model. That entry never occurs in training, so its probability is independent of context.

The model grows with the vocabulary and token count, so it is stored as a sharded Spark table (see
`model_shards`). Tokens from each text block are routed to the shards, which either train on them
or return their likelihoods. Each task loads one shard at a time and streams tokens through it.
"""

import gc
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.llm import counting, maxent
from gridledger.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    rebatch_by_bytes,
    run_offsets,
    text_chunks,
    to_lists,
)
from gridledger.llm.corpus import sanitize_text
from gridledger.llm.counting import BLOCK_BYTES
from gridledger.llm.model_shards import (
    NO_SHARD,
    SHARD_TOKENS,
    WORD_DTYPE,
    ShardLayout,
    Shard,
    Tokens,
    reply_dtype,
)
from gridledger.sinks.scratch import materialize, materialize_result

SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
PIECE_SCHEMA, PIECE_ROWS = "shard long, kind long, place long, data binary", 2**12
BUNDLE_BYTES = 2**20

# Message kinds, in the order a shard reads them. MEMO holds a block's per-row metadata.
WORDS, WEIGHTS, TOKENS, MEMO = range(4)


class ShardMessage(NamedTuple):
    """A serialized array sent to or from a shard. `place` is a block id or weight row offset."""

    shard: int
    kind: int
    place: int
    data: bytes


ShardHandler = Callable[[Shard, Iterator[list[ShardMessage]]], Iterator[ShardMessage]]


@dataclass(frozen=True)
class LanguageModel:
    """A sharded model: word counts (`words`) and weights (`tables`), as `ShardMessage` rows."""

    layout: ShardLayout
    train_blocks: int
    words: DataFrame
    tables: DataFrame

    @property
    def train_tokens(self) -> int:
        return self.layout.train_tokens

    @property
    def softmax(self) -> maxent.HierarchicalSoftmax:
        """The hierarchical softmax that predicts a word's group."""
        return self.layout.softmax

    @property
    def weights(self) -> np.ndarray:
        """Collect the context weights for `softmax` in shard order. Use only on small models."""
        messages = self.tables.filter(
            F.col("shard") < self.layout.context_shards
        ).collect()
        data = b"".join(msg.data for msg in sorted(messages))
        return np.frombuffer(data, np.float16).reshape(-1, maxent.WIDTH)


def _token_keys(texts: pa.Array) -> np.ndarray:
    return maxent.tokenize(texts)[0]


def train_language_model(
    docs: DataFrame,
    table_bits: int | None = None,
    shares: int = 3,
    learning_rate: float = 0.05,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train for one epoch on the full texts, in `shares` splits that are shuffled one at a time.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Null texts
    are treated as empty, duplicate rows are all counted, and an empty table yields an empty
    vocabulary. The context shards hold at least `2**table_bits` rows of `maxent.WIDTH` weights in
    total; by default this is proportional to corpus size. Each shard trains on about
    `shard_tokens` tokens. The weights depend on row order, but the counts do not.
    """
    spark, texts = docs.sparkSession, docs.select(sanitize_text().alias("text"))
    routing = counting.ShardRouting(
        maxent.TOKEN_KEY_BITS, counting.estimate_shard_count(_select_raw_texts(docs))
    )
    block_counts = counting.count_keys_by_block(texts, _token_keys, routing)
    layout = None

    def build_sharded_vocab() -> DataFrame:
        nonlocal layout
        totals = materialize(counting.aggregate_counts(block_counts, routing))
        vocab = totals.select(F.inline(F.arrays_zip("keys", "counts"))).toDF(
            *WORD_DTYPE.names
        )
        layout = ShardLayout(vocab, table_bits, shard_tokens)
        return _map_to_messages(totals, partial(_build_word_messages, layout))

    words = materialize_result(spark, build_sharded_vocab)

    def fit_shard(
        shard: Shard, bundles: Iterator[list[ShardMessage]]
    ) -> Iterator[ShardMessage]:
        for bundle in bundles:
            shard.learn(_concat_payloads(bundle), learning_rate)
        for start in range(0, layout.n_rows, PIECE_ROWS):
            rows = shard.weights[start : start + PIECE_ROWS].astype(np.float16)
            yield ShardMessage(shard.number, WEIGHTS, start, rows.tobytes())

    def fit_splits(n_splits: int) -> DataFrame:
        if not n_splits:
            return words.limit(0)
        tokens = _map_to_messages(
            _select_split(texts, n_splits - 1, shares),
            partial(_build_token_messages, layout),
        )
        return materialize_result(
            spark,
            lambda: _apply_on_shards(
                layout, words.union(fit_splits(n_splits - 1)), tokens, fit_shard
            ),
        )

    return LanguageModel(layout, routing.shards, words, fit_splits(shares))


def score_documents(
    docs: DataFrame, model: LanguageModel, shares: int = 3
) -> DataFrame:
    """Compute the log10 probability of each row's full text, including duplicate rows.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (from the
    add-one unigram model) and `score`. Null texts are treated as empty and contain only the end
    token. Null ids are preserved, and other columns are ignored. Increasing `shares` reduces disk
    usage without changing the results.
    """
    layout = model.layout
    texts = _select_raw_texts(docs, "doc_id")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(SCORE_SCHEMA)])
    # Replicate shards to maintain parallelism when the input is much larger than the training set.
    n_replicas = -(
        -counting.estimate_shard_count(texts) // (shares * model.train_blocks)
    )

    def score_split(split_index: int) -> DataFrame:
        split_df = _select_split(texts, split_index, shares).withColumn(
            "text", sanitize_text()
        )
        # Sort first so that a retried task produces identical blocks.
        split_df = split_df.sortWithinPartitions(F.xxhash64("doc_id", "text"))
        tokens = _map_to_messages(split_df, partial(_build_token_messages, layout))
        replies = _apply_on_shards(
            layout,
            model.words.union(model.tables),
            tokens,
            _answer_requests,
            n_replicas,
        )
        return replies.groupBy("place").applyInArrow(
            lambda block: _aggregate_scores(layout, block), schema
        )

    scored = (
        materialize_result(docs.sparkSession, partial(score_split, n))
        for n in range(shares)
    )
    return reduce(DataFrame.union, scored)


def _select_raw_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select texts for size estimation or splitting, which do not need encoding validation."""
    return docs.select(
        *columns, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )


def _select_split(texts: DataFrame, split_index: int, shares: int) -> DataFrame:
    return texts.filter(F.pmod(F.xxhash64("text"), shares) == split_index)


@cache
def _freeze_imports() -> None:
    """Exclude loaded modules from the garbage collection that workers run after every task."""
    gc.freeze()


def _map_to_messages(
    df: DataFrame,
    build_messages: Callable[[Iterator[pa.RecordBatch]], Iterator[ShardMessage]],
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        for bundle in _bundle_messages(build_messages(batches)):
            yield pa.record_batch(dict(zip(ShardMessage._fields, zip(*bundle))))

    return df.mapInArrow(map_partition, PIECE_SCHEMA)


def _bundle_messages(messages: Iterable[ShardMessage]) -> Iterator[list[ShardMessage]]:
    bundle, size = [], 0
    for msg in messages:
        bundle.append(msg)
        size += len(msg.data)
        if size >= BUNDLE_BYTES:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def _concat_payloads(messages: Iterable[ShardMessage]) -> bytes:
    return b"".join(msg.data for msg in messages)


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return item indices in send order (stably sorted by shard), excluding `NO_SHARD` items."""
    return np.argsort(shards, kind="stable")[np.count_nonzero(shards == NO_SHARD) :]


def _partition_by_shard(
    columns: list[np.ndarray], dtype: np.dtype, shards: np.ndarray
) -> Iterator[tuple[int, memoryview]]:
    """Yield each shard id with its packed records. `columns` must match `dtype`'s field types."""
    order = _argsort_by_shard(shards)
    # NumPy copies subarray fields much faster as raw bytes.
    raw_dtype = np.dtype(
        [(name, np.void, dtype[name].itemsize) for name in dtype.names]
    )
    records = np.empty(len(order), raw_dtype)
    shards = shards.take(order)
    for name, column in zip(dtype.names, columns):
        records[name] = column.ravel().view(raw_dtype[name]).take(order)
    data = records.view(np.uint8).data
    offsets = run_offsets(shards)
    byte_bounds = (offsets * raw_dtype.itemsize).tolist()
    for shard, start, end in zip(
        shards.take(offsets[:-1]).tolist(), byte_bounds, byte_bounds[1:]
    ):
        yield shard, data[start:end]


def _build_word_messages(
    layout: ShardLayout, totals: Iterator[pa.RecordBatch]
) -> Iterator[ShardMessage]:
    for batch in totals:
        keys = from_lists(batch["keys"])[0]
        counts = from_lists(batch["counts"])[0]
        shards = layout.word_shards.take(layout.groups_of(keys))
        for shard, data in _partition_by_shard([keys, counts], WORD_DTYPE, shards):
            yield ShardMessage(shard, WORDS, 0, bytes(data))


def _build_token_messages(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[ShardMessage]:
    """Yield each block's tokens by shard, plus metadata for scoring if the rows have a `doc_id`."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        rebatch_by_bytes(batches, BLOCK_BYTES), first_block_id
    ):
        chunks, payloads_by_shard = [], defaultdict(list)
        for chunk in text_chunks(batch["text"]):
            chunks.append(tokens := layout.tokens_of(batch["text"][chunk]))
            for is_word_shard in (False, True):
                columns = [
                    tokens.contexts,
                    tokens.keys if is_word_shard else tokens.groups,
                ]
                shards = (
                    layout.word_shards.take(tokens.groups)
                    if is_word_shard
                    else tokens.routes
                )
                for shard, data in _partition_by_shard(
                    columns, layout.token_type(is_word_shard), shards
                ):
                    payloads_by_shard[shard].append(data)
        for shard, payloads in payloads_by_shard.items():
            yield ShardMessage(shard, TOKENS, block_id, b"".join(payloads))
        if "doc_id" in batch.schema.names:
            yield ShardMessage(
                NO_SHARD - block_id,
                MEMO,
                block_id,
                _serialize_block_metadata(batch["doc_id"], chunks),
            )


def _serialize_block_metadata(doc_ids: pa.Array, chunks: list[Tokens]) -> bytes:
    columns = zip(*((tokens.sizes, tokens.groups, tokens.routes) for tokens in chunks))
    sizes, groups, routes = map(np.concatenate, columns)
    offsets = sizes_to_offsets(sizes)
    sink = pa.BufferOutputStream()
    groups = to_lists(groups, offsets)
    routes = to_lists(routes, offsets)
    metadata = pa.record_batch({"doc_id": doc_ids, "groups": groups, "routes": routes})
    with pa.ipc.new_stream(sink, metadata.schema) as stream:
        stream.write(metadata)
    return sink.getvalue().to_pybytes()


def _apply_on_shards(
    layout: ShardLayout,
    state: DataFrame,
    tokens: DataFrame,
    handler: ShardHandler,
    n_replicas: int = 1,
) -> DataFrame:
    """Apply `handler` to each shard and its tokens, spreading the tokens across `n_replicas`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardMessage]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, shard_id), group in groupby(rows, lambda row: row[:2]):
            messages = (ShardMessage(*row[1:]) for row in group)
            by_kind = {WORDS: [], WEIGHTS: []}
            if shard_id <= NO_SHARD:
                yield from messages
                continue
            while (msg := next(messages, None)) and msg.kind in by_kind:
                by_kind[msg.kind].append(msg)
            shard = Shard(
                layout,
                shard_id,
                _concat_payloads(by_kind.pop(WORDS)),
                _concat_payloads(by_kind.pop(WEIGHTS)),
            )
            yield from handler(
                shard, _bundle_messages(chain([msg] if msg else [], messages))
            )

    replicated_state = state.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias("lane"), "*"
    )
    salted_tokens = tokens.select(
        F.pmod(F.hash("place"), F.lit(n_replicas)).alias("lane"), "*"
    )
    combined = replicated_state.union(salted_tokens).repartition("shard", "lane")
    return _map_to_messages(
        combined.sortWithinPartitions("shard", "lane", "kind", "place"),
        process_partition,
    )


def _answer_requests(
    shard: Shard, bundles: Iterator[list[ShardMessage]]
) -> Iterator[ShardMessage]:
    for bundle in bundles:
        replies = shard.answer(_concat_payloads(bundle))
        offsets = (
            sizes_to_offsets([len(msg.data) for msg in bundle])
            // shard.token_type.itemsize
        )
        for msg, start, end in zip(bundle, offsets, offsets[1:]):
            yield msg._replace(data=replies[start:end].tobytes())


def _aggregate_scores(layout: ShardLayout, block: pa.Table) -> pa.Table:
    """Restore a block's shard replies to token order and sum the scores per document."""
    metadata_msg, *replies = sorted(
        map(ShardMessage._make, zip(*block.to_pydict().values()))
    )
    metadata = pa.ipc.open_stream(metadata_msg.data).read_all()
    (groups, offsets), (routes, _) = from_lists(metadata["groups"]), from_lists(
        metadata["routes"]
    )

    def decode_replies(is_word_shard: bool) -> np.ndarray:
        messages = (
            msg
            for msg in replies
            if (msg.shard >= layout.context_shards) == is_word_shard
        )
        return np.frombuffer(_concat_payloads(messages), reply_dtype(is_word_shard))

    word_indices = _argsort_by_shard(layout.word_shards.take(groups))
    word_replies = decode_replies(is_word_shard=True)
    masses = np.maximum(layout.softmax.masses, 1).take(groups)
    masses[word_indices] = word_replies["count"] + 1
    is_known = masses > 1
    unigram = np.log10(masses / layout.total_mass)
    conditional = np.empty(len(groups))
    conditional[_argsort_by_shard(routes)] = decode_replies(is_word_shard=False)[
        "log10"
    ]
    conditional[word_indices] += word_replies["log10"]
    conditional += np.log10(max(layout.total_mass - 1, 1) / layout.total_mass)
    return pa.table(
        {
            "doc_id": metadata["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(is_known, offsets[:-1], dtype=np.int64),
            "base_score": np.add.reduceat(unigram, offsets[:-1]),
            "score": np.add.reduceat(
                np.where(is_known, conditional, unigram), offsets[:-1]
            ),
        }
    )
