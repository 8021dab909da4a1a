"""Partition the language model into bounded-size shards and route tokens to them.

Each frequent word has its own group, and other words are grouped by spelling. Predicting the group
and predicting the word within it share no weights, so the two stages are sharded separately.

- A context shard predicts the group that follows its assigned words. It trains all bigram and
  trigram contexts ending in those words. Skip-gram features are trained in every context shard.
- A word shard predicts the word within its assigned groups. Only that shard has their vocabulary.

As the corpus grows, the shard count increases while shard size stays bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm import maxent
from gridledger.llm.arrays import sizes_to_offsets, sum_by_key

SHARD_TOKENS = 2**21
# A word is frequent if its count exceeds 1 / SHARD_PARTS of a shard's token capacity.
SHARD_PARTS = 8
NO_SHARD = -1
# Minimum size of the group lookup table, which is indexed by the low bits of a key. It is large
# enough that few buckets contain a frequent word.
MIN_CELLS = 2**14

WORD_DTYPE = np.dtype([("key", np.int64), ("count", np.int64)])


@dataclass(frozen=True)
class Tokens:
    """Tokens with their groups and context shards. `sizes` holds the token count of each text."""

    sizes: np.ndarray
    keys: np.ndarray
    groups: np.ndarray
    routes: np.ndarray
    contexts: np.ndarray


def _next_power_of_two(value: float) -> int:
    return 2 ** max(int(np.ceil(value)) - 1, 0).bit_length()


def _collect_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


class ShardLayout:
    """Model metadata shared by all tasks: a few hundred groups, plus a few more per shard.

    Context shards are numbered from 0, followed by word shards. Each has `n_rows` weight rows.

    Args:
        word_counts: the `key` and `count` of each training word.
    """

    def __init__(
        self, word_counts: DataFrame, table_bits: int | None, shard_tokens: int
    ):
        count = F.col("count")
        threshold = -(-shard_tokens // SHARD_PARTS)
        totals = word_counts.agg(
            F.zeroifnull(F.sum(count)), F.count_if(count > threshold)
        )
        self.train_tokens, n_frequent = totals.first()
        self.context_shards = self.train_tokens // shard_tokens + 1

        n_frequent = max(n_frequent, maxent.UNITS - maxent.SHARED_UNITS)
        keys, counts = _collect_columns(
            word_counts.orderBy(count.desc(), "key").limit(n_frequent)
        )
        max_splits = _next_power_of_two(2 * self.context_shards)
        buckets, masses, n_words = _collect_columns(
            word_counts.filter(count <= threshold)
            .filter(~F.col("key").isin(keys[counts <= threshold].tolist()))
            .groupBy(F.col("key") % (maxent.SHARED_UNITS * max_splits))
            .agg(F.sum(count + 1), F.count("*"))
        )
        # Split units larger than half a shard into groups using additional key bits.
        unit_masses = np.bincount(
            buckets % maxent.SHARED_UNITS, masses, maxent.SHARED_UNITS
        )
        splits = [
            min(_next_power_of_two(2 * mass / shard_tokens), max_splits)
            for mass in unit_masses
        ]
        self._masks = maxent.SHARED_UNITS * np.array(splits) - 1
        _, n_words = sum_by_key(self._group_keys(buckets), n_words)
        groups, masses = sum_by_key(self._group_keys(buckets), masses)
        keys_and_counts = sum_by_key(
            np.append(groups, keys), np.append(masses - 1, counts)
        )
        self.softmax = maxent.HierarchicalSoftmax(*keys_and_counts, unseen_mass=0)
        self._listed_keys = np.append(self.softmax.keys, -1)

        loads = np.maximum(masses, -(-shard_tokens // (maxent.UNITS - 1)))
        shards = sizes_to_offsets(loads)[:-1] // shard_tokens
        last_shard = self.context_shards + shards.max(initial=0)
        self.word_shards = np.full(
            len(self.softmax.masses), NO_SHARD, np.min_scalar_type(-last_shard - 1)
        )
        self.word_shards[: len(groups)] = self.context_shards + shards
        self._spreads = (self.softmax.masses // threshold + 1).astype(np.uint32)
        self._spreads[: len(groups)] = 1

        bits = self.softmax.table_bits if table_bits is None else table_bits
        max_nodes = np.bincount(shards, n_words).max(initial=0) / (maxent.WIDTH - 1)
        min_region_size = max(max_nodes, 1) if table_bits is None else 1
        self.n_rows = _next_power_of_two(
            max(2**bits / self.context_shards, len(maxent.CONTEXTS) * min_region_size)
        )

    @property
    def total_mass(self) -> int:
        """Training token count plus vocabulary size, including one out-of-vocabulary entry."""
        return self.softmax.total_mass + 1

    def _group_keys(self, keys: np.ndarray) -> np.ndarray:
        return keys & self._masks.take(keys & (maxent.SHARED_UNITS - 1)) | np.int64(
            -(2**63)
        )

    @cached_property
    def _cell_groups(self) -> np.ndarray:
        """Group ID per bucket: that of its frequent word if it has one, else its shared group."""
        buckets = np.arange(max(MIN_CELLS, self._masks.max() + 1))
        keys = self.softmax.keys
        groups = self.softmax.words_of(self._group_keys(buckets))
        groups[keys[keys >= 0] % len(buckets)] = np.flatnonzero(keys >= 0)
        return groups

    def groups_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each word's group ID, as indexed by `softmax`."""
        groups = self._cell_groups.take(keys & (len(self._cell_groups) - 1))
        stored_keys = self._listed_keys.take(groups)
        collisions = np.flatnonzero((stored_keys >= 0) & (stored_keys != keys))
        groups[collisions] = resolved_groups = self.softmax.words_of(
            keys.take(collisions)
        )
        rare_indices = collisions[resolved_groups == len(self.softmax.keys)]
        groups[rare_indices] = self.softmax.words_of(
            self._group_keys(keys.take(rare_indices))
        )
        return groups

    def token_type(self, picks_word: bool) -> np.dtype:
        """Return the shard input dtype. `target` is the key for word shards, else the group ID."""
        context_dtype = np.min_scalar_type(self.n_rows // len(maxent.CONTEXTS) - 1)
        target_dtype = (
            np.int64 if picks_word else np.min_scalar_type(len(self.softmax.keys))
        )
        return np.dtype(
            [
                ("contexts", context_dtype, len(maxent.CONTEXTS)),
                ("target", target_dtype),
            ]
        )

    def tokens_of(self, texts: pa.Array) -> Tokens:
        (keys, sizes), token_dtype = maxent.tokenize(texts), self.token_type(
            picks_word=False
        )
        groups = self.groups_of(keys)
        routes = self._routes(keys, sizes, groups).astype(self.word_shards.dtype)
        contexts = maxent.hash_contexts(keys, sizes, self.n_rows).T
        return Tokens(
            sizes, keys, groups.astype(token_dtype["target"]), routes, contexts
        )

    @cached_property
    def _spread_of_start(self) -> int:
        return self._spreads[self.groups_of(np.array([maxent.END]))].item()

    def _routes(
        self, keys: np.ndarray, sizes: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Assign context shards by the previous word, salting frequent words with earlier ones."""
        n_salts = maxent.lag_values(
            self._spreads.take(groups), sizes, self._spread_of_start
        )
        hashes = maxent.lag_values((keys >> 32).astype(np.uint32), sizes, maxent.START)
        return (
            hashes[1] + (hashes[2] + hashes[3] % n_salts[2]) % n_salts[1]
        ) % self.context_shards


def reply_dtype(picks_word: bool) -> np.dtype:
    """Return a shard's per-token output dtype. Only word shards include the training count."""
    return np.dtype([("log10", np.float32), *[("count", np.uint32)] * picks_word])


class Shard:
    """A model shard loaded from serialized `vocab` and `weights`. Untrained if `weights` is empty.

    Weights are stored as float16, but computation uses float32.
    """

    def __init__(
        self, layout: ShardLayout, shard_id: int, vocab: bytes, weights: bytes
    ):
        self.number = shard_id
        self.picks_word = shard_id >= layout.context_shards
        self.token_type = layout.token_type(self.picks_word)
        self._softmax = layout.softmax
        if self.picks_word:
            word_counts = np.frombuffer(vocab, WORD_DTYPE)
            keys, counts = sum_by_key(word_counts["key"], word_counts["count"])
            _, groups = np.unique(layout.groups_of(keys), return_inverse=True)
            self._softmax = maxent.HierarchicalSoftmax(keys, counts, groups)
        self.weights = maxent.zero_weights(layout.n_rows)
        if weights:
            self.weights[:] = np.frombuffer(weights, np.float16).reshape(
                self.weights.shape
            )
        self._visits = np.zeros(layout.n_rows, np.uint32)

    def _read(self, data: bytes) -> tuple[np.ndarray, Iterator[maxent.Batch]]:
        tokens = np.frombuffer(data, self.token_type)
        targets = np.ascontiguousarray(tokens["target"])
        word_ids = self._softmax.words_of(targets) if self.picks_word else targets
        branches = self._softmax.branches.take(word_ids)
        return word_ids, maxent.batch_tokens(
            tokens["contexts"].T, branches, len(self.weights)
        )

    def learn(self, tokens: bytes, lr: float) -> None:
        # 32-bit counters are more cache-efficient. Upcast them well before they can overflow.
        if self._visits.max() >= 2**31:
            self._visits = self._visits.astype(np.int64, copy=False)
        for batch in self._read(tokens)[1]:
            maxent.apply_gradient_step(
                self._softmax, self.weights, self._visits, batch, lr
            )

    def answer(self, tokens: bytes) -> np.ndarray:
        word_ids, batches = self._read(tokens)
        results = np.empty(len(word_ids), reply_dtype(self.picks_word))
        results["log10"] = np.concatenate(
            [
                maxent.log10_likelihoods(self._softmax, self.weights, batch)
                for batch in batches
            ]
        )
        if self.picks_word:
            results["count"] = self._softmax.masses.take(word_ids) - 1
        return results
