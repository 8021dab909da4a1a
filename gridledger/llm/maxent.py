"""Hashed maximum-entropy language model with a class-factored softmax over token key arrays.

The design follows Goodman, "Classes for Fast Maximum Entropy Training" (2001), and the hashed
n-gram features of Mikolov et al., "Strategies for Training Large Scale Neural Network Language
Models" (2011). Each word is assigned to a unit: one of `WIDTH` slots in one of `WIDTH` classes. The
first softmax predicts the class, the second predicts the slot, and the rest predict the word along
a Huffman tree built from the unit's words. Each softmax computes its logits by adding one weight
row per context feature to the log priors of its children.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa

from gridledger.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, run_offsets
from gridledger.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts

WIDTH_BITS = 4
WIDTH = 2**WIDTH_BITS
UNITS = WIDTH * WIDTH

# Half of the units hold one frequent word each. All other words are hashed into the shared units:
# the suffix sets the class and the prefix sets the slot. A token key's low bits store that unit.
SHARED_UNITS = UNITS // 2
UNIT_OF_BYTES = (mix64(np.arange(2**16, dtype=np.uint64)) % SHARED_UNITS).astype(
    np.int16
)
TOKEN_KEY_BITS = 63
END, START = 0, 1
UNSEEN_UNIT = 0

# Each softmax is a tree node, and child c of node n has branch ID n * WIDTH + c. Classes take the
# first node IDs, so units take the first branch IDs.
ROOT, NO_BRANCH = WIDTH, -1

# Token lags for each context feature: bigram, trigram, and two skip-grams.
CONTEXTS = ((1,), (1, 2), (2,), (3,))

BATCH_TOKENS = 4096

# Maximum training tokens per weight row. The lower limit applies to tables small enough that
# memory is not a concern.
TOKENS_PER_ROW, TOKENS_PER_SMALL_ROW = 64, 4
LEAST_ROWS, SMALL_ROWS = 2**16, 2**20
HUGE_PAGE_BYTES = 2**21


def tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys and per-text token counts, including an end token for each text."""
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    byte_pairs = words.data[:-1].astype(np.uint16) << 8 | words.data[1:]
    prefix_units = UNIT_OF_BYTES.take(byte_pairs.take(words.starts))
    suffix_units = UNIT_OF_BYTES.take(byte_pairs.take(words.starts + words.lengths - 2))
    units = suffix_units & (SHARED_UNITS - WIDTH) | prefix_units & (WIDTH - 1)
    hashes = (words.hashes() >> np.uint64(64 - TOKEN_KEY_BITS)).view(np.int64)
    return (
        np.insert(hashes & -SHARED_UNITS | units, words.bounds[1:], END),
        words.counts + 1,
    )


@dataclass(frozen=True)
class Batch:
    """A batch of tokens with their target branches and hashed `contexts` for each feature.

    Contexts are row indices into the weight table, where each feature owns `region` rows.
    """

    contexts: np.ndarray
    branches: np.ndarray
    region: int


@dataclass(frozen=True)
class PathDecisions:
    """The softmax decisions on the paths from the root to each token in a batch.

    Each decision has a token index, a node, and weight `rows` by feature. `answers` holds the
    index of its target child in the flattened (decisions, `WIDTH`) score array.
    """

    tokens: np.ndarray
    nodes: np.ndarray
    rows: np.ndarray
    answers: np.ndarray


class HierarchicalSoftmax:
    """The non-trainable part of a model: a tree with one branch per word, and word frequencies.

    Word IDs are positions in `keys`, which must be sorted, plus one ID for all out-of-vocabulary
    (OOV) words. A word's mass is its training count plus one. A negative key represents a word
    group and always stays in the unit encoded in its low bits.

    If `groups` is given (IDs below `UNITS - 1`), the tree only predicts the word within its group.
    Words in singleton groups, including the OOV word, then have no branch.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        groups: np.ndarray | None = None,
        unseen_mass: int = 1,
    ):
        self.keys = pd.Index(keys)
        self.masses = np.append(counts + 1, unseen_mass)
        self.train_tokens, self.total_mass = int(counts.sum()), int(self.masses.sum())
        units = np.append(
            _assign_units(keys, counts) if groups is None else groups + 1, UNSEEN_UNIT
        )
        self.branches, self._parents, self._log_priors = _build_tree(
            units.astype(np.int16), self.masses
        )
        if groups is not None:
            for branches in (self.branches, self._parents):
                branches[branches < UNITS] = NO_BRANCH

    @property
    def table_bits(self) -> int:
        """Log2 of a table size that bounds tokens per row and avoids collisions within a context."""
        n_rows = max(
            LEAST_ROWS,
            min(self.train_tokens // TOKENS_PER_SMALL_ROW, SMALL_ROWS),
            self.train_tokens // TOKENS_PER_ROW,
            len(CONTEXTS) * len(self._parents),
        )
        return (n_rows - 1).bit_length()

    def words_of(self, keys: np.ndarray) -> np.ndarray:
        word_ids = self.keys.get_indexer(keys)
        return np.where(word_ids < 0, len(self.keys), word_ids)

    @cached_property
    def _ways_up(self) -> np.ndarray:
        """Column n lists the branches from node n to the root. The last column is for `NO_BRANCH`."""
        parents = np.insert(self._parents, len(self._parents), NO_BRANCH)
        levels = [parents]
        while (ancestors := parents.take(levels[-1] >> WIDTH_BITS)).max() != NO_BRANCH:
            levels.append(ancestors)
        return np.stack(levels)

    def choices(self, batch: Batch) -> PathDecisions:
        ancestors = self._ways_up.take(batch.branches >> WIDTH_BITS, axis=1)
        levels = np.append(batch.branches, ancestors)
        token_indices = np.flatnonzero(levels != NO_BRANCH)
        branches = levels.take(token_indices).astype(np.int64)
        token_indices -= token_indices // len(batch.branches) * len(batch.branches)
        nodes = branches >> WIDTH_BITS
        rows = batch.contexts.take(token_indices, axis=1)
        rows ^= nodes & (batch.region - 1)
        targets = np.arange(0, WIDTH * len(nodes), WIDTH) + (branches & (WIDTH - 1))
        return PathDecisions(token_indices, nodes, rows, targets)

    def odds(
        self, weights: np.ndarray, decisions: PathDecisions
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened unnormalized probabilities and the normalizer for each decision."""
        logits = self._log_priors.take(decisions.nodes, axis=0)
        for rows in decisions.rows:
            logits += weights.take(rows, axis=0)
        scores = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
        return scores.ravel(), np.einsum("co->c", scores)


def _assign_units(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    units = keys % SHARED_UNITS
    word_ids = np.flatnonzero(keys >= 0)
    frequent_ids = word_ids[
        np.argsort(-counts[word_ids], kind="stable")[: UNITS - SHARED_UNITS]
    ]
    units[frequent_ids] = SHARED_UNITS + np.arange(len(frequent_ids))
    return units


def _words_by_unit(units: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(units, kind="stable")
    return (
        (units[ids[0]], ids) for ids in np.split(order, run_offsets(units[order])[1:-1])
    )


def _build_tree(
    units: np.ndarray, masses: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's branch, each node's incoming branch, and each node's log priors."""
    groups = list(_words_by_unit(units))
    n_words = len(masses)
    n_nodes = (
        ROOT
        + 1
        + sum((len(word_ids) + WIDTH - 3) // (WIDTH - 1) for _, word_ids in groups)
    )
    # Words are indexed first, followed by internal nodes.
    branches = np.full(
        n_words + n_nodes, NO_BRANCH, np.min_scalar_type(-n_nodes * WIDTH)
    )
    priors = np.zeros(n_nodes * WIDTH, np.float32)
    next_node = ROOT + 1
    for unit, members in groups:
        mass = masses[members]
        width = (len(members) - 2) % (WIDTH - 1) + 2
        while len(members) > 1:
            order = np.argsort(mass, kind="stable")
            members, mass = members[order], mass[order]
            # Only the lowest-mass node may have fewer than WIDTH children. Members with less mass
            # than the next node can all be merged in one pass.
            n_new = (
                np.searchsorted(mass, mass[:WIDTH].sum()) // WIDTH
                if width == WIDTH
                else 1
            )
            n_merged = n_new * width
            new_branches = next_node * WIDTH + np.arange(n_merged)
            branches[members[:n_merged]], priors[new_branches] = (
                new_branches,
                mass[:n_merged],
            )
            members = np.append(
                members[n_merged:], n_words + next_node + np.arange(n_new)
            )
            mass = np.append(
                mass[n_merged:], mass[:n_merged].reshape(n_new, width).sum(axis=1)
            )
            next_node, width = next_node + n_new, WIDTH
        branches[members[0]], priors[unit] = unit, mass[0]
    node_priors = np.maximum(priors, 1e-9, out=priors).reshape(n_nodes, WIDTH)
    node_priors[ROOT] = node_priors[:ROOT].sum(axis=1)
    branches[n_words : n_words + ROOT] = ROOT * WIDTH + np.arange(WIDTH)
    node_priors /= node_priors.sum(axis=1, keepdims=True)
    return branches[:n_words], branches[n_words:], np.log(node_priors, out=node_priors)


def lag_values(
    values: np.ndarray, sizes: np.ndarray, fill_value: int
) -> list[np.ndarray]:
    """Return a list whose entry d is `values` lagged by d per text, padded with `fill_value`."""
    lagged = [values]
    starts = sizes_to_offsets(sizes)[:-1]
    for _ in range(max(map(max, CONTEXTS))):
        lagged.append(np.concatenate([values[:1], lagged[-1][:-1]]))
        lagged[-1][starts] = fill_value
    return lagged


def hash_contexts(keys: np.ndarray, sizes: np.ndarray, n_rows: int) -> np.ndarray:
    """Hash each token's context features to row offsets. `keys` must cover complete texts.

    Offsets are relative to each feature's region in a table of `n_rows`, a power of two.
    """
    lagged = lag_values(keys.view(np.uint64), sizes, START)
    region_size = n_rows // len(CONTEXTS)

    def hash_ngram(*words: np.ndarray) -> np.ndarray:
        hashes = (
            reduce(lambda acc, word: acc * GOLDEN_GAMMA + word, words) * GOLDEN_GAMMA
        )
        hashes >>= np.uint64(65 - region_size.bit_length())
        return hashes.astype(np.min_scalar_type(region_size - 1))

    # A single-word context has the same offset at every lag, so hash it only once.
    (start_hash,) = hash_ngram(np.array([START], np.uint64))
    unigram_hashes = lag_values(hash_ngram(lagged[0]), sizes, start_hash)
    contexts = [
        (
            unigram_hashes[lags[0]]
            if len(lags) == 1
            else hash_ngram(*(lagged[lag] for lag in lags))
        )
        for lags in CONTEXTS
    ]
    return np.stack(contexts, axis=1).T


def batch_tokens(
    contexts: np.ndarray, branches: np.ndarray, n_rows: int
) -> Iterator[Batch]:
    """Yield batches of arbitrary tokens, using contexts precomputed by `hash_contexts`."""
    region_size = n_rows // len(CONTEXTS)
    offsets = np.arange(0, n_rows, region_size)[:, None]
    for start in range(0, len(branches), BATCH_TOKENS):
        span = slice(start, start + BATCH_TOKENS)
        yield Batch(
            np.add(contexts[:, span], offsets, order="C"), branches[span], region_size
        )


def batch_texts(
    keys: np.ndarray, sizes: np.ndarray, branches: np.ndarray, n_rows: int
) -> Iterator[Batch]:
    """Batch the tokens of complete texts. Contexts never cross text boundaries."""
    return batch_tokens(hash_contexts(keys, sizes, n_rows), branches, n_rows)


def log10_likelihoods(
    softmax: HierarchicalSoftmax, weights: np.ndarray, batch: Batch
) -> np.ndarray:
    """Return the log10 probability of each token's branch given its context."""
    decisions = softmax.choices(batch)
    scores, normalizers = softmax.odds(weights, decisions)
    log_probs = np.log(scores.take(decisions.answers) / normalizers.astype(np.float64))
    return np.bincount(decisions.tokens, log_probs, len(batch.branches)) / np.log(10)


def zero_weights(n_rows: int) -> np.ndarray:
    """Allocate a zeroed weight table, page-aligned so that no row straddles two cache lines."""
    n_bytes = n_rows * WIDTH * np.float32().itemsize
    buffer = np.zeros(n_bytes + HUGE_PAGE_BYTES, np.uint8)
    start = -buffer.ctypes.data % HUGE_PAGE_BYTES
    return buffer[start : start + n_bytes].view(np.float32).reshape(n_rows, WIDTH)


def _update_step_sizes(
    update_counts: np.ndarray, rows: np.ndarray, lr: float
) -> np.ndarray:
    """Increment `update_counts` for `rows` and return the step size for each occurrence."""
    prev_counts = update_counts.take(rows)
    np.add.at(update_counts, rows, update_counts.dtype.type(1))
    batch_counts = (update_counts.take(rows) - prev_counts).astype(np.float32)
    step_sizes = prev_counts.astype(np.float32)
    step_sizes += batch_counts
    step_sizes *= 1 / BATCH_TOKENS
    step_sizes += 1
    np.divide(lr, np.sqrt(step_sizes, out=step_sizes), out=step_sizes)
    return np.minimum(
        step_sizes, np.divide(1, batch_counts, out=batch_counts), out=step_sizes
    )


def apply_gradient_step(
    softmax: HierarchicalSoftmax,
    weights: np.ndarray,
    update_counts: np.ndarray,
    batch: Batch,
    lr: float,
) -> None:
    """Apply one gradient step in place and record per-row usage in `update_counts`.

    A row's step size decays with the square root of its update count. Updates are capped at the
    row's mean gradient in the batch, so a text that repeats one word cannot destabilize training.
    """
    decisions = softmax.choices(batch)
    errors, normalizers = softmax.odds(weights, decisions)
    errors[decisions.answers] -= normalizers
    # A complex64 view updates two weights per addition. Iterating by column avoids a per-weight
    # index, and the first column loads the rows into the CPU cache for the rest.
    columns = list(weights.view(np.complex64).T)
    errors = (
        errors.view(np.complex64).reshape(-1, len(columns)).T.copy().view(np.float32)
    )
    for rows in decisions.rows:
        steps = _update_step_sizes(update_counts, rows, lr) / -normalizers
        paired_steps = (steps * np.complex64(1 + 1j)).view(np.float32)
        for column, column_errors in zip(columns, errors):
            np.add.at(column, rows, (column_errors * paired_steps).view(np.complex64))
