"""NumPy helpers for working on many short sequences at once, inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A key and the number of the text that has it share one 64-bit word, so one sort groups them.
KEY_BITS = 54
KEY_MASK = np.uint64(2**KEY_BITS - 1)
MAX_OWNERS = 2 ** (64 - KEY_BITS)

# Work on this much text at a time stays within the processor's cache.
CHUNK_BYTES = 2**18
ROW_OVERHEAD_BYTES = CHUNK_BYTES // MAX_OWNERS
REUSED_BYTES = 30 * 2**20

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit words, one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where sequences of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of sequences of these sizes: its sequence, and its place in it."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed the budget by no more than their last item."""
    bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return map(slice, bounds, bounds[1:])


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, budget: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slices of whole texts. With the default budget none has more than `MAX_OWNERS` of them."""
    # Once it has freed a block this large, glibc reuses smaller ones instead of mapping new pages
    # for every temporary array, which can otherwise take half of a task's time.
    np.empty(REUSED_BYTES, np.uint8)
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64)
    return slice_by_size(sizes + ROW_OVERHEAD_BYTES, budget)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about so many bytes of `text`, however they were cut."""
    held, size = [], 0
    for batch in batches:
        for chunk in text_chunks(batch["text"], min(budget, CHUNK_BYTES)):
            held.append(batch[chunk])
            size += held[-1]["text"].nbytes + ROW_OVERHEAD_BYTES * len(held[-1])
            if size >= budget:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts, which default to one each."""
    if counts is None:
        keys = np.sort(keys)
        bounds = run_offsets(keys)
        return keys[bounds[:-1]], np.diff(bounds)
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    return keys[order[bounds[:-1]]], np.diff(sizes_to_offsets(counts[order])[bounds])


def pack_owner_keys(owners: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Words that sort by owner, then by the low `KEY_BITS` of the key."""
    return (owners.astype(np.uint64) << np.uint64(KEY_BITS)) | (
        keys.view(np.uint64) & KEY_MASK
    )


def unpack_owner_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take apart what `owned` put together."""
    return (words >> np.uint64(KEY_BITS)).view(np.int64), (words & KEY_MASK).view(
        np.int64
    )


def owner_offsets(owners: np.ndarray, n_owners: int) -> np.ndarray:
    """Where each owner's elements start, if `owners` is sorted, and where the last one's end."""
    return np.searchsorted(owners, np.arange(n_owners + 1))


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column of non-null lists as their values end to end, and their bounds."""
    sizes = np.asarray(pc.list_value_length(lists))
    return np.asarray(pc.list_flatten(lists)), sizes_to_offsets(sizes)
