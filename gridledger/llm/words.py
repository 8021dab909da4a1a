"""Vectorized word tokenization and shingling for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, flatten_indices

SPACE = ord(" ")
SHINGLE_WORDS = 5

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str, lower_case: bool = True) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    letters = string.ascii_lowercase if lower_case else string.ascii_uppercase
    source = separators + string.ascii_uppercase
    target = " " * len(separators) + letters
    return bytes.maketrans(source.encode(), target.encode())


# Non-ASCII characters are always part of a token.
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
WHITESPACE_CASED_TRANSLATION = _build_translation_table(
    string.whitespace, lower_case=False
)


class TokenizedTexts:
    """Tokens of non-null texts in one flat buffer. Text `n` starts at token index `bounds[n]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with spaces so an 8-byte read from any position in a token stays in bounds.
        self._buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self.data = np.frombuffer(self._buffer, np.uint8)
        in_token = self.data != SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        token_bytes = pa.py_buffer(self._buffer.translate(None, b" "))
        offsets = pa.py_buffer(sizes_to_offsets(self.lengths).astype(np.int32))
        return pa.StringArray.from_buffers(len(self.starts), offsets, token_bytes)

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read `lengths` bytes (at most eight) from `data` at each offset as a uint64."""
        uint64_view = np.ndarray(
            len(self._buffer) - 7, "<u8", self._buffer, strides=(1,)
        )
        return uint64_view[offsets] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, covering all of its bytes."""
        heads = self.bytes_at(self.starts, self.lengths)
        hashes = mix64(heads + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_tokens = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_tokens] - 1) // 8
        parent_indices, block_indices = flatten_indices(tail_block_counts)
        token_ids = long_tokens[parent_indices]
        offsets = 8 * block_indices + 8
        tails = self.bytes_at(
            self.starts[token_ids] + offsets, self.lengths[token_ids] - offsets
        )
        tails = mix64(tails ^ mix64(offsets.view(np.uint64)))
        hashes[long_tokens] += np.add.reduceat(
            tails, sizes_to_offsets(tail_block_counts)[:-1]
        )
        return hashes


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram of `size` tokens.

    A text with fewer tokens yields a single n-gram, or none if it has no tokens.
    """
    text_indices = np.repeat(np.arange(len(counts)), counts)
    padded = np.zeros(len(hashes) + (len(counts) + 1) * size, np.uint64)
    padded[np.arange(len(hashes)) + text_indices * size] = hashes
    rolling_hashes = padded[:-size].copy()
    for offset in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset - size]
    text_indices, positions = flatten_indices(np.maximum(counts - size + 1, counts > 0))
    text_starts = sizes_to_offsets(counts + size)
    return text_indices, mix64(rolling_hashes[text_starts[text_indices] + positions])


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word shingle, ignoring case and ASCII punctuation."""
    tokens = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TRANSLATION)
    return hash_ngrams(tokens.hashes(), tokens.counts, size)
