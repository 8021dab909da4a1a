"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity.

A weighted set is an array of distinct keys in ascending order with an array of positive weights.
"""

import numpy as np

from gridledger.llm.arrays import GOLDEN_GAMMA, mix64

# Sized so that one batch's random draws fit in the CPU cache.
KEY_BATCH_SIZE = 128


def _uniforms(keys: np.ndarray, n_samples: int) -> np.ndarray:
    """Generate five deterministic Uniform(0, 1) values for each key and sample."""
    n_words = (5 * n_samples + 1) // 2
    streams = np.arange(1, n_words + 1, dtype=np.uint64) * GOLDEN_GAMMA
    random_bits = mix64(keys.view(np.uint64)[:, None] + streams).view(np.uint32)
    random_bits >>= np.uint32(9)
    uniforms = random_bits.view(np.int32).astype(np.float32)
    uniforms += np.float32(0.5)
    uniforms *= np.float32(2.0**-23)
    return uniforms[:, : 5 * n_samples].reshape(len(keys), 5, n_samples).swapaxes(0, 1)


def consistent_samples(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature.

    Two sets collide on each hash with probability equal to their weighted Jaccard similarity.
    """
    min_log_ranks = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(keys), KEY_BATCH_SIZE):
        batch = slice(start, start + KEY_BATCH_SIZE)
        u1, u2, u3, u4, beta = _uniforms(keys[batch], n_samples)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        steps = np.floor(log_weights[batch] / r + beta)
        log_ranks = np.log(c) - r * (steps - beta + 1)
        min_idx = log_ranks.argmin(axis=0), np.arange(n_samples)
        batch_samples = mix64(keys[batch][min_idx[0]].view(np.uint64))
        batch_samples += steps[min_idx].astype(np.int64).view(np.uint64)
        samples = np.where(log_ranks[min_idx] < min_log_ranks, batch_samples, samples)
        min_log_ranks = np.minimum(min_log_ranks, log_ranks[min_idx])
    return samples


def band_buckets(
    keys: np.ndarray, weights: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one LSH bucket hash per band of `rows` samples, salted to differ between bands."""
    salts = np.arange(bands * rows, dtype=np.uint64) * GOLDEN_GAMMA
    samples = mix64(consistent_samples(keys, weights, bands * rows) + salts)
    return samples.reshape(bands, rows).sum(axis=1).view(np.int64)


def weighted_intersection(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each key shared by two non-empty weighted sets."""
    indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    min_weights = np.minimum(weights, other_weights[indices])
    return min_weights[other_keys[indices] == keys].sum(dtype=np.float64)


def meets_jaccard_threshold(
    threshold: float, overlaps: np.ndarray, total_weights: np.ndarray
) -> np.ndarray:
    """Check whether weighted Jaccard similarity meets the threshold, within rounding error."""
    return overlaps >= (threshold - 1e-9) * (total_weights - overlaps)
