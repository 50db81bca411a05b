"""LSH band hashes and exact similarity for weighted sets, using improved consistent weighted sampling (ICWS).

Based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two sets draw the same
sample with probability equal to their weighted Jaccard similarity: the sum of the element-wise minimum weights
divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from ranklake.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

_ELEMENT_BATCH_SIZE = 256
# Weights are stored in single precision, and a similarity exactly at the threshold must still match.
TOLERANCE = 1e-6


class WeightedMinHashSampler:
    """Draws ``bands * rows`` consistent samples from a weighted set."""

    def __init__(self, bands: int, rows: int):
        self._bands, self._samples = bands, bands * rows
        seeds = mix64(
            np.arange(1, 5 * (self._samples + 1) + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(5, -1)
        self._salts = seeds[:, :1]
        self._multipliers = seeds[:, 1:, None].astype(np.uint32) | 1

    def band_hashes(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit hash for each band of samples. Different bands collide only by chance."""
        salted_samples = mix64(
            self.sample(elements, weights)
            + np.arange(self._samples, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return salted_samples.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each sampled (element, quantized weight) pair as one hash. The set must not be empty."""
        min_log_a = np.full(self._samples, np.inf, np.float32)
        samples = np.zeros(self._samples, np.uint64)
        sample_idx = np.arange(self._samples)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            uniform = self._uniform(elements[batch])
            # In the paper's notation: r, c ~ Gamma(2, 1), t is the quantized log weight, and the smallest a is selected.
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[batch]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            candidates = mix64(
                elements[batch][min_idx]
                + t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            )
            samples = np.where(
                log_a[sample_idx, min_idx] < min_log_a, candidates, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return samples

    def _uniform(self, elements: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per sample and element, determined only by that pair."""
        hashes = (
            mix64(elements ^ self._salts).astype(np.uint32)[:, None, :]
            * self._multipliers
        )
        return (hashes >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)


def weighted_jaccard(
    sets: Ragged,
    weights: np.ndarray,
    totals: np.ndarray,
    query_idx: int,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute the weighted Jaccard similarity of the set at ``query_idx`` with each set at ``candidate_indices``.

    Each set's elements must be in ascending order. Its total weight may include unlisted elements unique to that set.
    """
    set_weights = Ragged(weights, sets.bounds)
    query = sets.row(query_idx)
    candidates = sets.take(candidate_indices)
    positions = np.minimum(np.searchsorted(query, candidates.values), len(query) - 1)
    min_weights = np.minimum(
        set_weights.row(query_idx)[positions],
        set_weights.take(candidate_indices).values,
    ) * (query[positions] == candidates.values)
    intersection = Ragged(min_weights.astype(np.float64), candidates.bounds).sums()
    return intersection / (totals[query_idx] + totals[candidate_indices] - intersection)
