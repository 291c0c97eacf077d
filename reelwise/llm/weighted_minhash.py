"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import numpy as np

from reelwise.llm.arrays import GOLDEN_RATIO_64, mix64

_ELEMENT_BATCH_SIZE = 256


class WeightedMinHashSampler:
    """Draws samples whose collision probability equals two sets' weighted Jaccard similarity."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        self._bands, self._count = bands, bands * rows
        # Five hash functions per sample: two for each of two Gamma(2, 1) variates, one for a phase.
        hash_params = np.random.default_rng(seed).integers(
            2**32, size=(2, 5, self._count, 1)
        )
        self._factors, self._shifts = hash_params.astype(np.uint32) | np.uint32(1)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample. Requires well-mixed 64-bit elements and positive weights."""
        sample_idx = np.arange(self._count)
        min_priority = np.full(self._count, np.inf)
        samples = np.zeros(self._count, np.uint64)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            uniform = self._uniform(elements[batch])
            step, scale = -np.log(uniform[0:2] * uniform[2:4])
            level = np.floor(
                np.log(weights[batch]).astype(np.float32) / step + uniform[4]
            )
            priority = np.log(scale) - step * (level - uniform[4] + 1)
            min_idx = priority.argmin(axis=1)
            levels = level[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            is_new_min = priority[sample_idx, min_idx] < min_priority
            min_priority[is_new_min] = priority[sample_idx, min_idx][is_new_min]
            samples[is_new_min] = (elements[batch][min_idx] + levels * GOLDEN_RATIO_64)[
                is_new_min
            ]
        return samples

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        salted_hashes = mix64(
            self.samples(elements, weights) + np.arange(self._count, dtype=np.uint64)
        )
        return salted_hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def _uniform(self, elements: np.ndarray) -> np.ndarray:
        """Return five uniform variates in the open interval (0, 1) for each sample and element."""
        hashed = elements.astype(np.uint32) * self._factors
        hashed += self._shifts
        hashed >>= 8
        hashed |= 1
        return np.multiply(hashed.view(np.int32), 2.0**-24, dtype=np.float32)
