"""SimHash fingerprints of sliding word windows, and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelwise.llm.arrays import sizes_to_offsets, ranges, iter_batch_slices
from reelwise.llm.words import Tokens

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_PAIR_BATCH_SIZE = 2**20


class WindowHasher:
    """Computes fingerprints of windows of up to ``max_size`` words, in constant time per window."""

    def __init__(self, tokens: Tokens, max_size: int):
        self._tokens = tokens
        self._counter = np.min_scalar_type(max_size)
        bits = np.unpackbits(np.append(np.uint64(0), tokens.hashes).view(np.uint8))
        # Several counters are packed into one machine word. They overflow into each other, but the
        # carries cancel when subtracting prefix sums, provided the window's own counts fit.
        packed = bits.astype(self._counter, copy=False).reshape(-1, 64).view(np.uint64)
        self._running = np.cumsum(packed, axis=0, out=packed)

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and fingerprint of every ``stride``-th window in each text."""
        counts = np.maximum((self._tokens.sizes - size) // stride + 1, 0)
        starts = ranges(self._tokens.offsets[:-1], counts, stride)
        bit_counts = self._running.take(starts + size, axis=0)
        bit_counts -= self._running.take(starts, axis=0)
        return starts, np.packbits(bit_counts.view(self._counter) > size // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` of each other differ in at most ``radius // 4`` bits of some
    block. Each is indexed under all such variants of its blocks, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        for block in _blocks(fingerprints):
            variants = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(variants, minlength=_BLOCK_VALUES)
            postings = np.argsort(variants, kind="stable") // len(flip_masks)
            table = (
                sizes > 0,
                sizes_to_offsets(sizes).astype(np.int32),
                postings.astype(np.int32),
            )
            self._tables.append(table)

    def matches(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and entry indices of all pairs within the radius. Pairs may repeat."""
        for block, (occupied, offsets, postings) in zip(_blocks(probes), self._tables):
            hits = np.flatnonzero(occupied.take(block))
            values = block[hits].astype(np.int64)
            starts = offsets.take(values)
            sizes = offsets.take(values + 1) - starts
            for batch in iter_batch_slices(sizes, _PAIR_BATCH_SIZE):
                probe_idx = np.repeat(hits[batch], sizes[batch])
                entry_idx = postings.take(ranges(starts[batch], sizes[batch]))
                distance = np.bitwise_count(
                    probes.take(probe_idx) ^ self._fingerprints.take(entry_idx)
                )
                within_radius = np.flatnonzero(distance <= self._radius)
                yield probe_idx[within_radius], entry_idx[within_radius]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
