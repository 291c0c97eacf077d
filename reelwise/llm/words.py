"""Vectorized tokenization into 64-bit word and n-gram hashes, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    ranges,
    iter_batch_slices,
)

# Process texts in batches of this many bytes to keep temporary arrays small.
TEXT_BATCH_BYTES = 2**19

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
WORD_BYTE_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Tokens(NamedTuple):
    """Flattened token hashes for multiple texts. Text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in batches of about ``batch_bytes``. Nulls become ``""``."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(chunk).fill_null(0).to_numpy()
        for batch_slice in iter_batch_slices(sizes, batch_bytes):
            yield chunk[batch_slice].fill_null("")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, with a space after each text, and the text offsets."""
    delimited = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = sizes_to_offsets(pc.binary_length(delimited).to_numpy())
    return np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span by summing the hashes of its eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    sizes = stops - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    tail_starts = ranges(starts[long_spans] + 8, tail_counts, step=8)
    tail_hashes = hash_chunks(
        tail_starts, np.repeat(stops[long_spans], tail_counts) - tail_starts
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def words(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenize texts into hashed lowercase words (sequences of letters, digits and marks)."""
    hashes = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for batch in iter_text_batches(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(batch), _NON_ASCII_SEPARATOR, " "
        )
        data, offsets = utf8_bytes(normalized)
        boundaries = np.flatnonzero(np.diff(WORD_BYTE_MASK.take(data), prepend=False))
        starts, stops = boundaries.reshape(-1, 2).T.copy()
        hashes.append(hash_spans(data, starts, stops))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    return Tokens(np.concatenate(hashes), sizes_to_offsets(np.concatenate(sizes)))


def ngrams(tokens: Tokens, n: int) -> Tokens:
    """Return each text's n-gram hashes in order. Texts with fewer than ``n`` tokens have none."""
    count = max(len(tokens.hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for shift in range(n):
        combined *= GOLDEN_RATIO_64
        combined += tokens.hashes[shift : shift + count]
    sizes = np.maximum(tokens.sizes - n + 1, 0)
    return Tokens(
        mix64(combined[ranges(tokens.offsets[:-1], sizes)]), sizes_to_offsets(sizes)
    )


def pad_tokens(
    tokens: Tokens, before: int | np.ndarray, after: int | np.ndarray
) -> Tokens:
    """Pad each text with ``before`` leading and ``after`` trailing zero hashes."""
    offsets = sizes_to_offsets(tokens.sizes + before + after)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[ranges(offsets[:-1] + before, tokens.sizes)] = tokens.hashes
    return Tokens(hashes, offsets)
