"""Compact keys for n-grams of token ids, using only as many bits as the vocabulary needs.

A hash takes 64 bits regardless of vocabulary size, and shuffling such keys dominates the cost of
counting n-grams. These keys interleave the token ids' bits, starting at the most significant bit
of the key. Their low bytes stay zero and compress well, and distinct n-grams cannot collide.
"""

from __future__ import annotations

import numpy as np

from reelwise.llm.arrays import GOLDEN_RATIO_64, mix64, ranges
from reelwise.llm.words import Tokens, pad_tokens

# Id 0 is reserved for "no token" and id 1 for the start or end of a text.
FIRST_TOKEN_ID = 2
_BOUNDARY_TOKEN_ID = 1


def ngram_keys(tokens: Tokens, token_ids: np.ndarray, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, with one row per n up to ``order``.

    ``tokens`` holds indices into ``token_ids``, whose values start at ``FIRST_TOKEN_ID``. An end
    token is appended to every text. No key is all zeros or all ones, barring a hash collision.
    """
    token_ids = np.append(_BOUNDARY_TOKEN_ID, token_ids).astype(np.uint64)
    padded = pad_tokens(Tokens(tokens.hashes + 1, tokens.offsets), order - 1, 1)
    indices = padded.hashes.view(np.int64)
    ends = ranges(padded.offsets[:-1] + order - 1, tokens.sizes + 1)
    keys = np.empty((order, len(ends)), np.uint64)
    combined = np.uint64(0)
    for lag, codes in enumerate(_positional_codes(token_ids, order)):
        combined = combined ^ codes.take(indices.take(ends - lag))
        # Multiplying by an odd constant is a bijection that spreads keys and keeps trailing zeros.
        keys[lag] = combined * GOLDEN_RATIO_64
    return keys


def _positional_codes(token_ids: np.ndarray, order: int) -> list[np.ndarray]:
    """Return each id's key bits for each n-gram position, hashing ids that are too wide to fit."""
    width, spread = 63 // order, np.zeros_like(token_ids)
    for bit in range(min(width, int(token_ids.max()).bit_length())):
        spread |= (token_ids >> bit & 1) << (63 - bit * order)
    fits = token_ids >> width == 0
    return [
        np.where(fits, spread >> lag, mix64(token_ids * order + lag))
        for lag in range(order)
    ]
