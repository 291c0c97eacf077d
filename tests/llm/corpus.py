"""Synthetic text generators and reference implementations for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

DOCS_SCHEMA = "doc_id long, text string"


def make_random_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]
    return " ".join(words)


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the word at each of ``positions`` with ``word`` suffixed by that position."""
    return " ".join(
        f"{word}{i}" if i in positions else token
        for i, token in enumerate(text.split())
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_counts(words: list[str], size: int = 5) -> Counter:
    """Count the occurrences of each shingle of ``size`` words."""
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
