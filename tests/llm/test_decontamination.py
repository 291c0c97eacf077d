"""Tests for detecting benchmark contamination in documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelwise.llm import queries
from reelwise.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    expand_benchmark_lines,
)
from reelwise.llm.simhash import HammingIndex, WindowHasher
from reelwise.llm.words import words
from tests.llm.corpus import (
    DOCS_SCHEMA,
    replace_words,
    tokenize_words,
    make_random_text,
    shingle_counts,
)
from tests.support import assert_same_rows, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(docs, items):
    items = {item_id: tokenize_words(text) for item_id, text in items}
    shingles_by_item = {
        item_id: shingle_counts(text) for item_id, text in items.items()
    }
    item_frequency = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def tfidf_weight(counts):
        return sum(
            n * math.log1p(len(items) / item_frequency[shingle])
            for shingle, n in counts.items()
        )

    for doc_id, text in docs:
        text = tokenize_words(text)
        doc_shingles = shingle_counts(text)
        for item_id, item_shingles in shingles_by_item.items():
            if item_shingles and tfidf_weight(
                item_shingles & doc_shingles
            ) >= 0.7 * tfidf_weight(item_shingles):
                windows = (text[i : i + len(items[item_id])] for i in range(len(text)))
                similarity = max(
                    tfidf_weight(item_shingles & shingle_counts(window))
                    for window in windows
                ) / tfidf_weight(item_shingles)
                if round(similarity, 9) >= 0.8:
                    yield doc_id, item_id, similarity


@pytest.mark.parametrize("size", [3, 301])
def test_fingerprints_are_bitwise_majority_of_word_hashes(size):
    tokens = words(
        pa.array([make_random_text(1, 700), "", "too short", make_random_text(2, 900)])
    )
    starts, fingerprints = WindowHasher(tokens, size).windows(size, 7)
    assert starts.tolist() == [*range(0, 701 - size, 7), *range(702, 1603 - size, 7)]
    for start, fingerprint in zip(starts, fingerprints.tolist()):
        bit_counts = (
            tokens.hashes[start : start + size, None] >> np.arange(64, dtype="u8") & 1
        ).sum(0)
        assert fingerprint == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > size
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    probes = rng.choice(fingerprints, 5000) ^ np.packbits(
        rng.random(5000 * 64) < 0.09
    ).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).matches(probes)
        for pair in zip(*batch)
    }
    assert actual == set(map(tuple, expected)) != set()


def test_finds_items_of_any_length_at_any_offset(frame):
    items = [(size, make_random_text(size, size)) for size in [*range(5, 70, 3), 500]]
    items += [
        (
            1000 + n,
            f"{make_random_text('instruction', 30)} {make_random_text((n, 'ask'), 8)}",
        )
        for n in range(9)
    ]
    items.append((2000, "over and over " * 6))
    docs = [
        make_random_text("instruction", 30),
        make_random_text("clean", 3000),
        "over and over " * 3,
    ]
    for offset in range(9):
        for _, text in items:
            excerpt = text.split()[: len(text.split()) * (20 - offset) // 20]
            docs.append(
                make_random_text("before", offset) + " “" + ",\n".join(excerpt).upper()
            )
    docs = list(enumerate(docs))
    leaks = find_leaks(
        frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA), block_bytes=8000
    )
    assert_same_rows(leaks, list(brute_force(docs, items)))


def test_finds_most_items_with_one_word_replaced(frame):
    items = [(n, make_random_text(n, 40 + n % 20)) for n in range(100)]
    docs = [
        (
            n,
            f"{make_random_text(-n, n)} {replace_words(text, n % 40)} {make_random_text('end', 9)}",
        )
        for n, text in items
    ]
    leaks = collect_tuples(
        find_leaks(frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA))
    )
    assert len(leaks) >= 85
    assert all(
        doc_id == item_id and 0.8 <= similarity < 1
        for doc_id, item_id, similarity in leaks
    )


def test_items_with_multiple_word_edits_match_brute_force(frame):
    # The items and their corrupted copies are synthetic.
    items = [(n, make_random_text(n, 29 + n)) for n in range(40)]
    items += [
        (
            100 + n,
            f"{make_random_text('instruction', 20)} {make_random_text((n, 'ask'), 25)}",
        )
        for n in range(5)
    ]
    items.append((200, f"{'over and over ' * 9}{make_random_text('tail', 20)}"))
    docs = []
    for item_id, text in items:
        tokens, middle = text.split(), len(text.split()) // 2
        variants = [
            replace_words(text, *range(middle, middle + count)) for count in range(1, 8)
        ]
        variants.append(replace_words(text, middle - 6, middle + 6))
        variants.append(" ".join(tokens[:middle] + tokens[middle + 3 :]))
        variants.append(
            " ".join(
                [*tokens[:middle], make_random_text("inserted", 3), *tokens[middle:]]
            )
        )
        docs += [
            f"{make_random_text('before', item_id % 9)} {variant} {make_random_text('end', 9)}"
            for variant in variants
        ]
        docs.append("too short")
    docs = list(enumerate(docs))
    expected = list(brute_force(docs, items))
    assert len(expected) > 200
    assert_same_rows(
        find_leaks(frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA)), expected
    )


def test_long_line_counts_as_leak_unless_shared_between_items(frame):
    instruction = make_random_text("instruction", 30)
    question = make_random_text("ask", 13)
    answer = make_random_text("reply", 12)
    item = "\n".join([instruction, question, answer])
    items = [
        (1, item),
        (1, item),
        (2, f"{instruction}\n{make_random_text(2, 20)}"),
        (3, None),
        (None, ""),
    ]
    items = frame([(*row, 0) for row in items], f"{ITEMS_SCHEMA}, line int")
    excerpts = [instruction, question, answer, item]
    docs = frame(
        [
            (n, f"{make_random_text(n, 9)} {text}\nThe end.")
            for n, text in enumerate(excerpts)
        ],
        DOCS_SCHEMA,
    )
    assert set(collect_tuples(find_leaks(docs, expand_benchmark_lines(items)))) == {
        (1, 1, 1.0),
        (3, 1, 1.0),
    }


def test_handles_edge_cases_and_column_name_collisions(frame):
    item = make_random_text("item", 20)
    items = frame(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "a b")],
        ITEMS_SCHEMA,
    )
    clean_rows = [(1, None, 7), (2, "", 7), (3, "a b", 7), (3, "a b", 7)]
    contaminated_rows = [
        (4, f"{make_random_text('long', 200_000)} {item}", 7),
        (None, item, 7),
    ]
    docs = frame(clean_rows + contaminated_rows, f"{DOCS_SCHEMA}, item_id int")
    leaks = find_leaks(docs, items)
    assert_same_rows(
        leaks, [(doc_id, item_id, 1.0) for doc_id in (4, None) for item_id in (1, None)]
    )
    assert_same_rows(drop_contaminated(docs, leaks), clean_rows)
    assert collect_tuples(find_leaks(docs, frame([], ITEMS_SCHEMA))) == []
    assert collect_tuples(find_leaks(frame([], DOCS_SCHEMA), items)) == []


def test_query_matches_brute_force(spark, small_tables):
    docs = collect_tuples(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    items = collect_tuples(pq.read_table(f"{small_tables}/benchmark.parquet"))
    leak_counts = Counter(doc_id for doc_id, *_ in brute_force(docs, items))
    assert leak_counts
    result = queries.contaminated_documents(spark, small_tables).drop("similarity")
    assert_same_rows(
        result,
        [(doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in docs],
    )
