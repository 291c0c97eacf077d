"""Tests for document tokenization and sequence packing."""

import itertools
import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import queries
from reelwise.llm.packing import assemble_sequences, pack_pieces
from reelwise.llm.packing_plan import (
    best_configuration,
    plan_packing,
    solve_configuration_lp,
)
from reelwise.llm.tokenizing import CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import DOCS_SCHEMA, make_random_text
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's  J\u030c \u0301é\u00a0x\x1fy ΟΔΟΣ 漢字😀 12",
    "a<|endoftext|> b\r\n",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def expected_chunks(docs, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def sequence_lengths(packed_df):
    """Return each sequence's length, asserting that its pieces are contiguous."""
    lengths = Counter()
    placements = collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [3000, 2**20])
def test_caching_encoder_matches_tokenizer(tokenizer_file, name, memory):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json, memory)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for size in 0, 20, 300, 310:
        texts = [*EDGE_CASE_TEXTS, make_random_text("words", size)]
        ids, offsets = encoder(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(
    st.lists(st.tuples(st.integers(3, 20), st.integers(0, 9)), min_size=1, max_size=4)
)
@settings(deadline=None)
def test_pricing_matches_brute_force(items):
    sizes, prices = np.array(items).T
    candidates = np.array(list(itertools.product(range(7), repeat=len(items))))
    counts = best_configuration(sizes, prices, 20)
    assert counts @ sizes <= 20
    assert counts @ prices == (candidates[candidates @ sizes <= 20] @ prices).max()


def test_configuration_lp_meets_demand_and_is_near_optimal():
    sizes = np.array([25, 60])
    demand = np.array([1000, 1000])
    solution = solve_configuration_lp(sizes, demand, 100)
    assert sum(
        np.array(counts) * multiplicity for counts, multiplicity in solution.items()
    ) == pytest.approx(demand)
    assert sum(solution.values()) <= 1.04 * 1000


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    billion = 10**9
    histogram = {
        2058: 6 * billion,
        1044: 6 * billion,
        1034: 6 * billion,
        1004: 12 * billion,
    }
    assert (
        sum(pattern.sequences for pattern in plan_packing(histogram, 4096))
        <= 9 * billion + 2
    )


@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**6), max_size=80))
@settings(deadline=None, max_examples=25)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pieces, num_sequences in plan_packing(histogram, 100):
        assert 0 < sum(length * count for length, count in pieces.items()) <= 100
        assigned_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert assigned_counts == histogram


def test_edge_case_documents_round_trip_through_packing(frame, tokenizer_file):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (7, make_random_text("long", 20_000)),
        *[(8, "a b")] * 70,
    ]
    docs += [(n, "a " * n) for n in (63, 64)]
    docs_df = frame([(*doc, 5) for doc in docs], f"{DOCS_SCHEMA}, length int")
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_file, 64, 1)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS rank", "'old' AS offset"), 64
    )
    assert max(sequence_lengths(packed_df)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.filter("rank = 'own'").collect()
    ]
    assert_same_rows(unpacked, list(expected_chunks(docs, tokenizer_file, 64)))


def test_accepts_empty_input_and_rejects_invalid_lengths(frame, tokenizer_file):
    assert (
        collect_tuples(
            pack_pieces(
                tokenize_into_pieces(frame([], DOCS_SCHEMA), tokenizer_file, 8, 1), 8
            )
        )
        == []
    )
    pieces_df = frame(
        [(1, 0, None), (2, 0, 0), (3, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 8)


def test_query_sequence_count_is_within_one_of_lower_bound(
    spark, small_tables, tokenizer_file
):
    packed_df = queries.packed_sequences(spark, small_tables)
    docs = collect_tuples(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    chunks = expected_chunks(docs, tokenizer_file, 4096)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
