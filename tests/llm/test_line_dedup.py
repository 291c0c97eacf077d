"""Tests for deduplicating chunks of lines."""

import pytest
from pyspark.sql import functions as F

from reelwise.llm import line_dedup, queries
from reelwise.llm.line_dedup import chunk_spans, remove_repeated_chunks
from tests.llm.corpus import DOCS_SCHEMA, make_random_text
from tests.support import assert_same_rows, physical_plan, collect_tuples


def lines(seed, num_lines, words=12):
    return [make_random_text((seed, i), words) for i in range(num_lines)]


def brute_force(docs):
    seen, expected = set(), []
    spans = chunk_spans(F.split("text", "\n"))
    for doc_id, text, chunks in (
        docs.select("doc_id", "text", spans).orderBy("doc_id").collect()
    ):
        doc_lines, removed_indices = text.split("\n"), set()
        for first, last in chunks:
            content = "\n".join(doc_lines[first - 1 : last])
            if content in seen and last > first and len(content.encode()) >= 50:
                removed_indices.update(range(first - 1, last))
            seen.add(content)
        retained_lines = [
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        ]
        expected.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return expected


def test_query_matches_brute_force(spark, tables):
    result = queries.deduplicated_lines(spark, tables)
    expected = brute_force(spark.read.parquet(f"{tables}/documents.parquet"))
    assert any(removed_count for *_, removed_count in expected)
    assert_same_rows(result, expected)
    assert "Python" not in physical_plan(result)


def test_deduplicates_passage_at_any_offset_and_keeps_first_occurrence(
    frame, no_broadcast
):
    passage = lines("shared", 20)
    docs = {
        n: lines(("before", n), n) + passage + lines(("after", n), 3)
        for n in range(1, 9)
    }
    df = frame([(n, "\n".join(text)) for n, text in docs.items()], DOCS_SCHEMA)
    retained_lines = {
        n: text.split("\n") for n, text, _ in collect_tuples(remove_repeated_chunks(df))
    }
    assert retained_lines.pop(1) == docs[1]
    for n, text in retained_lines.items():
        removed_lines = set(docs[n]) - set(text)
        assert removed_lines <= set(passage) and len(removed_lines) >= 14


@pytest.mark.parametrize("sizes", [(30, 30), (1, 55), (55, 1), (2, 50, 2), (40, 0, 40)])
def test_fully_removes_duplicate_passage_of_few_long_lines_in_any_context(frame, sizes):
    passage = [make_random_text(("shared", i), size) for i, size in enumerate(sizes)]
    contexts = {
        n: (lines((n, "head"), n % 4, n + 2), lines((n, "tail"), n % 3, 3))
        for n in range(24)
    }
    docs = [
        (n, "\n".join(before + passage + after))
        for n, (before, after) in contexts.items()
    ]
    deduplicated = [
        (n, "\n".join(before + after), len(sizes))
        for n, (before, after) in contexts.items()
    ]
    assert_same_rows(
        remove_repeated_chunks(frame(docs, DOCS_SCHEMA)),
        [(*docs[0], 0), *deduplicated[1:]],
    )


def test_chunk_boundaries_for_short_lines_are_sparse_and_shift_invariant(frame):
    menu = lines("menu", 600, words=1)
    docs = frame(
        [(n, "\n".join(lines(n, n) + menu + lines(-n, 2))) for n in range(6)],
        DOCS_SCHEMA,
    )
    boundaries = {
        tuple(last - offset for _, last in spans if 1 < last - offset < len(menu))
        for offset, spans in docs.select(
            "doc_id", chunk_spans(F.split("text", "\n"))
        ).collect()
    }
    assert len(boundaries) == 1
    expected = 3 * sum(map(len, menu)) / line_dedup.SPACING
    assert len(boundaries.pop()) == pytest.approx(expected, rel=0.4)


def test_handles_edge_cases_and_column_name_collisions(frame):
    text = "\n".join(lines("copy", 7))
    long_text = "\n".join(lines("long", 20_000))
    cases = [
        (None, text, text),
        (1, text, ""),
        (2, None, None),
        (3, "", ""),
        (4, "\n\n\n", "\n\n\n"),
        (5, "\n\n\n", "\n\n\n"),
        *[
            (n, make_random_text("one line", 40), make_random_text("one line", 40))
            for n in (6, 7)
        ],
        *[(8, long_text, long_text)] * 2,
        (9, long_text, ""),
    ]
    schema = f"{DOCS_SCHEMA}, key int, spans int, removed_lines string"
    result = remove_repeated_chunks(
        frame([(*case[:2], 1, 2, "old") for case in cases], schema)
    )
    removed_counts = {1: 7, 9: 20_000}
    assert_same_rows(
        result,
        [
            (n, expected_text, 1, 2, removed_counts.get(n, 0))
            for n, _, expected_text in cases
        ],
    )
    assert collect_tuples(remove_repeated_chunks(frame([], DOCS_SCHEMA))) == []


def test_hash_collisions_do_not_remove_distinct_chunks(frame, monkeypatch):
    def select_all_chunks(keyed_docs, reach, spacing, min_bytes):
        spans = chunk_spans(F.split("text", "\n"), reach, spacing)
        return keyed_docs.select("key", F.explode(spans).alias("span"))

    monkeypatch.setattr(line_dedup, "_chunks_with_repeated_hashes", select_all_chunks)
    docs = frame([(n, "\n".join(lines(n % 3, 6))) for n in range(4)], DOCS_SCHEMA)
    removed_counts = remove_repeated_chunks(docs).select("doc_id", "removed_lines")
    assert_same_rows(removed_counts, [(0, 0), (1, 0), (2, 0), (3, 6)])
