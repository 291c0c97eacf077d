"""Tests for word hashing, connected components, scratch tables and the CLI."""

import random
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import frames
from reelwise.llm.__main__ import main
from reelwise.llm.arrays import iter_batch_slices
from reelwise.llm.components import connected_components
from reelwise.llm.words import ngrams, words
from tests.llm.corpus import find_connected_components, tokenize_words
from tests.support import collect_tuples

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB1é漢Ж \n.—\u00a0_\0", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 3))
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, n):
    texts = [*texts, "a" * 8, "a" * 9, "a" * 16 + "b", "a" * 8 + "b" + "a" * 8]
    result = ngrams(words(pa.array(texts, pa.string())), n)
    expected = [
        list(zip(*(tokenize_words(text)[i:] for i in range(n)))) for text in texts
    ]
    assert result.sizes.tolist() == [len(grams) for grams in expected]
    grams = sum(expected, [])
    hashes = result.hashes.tolist()
    assert len(set(zip(grams, hashes))) == len(set(grams)) == len(set(hashes))


def test_batch_slices_respect_size_limit_and_cover_all_rows():
    slices = iter_batch_slices(np.array([3, 3, 9, 0, 0, 6, 1]), 6)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_connected_components_of_chain_and_star_across_partitions(
    frame, configure, no_broadcast
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(100, 300)),
        (7000, 7000),
    ]
    result = connected_components(frame(edges * 2, "a long, b long").repartition(8), 16)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(collect_tuples(result)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_concurrent_store_calls_restore_spark_conf(spark, configure, monkeypatch):
    configure(frames._SHUFFLE_CLEANUP, "false")
    started, can_finish = (
        {label: Event() for label in ("first", "second")} for _ in range(2)
    )

    def fake_materialize(df, label, **kwargs):
        started[label].set()
        assert can_finish[label].wait(30)
        return spark.conf.get(frames._SHUFFLE_CLEANUP)

    monkeypatch.setattr(frames, "materialize", fake_materialize)
    with ThreadPoolExecutor(2) as pool:
        futures = {}
        for label in started:
            futures[label] = pool.submit(frames.store, spark.range(1), label)
            assert started[label].wait(30)
        for label, future in futures.items():
            can_finish[label].set()
            assert future.result() == "true"
    assert spark.conf.get(frames._SHUFFLE_CLEANUP) == "false"


def test_cli_writes_query_output_and_refuses_to_overwrite(
    spark, small_tables, tmp_path
):
    args = [
        "document_shards",
        "--tables",
        small_tables,
        "--output",
        str(tmp_path / "out"),
    ]
    main(args)
    with pytest.raises(Exception, match="already exists"):
        main(args)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        output_df.count()
        == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    )
