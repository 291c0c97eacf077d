"""Tests for the quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.llm import nbsvm, queries
from reelwise.llm.quality import (
    extract_binary_features,
    score_quality,
    train_quality_model,
)
from reelwise.llm.tables import read_corpus_table
from tests.llm.corpus import DOCS_SCHEMA, make_random_text
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed, size):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(
        f"{word} {word} {word} $$$" for word in make_random_text(seed, size).split()
    )


def test_dual_coordinate_descent_maximizes_margin():
    examples = [np.array([0]), np.array([1]), np.array([0, 2])]
    labels = np.array([1, 0, 1], bool)
    model = nbsvm.dual_coordinate_descent(
        examples, labels, np.array([2.0, -2.0, 1.0]), cost=10
    )
    assert [*model.weights, model.bias] == pytest.approx([1, -1, 0, 0], abs=0.1)


def test_log_count_ratios_favor_class_with_higher_feature_frequency():
    examples = [np.array([0, 2]), np.array([0, 2]), np.array([1, 2])]
    ratios = nbsvm.log_count_ratios(examples, np.array([True, True, False]), 4)
    assert ratios == pytest.approx([np.log(2), -np.log(2), 0, 0])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["so so", "so, So!", "", " \n", "so"]
    text_indices, features = extract_binary_features(pa.array(texts))
    for i, text in enumerate(texts):
        assert (
            features[text_indices == i].tolist()
            == extract_binary_features(pa.array([text]))[1].tolist()
        )


def test_held_out_accuracy(spark, tables):
    labels_df = read_corpus_table(spark, tables, "labels")
    rows = (
        queries.quality_scores(spark, tables)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in 0, 1:
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, small_tables
):
    docs_df, labels_df = (
        read_corpus_table(spark, small_tables, t) for t in ("documents", "labels")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    baseline_df = queries.with_quality_score(docs_df, labels_df)
    perturbed_df = queries.with_quality_score(
        docs_df.repartition(5), labels_df.withColumn("quality", flipped_label)
    )
    scores = [
        dict(collect_tuples(df.select("doc_id", "score")))
        for df in (baseline_df, perturbed_df)
    ]
    assert scores[0] == scores[1]


def test_handles_edge_cases_and_penalizes_corrupted_suffix_in_long_text(frame):
    docs = [
        (n, make_random_text(n, 60) if n % 2 else make_corrupted_text(n, 20))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(62)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (999, 0),
    ]
    train_df = frame([*docs, docs[0], (60, None), (61, ""), (None, "x")], DOCS_SCHEMA)
    model = train_quality_model(train_df, frame(labels, LABELS_SCHEMA), max_examples=50)
    long_text = make_random_text("long", 100_000)
    texts = [
        None,
        "",
        make_random_text("new", 50),
        make_corrupted_text("new", 20),
        long_text,
        f"{long_text} {make_corrupted_text('end', 20)}",
    ]
    test_df = frame([(text, "old") for text in texts], "text string, score string")
    scored_df = score_quality(test_df, model)
    null_score, empty_score, good_score, bad_score, clean_score, corrupted_score = (
        score for _, score in collect_tuples(scored_df)
    )
    assert 0 < null_score == empty_score < 1
    assert bad_score < 0.3 < good_score
    assert corrupted_score < clean_score


def test_empty_training_set_gives_neutral_score(frame):
    model = train_quality_model(frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA))
    assert score_quality(frame([(1, "text")], DOCS_SCHEMA), model).first().score == 0.5
    assert collect_tuples(score_quality(frame([], DOCS_SCHEMA), model)) == []
