"""A text quality classifier: a naive Bayes SVM (NBSVM) over binary n-gram features.

Tokens are case-sensitive words and runs of symbols. Features are the hashed n-grams of the tokens
and their shapes. A word's shape encodes its case and whether it repeats the previous word, which
lets the model recognise all-caps text or keyword stuffing even in unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.arrays import sizes_to_offsets, run_start_mask
from reelwise.llm.frames import store
from reelwise.llm.nbsvm import LinearModel, fit_calibrated, sigmoid
from reelwise.llm.words import (
    WORD_BYTE_MASK,
    Tokens,
    hash_spans,
    ngrams,
    iter_text_batches,
    utf8_bytes,
)
from reelwise.scratch import drop_materialized

FEATURE_BITS = 20
TOKEN_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 4)
# Shape features use the first buckets and are upweighted so the many word n-grams do not dominate.
SHAPE_BUCKETS = 2**16
SHAPE_EMPHASIS = 6.0

_SPACE, _SYMBOL, _WORD = range(3)
_BYTE_CLASSES = np.where(WORD_BYTE_MASK, _WORD, _SYMBOL).astype(np.uint8)
_BYTE_CLASSES[list(b" \t\r\n\v\f")] = _SPACE
_BYTE_CASE_FLAGS = np.array(
    [bytes([b]).isupper() + 2 * bytes([b]).isdigit() for b in range(256)], np.uint64
)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of text and feature indices."""
    data, offsets = utf8_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    boundaries = np.flatnonzero(run_start_mask(byte_classes))
    token_runs = np.flatnonzero(byte_classes[boundaries] != _SPACE)
    starts = boundaries[token_runs]
    stops = boundaries[token_runs + 1]
    tokens = Tokens(hash_spans(data, starts, stops), np.searchsorted(starts, offsets))

    word_idx = np.flatnonzero(byte_classes[starts] == _WORD)
    is_run_start = run_start_mask(tokens.hashes[word_idx], tokens.owners[word_idx])
    shapes = Tokens(tokens.hashes.copy(), tokens.offsets)
    shapes.hashes[word_idx] = (
        _BYTE_CASE_FLAGS[data[starts[word_idx]]] * 8
        + _BYTE_CASE_FLAGS[data[stops[word_idx] - 1]] * 2
        + is_run_start
    )

    token_buckets = 2**FEATURE_BITS - SHAPE_BUCKETS
    packed_keys = np.concatenate(
        [_cells(ngrams(shapes, n), SHAPE_BUCKETS) for n in SHAPE_NGRAMS]
        + [
            _cells(ngrams(tokens, n), token_buckets) + SHAPE_BUCKETS
            for n in TOKEN_NGRAMS
        ]
    )
    packed_keys.sort()
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return packed_keys >> FEATURE_BITS, packed_keys & (2**FEATURE_BITS - 1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 2**25,
    cost: float = 0.01,
) -> LinearModel:
    """Fit a model to the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Whole documents are sampled in id hash order, up to ``max_examples`` documents and ``max_bytes``
    of text. Rows are deduplicated, an id with conflicting labels is treated as 0, and null ids and
    labels are ignored. With no training examples, the model scores every text 0.5.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            for text_batch in iter_text_batches(batch["text"]):
                text_idx, features = extract_binary_features(text_batch)
                offsets = sizes_to_offsets(
                    np.bincount(text_idx, minlength=len(text_batch))
                )
                chunks.append(
                    pa.ListArray.from_arrays(offsets, features.astype(np.int32))
                )
            yield batch.drop_columns("text").append_column(
                "features", pa.concat_arrays(chunks)
            )

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    sample = store(
        _sample_training_rows(texts, labels, max_examples, max_bytes), "examples"
    )
    examples = (
        texts.join(F.broadcast(sample), ["doc_id", "key"])
        .select("key", "quality", "text")
        .distinct()
        .mapInArrow(featurize, "key long, quality boolean, features array<int>")
        .toArrow()
    )
    drop_materialized(sample)
    order = np.argsort(examples["key"].to_numpy())
    features = [examples["features"][row].values.to_numpy() for row in order]
    feature_scales = np.where(
        np.arange(2**FEATURE_BITS) < SHAPE_BUCKETS, SHAPE_EMPHASIS, 1.0
    )
    return fit_calibrated(
        features, examples["quality"].to_numpy()[order], feature_scales, cost
    )


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is of good quality.

    The score depends only on the text. Null and empty texts have no features and get the model's
    bias. Duplicates are kept, empty input gives empty output, and any ``score`` is overwritten.
    """
    # The model has 2 ** FEATURE_BITS weights, regardless of the training set size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        weights, bias = broadcast_model.value
        margins = []
        for text_batch in iter_text_batches(texts):
            text_idx, features = extract_binary_features(text_batch)
            margins.append(
                np.bincount(text_idx, weights.take(features), len(text_batch)) + bias
            )
        return pa.array(sigmoid(np.concatenate(margins)))

    return docs.withColumn("score", predict_probability("text"))


def _cells(grams: Tokens, num_buckets: int) -> np.ndarray:
    """Pack each n-gram's text index (high bits) and hash bucket (low bits) into one integer."""
    return grams.owners << FEATURE_BITS | (
        (grams.hashes >> 32) * num_buckets >> 32
    ).view(np.int64)


def _sample_training_rows(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return the training sample's ``doc_id``, ``key`` and ``quality`` without shuffling text."""
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("quality"))
    )
    sizes = texts.select(
        "doc_id", "key", F.nvl(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    sort_cols = F.xxhash64("doc_id"), "key"
    return (
        sizes.filter(F.col("bytes") <= max_bytes)
        .join(doc_labels, "doc_id")
        .distinct()
        .orderBy(*sort_cols)
        .limit(max_examples)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy(*sort_cols)))
        .filter(F.col("so_far") <= max_bytes)
        .select("doc_id", "key", "quality")
    )
