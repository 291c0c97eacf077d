"""Tokenization of documents into pieces of token ids, using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelwise.llm.arrays import sizes_to_offsets, ranges
from reelwise.llm.frames import cast_id_to_long
from reelwise.llm.words import iter_text_batches

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 2**22
_ENCODED_BYTES = 2**16
_SPACING_PROBE = "One  two,\tthree.\nIt's 45 (six) ? é"


class CachingEncoder:
    """A tokenizer with a per-word cache of token ids, limited to ``max_bytes``.

    Caching is exact only if whitespace just separates tokens. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, max_bytes: int = 2**26):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._max_bytes = max_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        probes = self._encode(pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()]))
        self._by_words = probes[:1].flatten().equals(probes[1:].flatten())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_words:
            encoded = self._encode(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        encoded = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.take(words.offsets).to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Looking up the cached words in this small batch is faster than the reverse.
        batch_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[hits]] = hits
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode(misses)])
        if self._words.nbytes + misses.nbytes + ids.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_idx)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for text_batch in iter_text_batches(texts, _ENCODED_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                text_batch.to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Each row has the ``doc_id``, the zero-based ``piece`` index, its
    ``start`` in the document, its ``length`` and its ``ids`` as little-endian uint32 values. Null
    and empty texts produce only ``eos_id``. Duplicates and null ids are treated like any other row,
    empty input gives empty output, and other columns are ignored. The file is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            doc_ids = batch["doc_id"]
            for text_batch in iter_text_batches(batch["text"], _BATCH_BYTES):
                ids, offsets = broadcast_state.value["encoder"](text_batch)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    doc_ids[: len(text_batch)],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )
                doc_ids = doc_ids[len(text_batch) :]

    return docs.select(cast_id_to_long("doc_id"), "text").mapInArrow(
        tokenize, PIECES_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    pieces = np.split(ids.astype("<u4", copy=False), sizes_to_offsets(lengths)[1:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )
