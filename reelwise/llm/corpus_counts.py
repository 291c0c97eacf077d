"""Exact corpus-wide counts of hashed n-grams, returned to the text blocks that contain them.

A corpus has about as many distinct n-grams as words, so one Spark row per n-gram would be several
times the size of the text. Instead, texts are partitioned into blocks, and each block sends the
counts of its distinct keys as a few compressed arrays, one per key range. Each range is aggregated
in a group-by, and the totals are returned in request order, without their keys.

A group exchanges rows with at most ``fan_out`` others. With more blocks than that, the aggregation
runs in multiple hops, so even the most frequent n-gram does not skew group sizes.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwise.llm.arrays import sizes_to_offsets

MESSAGES = "block long, sender long, keys binary, counts binary"
MAX_FAN_OUT = 512

_MESSAGES = pa.schema(
    {
        "block": pa.int64(),
        "sender": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
# Compressed matrix header: bytes per element, row count and column count.
_HEADER = "<BBI"


class BlockPartitioner(NamedTuple):
    """Partitions the corpus into ``fan_out ** hops`` blocks, and the keys into as many ranges."""

    fan_out: int
    hops: int

    @classmethod
    def at_least(cls, count: float) -> BlockPartitioner:
        """Create a partitioner with ``count`` or slightly more blocks, using the fewest hops."""
        hops = 1
        while MAX_FAN_OUT**hops < count:
            hops += 1
        return cls(max(math.ceil(count ** (1 / hops)), 2), hops)

    @property
    def size(self) -> int:
        """The number of blocks."""
        return self.fan_out**self.hops

    def ranges_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the range index of each key."""
        return (keys // np.uint64(2**64 // self.size + 1)).astype(np.int64)

    def deal(self, texts: DataFrame, marked_keys: DataFrame) -> GroupedData:
        """Hash-partition the rows of ``texts`` and ``marked_keys`` into blocks by ``key``.

        :func:`unpack_block_rows` matches them per block, to avoid shuffling the texts for a join.
        """
        combined = texts.withColumn("is_mark", F.lit(False)).unionByName(
            marked_keys.select("key", F.lit(True).alias("is_mark")),
            allowMissingColumns=True,
        )
        block_id = F.pmod(F.xxhash64("key"), self.size)
        return combined.withColumn("block", block_id).groupBy("block")

    def requests(
        self, group: pa.Table, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build a block's ``MESSAGES`` rows from ascending keys and a row of counts per measure."""
        sender = group["block"][0].as_py()
        # Each hop replaces one digit of the sender id with the same digit of the key's range index.
        place_value = self.fan_out ** (self.hops - 1 - hop)
        digits = self.ranges_of(keys) // place_value % self.fan_out
        boundaries = np.searchsorted(digits, np.arange(self.fan_out + 1)).tolist()
        base_block = sender - sender // place_value % self.fan_out * place_value
        messages = [
            {
                "block": base_block + digit * place_value,
                "sender": sender,
                "keys": _compress_matrix(
                    np.ediff1d(keys[start:stop], to_begin=keys[start])[None]
                ),
                "counts": _compress_matrix(counts[:, start:stop]),
            }
            for digit, (start, stop) in enumerate(zip(boundaries, boundaries[1:]))
            if start < stop
        ]
        return pa.Table.from_pylist(messages, _MESSAGES)

    def answers(
        self,
        requests: DataFrame,
        finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
        hop: int = 0,
    ) -> DataFrame:
        """Compute the responses to all requests. Decode each ``block`` with :func:`totals`.

        ``finalize`` maps the sums of an entire key range to the measures sent in the responses.
        """

        def respond_with_sums(received: pa.Table) -> pa.Table:
            decoded = _ReceivedRequests(received)
            return decoded.replies(finalize(decoded.sums()))

        def forward_partial_sums(received: pa.Table) -> pa.Table:
            decoded = _ReceivedRequests(received)
            return self.requests(received, decoded.keys, decoded.sums(), hop + 1)

        def relay_totals(received: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _ReceivedRequests(received).replies(totals(block_responses))

        groups = requests.groupBy("block")
        if hop == self.hops - 1:
            return groups.applyInArrow(respond_with_sums, MESSAGES)
        responses = self.answers(
            groups.applyInArrow(forward_partial_sums, MESSAGES), finalize, hop + 1
        )
        return groups.cogroup(responses.groupBy("block")).applyInArrow(
            relay_totals, MESSAGES
        )


def unpack_block_rows(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the text rows of a :meth:`BlockPartitioner.deal` block and a mask of marked rows."""
    text_rows = block.filter(pc.invert(block["is_mark"]))
    return text_rows, np.isin(
        text_rows["key"].to_numpy(), block["key"].filter(block["is_mark"]).to_numpy()
    )


def totals(responses: pa.Table, measures: int = 1) -> np.ndarray:
    """Decode the corpus-wide counts of a block's keys, in the same layout as its request counts."""
    parts = [
        _decompress_matrix(part)
        for part in responses.sort_by("sender")["counts"].to_pylist()
    ]
    return np.concatenate(parts or [np.empty((measures, 0))], axis=1).astype(np.int64)


def sum_by_index(
    indices: np.ndarray, measures: np.ndarray | list[np.ndarray]
) -> np.ndarray:
    """Sum each row of integer ``measures``, grouped by ``indices``."""
    return np.array(
        [np.bincount(indices, row.astype(float)) for row in measures], np.int64
    )


class _ReceivedRequests:
    """The count requests received by one group."""

    def __init__(self, received: pa.Table):
        self._received = received
        request_keys = [
            _decompress_matrix(deltas)[0].cumsum(dtype=np.uint64)
            for deltas in received["keys"].to_pylist()
        ]
        self._cuts = sizes_to_offsets([len(keys) for keys in request_keys])[1:-1]
        self.keys, self._places = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )

    def sums(self) -> np.ndarray:
        parts = [
            _decompress_matrix(part) for part in self._received["counts"].to_pylist()
        ]
        return sum_by_index(self._places, np.concatenate(parts, axis=1))

    def replies(self, counts: np.ndarray) -> pa.Table:
        parts = [
            _compress_matrix(part)
            for part in np.split(counts[:, self._places], self._cuts, axis=1)
        ]
        routing_columns = [self._received["sender"], self._received["block"]]
        return pa.table(
            [*routing_columns, [None] * len(parts), parts], schema=_MESSAGES
        )


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Downcast a matrix of non-negative integers, byte-shuffle it and compress it with zstd."""
    width = np.min_scalar_type(matrix.max()).itemsize
    byte_planes = (
        matrix.astype(f"<u{width}").ravel().view(np.uint8).reshape(-1, width).T
    )
    header = struct.pack(_HEADER, width, *matrix.shape)
    return header + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_matrix(payload: bytes) -> np.ndarray:
    width, num_rows, num_cols = struct.unpack_from(_HEADER, payload)
    byte_planes = pa.decompress(
        payload[struct.calcsize(_HEADER) :], width * num_rows * num_cols, "zstd"
    )
    interleaved = np.frombuffer(byte_planes, np.uint8).reshape(width, -1).T.ravel()
    return interleaved.view(f"<u{width}").reshape(num_rows, num_cols)
