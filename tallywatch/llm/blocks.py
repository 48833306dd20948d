"""Corpus-wide word n-gram statistics for operators that process one block of texts at a time.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be several times
larger than the texts. Instead, each block pre-aggregates its n-grams into sorted distinct keys and
shuffles them as a few compressed arrays. The arrays are merged by key range, and each block
receives the merged values for its own keys only. Nothing is collected or broadcast, and a hot key
that appears in every text still adds only one entry to each array.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import HASH_MULTIPLIERS, lengths_to_offsets, find_run_starts
from tallywatch.llm.frames import ROW_BYTES, get_shuffle_partitions
from tallywatch.llm.text import text_or_empty

MIN_BLOCK_BYTES = 128 << 10
PAYLOAD_SCHEMA = "block long, sender long, entries long, content binary"
PAYLOAD_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("block", "sender", "entries")),
        ("content", pa.binary()),
    ]
)


@dataclass(frozen=True)
class BlockConfig:
    """Partitioning settings. They affect performance only, not results.

    A task holds about ``block_bytes`` of text at a time and merges at most ``fan_in`` arrays.
    """

    block_bytes: int = 4 << 20
    fan_in: int = 512


@dataclass(frozen=True)
class TextBlocks:
    """Texts hash-partitioned evenly into blocks. All passes of a job reuse the same shuffle."""

    rows: DataFrame
    count: int
    text_bytes: int
    fan_in: int

    @classmethod
    def deal(cls, docs: DataFrame, config: BlockConfig) -> TextBlocks:
        """Hash-partition the output of ``keyed`` into blocks by its ``document`` key."""
        text_bytes = (
            docs.agg(F.sum(F.octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 1
        )
        min_blocks = min(get_shuffle_partitions(docs), text_bytes // MIN_BLOCK_BYTES)
        num_blocks = max(math.ceil(text_bytes / config.block_bytes), min_blocks)
        blocks_df = docs.select(
            F.pmod(F.xxhash64("document"), F.lit(num_blocks)).alias("block"),
            F.col("document.doc_id").cast("long").alias("doc_id"),
            "document.version",
            "document.serial",
            text_or_empty().alias("text"),
        )
        return cls(
            blocks_df.repartition("block"), num_blocks, text_bytes, config.fan_in
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.rows.groupBy("block").applyInArrow(func, schema)

    def apply_with(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return _cogroup_by_block(self.rows, replies, func, schema)


@dataclass(frozen=True)
class SortedKeyValues:
    """Sorted distinct keys and their values. Each key is a column of one or more 64-bit words."""

    keys: np.ndarray
    values: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, combine: np.ufunc
    ) -> SortedKeyValues:
        """Reduce values by key. ``places`` maps each input key to its index in the result."""
        order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
        keys = keys.take(order, axis=1)
        is_new_key = np.ones(len(order), bool)
        is_new_key[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
        inverse = np.empty(len(order), np.int32)
        inverse[order] = np.cumsum(is_new_key, dtype=np.int32) - 1
        starts = np.flatnonzero(is_new_key)
        return cls(
            keys.take(starts, axis=1), combine.reduceat(values[order], starts), inverse
        )


@dataclass(frozen=True)
class MultiLevelMerge:
    """Merges the partial aggregates of all blocks by key range.

    The first word of each key is assumed to be uniformly distributed below ``span``. Block ids and
    key ranges are represented as ``levels`` digits in base ``fan_in``. At each level, an entry is
    routed to the block whose id matches the next digit of its key range. One level is enough for a
    few gigabytes; additional levels keep the arrays from fragmenting as the block count grows.
    """

    fan_in: int
    levels: int
    span: int
    key_words: int
    combine: np.ufunc

    @classmethod
    def over(
        cls, blocks: TextBlocks, span: int, key_words: int, combine: np.ufunc
    ) -> MultiLevelMerge:
        levels = max(math.ceil(math.log(blocks.count, blocks.fan_in)), 1)
        fan_in = next(n for n in itertools.count(2) if n**levels >= blocks.count)
        return cls(fan_in, levels, span, key_words, combine)

    def send(
        self, block: pa.Table, partial_agg: SortedKeyValues, level: int = 0
    ) -> pa.Table:
        """Encode a block's partial aggregate as one payload per key range."""
        sender = block["block"][0].as_py()
        place_value = self.fan_in ** (self.levels - 1 - level)
        stride = np.uint64((self.span // self.fan_in**self.levels + 1) * place_value)
        key_ranges = partial_agg.keys[0] // stride
        payloads = []
        for start, end in itertools.pairwise(
            [*find_run_starts(key_ranges), len(key_ranges)]
        ):
            digit_delta = (
                int(key_ranges[start]) % self.fan_in
                - sender // place_value % self.fan_in
            )
            content = np.vstack(
                [
                    partial_agg.keys[:, start:end],
                    partial_agg.values[start:end].view(np.uint64),
                ]
            )
            content[0, 1:] = np.diff(content[0])
            payloads.append(
                _encode_payload(sender + digit_delta * place_value, sender, content)
            )
        return pa.Table.from_pylist(payloads, PAYLOAD_ARROW_SCHEMA)

    def replies(self, payloads: DataFrame, level: int = 0) -> DataFrame:
        """Return one reply per payload, addressed to its sender, with each key's merged value."""
        if level == self.levels - 1:
            return payloads.groupBy("block").applyInArrow(
                lambda group: self._reply(group), PAYLOAD_SCHEMA
            )
        payloads = payloads.repartition("block")
        forwarded = payloads.groupBy("block").applyInArrow(
            lambda group: self.send(group, self._merged(group), level + 1),
            PAYLOAD_SCHEMA,
        )
        next_replies = self.replies(forwarded, level + 1)
        return _cogroup_by_block(
            payloads,
            next_replies,
            lambda group, replies: self._reply(group, replies),
            PAYLOAD_SCHEMA,
        )

    @staticmethod
    def received(replies: pa.Table) -> np.ndarray:
        """Decode the merged values, in the key order of the partial aggregate that was sent."""
        return _decode_payloads(replies.sort_by("sender"), 1)[0].view(np.int64)

    def _merged(self, payloads: pa.Table) -> SortedKeyValues:
        content = _decode_payloads(payloads, self.key_words + 1)
        for start, end in itertools.pairwise(
            lengths_to_offsets(payloads["entries"].to_numpy())
        ):
            content[0, start:end] = np.cumsum(content[0, start:end])
        return SortedKeyValues.of(
            content[:-1], content[-1].view(np.int64), self.combine
        )

    def _reply(
        self, payloads: pa.Table, next_replies: pa.Table | None = None
    ) -> pa.Table:
        merged = self._merged(payloads)
        block_id = payloads["block"][0].as_py()
        values = merged.values if next_replies is None else self.received(next_replies)
        chunks = np.split(
            values[merged.places],
            lengths_to_offsets(payloads["entries"].to_numpy())[1:-1],
        )
        senders = payloads["sender"].to_pylist()
        replies = [
            _encode_payload(dest, block_id, chunk[None])
            for dest, chunk in zip(senders, chunks)
        ]
        return pa.Table.from_pylist(replies, PAYLOAD_ARROW_SCHEMA)


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) of 64-bit hashes; it never undercounts.

    The width of its ``depth`` rows scales with the corpus size to avoid saturation. Each block
    sketches its own hashes and sends only the nonzero counters. The merged sketch stays
    distributed across the cluster.
    """

    depth: int
    width: int
    merge: MultiLevelMerge

    @classmethod
    def over(
        cls, blocks: TextBlocks, depth: int, counters_per_byte: float
    ) -> CountMinSketch:
        width = math.ceil(blocks.text_bytes * counters_per_byte)
        return cls(depth, width, MultiLevelMerge.over(blocks, depth * width, 1, np.add))

    def counters(
        self, blocks: TextBlocks, hash_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Sketch all blocks and return, per block, the merged counters that its hashes map to."""
        sketches = blocks.apply(
            lambda block: self.merge.send(block, self._sketch(hash_func(block))),
            PAYLOAD_SCHEMA,
        )
        return self.merge.replies(sketches)

    def estimates(self, hashes: np.ndarray, counters: pa.Table) -> np.ndarray:
        """Return an upper bound on the corpus frequency of each hash.

        ``hashes`` must contain all of the block's hashes, in any order.
        """
        counts = self.merge.received(counters)[self._sketch(hashes).places]
        return counts.reshape(self.depth, len(hashes)).min(axis=0)

    def _sketch(self, hashes: np.ndarray) -> SortedKeyValues:
        indices = np.empty((self.depth, len(hashes)), np.uint64)
        width = np.uint64(self.width)
        for row in range(self.depth):
            hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIERS[0]
            indices[row] = hashes % width + np.uint64(row) * width
        return SortedKeyValues.of(
            indices.reshape(1, -1), np.broadcast_to(np.int64(1), indices.size), np.add
        )


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return (
        left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(func, schema)
    )


def _encode_payload(block: int, sender: int, content: np.ndarray) -> dict:
    """Byte-shuffle and compress rows of 64-bit integers into a payload record."""
    byte_planes = content.view(np.uint8).reshape(*content.shape, 8).transpose(0, 2, 1)
    compressed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return {
        "block": block,
        "sender": sender,
        "entries": content.shape[1],
        "content": compressed,
    }


def _decode_payloads(payloads: pa.Table, num_rows: int) -> np.ndarray:
    """Decompress the payloads and concatenate their contents column-wise."""
    offsets = lengths_to_offsets(payloads["entries"].to_numpy()).tolist()
    content = np.empty((num_rows, offsets[-1], 8), np.uint8)
    for (start, end), compressed in zip(
        itertools.pairwise(offsets), payloads["content"]
    ):
        byte_planes = pa.decompress(
            compressed.as_buffer(), num_rows * 8 * (end - start), "zstd"
        )
        content[:, start:end] = (
            np.frombuffer(byte_planes, np.uint8).reshape(num_rows, 8, -1).swapaxes(1, 2)
        )
    return content.view(np.uint64)[:, :, 0]
