"""Token ids in binary files with an index for keyed access.

A shard is one file: the ids of consecutive documents in ascending key order,
then an index, then a line end.  All numbers are little-endian.

====================  =====================================================
ids                   unsigned, 2 bytes each if the vocabulary allows, else 4
keys                  int64 per document (0 where the key is null)
lengths               uint32 per document: its number of ids
flags                 uint8 per document: 1: the index has it, 2: its key is null
bits                  uint64 words: the bit arrays of the index's levels
slots                 uint32 per indexed key: its document's row in the shard
prints                uint32 per indexed key: fingerprint
levels                uint64 per level: its number of bits
footer                int64: documents, ids, bytes an id, words, indexed keys,
                      levels, partition, shard in the partition
====================  =====================================================

The index is a minimal perfect hash.  Each level hashes the keys that earlier
levels left into its bit array and settles those that fall alone; a settled
key's slot is the number of bits set before its own.  A lookup touches a few
bits, one slot and its fingerprint, however many documents the shard holds; a
key that isn't there is taken for another one with a probability of 2^-32.

Shards are written through Spark's text writer and read through its binary
reader, so they can lie in any store that Spark reaches, and a lost or repeated
task leaves no partial shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline import workspace
from tideline.llm.tokens import encoder, tokenizer_file
from tideline.llm.words import mix
from tideline.sources.tables import read_source

SHARD_BYTES = 16_000_000
_FOOTER = 8
_GAMMA = 2  # bits of a level for each key it takes


def _spots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(bits)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.view(np.uint64)) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """Minimal perfect hash from distinct int64 keys to slots with fingerprints."""

    def __init__(self, levels: np.ndarray, words: np.ndarray, slots: np.ndarray, prints: np.ndarray):
        self.levels, self.words, self.slots, self.prints = levels, words, slots, prints
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        levels, words, left = [], [np.zeros(0, np.uint64)], keys
        while len(left):
            bits = -(-len(left) * _GAMMA // 64) * 64
            spot = _spots(left, len(levels), bits)
            alone = np.bincount(spot.astype(np.int64), minlength=bits) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(bits)
            left = left[~alone[spot]]
        index = cls(np.array(levels, np.uint64), np.concatenate(words), np.zeros(0, np.uint32), np.zeros(0, np.uint32))
        slot = index._slot(keys)
        index.slots, index.prints = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4")
        index.slots[slot], index.prints[slot] = values, _prints(keys)
        return index

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 where no level holds it."""
        out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels.tolist()):
            spot = base + _spots(keys[left], level, bits).astype(np.int64)
            word, shift = self.words[spot >> 6], (spot & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            out[left[hit]] = (self.before[spot >> 6] + below)[hit]
            left, base = left[~hit], base + bits
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for a key that isn't there."""
        slot = self._slot(keys)
        if not len(self.slots):
            return slot
        return np.where((slot >= 0) & (self.prints[slot] == _prints(keys)), self.slots[slot].astype(np.int64), -1)


@dataclass
class Shard:
    """One shard in memory."""

    ids: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    flags: np.ndarray
    index: KeyIndex
    place: tuple[int, int]

    @classmethod
    def build(cls, docs: list[tuple[int | None, bytes]], width: int, place: tuple[int, int]) -> Shard:
        """From (key, ids of four bytes) in order; of rows that share a key, the index knows the first."""
        keys = np.array([k or 0 for k, _ in docs], "<i8")
        known = np.array([k is not None for k, _ in docs], bool)
        first = np.flatnonzero(known)[np.unique(keys[known], return_index=True)[1]]
        flags = 2 * (~known).astype(np.uint8)
        flags[first] = 1
        ids = np.frombuffer(b"".join(x for _, x in docs), "<u4").astype(f"<u{width}")
        lengths = np.array([len(x) // 4 for _, x in docs], "<u4")
        return cls(ids, keys, lengths, flags, KeyIndex.build(keys[first], first), place)

    def pack(self) -> bytes:
        x = self.index
        footer = [len(self.keys), len(self.ids), self.ids.itemsize, len(x.words), len(x.slots), len(x.levels), *self.place]
        parts = [self.ids, self.keys, self.lengths, self.flags, x.words.astype("<u8"), x.slots, x.prints, x.levels.astype("<u8")]
        return b"".join([*(p.tobytes() for p in parts), np.array(footer, "<i8").tobytes()])

    @classmethod
    def unpack(cls, data: bytes) -> Shard:
        data = memoryview(data)[:-1]
        docs, n, width, words, slots, levels, *place = np.frombuffer(data[-8 * _FOOTER :], "<i8").tolist()
        at, out = 0, []
        for count, kind in ((n, f"<u{width}"), (docs, "<i8"), (docs, "<u4"), (docs, "u1"), (words, "<u8"), (slots, "<u4"), (slots, "<u4"), (levels, "<u8")):
            out.append(np.frombuffer(data, kind, count, at))
            at += out[-1].nbytes
        ids, keys, lengths, flags, words, slots, prints, levels = out
        return cls(ids, keys, lengths, flags, KeyIndex(levels, words, slots, prints), tuple(place))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def rows(self) -> np.ndarray:
        """The row of each document: by its key where the index knows it."""
        known = self.flags & 1 == 1
        rows = np.arange(len(self.keys))
        rows[known] = self.index.find(self.keys[known])
        return rows


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text (null: empty), append ``end_id`` and write shards in key order.

    Rows with a null key come first and can't be looked up; of rows that share
    a key, a lookup finds one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, drops_space=True)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 65536 else 4
        end, partition, shard = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        docs, size = [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"shard": pa.array([Shard.build(docs, width, (partition, shard)).pack()], pa.binary())})

        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append((k, encode.encode(t.as_py() or "") + end))
                size += len(docs[-1][1]) * width // 4
                if size >= SHARD_BYTES:
                    yield out()
                    docs, size, shard = [], 0, shard + 1
        if docs:
            yield out()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
        .repartitionByRange(parts, "key").sortWithinPartitions("key")
        .mapInArrow(run, "shard binary")
        .select(F.col("shard").cast("string"))
        .write.option("maxRecordsPerFile", 1).text(path)
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards at ``path``: key, place in the whole
    corpus, number and checksum of its ids."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0):
                s = Shard.unpack(x.as_buffer())
                yield pa.RecordBatch.from_pylist([{"part": s.place[0], "shard": s.place[1], "n": len(s.ids)}])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0):
                s = Shard.unpack(x.as_buffer())
                rows = s.rows()
                start, n = s.starts()[rows], s.lengths[rows].astype(np.int64)
                crc = [zlib.crc32(s.ids[a : a + k].astype("<u4").tobytes()) for a, k in zip(start.tolist(), n.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(rows), s.place[0]), "shard": np.full(len(rows), s.place[1]),
                    "doc_id": pa.array(s.keys, mask=s.flags & 2 == 2), "at": start, "n_tokens": n, "ids_crc32": pa.array(crc, pa.int64()),
                })

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    first = files.mapInArrow(totals, "part bigint, shard bigint, n bigint").select(
        "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    rows = files.mapInArrow(documents, "part bigint, shard bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(first, ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all documents and read them back through the index."""
    path = workspace.new_run_dir(spark, "ids") + "/shards"
    write_ids(read_source(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_ids(spark, path)
