"""Packing documents into fixed-length training sequences.

Documents keep their order.  Within each partition their ids form one stream,
and a shortest-path search over the places where it may be cut picks the
sequences: cutting between documents is free, at a sentence end it costs a
little, elsewhere more, and every padding id costs one.  A monotone queue holds
the best earlier cuts, so the search is linear in the number of cuts.

A sequence is padded to the full length unless its own length is a power of
two; the end of a partition's stream, which is shorter than a sequence, is
therefore cut into powers of two and needs no padding.  Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.tokens import encoder, tokenizer_file
from tideline.sources.tables import read_source

SEQUENCE_LENGTH = 2048
SENTENCE_CUT = 4  # cost of a cut at a sentence end, in padding ids
OTHER_CUT = 24  # cost of a cut inside a sentence
CUT_STEP = 32  # a cut inside a sentence is possible every so many ids
STREAM_IDS = 1_000_000  # ids packed at a time

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = SEQUENCE_LENGTH) -> list[int]:
    """Cut positions with the least total of padding and cut costs.

    ``places`` are the possible cuts after position 0, ascending and at most
    ``length`` apart; the last one ends the stream.
    """
    at, cost = [0, *places.tolist()], [0, *costs.tolist()]
    best, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (best cost + position, index), ascending
    for j in range(1, len(at)):
        while at[j] - at[queue[0][1]] > length:
            queue.popleft()
        least, came[j] = queue[0]
        best[j] = least + length - at[j] + cost[j]
        value = best[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of a stream and their costs."""
    cost = np.zeros(len(ids) + 1, np.int64)
    cost[:: min(CUT_STEP, length)] = OTHER_CUT
    cost[1:][closes[ids]] = SENTENCE_CUT
    cost[ends] = -1  # between documents
    cost[-1] = -1
    places = np.flatnonzero(cost)
    places = places[places > 0]
    return places, np.maximum(cost[places], 0)


class _Packer:
    """Packs the stream of one partition."""

    def __init__(self, closes: np.ndarray, length: int, partition: int):
        self.closes, self.length = closes, length
        self.sequence = partition << 33
        self.ids, self.docs = np.zeros(0, np.uint32), []  # docs: (doc_id, ids, place in the stream)

    def add(self, docs: list[tuple[int | None, np.ndarray]]) -> None:
        at = len(self.ids)
        for key, ids in docs:
            self.docs.append((key, len(ids), at))
            at += len(ids)
        self.ids = np.concatenate([self.ids, *[ids for _, ids in docs]])

    def pack(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Emit all sequences but the last, which waits for more documents;
        with ``last``, emit everything."""
        if not len(self.ids):
            return
        ends = np.array([at + n for _, n, at in self.docs])
        cuts = best_cuts(*_places(self.ids, ends, self.closes, self.length), self.length)
        rest = cuts[-2] if len(cuts) > 1 else 0
        cuts = cuts[:-1]
        if last:
            left = len(self.ids) - rest
            while left:
                rest += 1 << (left.bit_length() - 1)
                left = len(self.ids) - rest
                cuts.append(rest)
        if cuts:
            yield self._pieces(cuts)
        self.ids = self.ids[rest:]
        self.docs = [(key, n, at - rest) for key, n, at in self.docs if at + n > rest]

    def _pieces(self, cuts: list[int]) -> pa.RecordBatch:
        rows, k, begin, raw = [], 0, 0, self.ids.astype("<u4").tobytes()
        for end in cuts:
            while k < len(self.docs) and self.docs[k][2] < end:
                key, n, at = self.docs[k]
                a, b = max(at, begin), min(at + n, end)
                rows.append((key, a - at, b - a, zlib.crc32(raw[4 * a : 4 * b]), n, self.sequence, a - begin))
                if at + n > end:
                    break
                k += 1
            self.sequence, begin = self.sequence + 1, end
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE_LENGTH,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``length`` ids.

    A document's ids are those of its whole text (null: none) and ``end_id``,
    so an empty text still takes one place.  Returns one row per piece: the key
    (null stays null), the piece's place in its document, its length and
    checksum, the document's number of ids, the sequence and the offset there.
    Each input row is a document of its own, also where keys repeat.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, drops_space=False)
        size = encode.tokenizer.get_vocab_size()
        closes = np.zeros(max(size, end_id + 1), bool)
        for token, i in encode.tokenizer.get_vocab().items():
            closes[i] = token[-1] in ".!?Ċ"  # the last stands for a line end
        packer = _Packer(closes, length, TaskContext.get().partitionId())
        waiting, n = [], 0
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode.encode(t.as_py() or ""), "<u4")
                waiting.append((k, np.append(ids, np.uint32(end_id))))
                n += len(ids) + 1
                if n >= STREAM_IDS:
                    packer.add(waiting)
                    waiting, n = [], 0
                    yield from packer.pack(last=False)
        if waiting:
            packer.add(waiting)
        yield from packer.pack(last=True)

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECES_DDL)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of 2048 ids over all documents."""
    return pack(read_source(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
