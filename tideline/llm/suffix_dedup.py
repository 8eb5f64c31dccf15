"""Removing long passages that repeat anywhere in a corpus, byte for byte.

A passage of ``length`` bytes repeats if it starts at two places, in one text or
in two.  Suffix arrays find such passages, but one array over a corpus fits no
machine, so the places that can match are brought together first:

1.  Every stretch of ``length`` bytes is filed under the smallest hash of the
    ``GRAM``-byte pieces in it.  Equal stretches are filed under equal hashes.
    Neighbouring stretches mostly share theirs and form one run.
2.  Runs with equal bytes repeat as a whole.  Runs that differ, but are filed
    under the same hash, may share a part.
3.  One copy of each such run goes to the shard of its hash, where a suffix
    array by induced sorting and its common prefixes show what repeats.  Where
    a hash has more runs than a shard takes, their stretches are counted by
    their own hashes instead, which Spark can spread over many tasks.

Passages can also count by their words.  Their sequences of words are found in
the same way: filed under the smallest hash of shorter sequences in them, and
only those are hashed whole whose file holds more than one place.

Covered bytes are cut out, judged on the texts as they were.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.llm.columns import own_columns
from tideline.llm.key_filter import with_keys
from tideline.llm.suffix_array import repeated
from tideline.llm.words import mix, powers, prefix_sums, slices, stretch_hashes, utf8, words
from tideline.sources.tables import read_source

LENGTH = 400
GRAM = 100
SLICE = 1_000_000
ARRAY_BYTES = 2_000_000  # about the size of one suffix array
RUNS_PER_HASH = 10_000  # more than these are counted stretch by stretch
_BASE = 0xA0761D6478BD642F
_INVERSE = pow(_BASE, -1, 2**64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, 2**64 - 1, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """The runs of the texts in ``data``: text, first byte in it, size, hash they
    are filed under, hash of their bytes and whether a part may repeat within."""
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "size", "filed", "bytes", "again")}
    sums, start = prefix_sums(data), np.arange(len(data) - gram + 1)
    grams, width = stretch_hashes(sums, start, start + gram), length - gram + 1
    filed = _least(grams, width)
    text = np.searchsorted(at, np.arange(len(filed)), "right") - 1
    whole = np.arange(len(filed)) + length <= at[text + 1]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (filed[1:] != filed[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.flatnonzero(whole & np.append(~whole[1:] | new[1:], True))
    # A run can only repeat a part of itself if it holds its piece again.
    again = [np.count_nonzero(grams[a : b + width] == grams.dtype.type(v)) > 1 for a, b, v in zip(first.tolist(), last.tolist(), filed[first].tolist())]
    return {
        "text": text[first], "start": first - at[text[first]], "size": last + length - first,
        "filed": filed[first].view(np.int64), "bytes": stretch_hashes(sums, first, last + length).view(np.int64),
        "again": np.array(again, np.int64),
    }


def _find_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found = _runs(*utf8(part.column("text")), length, gram)
                own = part.select(["t1", "t2"]).take(pa.array(found.pop("text")))
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found.values())], ["t1", "t2", *found])

    return texts.mapInArrow(run, "t1 bigint, t2 int, start bigint, size bigint, filed bigint, bytes bigint, again bigint")


def _covered(hit: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans of the bytes that stretches starting at the ascending ``hit`` cover."""
    if not len(hit):
        return []
    new = np.append(True, hit[1:] > hit[:-1] + length)
    first = np.flatnonzero(new)
    return list(zip(hit[first].tolist(), (hit[np.append(first[1:], len(hit)) - 1] + length).tolist()))


def _compare_in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Spans within the given runs that repeat in another run of the same hash."""

    def spans(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        # The byte between runs never occurs in UTF-8.
        joined = np.frombuffer(b"\xff".join(r["content"] for r in rows), np.uint8)
        found, at, out = np.flatnonzero(repeated(joined, length)), 0, []
        for r in rows:
            n = len(r["content"])
            a, b = np.searchsorted(found, [at, at + n - length + 1])
            for s, e in _covered(found[a:b] - at, length):
                out.append({"t1": r["t1"], "t2": r["t2"], "start": r["start"] + s, "end": r["start"] + e})
            at += n + 1
        yield pa.RecordBatch.from_pylist(out, pa.schema([("t1", pa.int64()), ("t2", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if last and (row["filed"], row["bytes"]) == (last["filed"], last["bytes"]):
                    continue  # another copy of the text brought the same run
                if size > ARRAY_BYTES and row["filed"] != last["filed"]:
                    yield from spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["content"])
                last = row
        if held:
            yield from spans(held)

    return pieces.repartition("filed").sortWithinPartitions("filed", "bytes").mapInArrow(run, "t1 bigint, t2 int, start bigint, end bigint")


def _compare_by_count(pieces: DataFrame, length: int) -> DataFrame:
    """The same for hashes with very many runs: count equal stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, content in enumerate(batch.column("content")):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                start = np.arange(len(data) - length + 1)
                value = stretch_hashes(prefix_sums(data), start, start + length).view(np.int64)
                own = batch.select(["t1", "t2"]).take(pa.array(np.full(len(start), k)))
                begin = batch.column("start")[k].as_py()
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(begin + start), pa.array(value)], ["t1", "t2", "start", "value"])

    stretches = pieces.dropDuplicates(["filed", "bytes"]).mapInArrow(run, "t1 bigint, t2 int, start bigint, value bigint")
    many = stretches.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("value")
    return stretches.join(many, "value", "left_semi").select("t1", "t2", "start", (F.col("start") + length).alias("end"))


def _repeated_spans(texts: DataFrame, length: int, gram: int, n_words: int | None) -> DataFrame:
    """(t1, t2, spans) for each text with a repeated passage."""
    spark = texts.sparkSession
    root = workspace.new_run_dir(spark, "runs")
    _find_runs(texts, length, gram).write.parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    place = F.struct("t1", "t2", "start", "size")
    classes = runs.groupBy("filed", "bytes").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max("again").alias("again"))
    per_hash = classes.groupBy("filed").agg(F.count(F.lit(1)).alias("runs"), F.max("n").alias("most"), F.max("again").alias("self"))
    classes.join(per_hash.filter("runs > 1 or most > 1 or self > 0"), "filed").drop("most", "self").write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")

    whole = runs.join(classes.filter("n > 1").select("filed", "bytes"), ["filed", "bytes"], "left_semi").select(
        "t1", "t2", "start", (F.col("start") + F.col("size")).alias("end")
    )
    wanted = classes.filter("runs > 1 or again > 0 and n = 1").select("place.*", "filed", "bytes", "runs")
    wanted = wanted.groupBy("t1", "t2").agg(F.collect_list(F.struct("start", "size", "filed", "bytes", "runs")).alias("wanted"))
    raw = F.encode("text", "utf-8")
    (
        with_keys(texts, wanted, "t1").join(wanted, ["t1", "t2"])
        .select("t1", "t2", raw.alias("raw"), F.explode("wanted").alias("w"))
        .select("t1", "t2", "w.start", "w.filed", "w.bytes", "w.runs", F.substring("raw", F.col("w.start").cast("int") + 1, F.col("w.size").cast("int")).alias("content"))
        .write.parquet(f"{root}/pieces")
    )
    pieces = spark.read.parquet(f"{root}/pieces")
    parts = _compare_in_shards(pieces.filter(F.col("runs") <= RUNS_PER_HASH), length)
    parts = parts.unionByName(_compare_by_count(pieces.filter(F.col("runs") > RUNS_PER_HASH), length))
    if n_words:
        parts = parts.unionByName(_repeated_sequences(texts, n_words))
    return whole.unionByName(parts).distinct().groupBy("t1", "t2").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


class _Sequences:
    """All sequences of ``n`` words in a slice of texts."""

    def __init__(self, texts: pa.Array, n: int):
        found, (_, at) = words(texts), utf8(texts)
        count, short = len(found.hash), n // 2 + 1
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(found.hash * powers(_BASE, count), out=self.sums[1:])
        first = np.arange(max(count - n + 1, 0))
        first = first[found.row[first] == found.row[first + n - 1]]
        self.row, self.hash = found.row[first], self._hashes(first, n)
        self.start, self.end = found.start[first] - at[self.row], found.end[first + n - 1] - at[self.row]
        # What each sequence is filed under, and all places of these hashes.
        part = np.arange(max(count - short + 1, 0))
        parts = self._hashes(part, short)
        self.filed = _least(parts, n - short + 1)[first] if len(first) else parts[:0]
        place = np.flatnonzero(np.isin(parts, self.filed) & (found.row[part] == found.row[part + short - 1]))
        self.place_row, self.place_filed = found.row[place], parts[place]

    def _hashes(self, first: np.ndarray, n: int) -> np.ndarray:
        return mix((self.sums[first + n] - self.sums[first]) * powers(_INVERSE, len(self.sums))[first])


def _repeated_sequences(texts: DataFrame, n: int) -> DataFrame:
    """(t1, t2, start, end) of every sequence of ``n`` words that repeats."""
    spark = texts.sparkSession
    root = workspace.new_run_dir(spark, "sequences")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found = _Sequences(part.column("text"), n)
                own = part.select(["t1", "t2"]).take(pa.array(found.place_row))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found.place_filed.view(np.int64))], ["t1", "t2", "filed"])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, wanted = _Sequences(part.column("text"), n), part.column("wanted")
                hit = np.flatnonzero(np.isin(found.filed, wanted.flatten().to_numpy().view(np.uint64)))
                own = part.select(["t1", "t2"]).take(pa.array(found.row[hit]))
                values = [found.start[hit], found.end[hit], found.hash[hit].view(np.int64)]
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, values)], ["t1", "t2", "start", "end", "value"])

    texts.mapInArrow(places, "t1 bigint, t2 int, filed bigint").write.parquet(f"{root}/places")
    found = spark.read.parquet(f"{root}/places")
    many = found.groupBy("filed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("filed")
    wanted = found.join(many, "filed", "left_semi").groupBy("t1", "t2").agg(F.collect_set("filed").alias("wanted"))
    wanted.write.parquet(f"{root}/wanted")
    wanted = spark.read.parquet(f"{root}/wanted")
    with_keys(texts, wanted, "t1").join(wanted, ["t1", "t2"]).mapInArrow(
        sequences, "t1 bigint, t2 int, start bigint, end bigint, value bigint"
    ).write.parquet(f"{root}/sequences")
    found = spark.read.parquet(f"{root}/sequences")
    many = found.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("value")
    return found.join(many, "value", "left_semi").select("t1", "t2", "start", "end")


@own_columns("_text", "_spans", "_t1", "_t2")
def cut_repeats(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, text: str = "text", n_words: int | None = None
) -> DataFrame:
    """Cut every byte that a repeated passage of ``length`` bytes covers.

    With ``n_words``, passages of at least so many words are cut too, however
    short the words are; white space between them doesn't matter.

    All columns stay.  Added are ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of separate cuts; they replace
    columns of those names.  A null text is empty.  Repeated rows repeat each
    other, so all of them lose what they share.
    """
    columns = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    full = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(full.alias("text")).select("text", F.xxhash64("text").alias("t1"), F.hash("text").alias("t2"))
    found = _repeated_spans(texts, length, gram, n_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_bytes, n_spans = [], [], []
            for content, spans in zip(batch.column("_text"), batch.column("_spans").to_pylist()):
                data, at, parts, cuts = content.as_buffer().to_pybytes() if content.is_valid else b"", 0, [], 0
                end = -1
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > end:
                        cuts += 1
                        parts.append(data[at : span[0]])
                    end = at = max(end, span[1])
                kept.append(b"".join([*parts, data[at:]]))
                n_bytes.append(len(data))
                n_spans.append(cuts)
            size = np.array([len(k) for k in kept], np.int64)
            total = np.array(n_bytes, np.int64)
            added = [pa.array(kept, pa.binary()), pa.array(total), pa.array(total - size), pa.array(n_spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], [*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    rows = docs.select(*[F.col(f"`{c}`") for c in columns], full.alias("_text"))
    rows = rows.withColumns({"_t1": F.xxhash64("_text"), "_t2": F.hash("_text")})
    found = found.select(F.col("t1").alias("_t1"), F.col("t2").alias("_t2"), F.col("spans").alias("_spans"))
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return (
        rows.join(found, ["_t1", "_t2"], "left").select(*[F.col(f"`{c}`") for c in columns], "_text", "_spans")
        .mapInArrow(run, f"{kinds}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without repeated passages of 400 bytes.

    ``text`` is that as text; of a character that a cut goes through, what is left
    shows as a replacement character.
    """
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = cut_repeats(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
