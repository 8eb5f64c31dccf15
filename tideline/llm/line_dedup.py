"""Removing lines that repeat an earlier line, exactly or but for one word.

A line and all it becomes when one word is left out are its variants.  Two lines
are one edit apart (a word added, dropped or replaced) only if they share a
variant, so joining equal hashed variants finds every such pair; where in the
line the word was left out then tells true edits from moved words.

Most lines have no near twin, and a line has as many variants as words.  So
variants are made only for lines that share their first or last half with
another line, as any two lines one edit apart do, and once for equal lines.
All steps are minima per hash and joins, so a line that half of the corpus
holds needs no group of its own.

Short lines repeat by chance too, so they only go as exact repeats, and only if
they are wide or stand among repeated lines of which one goes anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.llm.columns import own_columns
from tideline.llm.key_filter import with_keys
from tideline.llm.words import mix, powers, slices, utf8, words
from tideline.sources.tables import read_source

LEAST_WORDS = 6  # shorter lines are short
LEAST_WIDTH = 30  # of a short line that is removed wherever it stands; about six words
# Characters by their first byte in UTF-8. Chinese and Japanese ones count three
# times, as about half a word each.
_WIDTH = np.ones(256, np.int64)
_WIDTH[0x80:0xC0] = 0
_WIDTH[0xE3:0xEA] = 3
_BASE = 0xA0761D6478BD642F
_INVERSE = pow(_BASE, -1, 2**64)


class _Lines:
    """The lines of a slice of texts with at least ``least`` words."""

    def __init__(self, texts: pa.Array, least: int = LEAST_WORDS):
        found, (data, at) = words(texts), utf8(texts)
        breaks = np.flatnonzero(data == 10)
        line = np.searchsorted(breaks, found.start)  # line ends before each word
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (found.row[1:] != found.row[:-1])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(line)))
        first, self.n = first[n >= least], n[n >= least]
        self.first, self.end, self.row = first, first + self.n, found.row[first]
        self.line = line[first] - np.searchsorted(breaks, at[self.row])
        self.sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum(found.hash * powers(_BASE, len(line)), out=self.sums[1:])
        self.back = powers(_INVERSE, len(line) + 2)
        wide = np.append(0, np.cumsum(_WIDTH[data]))
        wide = np.append(0, np.cumsum(wide[found.end] - wide[found.start] + 1))
        self.width = wide[self.end] - wide[self.first] - 1  # with one blank between words

    def hash(self, a: np.ndarray, b: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences [a, b), each with a number."""
        return mix((self.sums[b] - self.sums[a]) * self.back[a] + mix(tag.astype(np.uint64))).view(np.int64)

    def halves(self) -> np.ndarray:
        """Four hashes a line: its halves, and those it has without one word."""
        out = []
        for n in (self.n, self.n - 1):
            out.append(self.hash(self.first, self.first + n // 2, 2 * n))
            out.append(self.hash(self.end - (n - n // 2), self.end, 2 * n + 1))
        return np.stack(out, 1).ravel()

    def variants(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashed variants of line k and how each compares.

        's' meets 's' where both lines lack the word at the same place;
        'w' (a whole line) meets 'd' (a line without one word).
        """
        a, b, s = self.first[k], self.end[k], self.sums
        at = np.arange(a, b)
        without = (s[at] - s[a] + (s[b] - s[at + 1]) * self.back[1]) * self.back[a]
        whole = (s[b] - s[a]) * self.back[a]
        place = mix((at - a + 1).astype(np.uint64))
        keys = np.concatenate([mix(without + place), mix(without), mix(np.array([whole]))])
        return keys.view(np.int64), np.array(["s", "d", "w"]).repeat([len(at), len(at), 1])


def _find_lines(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _Lines(part.column("text"), least=1)
                own = part.select(["doc_id", "t"]).take(pa.array(found.row))
                long = found.n >= LEAST_WORDS
                four = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long * 4)).astype(np.int32)), pa.array(found.halves()[long.repeat(4)]))
                whole = found.hash(found.first, found.end, found.n * 0)
                nth = np.arange(len(found.row)) - np.searchsorted(found.row, found.row)
                values = [found.line, nth, long | (found.width >= LEAST_WIDTH), whole]
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, values), four], ["doc_id", "t", "line", "nth", "sure", "whole", "halves"])

    return docs.mapInArrow(run, "doc_id bigint, t bigint, line bigint, nth bigint, sure boolean, whole bigint, halves array<bigint>")


def _with_neighbours(found: Column) -> Column:
    """The numbers of the lines to remove, from the set of a text's repeated lines.

    Repeated lines with nothing but blank lines between them form a run.  A run
    goes as a whole if one of its lines is sure to go.
    """
    runs = F.transform(F.array_sort(found), lambda x, i: F.struct((x["nth"] - i).alias("run"), x["line"].alias("line"), x["sure"].alias("sure")))
    sure = F.array_distinct(F.transform(F.filter(runs, lambda x: x["sure"]), lambda x: x["run"]))
    return F.transform(F.filter(runs, lambda x: F.array_contains(sure, x["run"])), lambda x: x["line"])


def _near_repeats(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Hashes of the lines whose first copy is one edit away from an earlier line."""
    place = F.struct("doc_id", "t", "line")
    halves = lines.select("whole", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).filter("a <> b").select("half")
    wanted = halves.join(shared, "half", "left_semi").select("whole").distinct()
    firsts = lines.join(wanted, "whole", "left_semi").groupBy("whole").agg(F.min(place).alias("p"))
    wanted = firsts.select("p.*", "whole").groupBy("doc_id", "t").agg(F.collect_list(F.struct("line", "whole")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _Lines(part.column("text"))
                at = {(r, n): k for k, (r, n) in enumerate(zip(found.row.tolist(), found.line.tolist()))}
                for row, want in enumerate(part.column("wanted").to_pylist()):
                    made = [(w, *found.variants(at[row, w["line"]])) for w in want]
                    size = [len(m[1]) for m in made]
                    own = part.select(["doc_id", "t"]).take(pa.array(np.full(sum(size), row)))
                    yield pa.RecordBatch.from_arrays([
                        *own.columns, pa.array(np.repeat([m[0]["line"] for m in made], size)), pa.array(np.repeat([m[0]["whole"] for m in made], size)),
                        pa.array(np.concatenate([m[1] for m in made])), pa.array(np.concatenate([m[2] for m in made])),
                    ], ["doc_id", "t", "line", "whole", "variant", "role"])

    path = workspace.new_run_dir(docs.sparkSession, "variants") + "/variants"
    some = with_keys(docs, wanted, "t")
    same = some.doc_id.eqNullSafe(wanted.doc_id) & (some.t == wanted.t)
    some.join(wanted, same).select(some.doc_id, some.t, "text", "wanted").mapInArrow(
        run, "doc_id bigint, t bigint, line bigint, whole bigint, variant bigint, role string"
    ).write.parquet(path)
    variants = docs.sparkSession.read.parquet(path).withColumn("p", place)
    earliest = variants.groupBy("variant").agg(*[F.min(F.when(F.col("role") == r, F.col("p"))).alias(r) for r in "sdw"])
    other = F.when(F.col("role") == "s", F.col("s")).when(F.col("role") == "w", F.col("d")).otherwise(F.col("w"))
    return variants.join(earliest, "variant").filter(other < F.col("p")).select("whole").distinct()


@own_columns("_key", "_t", "_gone")
def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that repeats an earlier one, exactly or but for one word.

    Earlier means a smaller key, then an earlier line.  Lines compare by their
    words, so white space doesn't matter.  Lines of fewer than ``LEAST_WORDS``
    words must repeat exactly, and stay unless they are ``LEAST_WIDTH`` wide or in
    a run of repeated lines with one that is removed anyway.  All columns and rows stay; ``text`` keeps the other lines, and
    ``n_lines`` and ``n_removed`` are added (or replaced).  A null text stays
    null and has no lines.  Null keys come first; rows with the same key and text
    are one document and don't repeat each other.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("t", F.xxhash64("text"))
    path = workspace.new_run_dir(spark, "lines") + "/lines"
    _find_lines(texts).write.parquet(path)
    lines = spark.read.parquet(path)

    first = lines.groupBy("whole").agg(F.min(F.struct("doc_id", "t", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    again = lines.join(first.filter("n > 1"), "whole").filter(F.struct("doc_id", "t", "line") > F.col("first"))
    near = lines.join(_near_repeats(lines, texts), "whole", "left_semi")
    gone = again.select("doc_id", "t", "nth", "line", "sure").unionByName(near.select("doc_id", "t", "nth", "line", "sure"))
    gone = gone.groupBy("doc_id", "t").agg(F.collect_set(F.struct("nth", "line", "sure")).alias("found")).filter(F.exists("found", lambda x: x["sure"]))
    gone = gone.select(F.col("doc_id").alias("_key"), F.col("t").alias("_t"), _with_neighbours(F.col("found")).alias("_gone"))

    own = docs.select(*[F.col(f"`{c}`") for c in names])
    same = F.col(f"`{key}`").cast("bigint").eqNullSafe(F.col("_key")) & (F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))) == F.col("_t"))
    parts = F.split(F.col(f"`{text}`"), "\n")
    removed = F.coalesce(F.array_size("_gone"), F.lit(0)).cast("bigint")
    found = own.join(gone, same, "left").withColumns({"n_lines": F.coalesce(F.array_size(parts), F.lit(0)).cast("bigint"), "n_removed": removed})
    kept = F.array_join(F.filter(parts, lambda x, k: ~F.array_contains("_gone", k.cast("bigint"))), "\n")
    cut = F.when(F.col("n_removed") > 0, kept).otherwise(F.col(f"`{text}`"))
    return found.withColumn(text, cut).select(*[F.col(f"`{c}`") for c in names], "n_lines", "n_removed")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(read_source(spark, source_dir, "documents").select("doc_id", "text"))
