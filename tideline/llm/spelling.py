"""Spelling variants of the words of a corpus.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  Such an edit changes the counts of at most two letters by one
each, so near words are close neighbours in the space of letter counts:

1.  the words of each length form a k-d tree.  Its upper cuts, taken from the
    counts of all words, deal the words to cells, one cell a task at a time;
2.  every word searches the trees of its own length and of the lengths next to
    it.  It visits only cells, and within them only boxes, that its distance (two
    for equal lengths, else one) reaches;
3.  the order of the letters is compared for what remains.

A word's own row, with the number and the best of the near words in a cell, is
all that leaves a task; pairs are never written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import workspace

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_HELD_WORDS = 200_000  # different words that a task counts before it hands them on
_CELL_WORDS = 1 << 14  # words of a cell that the upper cuts aim at
_LEAF_WORDS = 512
_LETTERS = 32  # coordinates: a to z, and six that other letters share


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for every run of Latin letters in the texts, A to Z in lower case.

    Null and empty texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for found in batch.column(0):
                if found.is_valid:
                    held.update(_RUN.findall(found.as_py().translate(_LOWER)))
                if len(held) > _HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    return docs.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: pd.Series, length: int) -> np.ndarray:
    """The characters of words of one length, as a matrix of code points."""
    return np.array(words.tolist(), f"U{length}").view(np.uint32).reshape(-1, length)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    letter = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % 6).astype(np.int64)
    at = np.arange(len(codes))[:, None] * _LETTERS + letter
    return np.bincount(at.ravel(), minlength=len(codes) * _LETTERS).reshape(-1, _LETTERS).astype(np.int8)


def _marks(counts: np.ndarray) -> np.ndarray:
    """64 bits, of which at most as many differ as the letter counts do."""
    bits = np.concatenate([counts >= 1, counts >= 2], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows of two code matrices are one edit apart."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    front = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return front + back >= short.shape[1]


def near_pairs(points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) of words one edit apart, from the codes of both.

    A k-d tree is grown over the letter counts of the points.  The queries go down
    with it, as long as the box around a node's points is within their reach.
    """
    reach = 2 if points.shape[1] == queries.shape[1] else 1
    of_points, of_queries = _letter_counts(points), _letter_counts(queries)
    point_marks, query_marks = _marks(of_points), _marks(of_queries)
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        inside, asking = todo.pop()
        low, high = of_points[inside].min(0), of_points[inside].max(0)
        q = of_queries[asking]
        away = np.maximum(np.maximum(low - q, q - high), 0).sum(1, dtype=np.int32)
        asking = asking[away <= reach]
        if not len(asking):
            continue
        if len(inside) > _LEAF_WORDS and (low < high).any():
            lower = (of_points[inside][:, None, :] <= np.arange(3, dtype=np.int8)[:, None]).sum(0)
            cut, letter = np.unravel_index(np.argmin(np.abs(2 * lower - len(inside))), lower.shape)
            first = of_points[inside, letter] <= cut
            if first.any() and not first.all():
                todo += [(inside[first], asking), (inside[~first], asking)]
                continue
        for i in range(0, len(inside), _LEAF_WORDS):
            some = inside[i : i + _LEAF_WORDS]
            for j in range(0, len(asking), 4096):
                ask = asking[j : j + 4096]
                a, b = np.nonzero(np.bitwise_count(query_marks[ask][:, None] ^ point_marks[some][None, :]) <= reach)
                a, b = ask[a], some[b]
                same = _one_edit(queries[a], points[b])
                yield a[same], b[same]


def _upper_cuts(words: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """For each length, the letters (and counts) at which its tree is cut first.

    A small table of how many words hold each letter how often decides; the
    more words there are, the more cuts.  They set how work is dealt out, never
    what is found.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch.word.str.len()):
                counts = _letter_counts(_codes(group.word, length))
                held = (counts[:, None, :] <= np.arange(3, dtype=np.int8)[:, None]).sum(0)
                letter, cut = np.meshgrid(np.arange(_LETTERS), np.arange(3))
                yield pd.DataFrame({"length": length, "letter": letter.ravel(), "cut": cut.ravel(), "below": held.ravel(), "n": len(group)})

    found = words.select("word").mapInPandas(count, "length int, letter int, cut int, below bigint, n bigint")
    table = found.groupBy("length", "letter", "cut").agg(F.sum("below").alias("below"), F.sum("n").alias("n")).toPandas()
    table["uneven"] = (table.below / table.n - 0.5).abs()
    best = table.sort_values(["length", "uneven", "letter", "cut"]).drop_duplicates(["length", "letter"])
    return {
        int(length): [(int(a), int(c)) for a, c in zip(g.letter, g.cut)][: max(0, int(np.ceil(np.log2(g.n.iloc[0] / _CELL_WORDS))))]
        for length, g in best.groupby("length")
    }


def _visited(counts: np.ndarray, cuts: list[tuple[int, int]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for every cell within ``reach`` of each row of letter counts."""
    rows, cells, left = np.arange(len(counts)), np.zeros(len(counts), np.int64), np.full(len(counts), reach)
    for letter, cut in cuts:
        value = counts[rows, letter].astype(np.int64)
        above = value > cut
        cost = np.where(above, value - cut, cut + 1 - value)
        cross = cost <= left
        cells = np.concatenate([2 * cells + above, 2 * cells[cross] + ~above[cross]])
        rows, left = np.concatenate([rows, rows[cross]]), np.concatenate([left, (left - cost)[cross]])
    return rows, cells


def near_words(words: DataFrame) -> DataFrame:
    """For each of the different words (word, n) with near words among the others:
    ``word``, ``n_near`` and ``best``, the near word of largest n (n negated, and
    the first word in code-point order among equals)."""
    cuts = _upper_cuts(words)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch.word.str.len()):
                counts = _letter_counts(_codes(group.word, length))
                for tree in (length - 1, length, length + 1):
                    if tree in cuts:
                        for point in (True, False) if tree == length else (False,):
                            rows, cells = _visited(counts, cuts[tree], 0 if point else 1 + (tree == length))
                            yield group.iloc[rows].assign(tree=tree, cell=cells, point=point)

    def search(group: pa.Table) -> pa.Table:
        rows = group.to_pandas()
        points = rows[rows.point].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        asking = rows[~rows.point]
        out = []
        if len(points):
            tree = _codes(points.word, int(points.tree[0]))
            for length, queries in asking.groupby(asking.word.str.len()):
                n, best = np.zeros(len(queries), np.int64), np.full(len(queries), len(points))
                for a, b in near_pairs(tree, _codes(queries.word, length)):
                    n += np.bincount(a, minlength=len(n))
                    np.minimum.at(best, a, b)
                hit = n > 0
                top = points.iloc[best[hit]]
                out.append(pd.DataFrame({"word": queries.word[hit], "n_near": n[hit], "near_n": top.n.to_numpy(), "near": top.word.to_numpy()}))
        schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
        return pa.Table.from_pandas(pd.concat(out), schema, preserve_index=False) if out else schema.empty_table()

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n bigint, tree int, cell bigint, point boolean")
    found = dealt.groupBy("tree", "cell").applyInArrow(search, "word string, n_near bigint, near_n bigint, near string")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``form`` ends that starts at each word.

    Every round doubles the part of the chain that is known.  A form is at least
    twice as frequent as its word, so chains are short and have no circles.
    """
    spark, root, step = forms.sparkSession, workspace.new_run_dir(forms.sparkSession, "forms"), 0
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        links.write.parquet(f"{root}/{step}")
        links = spark.read.parquet(f"{root}/{step}")
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(ahead, "root").select("word", F.col("next").alias("root"))
        if longer.isEmpty():
            return links
        links, step = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), step + 1


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Group the words of the texts by their most frequent near word.

    Words are the runs of Latin letters (A to Z in lower case) of ``min_length``
    characters and more that occur at least ``min_count`` times over all texts.
    Returns for each word:

    * ``form``: its near word with the largest count (of equals the first in
      code-point order), if that is at least twice its own, else null;
    * ``root``: where following forms from the word ends, the word itself without one;
    * ``n``, ``n_near`` (number of near words) and ``form_n``.

    Null and empty texts add nothing, repeated rows count again, very long texts
    are read whole, and a table without words gives no rows.
    """
    spark = docs.sparkSession
    path = workspace.new_run_dir(spark, "spelling")
    counted = count_words(docs, text).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    counted.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    near = words.join(near_words(words), "word", "left")
    formed = -F.col("best.n") >= 2 * F.col("n")
    near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.word")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n"),
    ).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    roots = _roots(near.filter(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
