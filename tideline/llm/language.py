"""Languages of texts, span by span.

A model holds, for every language, how likely each three-byte piece of a word
is, and which scripts the language is written in.  A word's script narrows its
candidates; its pieces score them; and a Viterbi pass over the words of a text,
in which every change of language costs a penalty, labels spans.  So a quoted
sentence gets its own label while a single foreign word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.words import SPACE_OR_SIGN, slices, utf8, words
from tideline.sources.tables import read_source

PIECES = 1 << 15
SWITCH_PENALTY = 12.0  # in units of log-likelihood
TRAINING_DOCUMENTS = 50_000  # about so many labelled rows train a model
SCRIPT_SHARE = 0.01  # of a language's words, to count as written in a script
SLICE = 2_000_000
NONE = "und"

# Scripts by the first byte of a letter in UTF-8.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF], "cyrillic": [*range(0xD0, 0xD4)],
    "armenian and hebrew": [0xD4, 0xD5, 0xD6, 0xD7], "arabic": [*range(0xD8, 0xDC)], "indic": [0xE0], "georgian and more": [0xE1],
    "kana and signs": [0xE2, 0xE3], "han": [*range(0xE4, 0xEA)], "hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT = np.full(256, len(SCRIPTS), np.uint8)  # the last stands for anything else
for _k, _bytes in enumerate(SCRIPTS.values()):
    _SCRIPT[_bytes] = _k


def _pieces(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around each byte; separators all look alike."""
    b = np.where(SPACE_OR_SIGN[data], 32, data).astype(np.uint32)
    code = b << np.uint32(8)
    code[1:] |= b[:-1] << np.uint32(16)
    code[:-1] |= b[1:]
    code[0] |= 32 << 16
    code[-1] |= 32
    return ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


@dataclass
class Model:
    """Scores of pieces by language; ``allowed`` tells the scripts of each language."""

    languages: list[str]
    scores: np.ndarray  # (PIECES, languages)
    allowed: np.ndarray  # (scripts, languages)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Fit a model to labelled texts; rows without text or label are passed over.

    About ``TRAINING_DOCUMENTS`` rows, picked by a hash of their text, are used
    whole.  Gathered are counts per language and piece, a bounded number.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = min(1.0, TRAINING_DOCUMENTS / max(rows.select("lang").count(), 1))
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                texts = pc.utf8_lower(part.column("text"))
                data, at = utf8(texts)
                if not len(data):
                    continue
                ink = ~SPACE_OR_SIGN[data]
                found, piece = words(texts, gaps=SPACE_OR_SIGN), _pieces(data)
                for k, name in enumerate(part.column("lang").to_pylist()):
                    own = slice(at[k], at[k + 1])
                    total = counts.setdefault(name, np.zeros(PIECES + len(SCRIPTS) + 1, np.int64))
                    total[:PIECES] += np.bincount(piece[own][ink[own]], minlength=PIECES)
                    opening = data[found.start[found.first[k] : found.first[k + 1]]]
                    total[PIECES:] += np.bincount(_SCRIPT[opening], minlength=len(SCRIPTS) + 1)
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "piece": at, "n": total[at]})

    found = rows.coalesce(32).mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found.lang.unique())
    counts = np.zeros((PIECES + len(SCRIPTS) + 1, len(languages)))
    counts[found.piece, found.lang.map({x: k for k, x in enumerate(languages)})] = found.n
    pieces, scripts = counts[:PIECES], counts[PIECES:]
    scores = np.log((pieces + 0.5) / (pieces.sum(0) + 0.5 * PIECES))
    if languages:
        scores -= scores.max(1, keepdims=True)
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    allowed |= ~allowed.any(1, keepdims=True)  # a script that no language has rules out none
    return Model(languages, scores.astype(np.float32), allowed)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The label of each word on the best path through its text.

    ``scores`` has a row per word and a column per label; text k holds the words
    from ``first[k]`` to ``first[k + 1]``.  All texts advance together, one word
    at a time, longest first.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    longest = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(longest), "left")  # texts with more than t words
    total, source = np.zeros((len(order), scores.shape[1])), np.zeros(len(scores), np.int16)
    stays = np.ones(scores.shape, bool)
    for t in range(longest):
        n = active[t]
        now, at = total[:n], begin[:n] + t
        if t:
            top = now.argmax(1)
            switched = now[np.arange(n), top] - penalty
            stays[at], source[at] = now >= switched[:, None], top
            np.maximum(now, switched[:, None], out=now)
        now += scores[at]
    label, state = np.zeros(len(scores), np.int16), total.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], source[at])
    return label


def label_spans(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of each whole text and of its spans.

    ``lang_pred`` is the language of most bytes of the text's words and
    ``score`` their share.  ``spans`` lists runs of words of one language in
    order, with their number of words.  Without a letter (null, empty, only
    digits or signs) or without a trained language, ``lang_pred`` is 'und', the
    score 0 and there are no spans.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = broadcast.value
        names = pa.array([*m.languages, NONE])
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                n = part.num_rows
                lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
                texts = pc.utf8_lower(part.column("text"))
                data, _ = utf8(texts)
                found = words(texts, gaps=SPACE_OR_SIGN)
                best, share = np.full(n, len(m.languages)), np.zeros(n)
                label = np.zeros(0, np.int16)
                if len(found.hash) and m.languages:
                    piece = m.scores[_pieces(data)]
                    piece[SPACE_OR_SIGN[data]] = 0
                    scores = np.add.reduceat(piece, found.start)
                    scores[~m.allowed[_SCRIPT[data[found.start]]]] -= 1000
                    label = best_path(scores, found.first)
                    size = np.zeros((n, len(m.languages)))
                    np.add.at(size, (found.row, label), found.end - found.start)
                    known = lettered & (size.sum(1) > 0)
                    best[known] = size.argmax(1)[known]
                    share[known] = (size.max(1) / np.maximum(size.sum(1), 1))[known]
                row = found.row[: len(label)]
                label, row = label[lettered[row]], row[lettered[row]]
                new = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (row[1:] != row[:-1]))[: len(row)])
                spans = pa.StructArray.from_arrays([names.take(pa.array(label[new])), pa.array(np.diff(np.append(new, len(row))))], ["lang", "n_words"])
                at = np.searchsorted(row[new], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), names.take(pa.array(best)), pa.array(share), pa.ListArray.from_arrays(pa.array(at), spans)],
                    [key, "lang_pred", "score", "spans"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, spans array<struct<lang: string, n_words: bigint>>")


def held_out(key: Column) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = read_source(spark, source_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    found = label_spans(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
