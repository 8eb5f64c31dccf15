"""Sampling distinct segmentations of a text into vocabulary pieces.

All segmentations of a text form a lattice.  A piece's weight follows its rank
in the vocabulary by Zipf's law, and a segmentation's probability is the product
of its pieces' weights.  Adding Gumbel noise to every log-probability and taking
the k largest draws k segmentations without replacement.  They are found
without listing the others, best first: the largest value below a set of
segmentations depends only on the set's total weight, so a sampled path splits
the rest into the sets that leave it at each step, and the next sample comes
from the set with the largest value.

Pieces don't cross from one word into the next, so the lattice of a word is
built once for all its occurrences, and all texts of a slice are sampled
together.  Noise comes from a hash of the row's key, so a row gives the same
samples in any run.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tideline.llm.tokens import tokenizer_file
from tideline.llm.words import mix, prefix_sums, slices, stretch_hashes, utf8
from tideline.sources.tables import read_source

SAMPLES = 2
SHARPNESS = 2.0  # larger: likelier segmentations are drawn more often
SLICE = 1_500_000
_BLANK = "▁".encode()


class Vocabulary:
    """The pieces of a SentencePiece model, found by the hash of their bytes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, self.byte_id = {}, np.full(256, model.unk_id())
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.byte_id[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i).encode()] = i
        starts = {p[:n] for p in pieces for n in range(1, len(p) + 1)}
        joined = np.frombuffer(b"".join(starts), np.uint8)
        size = np.array([len(s) for s in starts])
        end = np.cumsum(size)
        value = stretch_hashes(prefix_sums(joined), end - size, end)
        order = np.argsort(value)
        self.hashes, self.ids = value[order], np.array([pieces.get(s, -1) for s in starts])[order]
        # By the first bits of a hash: whether any piece has them (most stretches end here), and which is the first.
        bits = self.hashes >> np.uint64(42)
        self.held, self.first = np.zeros(1 << 22, bool), np.zeros(1 << 22, np.int32)
        self.held[bits] = True
        self.first[bits[::-1]] = np.arange(len(bits))[::-1]
        self.alike = int(np.bincount(bits.astype(np.int64)).max())  # at most so many share them
        rank = np.arange(model.get_piece_size()) + 10.0
        self.weight = -SHARPNESS * np.log(rank)

    def edges(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(from, to, id) of the pieces in ``data``; ``end`` bounds those that start at a byte.

        A character that is no piece itself falls back to its bytes.
        """
        sums, at, out, size = prefix_sums(data), np.arange(len(data)), [], 0
        opens = data & 0xC0 != 0x80
        following = np.append(np.flatnonzero(opens), len(data))
        next_char = np.minimum(following[np.cumsum(opens)], end)
        at, known = at[opens], np.zeros(len(data), bool)
        while len(at):
            size += 1
            at = at[at + size <= end[at]]
            value = stretch_hashes(sums, at, at + size)
            held = self.held[value >> np.uint64(42)]
            at, value = at[held], value[held]
            k = self.first[value >> np.uint64(42)]
            fits = self.hashes[k] == value
            other = np.flatnonzero(~fits)
            for more in range(1, self.alike):
                after = np.minimum(k[other] + more, len(self.hashes) - 1)
                same = self.hashes[after] == value[other]
                k[other[same]], fits[other[same]] = after[same], True
                other = other[~same]
            at, ids = at[fits], self.ids[k[fits]]
            whole = ids >= 0
            out.append((at[whole], at[whole] + size, ids[whole]))
            known[at[whole][next_char[at[whole]] == at[whole] + size]] = True
        char = np.maximum(np.cumsum(opens) - 1, 0)
        rest = np.flatnonzero(~known[following[char]])
        out.append((rest, rest + 1, self.byte_id[data[rest]]))
        return tuple(np.concatenate(x) for x in zip(*out))


@cache
def _vocabulary(path: str) -> Vocabulary:
    """One vocabulary for all tasks of a process."""
    return Vocabulary(path)


class _Lattice:
    """Lattices of the distinct words of a slice, with the chances of each step."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        size = end - start
        self.first = np.cumsum(size + 1) - size - 1  # a node for each byte and one for the end
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        joined = data[np.repeat(start, size) + inside]
        node = np.repeat(self.first, size) + inside
        a, b, ids = vocabulary.edges(joined, np.repeat(np.cumsum(size), size))
        n = int((size + 1).sum())
        left = np.zeros(n, np.int64)  # bytes to the word's end
        left[node] = np.repeat(size, size) - inside
        source = node[a]
        order = np.argsort(source, kind="stable")  # by bytes left, then by node
        far = left[source[order]]
        order = order[np.argsort(far.astype(np.uint16) if size.max(initial=0) < 65536 else far, kind="stable")]
        source, self.ids = source[order], ids[order]
        target, weight = source + (b - a)[order], vocabulary.weight[ids[order]]
        total = np.where(left == 0, 0.0, -np.inf)
        new = np.flatnonzero(np.append(True, source[1:] != source[:-1])[: len(source)])
        steps = np.searchsorted(left[source[new]], np.arange(1, left.max(initial=0) + 2))
        for x, y in zip(steps, steps[1:]):
            if x < y:
                last = new[y] if y < len(new) else len(source)
                value = weight[new[x] : last] + total[target[new[x] : last]]
                total[source[new[x:y]]] = np.logaddexp.reduceat(value, new[x:y] - new[x])
        chance = weight + total[target] - total[source]
        share = np.exp(chance)
        order = np.argsort(source + (1 - share) * 0.999)  # likely steps first
        self.source, self.target, self.ids, self.log_chance = source[order], target[order], self.ids[order], chance[order]
        self.begin = np.append(0, np.cumsum(np.bincount(self.source, minlength=n)))
        self.sums = np.append(0, np.cumsum(share[order]))

    def step(self, node: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """A random edge out of each node."""
        a, b = self.begin[node], self.begin[node + 1]
        at = self.sums[a] + noise * (self.sums[b] - self.sums[a])
        edge, live = a.copy(), np.arange(len(a))
        while len(live):
            live = live[(edge[live] + 1 < b[live]) & (self.sums[edge[live] + 1] <= at[live])]
            edge[live] += 1
        return edge


def _mixed(counter: np.ndarray) -> np.ndarray:
    return mix(counter.astype(np.uint64) + np.uint64(1))


def _from_bits(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def _uniform(seed: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1), fixed by seed and counter."""
    return _from_bits(mix(seed + _mixed(counter)))


@cache
def _step_counters(sample: int, size: int) -> np.ndarray:
    """The mixed counters of a sample's first ``size`` steps, the same for all texts."""
    return _mixed(np.arange(size) + (1 << 60) + (sample << 40))


def _step_noise(key: np.ndarray, sample: int, n: int) -> np.ndarray:
    """A number in (0, 1) for each of the ``n`` steps of a text's sample."""
    size = 1 << 16
    counters = _step_counters(sample, size)[:n] if n <= size else _mixed(np.arange(n) + (1 << 60) + (sample << 40))
    return _from_bits(mix(key + counters))


def _walk(lattice: _Lattice, node: np.ndarray, seed: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Random paths from each node to the end of its word: edges in order, and
    the number of them for each node."""
    live, count, taken = np.flatnonzero(lattice.begin[node + 1] > lattice.begin[node]), np.zeros(len(node), np.int64), []
    while len(live):
        edge = lattice.step(node[live], _uniform(seed[live], (place[live] << 20) + count[live]))
        taken.append((live, edge))
        count[live] += 1
        node = node.copy() if len(taken) == 1 else node
        node[live] = lattice.target[edge]
        live = live[lattice.begin[node[live] + 1] > lattice.begin[node[live]]]
    begin, out = np.cumsum(count) - count, np.zeros(count.sum(), np.int64)
    for t, (live, edge) in enumerate(taken):
        out[begin[live] + t] = edge
    return out, count


def _sample_text(
    lattice: _Lattice, words: np.ndarray, seed: int, first: np.ndarray, count: np.ndarray, samples: int
) -> Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], list[dict]]:
    """Up to ``samples`` distinct paths of one text, best first.

    ``words`` are the text's words in the lattice, ``first`` a path through them
    and ``count`` its number of edges in each word.  For each further sample it
    asks for random paths from some nodes, which ``_in_step`` finds for many texts
    at once.
    """
    key = np.array([seed], np.uint64)
    # Regions: the sets that each path leaves, with the bans there.  The set with the least delay has the largest value.
    found, regions = [], []
    path, value, split, banned = first, float(-np.log(-np.log(_uniform(key, np.array([2**62]))[0]))), 0, []
    for k in range(samples + 1):
        if k:
            tops = [-np.logaddexp(-top, delay.min(initial=np.inf)) for top, delay, *_ in regions]
            value = float(max(tops))
            if value == -np.inf or k == samples:
                break
            _, delay, parent, counts, at, bans = regions[tops.index(max(tops))]
            split = int(delay.argmin())
            delay[split] = np.inf
            banned = [*(bans if split == at else []), int(parent[split])]
            word = int(np.searchsorted(np.cumsum(counts), split, "right"))
            node = lattice.source[parent[split]]
            options = np.arange(lattice.begin[node], lattice.begin[node + 1])
            options = options[~np.isin(options, banned)]
            chance = np.cumsum(np.exp(lattice.log_chance[options] - lattice.log_chance[options].max()))
            pick = options[min(np.searchsorted(chance, _uniform(key, np.array([(k << 56) - 1]))[0] * chance[-1]), len(options) - 1)]
            nodes = np.append(lattice.target[pick], lattice.first[words[word + 1 :]])
            rest, more = yield nodes, np.arange(len(nodes)) + (k << 34)
            path = np.concatenate([parent[:split], [pick], rest])
            before = split - int(counts[:word].sum())
            count = np.concatenate([counts[:word], [before + 1 + more[0]], more[1:]])
        chance = lattice.log_chance[path]
        found.append({"ids": lattice.ids[path], "log_prob": float(chance.sum()), "value": value})
        # Weight of the paths that leave this one at each step, from ``split`` on.
        gone = np.exp(chance)
        if banned:
            gone[split] += np.exp(lattice.log_chance[banned]).sum()
        other = np.where(gone < 1 - 1e-12, np.log1p(-np.minimum(gone, 1 - 1e-12)), -np.inf)
        mass = np.cumsum(chance) - chance + other
        # Gumbel values below the path's own: -logaddexp(-value, delay).
        with np.errstate(divide="ignore"):
            delay = np.log(-np.log(_step_noise(key, k, len(path)))) - mass
        delay[:split] = np.inf
        regions.append((value, delay, path, count, split, banned))
    for f in found:  # chance to be among the samples, given the first value that isn't
        f["inclusion"] = float(-np.expm1(-np.exp(min(f["log_prob"] - value, 50.0)))) if value > -np.inf else 1.0
    return found


def _in_step(lattice: _Lattice, texts: list[Generator], seeds: np.ndarray) -> list[list[dict]]:
    """Run the sampling of many texts side by side; their paths are walked together."""
    found: list[list[dict]] = [[] for _ in texts]
    answers = dict.fromkeys(range(len(texts)))
    while answers:
        asked = []
        for i, answer in answers.items():
            try:
                asked.append((i, *texts[i].send(answer)))
            except StopIteration as done:
                found[i] = done.value
        if not asked:
            break
        rows, nodes, places = zip(*asked)
        sizes = [len(n) for n in nodes]
        edges, counts = _walk(lattice, np.concatenate(nodes), np.repeat(seeds[list(rows)], sizes), np.concatenate(places))
        cuts = np.append(0, np.cumsum(sizes))
        at = np.append(0, np.cumsum(counts))[cuts]
        answers = {i: (edges[at[k] : at[k + 1]], counts[cuts[k] : cuts[k + 1]]) for k, i in enumerate(rows)}
    return found


def sample_segmentations(
    docs: DataFrame, model: str, samples: int = SAMPLES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw up to ``samples`` distinct segmentations of every whole text.

    One row per sample: the key, ``sample`` from 0, its piece ``ids``, their
    ``log_prob``, and ``inclusion``, the estimated chance to be drawn.  A text with
    fewer segmentations gives fewer rows, and one without characters (null,
    empty) one row without ids.  Rows with equal keys use the same noise.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                texts = part.column("text").to_pylist()
                marked = pa.array(["▁" + t.replace(" ", "▁") if t else "" for t in texts], pa.large_string())
                data, at = utf8(marked)
                blank = np.zeros(len(data) + 3, bool)
                blank[: len(data)] = data == _BLANK[0]
                blank[: len(data) - 2] &= (data[1:-1] == _BLANK[1]) & (data[2:] == _BLANK[2]) if len(data) > 2 else False
                opens = blank[:-3].copy()
                opens[3:] &= ~blank[: len(data) - 3]  # a run of blanks opens one word
                opens[at[:-1][at[:-1] < len(data)]] = True
                start = np.flatnonzero(opens)
                end = np.append(start[1:], len(data))
                value = stretch_hashes(prefix_sums(data), start, end)
                _, one, word = np.unique(value, return_index=True, return_inverse=True)
                lattice = _Lattice(vocabulary, data, start[one], end[one])
                first = np.searchsorted(start, at)
                seed = mix(pc.fill_null(part.column("key"), 0).to_numpy().view(np.uint64))
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                path, count = _walk(lattice, lattice.first[word], seed[row], np.arange(len(word)) - first[row])
                steps = np.append(0, np.cumsum(count))[first]
                full = np.flatnonzero(np.diff(first))
                texts = [_sample_text(lattice, word[first[k] : first[k + 1]], int(seed[k]), path[steps[k] : steps[k + 1]],
                                      count[first[k] : first[k + 1]], samples) for k in full]
                found = dict(zip(full.tolist(), _in_step(lattice, texts, seed[full])))
                none = [{"ids": np.zeros(0, np.int64), "log_prob": 0.0, "inclusion": 1.0}]
                out = [(name, n, f["ids"], f["log_prob"], f["inclusion"])
                       for k, name in enumerate(part.column("key").to_pylist()) for n, f in enumerate(found.get(k, none))]
                for a in range(0, len(out), 2000):
                    keys, number, ids, log_prob, inclusion = zip(*out[a : a + 2000])
                    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys, pa.int64()), pa.array(number, pa.int32()), lists, pa.array(log_prob, pa.float64()), pa.array(inclusion, pa.float64()),
                    ], ["doc_id", "sample", "ids", "log_prob", "inclusion"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, sample int, ids array<int>, log_prob double, inclusion double")


def decode_ids(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``text``, the text that each row's piece ids spell.

    Null ids give null and no ids an empty text.  A "▁" of the original text comes
    back as a blank, as the vocabulary writes both alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        spelled = pa.array([
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else pieces.id_to_piece(i).encode()
            for i in range(pieces.get_piece_size())
        ], pa.large_binary())
        for batch in batches:
            lists = batch.column(ids)
            joined = spelled.take(lists.flatten())
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
            _, offsets, data = joined.buffers()
            at = np.frombuffer(offsets, np.int64)[ends] if len(joined) else np.zeros(len(ends), np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at), data or pa.py_buffer(b"")])
            yield batch.append_column("text", pc.if_else(lists.is_valid(), texts, None).cast(pa.binary()))

    schema = StructType([*rows.schema.fields, StructField("text", BinaryType())])
    text = F.replace(F.make_valid_utf8(F.col("text").cast("string")), F.lit("▁"), F.lit(" "))
    return rows.mapInArrow(run, schema).withColumn("text", F.substring(text, 2, 1 << 30))


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_segmentations(read_source(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
