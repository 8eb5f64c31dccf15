import random
from collections import Counter

import pytest

from tideline.llm import suffix_dedup


def plain(texts, length):
    datas = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("runs_per_hash,array_bytes", [(10_000, 500), (1, 10**6), (10_000, 10**6)])
def test_same_cuts_as_comparing_all(spark, monkeypatch, runs_per_hash, array_bytes):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_HASH", runs_per_hash)
    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", array_bytes)
    monkeypatch.setattr(suffix_dedup, "SLICE", 3000)
    rng = random.Random(runs_per_hash)

    def fresh(n):
        return "".join(rng.choices("abcdeé \n", k=n))

    common = [fresh(rng.choice([30, 39, 41, 60, 200])) for _ in range(8)]
    texts = [None, "", "short", "é" * 100, "ab" * 90, "be " * 50, "x" * 41, "x" * 40]
    for _ in range(70):
        texts.append("".join(rng.choice(common) if rng.random() < 0.4 else fresh(rng.randrange(60)) for _ in range(rng.randrange(8))))
    texts += texts[10:14] + [t[: len(t) // 2] + "!" + t[len(t) // 2 :] for t in texts[20:40]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = suffix_dedup.cut_repeats(docs, length=40, gram=12).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain(texts, 40)


def test_no_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "x" * 500), (None, None), (1, "y" * 399)], "doc_id long, text string")
    got = suffix_dedup.cut_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (399, 0), (500, 500)]
    assert suffix_dedup.cut_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("slice_bytes", [300, 10**6])
def test_passages_by_number_of_words(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(suffix_dedup, "SLICE", slice_bytes)
    rng = random.Random(5)
    common = [[f"c{i}é{k}" for k in range(n)] for i, n in enumerate([4, 6, 7, 8, 15, 40])]
    texts = [None, "", "a " * 30, "b " * 7, "b " * 6]
    for i in range(80):
        parts = [rng.choice(common) if rng.random() < 0.4 else [f"own{i}x{k}" for k in range(rng.randrange(9))] for _ in range(rng.randrange(7))]
        texts.append(rng.choice([" ", "\n ", "  "]).join(w for p in parts for w in p))
    texts += texts[10:12]
    found = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i : i + 7]) for w in found for i in range(len(w) - 6))
    kept = [[x for k, x in enumerate(w) if not any(count[tuple(w[i : i + 7])] > 1 for i in range(max(k - 6, 0), min(k, len(w) - 7) + 1))] for w in found]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = suffix_dedup.cut_repeats(docs, n_words=7).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode().split() for r in got] == kept
