import itertools
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tideline.llm import packing
from tideline.llm.tokens import tokenizer_file


def test_best_cuts_match_trying_all():
    rng = random.Random(5)
    for _ in range(60):
        places = sorted(rng.sample(range(1, 30), 9))
        places = [p for p in places] + [max(places) + 1]
        if max(b - a for a, b in zip([0, *places], places)) > 8:
            continue
        costs = [rng.randrange(5) for _ in places]
        cost = dict(zip(places, costs))

        def total(cuts):
            gaps = [b - a for a, b in zip([0, *cuts], cuts)]
            return sum(8 - g + cost[c] for g, c in zip(gaps, cuts)) if max(gaps) <= 8 else 10**9

        inner = places[:-1]
        tries = [total([*c, places[-1]]) for n in range(len(inner) + 1) for c in itertools.combinations(inner, n)]
        assert total(packing.best_cuts(np.array(places), np.array(costs), 8)) == min(tries)


def test_every_id_lies_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "STREAM_IDS", 500)
    rng = random.Random(1)
    texts = [None, "", "One. Two!\nThree", "x " * 3000, *(" ".join(rng.choices(["a", "bee.", "sea", "Dee!\n"], k=rng.randrange(200))) for _ in range(90))]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "no key", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long").repartition(3)
    path = tokenizer_file("byte_bpe_50k.json")
    got = packing.pack(docs, path, length=64).toPandas()
    t = Tokenizer.from_file(path)
    want = {}
    for i, text, _ in rows:
        want.setdefault(i, []).append([*t.encode(text or "", add_special_tokens=False).ids, 1])
    assert got.length.sum() == sum(len(x) for v in want.values() for x in v)
    for key, ids in want.items():
        if len(ids) > 1 or key is None:
            continue
        at = 0
        for p in got[got.doc_id == key].sort_values("start").itertuples():
            piece = np.array(ids[0][at : at + p.length], "<u4")
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(piece.tobytes()), len(ids[0]))
            at += p.length
        assert at == len(ids[0])
    padding = 0
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert (s.offset.to_numpy() == np.cumsum([0, *s.length[:-1]])).all()
        n = int(s.length.sum())
        assert n <= 64
        padding += 0 if n & (n - 1) == 0 else 64 - n
    assert padding < 0.1 * got.length.sum()
    assert packing.pack(docs.limit(0), path).count() == 0
