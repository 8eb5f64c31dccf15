import random

import numpy as np

from tideline.llm import spelling
from tideline.llm.spelling import near_pairs, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced character, by trying all of them."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts):
    out = {}
    for w, n in counts.items():
        others = sorted((-m, x) for x, m in counts.items() if near(w, x))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        out[w] = [form, None, n, len(others), counts[form] if form else None]
    for w, row in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        row[1] = root
    return {w: tuple(row) for w, row in out.items()}


def words_of(spark, texts, **more):
    docs = spark.createDataFrame([(t, None) for t in texts], "text string, word string").repartition(3)
    rows = spelling_variants(docs, **more).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_like_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_CELL_WORDS", 8)  # many cells, and cuts inside them
    monkeypatch.setattr(spelling, "_LEAF_WORDS", 4)
    rng = random.Random(8)
    words = {"".join(rng.choices("aabcé×", k=rng.randint(4, 7))) for _ in range(500)}
    counts = {w: rng.choice([2, 3, 7, 15, 40]) for w in words}
    texts = [" ".join([w] * n) for w, n in counts.items()]
    expected = brute_force({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert sum(r[3] for r in expected.values()) > 100 and any(r[0] not in (None, r[1]) for r in expected.values())
    assert words_of(spark, texts) == expected


def test_odd_texts(spark):
    long = "letters " * 50_000 + "x" * 100_000
    found = words_of(spark, [None, "", "Lettrs, LETTRS; lettrs", long, long, "ÀBCDE àbcde àbcde 5", "ß" * 6, "ß" * 6, "ß" * 6])
    assert found == {
        "lettrs": ("letters", "letters", 3, 1, 100_000), "letters": (None, "letters", 100_000, 1, None),
        "ßßßßßß": (None, "ßßßßßß", 3, 0, None),
    }
    assert words_of(spark, ["ab", None]) == {} and words_of(spark, []) == {}


def test_pairs_at_every_place():
    points = np.array(["abcde", "abcdx", "xbcde", "edcba"]).view(np.uint32).reshape(-1, 5)
    for queries, expected in ((["abcde"], {(0, 1), (0, 2)}), (["bcde", "abce"], {(0, 0), (0, 2), (1, 0)}), (["abcdee", "aabcdx"], {(0, 0), (1, 1)})):
        asked = np.array(queries).view(np.uint32).reshape(len(queries), -1)
        assert {(int(a), int(b)) for x, y in near_pairs(points, asked) for a, b in zip(x, y)} == expected
