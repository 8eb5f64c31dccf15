import re

import numpy as np
import pyarrow as pa

from tideline.llm.words import shingles, words

TEXTS = ["The cat  sat", None, "", " \t\n", "the\x0bCAT\x85 sat é", "x", "a b", "a b c a b c", "cat"]


def test_words_match_a_regular_expression():
    array = pa.array(["skipped", *TEXTS])[1:]
    found = words(array, fold_case=True)
    data = "".join(t or "" for t in TEXTS).encode()
    got = [[] for _ in TEXTS]
    for r, s, e in zip(found.row, found.start, found.end):
        got[r].append(data[s:e].decode())
    want = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in TEXTS]
    assert got == want
    by_hash = {}
    for h, w in zip(found.hash, (w.lower() for x in want for w in x)):
        assert by_hash.setdefault(int(h), w) == w
    assert len(by_hash) == len(set(by_hash.values()))


def test_shingles_are_distinct_windows():
    found = words(pa.array(TEXTS), fold_case=True)
    row, value, first = shingles(found, 3)
    assert (found.row[first] == row).all()
    assert np.bincount(row, minlength=len(TEXTS)).tolist() == [1, 0, 0, 0, 2, 1, 1, 3, 1]
    assert len(set(value.tolist())) == 9
