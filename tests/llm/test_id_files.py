import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tideline.llm import id_files
from tideline.llm.tokens import tokenizer_file


def test_index_is_minimal_perfect_and_knows_strangers():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 50_000))
    index = id_files.KeyIndex.build(keys, np.arange(len(keys)))
    assert sorted(index._slot(keys)) == list(range(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all()
    assert (index.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).mean() > 0.9999
    assert id_files.KeyIndex.build(keys[:0], keys[:0]).find(keys[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("shard_bytes", [60, 10**7])
def test_round_trip(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(id_files, "SHARD_BYTES", shard_bytes)
    texts = ["", None, "Hello World, hello.", "é\n\nx " * 50, *(f"number {i} of many" for i in range(40))]
    rows = [(i * 7 - 20, t, i) for i, t in enumerate(texts)]
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    id_files.write_ids(docs, path, 2, str(tmp_path / "a"))
    got = {r.doc_id: tuple(r[1:]) for r in id_files.read_ids(spark, str(tmp_path / "a")).collect()}
    t, at, want = Tokenizer.from_file(path), 0, {}
    for i, text, _ in sorted(rows):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert got == want


def test_repeated_and_missing_keys(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (1, "d"), (1, "e f"), (0, None)], "doc_id long, text string")
    id_files.write_ids(docs, tokenizer_file("word_bpe_49k.json"), 2, str(tmp_path / "a"))
    got = id_files.read_ids(spark, str(tmp_path / "a")).collect()
    assert sorted((str(r.doc_id), r.n_tokens) for r in got) == [("0", 1), ("1", 2), ("1", 3), ("None", 2), ("None", 3)]
    id_files.write_ids(docs.limit(0), tokenizer_file("word_bpe_49k.json"), 2, str(tmp_path / "b"))
    assert id_files.read_ids(spark, str(tmp_path / "b")).count() == 0
