from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tideline.llm.sampling import SHARPNESS, Vocabulary, decode_ids, sample_segmentations
from tideline.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def segmentations(text, weights):
    if not text:
        return {(): 0.0}
    return {(p, *rest): w + v for p, w in weights.items() if text.startswith(p) for rest, v in segmentations(text[len(p) :], weights).items()}


def test_samples_follow_the_weights(spark, model):
    s = sentencepiece.SentencePieceProcessor(model_file=model)
    weights = {s.id_to_piece(i): -SHARPNESS * np.log(i + 10) for i in range(259, s.get_piece_size()) if s.id_to_piece(i) in "▁the▁cat"}
    every = segmentations("▁the▁cat", weights)
    total = np.logaddexp.reduce(list(every.values()))
    docs = spark.range(6000).selectExpr("id as doc_id", "'the cat' as text", "1 as sample").repartition(3)
    got = sample_segmentations(docs, model, 3).collect()
    named = {}
    for r in got:
        pieces = tuple(s.id_to_piece(i) for i in r.ids)
        assert abs(r.log_prob - (every[pieces] - total)) < 1e-6 and 0 < r.inclusion <= 1
        named.setdefault(r.doc_id, {})[r.sample] = pieces
    assert all(len(set(x.values())) == 3 for x in named.values())
    first, second = Counter(x[0] for x in named.values()), Counter(x[1] for x in named.values())
    chance = {p: np.exp(v - total) for p, v in every.items()}
    for p, c in chance.items():  # second: drawn from what the first left
        after = sum(d * c / (1 - d) for q, d in chance.items() if q != p)
        assert abs(first[p] / 6000 - c) < 0.03 and abs(second[p] / 6000 - after) < 0.03
    # Inclusion scores weigh the samples without bias: they count every segmentation once.
    estimate = sum(np.exp(r.log_prob) / r.inclusion for r in got) / 6000
    assert abs(estimate - 1) < 0.05


def test_texts_come_back_and_odd_rows(spark, model):
    s = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ["", None, "x", "two  blanks ", " \n\tlines\nand 漢字 👍🏽 é́", "a" * 3000, "the quick brown fox " * 300, "▁ mark"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no key")], "doc_id long, text string")
    got = sample_segmentations(docs, model, 4).collect()
    for k, text in enumerate(texts):
        own = [r for r in got if r.doc_id == k]
        assert own and len({tuple(r.ids) for r in own}) == len(own)
        for r in own:
            data = b"".join(bytes([int(s.id_to_piece(i)[3:5], 16)]) if s.is_byte(i) else s.id_to_piece(i).encode() for i in r.ids)
            assert data.decode() == ("▁" + text.replace(" ", "▁") if text else "")
    again = sample_segmentations(docs.repartition(3), model, 4).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert sample_segmentations(docs.limit(0), model).count() == 0


def test_ids_decode_to_the_text(spark, model):
    texts = ["", "x", "two  blanks ", " \n\tlines\nand 漢字 👍🏽 é́", "a" * 3000, "the quick brown fox " * 300]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = decode_ids(sample_segmentations(docs, model, 3), model).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and all(r.text == texts[r.doc_id] for r in rows)
    assert [r.text for r in decode_ids(spark.createDataFrame([(None,), ([],)], "ids array<int>"), model).collect()] == [None, ""]


def test_every_piece_is_found(model):
    s, vocabulary = sentencepiece.SentencePieceProcessor(model_file=model), Vocabulary(model)
    assert vocabulary.alike > 1  # some pieces share the first bits of their hashes
    ids = [i for i in range(s.get_piece_size()) if not (s.is_byte(i) or s.is_control(i) or s.is_unknown(i) or s.is_unused(i))]
    pieces = [s.id_to_piece(i).encode() for i in ids]
    ends = np.cumsum([len(p) for p in pieces])
    starts = ends - [len(p) for p in pieces]
    a, b, found = vocabulary.edges(np.frombuffer(b"".join(pieces), np.uint8), np.repeat(ends, ends - starts))
    assert set(zip(starts.tolist(), ends.tolist(), ids)) <= set(zip(a.tolist(), b.tolist(), found.tolist()))
