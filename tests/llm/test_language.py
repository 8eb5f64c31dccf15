import itertools

import numpy as np

from tideline.llm import language
from tideline.sources.tables import read_source


def test_best_path_matches_trying_all():
    rng = np.random.default_rng(4)
    first = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(size=(12, 3)) * 3
    got = language.best_path(scores, first, 2.5)
    for a, b in zip(first, first[1:]):
        def value(path):
            return sum(scores[a + i, x] for i, x in enumerate(path)) - 2.5 * sum(x != y for x, y in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=b - a), key=value)
        assert abs(value(got[a:b]) - value(best)) < 1e-9


def test_spans_scripts_and_odd_texts(spark):
    en, de, ru = "the house and the garden of the king ", "das haus und der garten des königs ", "дом и сад короля стоят "
    docs = spark.createDataFrame([(en * 5, "en", 0), (de * 5, "de", 0), (ru * 5, "ru", 0), (None, "en", 0), (en, None, 0)], "text string, lang string, score int")
    model = language.train(docs)
    assert model.languages == ["de", "en", "ru"]
    texts = [en * 3 + de * 3 + ru * 2, "THE GARDEN!", "12 345 -", "", None, "сад", "漢字"]
    got = language.label_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2), model)
    got = {r.doc_id: r for r in got.collect()}
    assert [(s.lang, s.n_words) for s in got[0].spans] == [("en", 24), ("de", 21), ("ru", 10)]
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "und", "und", "und", "ru"]
    assert got[2].spans == [] and got[2].score == 0 and got[1].score == 1
    none = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.label_spans(docs.withColumn("doc_id", docs.score), none).collect()} == {"und"}


def test_held_out_accuracy(spark, sf):
    got = language.document_languages(spark, sf).join(read_source(spark, sf, "documents"), "doc_id")
    right, n = got.filter("held_out").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right > 0.97 * n
