from tideline.llm.line_dedup import drop_repeated_lines
from tideline.llm.quality import rule_ledger
from tideline.llm.suffix_dedup import cut_repeats


def test_columns_with_names_that_operators_use(spark):
    names = ["_key", "_t", "_gone", "_words", "_lines", "_text", "_spans", "_t1", "_t2"]
    line = "one two three four five six seven eight"
    rows = [(k, *names, f"{line}\n{'long passage ' * 40}{k}") for k in range(2)]
    docs = spark.createDataFrame(rows, ["doc_id", *names, "text"])
    plain = docs.select("doc_id", "text")
    for operator, result in ((drop_repeated_lines, ["text", "n_removed"]), (rule_ledger, ["failed_rules", "n_words"]), (cut_repeats, ["kept", "n_spans"])):
        found = operator(docs)
        assert found.select(*names).distinct().collect() == [tuple(names)]
        assert sorted(found.select("doc_id", *result).collect()) == sorted(operator(plain).select("doc_id", *result).collect())
    renamed = cut_repeats(docs.withColumn("_text", docs.text).drop("text"), text="_text")
    assert sorted(r.n_removed for r in renamed.collect()) == sorted(r.n_removed for r in cut_repeats(plain).collect())
