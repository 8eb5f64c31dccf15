import re
from collections import Counter

from pyspark.sql import functions as F

from tideline.llm import quality

GAP = "\x20\x09-\x0d"
# Made-up texts: empty, odd white space, symbols, repeated lines and windows.
TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "a b c d a b c d\na b c d", "x\ny\nx\n\nx \n \nx",
    "é è ê #tag 5% <b> |", "w " * 200, "\x85 \x1c\x0b.\n", " ".join(f"word{i}" for i in range(300)),
    " ".join(f"w{i % 90}" for i in range(20000)),
]


def measure(text):
    text = text or ""
    words = re.findall(f"[^{GAP}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{GAP}]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    count, spots = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            spots |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(spots)


def test_measurements_match_plain_python(spark):
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")
    got = quality.rule_ledger(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [measure(t) for _, t, _, _ in rows]
    assert all(r.lang == "kept" for r in got)


def test_policies_and_ablation(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    ledger = quality.rule_ledger(docs).cache()
    base = {r.doc_id for r in quality.apply_policy(ledger, "base").collect()}
    assert base == {12}
    alone = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(ledger, "base").collect()}
    short = ledger.filter("n_words < 50").count()
    repeats = ledger.filter("100 * n_repeat_words > 50 * n_words").count()
    both = ledger.filter("n_words < 50 and 100 * n_repeat_words > 50 * n_words").count()
    assert alone == {"too_short": (short, short - both), "repeated_windows": (repeats, repeats - both)}
    assert quality.rule_ledger(docs.filter(F.lit(False))).count() == 0
