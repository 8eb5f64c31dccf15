"""Quality rules over whole texts, kept as a ledger of failure bits.

``rule_ledger`` measures every text once and stores its measurements together
with one bit per rule that the text fails.  A policy is a version name and the
set of rules it enforces, so a policy can change, or two can be compared,
without reading a text again: ``apply_policy`` tests the bits against the
policy's mask, and ``ablation`` counts what each rule of a policy rejects alone.
Everything is a Spark column expression.

A null or empty text has no words and fails ``too_short``.  Repeated rows are
measured each on its own; other columns of the input stay as they are, except
that measurement columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.columns import own_columns
from tideline.sources.tables import read_source

_GAP = r"[\x20\x09-\x0D]+"
_INK = r"[^\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for all its uses."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words inside any three-word window that occurs more than once."""
    windows = _let(
        words,
        lambda w: F.when(
            F.size(w) > 3,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - 3),
                lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = _let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        spots = F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.size(F.array_distinct(F.flatten(spots)))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _measurements(text: str) -> list[dict[str, Column]]:
    """Measurement columns in steps; each step uses the columns of earlier ones."""
    full = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.col("_words"), F.col("_lines")
    return [
        {
            "_words": F.array_remove(F.split(full, _GAP), ""),
            "_lines": F.filter(F.split(full, "\n"), lambda x: x.rlike(_INK)),
        },
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(full, r"[^#*$%&|<>]+", "")).cast("bigint"),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
            "n_distinct_words": F.size(F.array_distinct(words)).cast("bigint"),
            "n_repeat_words": _repeated_words(words).cast("bigint"),
            "n_shouted": F.length(F.regexp_replace(full, r"[^!]+", "")).cast("bigint"),
        },
    ]


# Each rule and the texts that fail it.  A rule's bit is its place in this
# mapping: add new rules at the end, so that stored ledgers keep their meaning.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 50,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 4 * F.col("n_lines"),
    "word_length": lambda: (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),
    "few_distinct_words": lambda: 100 * F.col("n_distinct_words") < 12 * F.least("n_words", F.lit(1000)),
    "shouting": lambda: 4 * F.col("n_shouted") > F.col("n_words"),
}

# Policies by version: the rules whose failure rejects a text.
BASE = ("too_short", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE, "v1": tuple(RULES)}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


@own_columns("_words", "_lines")
def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each text and ``failed_rules``, one bit per rule."""
    out = docs
    for step in _measurements(text):
        out = out.withColumns(step)
    bits = [F.when(fails(), F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(RULES.values())]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return out.withColumn("failed_rules", total.cast("bigint")).drop("_words", "_lines")


def passes(policy: str) -> Column:
    """True where a ledger row fails no rule of ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Keep the rows of a ledger that fail no rule of ``policy``."""
    return ledger.filter(passes(policy))


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it rejects.

    Rows are first counted by their failure bits, of which there are at most
    2 to the number of rules, so the rules work on a few rows.
    """
    order = list(RULES)
    bits = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)))
    counts = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).alias("bit")) for r in POLICIES[policy]]))
    each = counts.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict for every document."""
    ledger = rule_ledger(read_source(spark, source_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_rules",
    )
