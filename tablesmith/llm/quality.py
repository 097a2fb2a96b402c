"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule; a policy is a named, versioned set of rules, so trying another policy or asking what
a single rule costs reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import column, covered, let, plain_words, shingle_hashes
from tablesmith.sources import read_table

SHINGLE = 5

#: Rule name -> whether a document fails it, given its measurements. A rule's bit is its place
#: here, so new rules go to the end and stored ledgers stay readable.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 5 * m["n_symbols"] > m["n_words"],
    "duplicate_lines": lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
}

#: Policy version -> the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}


def rule_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the same text."""
    def spans_of_repeats(ordered: Column) -> Column:
        repeats = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"])
                           | (w["h"] == F.get(ordered, i + 1)["h"]))
        return F.transform(repeats, lambda w: F.struct(
            w["at"].alias("start"), (w["at"] + SHINGLE).alias("end")))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            covered(let(F.sort_array(placed), spans_of_repeats)))

    return let(shingle_hashes(words, SHINGLE), count)


def measurements(text: Column) -> Column:
    """All measurements of a text as one struct; a null text measures like an empty one.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` counts words in repeated five-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    of_words = let(plain_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = let(with_words, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))

    def count(characters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")

    return let(of_words, lambda w: let(of_lines, lambda x: F.struct(
        w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
        w["n_repeat_words"].alias("n_repeat_words"),
        x["n_lines"].alias("n_lines"), x["n_dup_lines"].alias("n_dup_lines"),
        count(r"[#*$%&|<>]+").alias("n_symbols"), count(r"\p{Lu}+").alias("n_capitals"))))


def failure_bits(measured: Column) -> Column:
    """One bit per rule that the measurements fail."""
    bits = [F.when(fails(measured), 1 << i).otherwise(0) for i, fails in enumerate(RULES.values())]
    return reduce(Column.bitwiseOR, bits).cast("long")


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, the measurements and ``failures``, a bit per failed rule.

    Repeated rows and null ids keep their rows. Other columns of ``docs`` are not read.
    """
    entry = let(measurements(column(text_col)), lambda m: F.struct(
        m.alias("m"), failure_bits(m).alias("failures")))
    return docs.select(column(id_col), entry.alias("entry")).select(
        column(id_col), "entry.m.*", "entry.failures")


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept by ``policy``."""
    return failures.bitwiseAND(F.lit(rule_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` costs: documents that fail it, and those only it rejects.

    Documents are first counted per failure mask, so the comparison reads one row per mask.
    """
    mask = rule_mask(policy)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("hit")).agg(
        F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, rule in enumerate(RULES) if rule in POLICIES[policy]])
    each = masks.select("hit", "n", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("hit") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"))


def keep_good(docs: DataFrame, policy: str = "web-1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, with all their columns unchanged."""
    return docs.where(passes(let(measurements(column(text_col)), failure_bits), policy))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of all documents, with the verdicts of the base and the web policy."""
    ledger = quality_ledger(read_table(spark, root, "documents"))
    return ledger.withColumns({
        "base_failed": ~passes(F.col("failures"), "base-1"),
        "kept": passes(F.col("failures"), "web-1"),
    })
