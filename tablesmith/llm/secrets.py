"""Secrets in versioned texts, kept in an incremental ledger.

Every historical version of every path is addressed by the digest of its content (a blob). The
ledger remembers which rule versions have scanned which blob, so a run only reads the texts of
blobs that some rule has not seen yet, each once, however many paths hold it. Findings are joined
back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.words import column
from tablesmith.session import run_dir
from tablesmith.sources import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least length of one of its groups; shorter matches are dropped.

    Matches are taken from left to right without overlap, before the length is looked at. A changed
    pattern needs a new version; blobs are then scanned again for this rule only.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: The base rules come first; findings at the same place are listed in this order.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE = ("assign", "access", "hex")

_FINDINGS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,rule:string>>"


def blob_of(text: Column) -> Column:
    """The content address of a text; a null text is the empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows ``blob, start, end, kind...`` of every match that is long enough, in code points.

    A match's place follows from the lengths of the pieces between and of the matches before it.
    """
    def pieces(rank: int, rule: Rule) -> Column:
        pattern, text = F.lit(rule.pattern), F.col("text")
        due = F.array_contains("due", rule.key) & text.rlike(rule.pattern)
        return F.when(due, F.struct(
            F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"),
            F.lit(rule.least).alias("least"),
            F.arrays_zip(
                F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part")).alias("parts")))

    by_rule = texts.select("blob", F.explode(F.array_compact(F.array(
        *[pieces(i, rule) for i, rule in enumerate(rules)]))).alias("r")).select("blob", "r.*")
    each = by_rule.select("blob", "rank", "kind", "rule", "least", F.posexplode("parts").alias("at", "p"))
    so_far = Window.partitionBy("blob", "rank").orderBy("at")
    end = F.sum(F.length("p.gap") + F.length("p.match")).over(so_far)
    return each.withColumn("end", end).where(F.length("p.part") >= F.col("least")).select(
        "blob", (F.col("end") - F.length("p.match")).alias("start"), "rank", "end", "kind", "rule")


def scan_new(
    versions: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """New ledger rows ``blob, rules, findings`` for the (blob, rule version) pairs not in ``ledger``.

    Texts are fetched for one path of each blob that is due, so copies are neither scanned nor
    moved twice.
    """
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    paths = versions.select(column(id_col).alias("id"), blob_of(column(text_col)).alias("blob"))
    due = paths.groupBy("blob").agg(F.min("id").alias("id"))
    if ledger is None:
        due = due.withColumn("due", keys)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        due = due.join(seen, "blob", "left").withColumn(
            "due", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))).where(F.size("due") > 0)
    due = due.select("blob", "id", "due")
    texts = versions.select(
        column(id_col).alias("_id"), F.coalesce(column(text_col), F.lit("")).alias("text"),
        blob_of(column(text_col)).alias("_blob"))
    texts = texts.join(due.hint("shuffle_hash"), (F.col("_blob") == F.col("blob")) & F.col("_id").eqNullSafe(F.col("id")))
    texts = texts.select("blob", "due", "text").dropDuplicates(["blob"])  # repeated rows share id and text
    found = _matches(texts, rules).groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end", "kind", "rule"))).alias("findings"))
    return due.join(found, "blob", "left").select(
        "blob", F.col("due").alias("rules"), F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))


def findings_by_path(
    versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``versions``: ``id_col``, ``blob`` and ``findings`` of the current rule
    versions, ordered by start and rule."""
    current = [rule.key for rule in rules]
    each = ledger.select("blob", F.filter("findings", lambda f: f["rule"].isin(current)).alias("findings"))
    each = each.where(F.size("findings") > 0).groupBy("blob").agg(
        F.sort_array(F.flatten(F.collect_list("findings"))).alias("findings"))
    paths = versions.select(column(id_col), blob_of(column(text_col)).alias("blob"))
    return paths.join(each, "blob", "left").select(
        column(id_col), "blob", F.coalesce("findings", F.array().cast(_FINDINGS)).alias("findings"))


def update_ledger(spark: SparkSession, versions: DataFrame, path: str, first: bool = False, **columns: str) -> DataFrame:
    """Scan what the ledger at ``path`` has not seen, append it, and return the whole ledger."""
    scan_new(versions, None if first else spark.read.parquet(path), **columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, root, "documents")
    ledger = update_ledger(spark, docs, run_dir(spark, "secret-ledger"), first=True)
    found = findings_by_path(docs, ledger)

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["kind"].isin(*BASE))
    return found.select("doc_id", *[count(kind) for kind in BASE],
                        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
