"""URL filters: listed rules first, and a classifier of hashed character n-grams for all other URLs.

The classifier is a logistic regression over the n-grams of host and path, fitted on a small table of
labelled URLs. Where no such table exists, ``label_by_words`` makes one from the URLs themselves:
hosts that name a trade known for junk pages are examples to block, others to allow. The model then
also knows spellings that the word list lacks.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import column
from tablesmith.sources import read_table

ALLOW, BLOCK = "allow", "block"
#: Verdicts for hosts (with their subdomains) and the paths that begin like the rule's.
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
#: Words of a host that name advertising, gambling, adult pages or pills.
JUNK_WORDS = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "bingo", "casino", "escort", "jackpot", "lottery", "pharma",
    "pills", "poker", "porn", "replica", "sex", "slots", "spam", "tracker", "viagra", "xxx",
)
#: Lengths of the n-grams, and the columns that they are hashed to.
GRAMS, FEATURES = (3, 4, 5), 1 << 15
#: URLs of each label that the classifier is fitted on at most.
MOST_LABELLED = 5000


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A to Z lower-cased; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, or null. A rule is a host, then a path from its first slash on; of
    equally long ones the first in the list decides."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))

    longest_first = sorted((rule for rule, _ in rules), key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def grams(host: Column, path: Column) -> Column:
    """The distinct character n-grams of host and path, told apart by their first character."""
    def of(text: Column, mark: str, size: int) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))

    return F.array_distinct(F.concat(*[of(text, mark, size) for text, mark in ((host, "h"), (path, "p")) for size in GRAMS]))


def label_by_words(urls: DataFrame, url_col: str = "url", words: Sequence[str] = JUNK_WORDS, most: int = MOST_LABELLED) -> DataFrame:
    """A small labelled table ``url, label`` from the URLs whose host has one of ``words`` between dots or
    hyphens (``block``) and from others (``allow``).

    At most ``most`` URLs of each label, chosen by a hash, so the same URLs give the same table. Those
    without a host are left out.
    """
    parts = F.split(host(F.col("url")), r"[.\-]")
    named = F.arrays_overlap(parts, F.array(*map(F.lit, words)))
    known = urls.select(column(url_col).alias("url")).where(host(F.col("url")) != "").select(
        "url", F.when(named, BLOCK).otherwise(ALLOW).alias("label")).distinct()
    order = [F.xxhash64("url"), F.col("url")]
    return known.where(F.col("label") == BLOCK).orderBy(*order).limit(most).union(
        known.where(F.col("label") == ALLOW).orderBy(*order).limit(most))


def _features(urls: DataFrame, host_col: str, path_col: str) -> DataFrame:
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashed.transform(urls.withColumn("_grams", grams(column(host_col), column(path_col)))).drop("_grams")


def fit(labelled: DataFrame) -> LogisticRegressionModel | None:
    """A classifier from a small table ``url, label``, both labels counting alike however many rows they
    have; ``None`` unless both occur. Rows without a host are left out."""
    known = labelled.select(host(F.col("url")).alias("_host"), path(F.col("url")).alias("_path"), "label").where("_host != ''")
    known = known.where(F.col("label").isin(ALLOW, BLOCK)).coalesce(1).persist()  # small: one task a pass
    try:
        counts = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
        if len(counts) < 2:
            return None
        weight = F.when(F.col("label") == BLOCK, 0.5 / counts[BLOCK]).otherwise(0.5 / counts[ALLOW])
        rows = _features(known, "_host", "_path").select(
            "_features", (F.col("label") == BLOCK).cast("double").alias("_block"), (weight * sum(counts.values())).alias("_weight"))
        return LogisticRegression(
            featuresCol="_features", labelCol="_block", weightCol="_weight", regParam=0.001, standardization=False, maxIter=50).fit(rows)
    finally:
        known.unpersist()


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: ``id_col, host, path, rule, verdict`` and ``score``, the classifier's
    probability that the URL is one to block.

    The longest fitting rule decides; else the classifier, at a probability of one half. URLs without a
    host, null ones included, are allowed and have no score. If the labelled table lacks one of the
    labels there is no classifier: URLs without a rule are then allowed.
    """
    model = fit(labelled)
    split = pages.select(column(id_col), host(column(url_col)).alias("host"), path(column(url_col)).alias("path"))
    if model is None:
        scored = split.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = model.setProbabilityCol("_p").setPredictionCol("").setRawPredictionCol("").transform(_features(split, "host", "path"))
        scored = scored.withColumn("score", F.when(F.col("host") != "", vector_to_array("_p")[1]))
    rule = rule_of(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == name, F.lit(verdict)) for name, verdict in rules], F.lit(None).cast("string"))
    by_score = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("rule", rule).select(column(id_col), "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """For every page, whether its URL is to be blocked, and the rule that says so."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, label_by_words(pages))
