"""Licence notices in documents, found by an exact set-similarity join.

A template matches where a run of as many words as it has holds at least ``CONTAINMENT`` of its
distinct words. Template words are ordered by how rare they are in the corpus; a run that misses at
most k of them must hold one of the k + 1 rarest (the prefix), so only those words are joined.
Bounds on length and place discard most candidates before words are compared. Phrases are
templates whose words must all be there, in order and without gaps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import ascii_lower, letter_words, word_counts, words_near
from tablesmith.sources import read_table

CONTAINMENT = 0.9

#: Phrases whose places are counted, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Usual licence notices (opening or best known sentence), with their labels.
NOTICES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license v. 2.0": "mpl-2.0",
    "licensed under cc by-nc 4.0": "cc-by-nc",
    "licensed under cc by-sa 4.0": "cc-by-sa",
    "licensed under cc by-nd 4.0": "cc-by-nd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template: its words, its distinct words, and how many of them must be met."""
    text = "array<struct<text:string,label:string,phrase:boolean>>"
    rows = [(k, v, True) for k, v in phrases.items()] + [(k, v, False) for k, v in notices.items()]
    each = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(text)
    words = F.transform(letter_words(F.col("text")), ascii_lower)
    return spark.range(1).select(F.inline(each)).select("label", "phrase", words.alias("words")).select(
        "*", F.array_distinct("words").alias("tokens")).withColumn(
        "need", F.when(F.col("phrase"), F.size("tokens")).otherwise(
            F.ceil(F.size("tokens") * F.lit(CONTAINMENT))).cast("int"))


def _prefixes(templates: DataFrame, counts: DataFrame) -> DataFrame:
    """A row per template and word of its prefix, rarest words first."""
    each = templates.select("*", F.explode("tokens").alias("word")).join(F.broadcast(counts), "word", "left")
    ordered = each.groupBy("label", "phrase", "words", "tokens", "need").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("_o"))
    prefix = F.slice("_o", 1, F.size("tokens") - F.col("need") + 1)
    return ordered.select("label", "phrase", "words", "tokens", "need", F.explode(prefix).alias("_p")).select(
        "label", "phrase", "words", "tokens", "need", F.col("_p.word").alias("rare"))


def _runs(pair: dict[str, Column]) -> Column:
    """Every run of the template's length that holds place ``at`` of ``near`` and has enough of its words.

    ``missed`` and ``moved`` count the words that the run lacks and the places where it differs.
    """
    near, words, tokens, length = pair["near"], pair["words"], pair["tokens"], F.size(pair["words"])
    starts = F.sequence(F.greatest(pair["at"] - length + 2, F.lit(1)), pair["at"] + 1)

    def run(start: Column) -> Column:
        part = F.slice(near, start, length)
        met = F.size(F.array_intersect(part, tokens))
        return F.when(met >= pair["need"], F.struct(
            (F.size(tokens) - met).alias("missed"),
            F.size(F.filter(F.zip_with(part, words, lambda a, b: a.eqNullSafe(b)), lambda same: ~same)).alias("moved"),
            (pair["first"] + start - 1).cast("long").alias("start"), (pair["first"] + start - 1 + F.size(part)).cast("long").alias("end"),
            F.xxhash64(words).alias("template"), pair["label"].alias("label"), (met / F.size(tokens)).alias("score")))

    return F.array_compact(F.transform(starts, run))


def _blocks(runs: Column) -> Column:
    """The best runs of each template that don't overlap, as ``start, end, label, score``."""
    def add(kept: Column, run: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["template"] == run["template"]) & (k["start"] < run["end"]) & (run["start"] < k["end"]))
        return F.when(taken, kept).otherwise(F.array_append(kept, run))

    best = F.aggregate(F.array_sort(runs), F.slice(runs, 1, 0), add)
    return F.array_sort(F.array_distinct(F.transform(best, lambda r: F.struct(
        r["start"].alias("start"), r["end"].alias("end"), r["label"].alias("label"), r["score"].alias("score")))))


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``places`` (start word and label of every
    phrase), ``notices`` (start word, end, label and score of every block of text that matches a notice;
    the score is the share of the notice's words found), ``labels`` (all labels found, sorted) and ``score`` (the highest of a notice, 1 with a
    phrase, 0 without a match).

    Null texts have no words; repeated rows and null ids keep their rows.
    """
    spark = docs.sparkSession
    templates = _templates(spark, phrases, notices)
    vocabulary = templates.select(F.explode("tokens").alias("word"))
    prefixes = _prefixes(templates, word_counts(docs, text_col, vocabulary)).checkpoint()
    longest = templates.agg(F.max(F.size("words"))).first()[0]
    rare = [row.rare for row in prefixes.select("rare").distinct().collect()]
    near = words_near(docs, id_col, text_col, rare, longest).withColumn(
        "near", F.transform("near", ascii_lower))
    at = F.col("pos") - F.col("first")
    pairs = near.join(F.broadcast(prefixes), F.col("word") == F.col("rare"), "left").withColumn(
        "start", F.when(F.col("phrase"), F.col("pos") - F.array_position("words", F.col("rare")).cast("int") + 1))
    exact = F.when(F.col("start") >= F.col("first"), F.slice(
        "near", F.col("start") - F.col("first") + 1, F.size("words")) == F.col("words"))
    pair = {name: F.col(name) for name in ("near", "first", "words", "tokens", "need", "label")} | {"at": at}
    found = pairs.withColumn("runs", F.when(~F.col("phrase") & (F.size("near") >= F.col("need")), _runs(pair)))
    per_doc = found.groupBy("_id", "_digest").agg(
        F.count(F.when(F.col("word").isNull(), 1)).cast("int").alias("_copies"),
        F.max(F.when(F.col("word").isNull(), F.col("pos"))).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("phrase") & exact, F.struct(
            F.col("start").cast("long").alias("start"), "label"))).alias("places"),
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("_runs")).withColumn("notices", _blocks(F.col("_runs")))
    labels = F.array_union(F.col("places")["label"], F.col("notices")["label"])
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)))
    return per_doc.select(
        F.col("_id").alias(id_col), "n_words", F.sort_array("places").alias("places"), "notices",
        F.sort_array(labels).alias("labels"), score.alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """For every document, where licence phrases and notices stand and which licences they name."""
    found = find_licenses(read_table(spark, root, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    labels = F.sort_array(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
        F.array_join(F.transform("notices", lambda b: F.concat_ws(":", b["label"], b["start"], b["end"], F.round(b["score"], 3))), ",").alias("notices"))
