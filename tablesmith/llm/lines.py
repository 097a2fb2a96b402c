"""Recurring lines, found with a log-template tree and dropped from documents.

Lines are parsed at fixed depth: by their number of words, then by their leading words, words with
a digit counting as variable. Within a leaf, a word stays part of the template where enough
documents have it at its place; the other places are variable fields. Lines whose template recurs
across documents are boilerplate, and so are lines that recur word for word, digits included.
Copies and near copies of a document count once: each line belongs to the shortest document that has
it, and a document that owes two thirds of its words to one other document counts as that one.
Unlike a parser that meets lines one by one, the result does not depend on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.tables import discard, stored
from tablesmith.llm.words import column, let
from tablesmith.session import run_dir
from tablesmith.sources import read_table

#: Leading words that choose a leaf.
DEPTH = 3
#: Documents that must share a template, and a word of it.
MIN_DOCS = 10
#: Lines of more words are passages, which no two documents share by chance: two are enough.
LONG = 50
#: Least share of a template's places that are fixed words.
FIXED = 0.7
#: Least share of a document's words in lines of one other document that makes it a copy of that one.
COPIED = 2 / 3

VARIABLE = "<*>"
#: White space inside a line other than blanks, and words with a digit.
OTHER_SPACE = r"[\x09\x0B-\x0D]"
WITH_DIGIT = r"(?<![^\x20\x0A])[^\x20\x0A0-9]*+[0-9][^\x20\x0A]*+"
_DOC = ["_id", "_digest"]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per line with a word: its document and the length of that, place, number of words, leaf and
    masked words, and its own words as ``verbatim`` where some are masked."""
    def words(line: Column) -> Column:
        return F.array_remove(F.split(line, " "), "")

    text = F.regexp_replace(column(text_col), OTHER_SPACE, " ")
    masked = F.split(F.regexp_replace(text, WITH_DIGIT, VARIABLE), "\n")
    lines = let(F.split(text, "\n"), lambda own: F.transform(masked, lambda line, at: let(
        words(line), lambda w: F.struct(
            at.alias("at"), F.size(w).alias("n"), F.xxhash64(F.size(w), F.slice(w, 1, DEPTH)).alias("leaf"),
            F.array_join(w, " ").alias("line"),
            F.when(F.array_contains(w, VARIABLE), F.array_join(words(F.get(own, at)), " ")).alias("verbatim")))))
    # a text is measured once, not once a line
    each = docs.select(column(id_col).alias("_id"), F.xxhash64(column(text_col)).alias("_digest"),
                       F.length(column(text_col)).alias("length"), lines.alias("_lines"))
    # an inner unfolding would parse each text once more, to see whether it has lines
    return each.select(*_DOC, "length", F.inline_outer("_lines")).where("n > 0").withColumn("masked", F.xxhash64("line"))


def _copy_groups(every: DataFrame) -> DataFrame:
    """``_digest, group`` of each text: the ``length, _digest`` of the text it copies, or its own."""
    me = F.struct("length", "_digest")
    owners = every.groupBy("masked").agg(F.min(me).alias("owner"))
    owed = every.join(owners, "masked").groupBy("_digest", "length", "owner").agg(F.sum("n").alias("words"))
    most = owed.groupBy("_digest", "length").agg(F.max(F.struct("words", "owner")).alias("most"), F.sum("words").alias("words"))
    copied = F.col("most.words") >= COPIED * F.col("words")
    return most.select("_digest", F.when(copied, F.col("most.owner")).otherwise(me).alias("group"))


def recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
) -> DataFrame:
    """A row per document and recurring line: ``_id, _digest, at, n`` (line from 0, its words) and
    ``template``.

    One occurrence of each template is left out, so that no text is lost: the one in the shortest
    document, and in copies of it.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-templates")
    enough = F.when(F.col("n") > LONG, min(2, min_docs)).otherwise(min_docs)
    every = stored(_lines(docs, id_col, text_col), folder, "every")  # texts are parsed once
    leaves = every.select("leaf", "n", "_digest").distinct().groupBy("leaf", "n").count().where(F.col("count") >= enough)
    leaves = stored(leaves.select("leaf"), folder, "leaves")
    # leaves grow with the corpus, so they are not broadcast
    lines = stored(every.drop("length").join(leaves.hint("merge"), "leaf", "left_semi"), folder, "lines")
    # equal lines are one row from here on, with the number of texts that have them
    masked = lines.select("leaf", "n", "masked", "line", "_digest").distinct().groupBy("leaf", "n", "masked", "line").agg(
        F.count(F.lit(1)).alias("docs"))
    masked = stored(masked, folder, "masked")
    places = masked.select("leaf", "n", "masked", "docs", F.posexplode(F.split("line", " ")).alias("place", "word"))
    fixed = places.where(F.col("word") != VARIABLE).groupBy("leaf", "n", "place", "word").agg(
        F.sum("docs").alias("_docs")).where(F.col("_docs") >= enough).drop("_docs", "n")
    templates = places.join(fixed.withColumn("fixed", F.lit(True)), ["leaf", "place", "word"], "left").groupBy("leaf", "masked").agg(
        F.sort_array(F.collect_list(F.struct("place", F.when(F.col("fixed"), F.col("word")).otherwise(VARIABLE).alias("w")))).alias("t"),
        F.avg(F.when(F.col("fixed"), 1).otherwise(0)).alias("share")).where(F.col("share") >= FIXED).select(
        "leaf", "masked", F.array_join(F.transform("t", lambda x: x["w"]), " ").alias("template"))
    either = F.explode(F.array_compact(F.array("template", "verbatim"))).alias("template")
    found = stored(lines.join(templates, ["leaf", "masked"], "left").select(*_DOC, "at", "n", "leaf", either), folder, "found")
    key = ["template", "leaf"]
    texts = found.select(*key, "n", "_digest").distinct()
    shared = texts.groupBy(*key, "n").count().where(F.col("count") >= enough)
    groups = stored(_copy_groups(every), folder, "groups")
    texts = stored(texts.join(shared.select(*key), key, "left_semi").join(groups, "_digest"), folder, "grouped")
    recurring = texts.groupBy(*key, "n", "group").agg(F.lit(1)).groupBy(*key, "n").agg(
        F.count(F.lit(1)).alias("count"), F.min("group").alias("group")).where(F.col("count") >= enough)
    recurring = stored(recurring.select(*key, "group"), folder, "recurring")
    first = stored(texts.join(recurring, [*key, "group"], "left_semi").select(*key, "_digest"), folder, "first")
    for name in ("every", "leaves", "lines", "masked", "groups", "grouped"):
        discard(spark, folder, name)
    return found.join(recurring, key, "left_semi").join(first, [*key, "_digest"], "left_anti").select(*_DOC, "at", "n", "template")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that recur in ``min_docs`` documents or more, or in two if they have
    over ``LONG`` words; the shortest document with such a line keeps it.

    Every row and column stays; only texts change. Null and empty texts are returned as they are.
    """
    drop = recurring_lines(docs, id_col, text_col, min_docs).groupBy(*_DOC).agg(F.collect_set("at").alias("_lines"))
    rest = F.filter(F.split(column(text_col), "\n"), lambda line, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), column(text_col)).otherwise(F.array_join(rest, "\n"))
    # the lines grow with the documents, so they are not broadcast
    joined = docs.join(drop.hint("merge"), column(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(column(text_col)) == F.col("_digest")), "left")
    return joined.select(*[text.alias(c) if c == text_col else column(c) for c in docs.columns])


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many lines it has, which of them are boilerplate, and what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    before = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    clean = drop_recurring_lines(docs.withColumn("n_lines", before))
    return clean.select("doc_id", "n_lines", (F.col("n_lines") - before).alias("n_dropped"), "text")
