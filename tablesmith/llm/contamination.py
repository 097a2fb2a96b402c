"""Benchmark contamination: document words that stand inside a passage of a benchmark item.

A prefix-filtered set join. The words of every item window are ordered by how rare they are in the
corpus. A text can only contain a window if it has the window's rarest word, so only that word is
joined; its place in the window says where the window would have to start and end, and windows
that pass these bounds are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import ascii_lower, column, covered, letter_words, word_counts, words_near
from tablesmith.sources import read_table

def item_windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of ``size`` consecutive words, with the items that hold each.

    An item of fewer words is one window; an item without words has none. Items without an id give
    windows that belong to no item.
    """
    words = F.transform(letter_words(column(text_col)), ascii_lower)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - size + 1, F.lit(1)))
    return (
        items.select(column(id_col).cast("string").alias("item"), words.alias("_w")).where(F.size("_w") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("_w", i, size))).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
    )


def _with_rarest_word(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``word``, the window's rarest in the corpus, and ``at``, its place in the window."""
    each = windows.select("window", F.posexplode("window").alias("at", "_w")).withColumn("word", F.lower("_w"))
    rarest = each.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "word", "at")).alias("_r"))
    return windows.join(rarest, "window").select(
        "window", "items", F.col("_r.word").alias("word"), F.col("_r.at").alias("at"))


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_rows: int = 20_000,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window) and ``items`` (ids of the items whose windows occur, as sorted strings).

    Windows are broadcast in blocks of about ``block_rows``; a larger benchmark takes more passes over
    the documents, never more memory. Null texts have no words; repeated rows and null ids keep
    their rows; an empty benchmark hits nothing.
    """
    return _per_row(docs, items, window, id_col, text_col, item_id_col, item_text_col, block_rows).drop("_digest")


def _per_row(
    docs: DataFrame, items: DataFrame, window: int, id_col: str, text_col: str, item_id_col: str = "item_id",
    item_text_col: str = "text", block_rows: int = 20_000,
) -> DataFrame:
    """The rows of ``find_contamination`` with ``_digest`` of the text, to tell rows apart that share an id."""
    windows = item_windows(items, window, item_id_col, item_text_col)
    blocks = max(1, -(-windows.count() // block_rows))
    block_of = F.pmod(F.xxhash64("window"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [
        _hits(docs, windows.where(block_of == block), window, id_col, text_col) for block in range(blocks)])
    per_doc = found.groupBy("_id", "_digest").agg(
        F.count("_n").alias("_seen"), F.max("_n").alias("n_words"),
        F.collect_set("_span").alias("_spans"), F.collect_set("items").alias("_items"))
    # each block sees every row of the documents once, repeated rows included
    return per_doc.select(
        F.col("_id").alias(id_col), "_digest", F.col("n_words").cast("long"),
        covered(F.col("_spans")).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("_items"))).alias("items"),
        F.explode(F.array_repeat(F.lit(0), (F.col("_seen") / blocks).cast("int"))).alias("_copy"),
    ).drop("_copy")


def _hits(docs: DataFrame, windows: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """A row per occurrence of a window, and one per document with its number of words."""
    vocabulary = windows.select(F.explode("window").alias("_w")).select(F.lower("_w").alias("word"))
    # a small table, kept because its counts take a pass over all documents
    keyed = _with_rarest_word(windows, word_counts(docs, text_col, vocabulary)).checkpoint()
    necessary = [row.word for row in keyed.select("word").distinct().collect()]
    placed = words_near(docs, id_col, text_col, necessary, size)
    start = F.col("pos") - F.col("at")
    length = F.size("window")
    passage = F.slice("near", start - F.col("first") + 1, length)
    same = F.when(start >= 0, F.transform(passage, ascii_lower) == F.col("window"))
    keyed = F.broadcast(keyed.withColumnRenamed("word", "_rarest"))
    return placed.join(keyed, (F.col("word") == F.col("_rarest")) & same, "left").select(
        "_id", "_digest", F.when(F.col("word").isNull(), F.col("pos")).alias("_n"),
        F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + length).alias("end"))).alias("_span"),
        "items")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words stand in a ten-word passage of a benchmark item,
    and a digest of the items found."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns unchanged."""
    hit = _per_row(docs, items, 10, id_col, text_col).where("n_hit > 0")
    flagged = hit.select(column(id_col).alias("_hit_id"), F.col("_digest").alias("_hit_digest")).distinct()
    same = column(id_col).eqNullSafe(F.col("_hit_id")) & (F.xxhash64(column(text_col)) == F.col("_hit_digest"))
    return docs.join(flagged, same, "left_anti")
