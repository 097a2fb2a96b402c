"""Words of a text as array columns, and small helpers shared by the corpus operators.

Two notions of a word are in use. *Plain* words are runs of anything but white space. *Letter*
words are runs of ASCII letters and digits and of any character beyond ASCII. A null text has no
words, like an empty one.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_LETTERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def column(name: str) -> Column:
    """The column of exactly this name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def letter_words(text: Column) -> Column:
    """Letter words in their own case (lower-casing A to Z never changes where words end)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_LETTERS), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` consecutive words, in order; none if there are fewer."""
    def runs(hashes: Column) -> Column:
        every = F.transform(
            hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, size)])
        )
        return F.slice(every, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def covered(spans: Column) -> Column:
    """How many positions an array of (start, end) structs covers, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))
        return F.struct(
            (seen["n"] + fresh).alias("n"), F.greatest(seen["upto"], span["end"]).alias("upto")
        )

    return F.aggregate(F.sort_array(spans), zero, add, lambda seen: seen["n"])


def word_counts(docs: DataFrame, text: str, vocabulary: DataFrame) -> DataFrame:
    """How often each word of ``vocabulary`` (column ``word``) occurs in all texts.

    Counts are combined before the shuffle, so it carries a row per word and task at most. The
    caller answers for the vocabulary being small enough to broadcast.
    """
    words = docs.select(F.explode(letter_words(column(text))).alias("_w"))
    return (
        words.select(F.lower("_w").alias("word"))
        .join(F.broadcast(vocabulary.select("word").distinct()), "word")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )


def words_near(docs: DataFrame, id_col: str, text_col: str, wanted: Sequence[str], reach: int) -> DataFrame:
    """Where the lower-cased letter words of ``wanted`` stand in each text, with their surroundings.

    Rows ``_id, _digest, pos, word, first, near``: ``near`` holds the words within ``reach - 1`` places
    of ``pos`` and begins at word ``first``. Each row of ``docs`` also gives one row with a null
    ``word`` and its number of words as ``pos``, so that no document is lost. ``_digest`` is of the
    text, to tell apart rows that share an id.
    """
    def places(words: Column) -> Column:
        near = F.transform(words, lambda w, i: F.when(F.lower(w).isin(list(wanted)), F.struct(
            i.alias("pos"), F.lower(w).alias("word"), F.greatest(i + 1 - reach, F.lit(0)).alias("first"),
            F.slice(words, F.greatest(i + 2 - reach, F.lit(1)),
                    F.least(i, F.lit(reach - 1)) + reach).alias("near"))))
        end = F.struct(F.size(words).alias("pos"), F.lit(None).cast("string").alias("word"),
                       F.lit(0).alias("first"), F.lit(None).cast("array<string>").alias("near"))
        return F.array_append(F.array_compact(near), end)

    return docs.select(
        column(id_col).alias("_id"), F.xxhash64(column(text_col)).alias("_digest"),
        F.explode(let(letter_words(column(text_col)), places)).alias("_p")).select("_id", "_digest", "_p.*")
