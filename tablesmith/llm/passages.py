"""Long passages that repeat across documents, found by blockwise suffix sorting.

A byte is removed if it lies in a stretch of ``LENGTH`` bytes that also stands in a document with a
smaller id. Sorting all suffixes would take a row per byte, so a cover sample is ranked first:
positions chosen by content, at the same places in equal stretches, at least one in every stretch.
Suffixes whose sample is unique can't tie with another document and are left out. The others are
sorted bucket by bucket, one sample value and one offset at a time, and only up to ``LENGTH`` bytes;
a task holds the distinct stretches of its buckets, never their copies. Exact copies of a whole text are
found by digest: they are removed as a whole, and only the first of them is compared with other texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.tables import stored
from tablesmith.llm.words import column
from tablesmith.session import run_dir
from tablesmith.sources import read_table

LENGTH = 50
#: Bytes that a sample's value depends on, and how many stretches can hold one sample.
GRAM = 16
REACH = LENGTH - GRAM + 1
#: Tying samples whose stretches one task compares.
TASK_TIES = 60_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes along the last axis."""
    n = data.shape[-1]
    if n < size:
        return np.empty((*data.shape[:-1], 0), np.uint64)
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n - 1), axis=-1, dtype=np.uint64)
    runs = sums[..., size - 1:].copy()
    runs[..., 1:] -= sums[..., :n - size]
    runs *= _powers(_INVERSE, n - size)
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    return runs ^ runs >> np.uint64(32)


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest value of every run of ``size``."""
    step = 1
    while step * 2 <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (size - step)], values[size - step:]) if size > step else values


def cover_sample(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions of a text and their values: the least hashes of each stretch."""
    hashes = window_hashes(data, GRAM)
    if len(hashes) < REACH:
        return np.empty(0, np.int64), hashes[:0]
    least = _slide(hashes, REACH, np.minimum)
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), REACH, np.maximum) == hashes)
    return at, hashes[at]


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            found = [cover_sample(np.frombuffer(text.as_buffer(), np.uint8)) for text in part.column("data")]
            counts = [len(at) for at, _ in found]
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(np.repeat(part.column("id").to_numpy(zero_copy_only=False), counts), pa.int64()),
                "digest": pa.array(np.repeat(part.column("digest").to_numpy(zero_copy_only=False), counts), pa.int64()),
                "value": pa.array(np.concatenate([value for _, value in found]).view(np.int64)),
                "at": pa.array(np.concatenate([at for at, _ in found]).astype(np.int32))})


def _own_stretches(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last offset (exclusive) of the stretches around a sample whose least hash it is."""
    hashes = window_hashes(around, GRAM)
    own = REACH - 1
    less = hashes < hashes[:, own:own + 1]
    before, after = less[:, own::-1], less[:, own:]
    first = np.where(before.any(axis=1), REACH - before.argmax(axis=1), 0)
    return first, np.where(after.any(axis=1), after.argmax(axis=1), REACH)


class FirstIds:
    """The id that each key was first met in.

    Keys lie in sorted runs, each at least twice as long as the next, so a key is merged a few times
    only, however many batches a task gets.
    """

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []

    def of(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Add keys met in these ids; returns the id that each of them was first met in."""
        each, at, place = np.unique(keys, return_index=True, return_inverse=True)
        first, new = ids[at], np.ones(len(each), bool)
        for seen, owner in self.runs:
            where = np.minimum(np.searchsorted(seen, each), len(seen) - 1)
            old = seen[where] == each
            first[old] = owner[where[old]]
            new &= ~old
        run = each[new], first[new]
        while len(run[0]) and self.runs and len(self.runs[-1][0]) < 2 * len(run[0]):
            run = tuple(np.concatenate(both) for both in zip(self.runs.pop(), run))
            order = np.argsort(run[0], kind="stable")
            run = run[0][order], run[1][order]
        if len(run[0]):
            self.runs.append(run)
        return first[place]


def _around_ties(batch: pa.RecordBatch, block: int = 20_000) -> Iterator[list[np.ndarray]]:
    """The bytes around tying samples, their places, rows of the batch and lengths of text, in blocks."""
    span = np.arange(2 * LENGTH - GRAM)
    edge = np.zeros(LENGTH - GRAM, np.uint8)
    parts, n = [], 0
    for row in range(batch.num_rows):
        data = np.frombuffer(batch.column("data")[row].as_buffer(), np.uint8)
        places = np.sort(batch.column("places")[row].values.to_numpy())
        padded = np.concatenate([edge, data, edge])
        for start in range(0, len(places), block):
            at = places[start:start + block]
            parts.append((padded[at[:, None] + span], at, np.full(len(at), row), np.full(len(at), len(data))))
            n += len(at)
            if n >= block:
                yield [np.concatenate(x) for x in zip(*parts)]
                parts, n = [], 0
    if parts:
        yield [np.concatenate(x) for x in zip(*parts)]


def _covering(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few stretches (row and start) that cover the same bytes as all that start from ``first`` to ``last``."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (first[1:] > last[:-1] + LENGTH)
    runs = np.flatnonzero(new)
    if not len(runs):
        return row, first
    a, b = first[runs], np.maximum.reduceat(last, runs)
    n = -(-(b - a) // LENGTH) + 1
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(row[runs], n), np.minimum(np.repeat(a, n) + LENGTH * step, np.repeat(b, n))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each tying sample, the bytes of the stretches that it stands for (zeros elsewhere).

    Where this task has met the very same bytes in a smaller id, the stretches are repeats already:
    they are passed on as starts without bytes, dealt out by id. So a passage that many documents
    share reaches its bucket about once per task, not once per document.
    """
    seen = FirstIds()
    span = np.arange(2 * LENGTH - GRAM)
    for batch in batches:
        every_id, digest = (batch.column(c).to_numpy() for c in ("id", "digest"))
        for around, at, row, size in _around_ties(batch):
            ids = every_id[row]
            first, last = _own_stretches(around)
            first = np.maximum(first, LENGTH - GRAM - at)
            last = np.minimum(last, size - LENGTH - at + REACH)
            around[(span < first[:, None]) | (span >= last[:, None] + LENGTH - 1)] = 0
            whole = window_hashes(around, len(span))[:, 0] + (first * len(span) + last).astype(np.uint64)
            known = seen.of(whole, ids) < ids
            begin = at - (LENGTH - GRAM)
            hit, start = _covering(row[known], (begin + first)[known], (begin + last - 1)[known])
            new = ~known
            n, bare = int(new.sum()), np.zeros(len(hit), np.int32)
            bytes_ = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(len(span)), n, [None, pa.py_buffer(np.ascontiguousarray(around[new]))]).cast(pa.binary())
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(np.concatenate([ids[new], every_id[hit]])),
                "digest": pa.array(np.concatenate([digest[row[new]], digest[hit]])),
                "at": pa.array(np.concatenate([at[new], start]).astype(np.int32)),
                "first": pa.array(np.concatenate([first[new], bare]).astype(np.int32)),
                "last": pa.array(np.concatenate([last[new], bare]).astype(np.int32)),
                "around": pa.concat_arrays([bytes_, pa.nulls(len(hit), pa.binary())])})


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches met before in a smaller id; rows come in the order of ids. Rows without bytes are
    known to be repeats."""
    seen = FirstIds()
    offsets = np.arange(REACH, dtype=np.uint64)
    for batch in batches:
        known = batch.filter(batch.column("around").is_null())
        yield pa.RecordBatch.from_arrays([known.column(c) for c in ("id", "digest", "at")], ["id", "digest", "start"])
        batch = batch.filter(batch.column("around").is_valid())
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy()
        around = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint8).reshape(len(ids), -1)
        keys = window_hashes(around, LENGTH)
        keys = keys * np.uint64(0x9FB21C651E98DF25) + offsets  # one offset of a bucket at a time
        inside = (offsets >= batch.column("first").to_numpy()[:, None]) & (offsets < batch.column("last").to_numpy()[:, None])
        own = np.broadcast_to(ids[:, None], keys.shape)[inside]
        hit = np.zeros_like(inside)
        hit[inside] = seen.of(keys[inside], own) < own
        inner = np.zeros_like(hit)  # neighbours on both sides cover the same bytes
        inner[:, 1:-1] = hit[:, :-2] & hit[:, 2:]
        row, offset = np.nonzero(hit & ~inner)
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(ids[row]), "digest": pa.array(batch.column("digest").to_numpy()[row]),
            "start": pa.array((batch.column("at").to_numpy()[row] - (LENGTH - GRAM) + offset).astype(np.int32))})


def _runs(starts: Column) -> Column:
    """Removed runs ``start, end`` from the sorted starts of stretches; touching runs are one."""
    first = F.filter(starts, lambda s, i: (i == 0) | (s > F.get(starts, i - 1) + LENGTH))
    last = F.filter(starts, lambda s, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > s + LENGTH))
    return F.transform(F.arrays_zip(first.alias("a"), last.alias("b")), lambda r: F.struct(
        r["a"].alias("start"), (r["b"] + LENGTH).alias("end")))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs`` as ``id, digest, data``."""
    return docs.select(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("digest"),
        F.encode(F.coalesce(column(text_col), F.lit("")), "UTF-8").alias("data"))


def _copies(texts: DataFrame, folder: str) -> DataFrame:
    """Exact copies of a text with a smaller id, each with one run over all of its bytes."""
    same = ["digest", "other", "n"]
    each = texts.select("id", "digest", F.xxhash64(F.lit(1), "data").alias("other"), F.length("data").alias("n"))
    each = stored(each, folder, "digests")
    first = each.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    run = F.struct(F.lit(0).alias("start"), F.col("n").alias("end"))
    return each.join(first, same).where("id > first").select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.array(run).alias("runs")).distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that loses bytes: ``_id, _digest`` and ``runs`` (start and end in UTF-8 bytes).

    Ids are whole numbers. Null and short texts lose nothing, and so do documents without an id; rows that
    share an id are not compared with each other.
    """
    folder = run_dir(docs.sparkSession, "passages")
    texts = _texts(docs, id_col, text_col).where((F.length("data") >= LENGTH) & F.col("id").isNotNull()).withColumn("id", F.col("id").cast("long"))
    samples = texts.mapInArrow(_samples, "id long, digest long, value long, at int").repartition("value")
    first = samples.withColumn("first", F.min("id").over(Window.partitionBy("value", "digest"))).where("id = first")
    same = Window.partitionBy("value")
    ties = first.withColumn("a", F.min("id").over(same)).withColumn("b", F.max("id").over(same)).where("a < b")
    places = stored(ties.groupBy("id", "digest").agg(F.collect_list("at").alias("places")), folder, "places")
    around = texts.join(places, ["id", "digest"]).select("id", "digest", "data", "places").mapInArrow(
        _surroundings, "id long, digest long, at int, first int, last int, around binary")
    sample = F.coalesce(F.substring("around", LENGTH - GRAM + 1, GRAM), F.col("id").cast("string").cast("binary"))
    # a task keeps the stretches of its buckets in memory, so their number grows with the tying samples
    n_ties = places.agg(F.sum(F.size("places"))).first()[0] or 0
    spread = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_ties // TASK_TIES))
    buckets = around.repartition(spread, sample).sortWithinPartitions("id")
    found = buckets.mapInArrow(_repeats, "id long, digest long, start int")
    parts = found.groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.sort_array(F.collect_set("start")).alias("starts")).select("_id", "_digest", _runs(F.col("starts")).alias("runs"))
    return stored(parts.union(_copies(texts, folder)), folder, "runs")


def cut(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``id_col``, ``runs`` (removed, in bytes) and ``kept``, the bytes left.

    A cut may part a character; cast ``kept`` to string where that is harmless.
    """
    found = repeated_passages(docs, id_col, text_col)
    rows = _texts(docs, id_col, text_col).join(
        found, (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    runs = F.coalesce("runs", F.array().cast("array<struct<start:int,end:int>>"))
    rows = rows.select(F.col("id").alias(id_col), runs.alias("runs"), "data")
    edges = F.concat(F.array(F.lit(0)), F.col("runs")["end"])
    pieces = F.transform(edges, lambda a, i: F.substring(
        F.col("data"), a + 1, F.coalesce(F.get("runs", i)["start"], F.length("data")) - a))
    kept = F.when(F.size("runs") == 0, F.col("data")).otherwise(
        F.unhex(F.array_join(F.transform(pieces, lambda p: F.hex(p)), "")))
    return rows.select(column(id_col), "runs", F.length("data").alias("n_bytes"), kept.alias("kept"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it repeats earlier documents, and a digest of the rest."""
    rows = cut(read_table(spark, root, "documents"))
    return rows.select(
        "doc_id", F.col("n_bytes").cast("long"), (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
