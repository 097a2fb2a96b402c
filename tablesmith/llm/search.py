"""Ranked lexical search with bit-sliced Bloom signatures.

Documents are handled in blocks. The signature of a block is a table of bits with a column for each
document: a term sets a few rows of it, and once more for each step that its number of occurrences
passes. Combining the rows of a query's terms shows which documents may hold them and how often,
never too few, so sums weighted by the terms give an upper bound of every document's score. Only
documents whose bound stays below the scores already found are left out; all others are scored
exactly.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.llm.words import column
from tablesmith.sources import read_table

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
#: Occurrences from which a term sets further rows, and the most that each step stands for.
STEPS = (1, 2, 4, 16)
MOST = (1, 3, 15, math.inf)
#: Rows that a term sets at each step; bits for each term of a block's largest document.
ROWS, SPARSE = 2, 32
#: Documents of a block, and the bits that its signature may have.
BLOCK, BITS = 1024, 1 << 28
#: Terms of the queries that one pass over the documents answers.
QUERY_TERMS = 50_000
#: Parts in which the best documents of a query are first sought.
PARTS = 64


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().translate(LOWER))


def share(tf: float, length: int) -> int:
    """What a term's weight is multiplied by, from its occurrences and the document's length figure."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


class Queries:
    """The terms of some queries with their weights (occurrences in the query included)."""

    def __init__(self, queries: list[Counter[bytes]], df: dict[bytes, int], n_docs: int):
        def weight(term: bytes) -> int:
            return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))

        self.weights = [{t: weight(t) * n for t, n in query.items() if df.get(t)} for query in queries]
        self.terms = sorted(set().union(*self.weights))
        at = {t: i for i, t in enumerate(self.terms)}
        self.matrix = np.zeros((len(queries), len(self.terms)), np.float32)
        for row, weights in zip(self.matrix, self.weights):
            row[[at[t] for t in weights]] = list(weights.values())


class Signatures:
    """The signatures of a block of documents, given the occurrences of each one's terms."""

    def __init__(self, docs: list[Counter[bytes]]):
        self.n_docs = len(docs)
        self.height = SPARSE * max(map(len, docs))
        hashes = np.fromiter(map(crc32, chain.from_iterable(docs)), np.uint64)
        times = np.fromiter(chain.from_iterable(doc.values() for doc in docs), np.int64)
        owner = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])
        bits = np.zeros((self.height, -(-len(docs) // 8)), np.uint8)
        for step, least in enumerate(STEPS):
            often = times >= least
            for row in self._rows(hashes[often], step):
                np.bitwise_or.at(bits, (row, owner[often] >> 3), (128 >> (owner[often] & 7)).astype(np.uint8))
        self.bits = bits

    def _rows(self, hashes: np.ndarray, step: int) -> Iterator[np.ndarray]:
        for k in range(step * ROWS, step * ROWS + ROWS):
            mixed = (hashes + np.uint64(k << 32)) * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(33)) % np.uint64(self.height)

    def holders(self, hashes: np.ndarray, step: int) -> np.ndarray:
        """For each term, 1 for every document that may hold it at this step."""
        rows = reduce(np.bitwise_and, (self.bits[row] for row in self._rows(hashes, step)))
        return np.unpackbits(rows, axis=1, count=self.n_docs)

    def bounds(self, queries: Queries, lengths: np.ndarray) -> np.ndarray:
        """For each query and document, a figure that the score can't exceed."""
        hashes = np.fromiter(map(crc32, queries.terms), np.uint64, len(queries.terms))
        total = np.zeros((len(queries.weights), self.n_docs))
        before = np.zeros(self.n_docs)
        for step, most in enumerate(MOST):
            held = queries.matrix @ self.holders(hashes, step).astype(np.float32)
            upto = 1e9 / (1000 + 12 * lengths / most)
            total += held * (upto - before)
            before = upto
        return total * 1.00001 + 1  # more than single precision can lose


def _best(queries: Queries, k: int, n_docs: int, n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from documents to the ``k`` best of them for each query, as ``q, doc, score``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in queries.weights]  # heaps of (score, -id)
        for ids, docs in _blocks(batches):
            lengths = [75 + 25 * doc.total() * n_docs // n_terms for doc in docs]
            bounds = Signatures(docs).bounds(queries, np.array(lengths))
            for heap, weights, bound in zip(found, queries.weights, bounds):
                possible = np.flatnonzero(bound > (heap[0][0] if len(heap) == k else 1))
                for i in possible[np.argsort(-bound[possible])].tolist():
                    if len(heap) == k and bound[i] < heap[0][0]:
                        break
                    doc, length = docs[i], lengths[i]
                    score = sum(w * share(doc[t], length) for t, w in weights.items() if t in doc)
                    if score > 0:
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -ids[i]))
        rows = [(q, -doc, score) for q, heap in enumerate(found) for score, doc in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))], ["q", "doc", "score"])

    return search


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[Counter[bytes]]]]:
    """Ids and terms of documents that have both, as many at a time as one signature takes."""
    ids: list[int] = []
    docs: list[Counter[bytes]] = []
    largest = 0
    for batch in batches:
        for doc_id, text in zip(batch["id"], batch["text"]):
            doc = Counter(terms(text.as_py()))
            if not doc or not doc_id.is_valid:
                continue
            if docs and (len(docs) == BLOCK or SPARSE * max(largest, len(doc)) * (len(docs) + 1) > BITS):
                yield ids, docs
                ids, docs, largest = [], [], 0
            ids.append(doc_id.as_py())
            docs.append(doc)
            largest = max(largest, len(doc))
    if docs:
        yield ids, docs


def _statistics(texts: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms, and how many documents hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        df: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                n_docs += bool(found)
                n_terms += len(found)
                df.update(wanted.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *df], pa.binary()), "docs": pa.array([n_docs, *df.values()], pa.int64()),
            "terms": pa.array([n_terms] + [0] * len(df), pa.int64())})

    rows = texts.mapInArrow(count, "term binary, docs long, terms long").groupBy("term").agg(F.sum("docs"), F.sum("terms")).collect()
    totals = {row[0] if row[0] is None else bytes(row[0]): row[1:] for row in rows}
    n_docs, n_terms = totals.pop(None, (0, 0))
    return n_docs, n_terms, {term: docs for term, (docs, _) in totals.items()}


def _query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[object], list[Counter[bytes]]]]:
    """Ids and terms of the queries, in blocks of about ``QUERY_TERMS`` terms."""
    ids: list[object] = []
    queries: list[Counter[bytes]] = []
    for item_id, text in items.select(column(id_col), column(text_col)).toLocalIterator():
        ids.append(item_id)
        queries.append(Counter(terms(text)))
        if sum(map(len, queries)) >= QUERY_TERMS:
            yield ids, queries
            ids, queries = [], []
    if queries:
        yield ids, queries


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``item_id_col, rank, id_col, score``.

    Terms are runs of ASCII letters and digits and of any character beyond ASCII; only A to Z is
    lower-cased. Scores weigh rare terms more and level off with a term's occurrences; documents
    that score 0 are not returned, and equal scores go by ascending id. Document ids are whole
    numbers; a document without an id counts in the statistics but can't be returned. Texts
    without terms, null or empty, neither find nor are found. Repeated rows are ranked one by one,
    and each of several queries with one id has its own ranks. Every ``QUERY_TERMS`` terms of the
    queries take two passes over the documents, never more memory.
    """
    spark = docs.sparkSession
    texts = docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("text"))
    schema = T.StructType([T.StructField("q", T.IntegerType()), T.StructField("_item", items.schema[item_id_col].dataType)])
    results = []
    for ids, queries in _query_blocks(items, item_id_col, item_text_col):
        n_docs, n_terms, df = _statistics(texts, frozenset().union(*queries))
        best = texts.mapInArrow(_best(Queries(queries, df, n_docs), k, n_docs, n_terms), "q int, doc long, score long")
        order = [F.desc("score"), F.asc("doc")]
        part = Window.partitionBy("q", F.pmod(F.xxhash64("doc"), F.lit(PARTS))).orderBy(*order)
        first = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
        ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), schema)
        results.append(ranked.join(F.broadcast(names), "q").select(
            F.col("_item").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"))
    if not results:
        return items.select(column(item_id_col), F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, results)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
