"""Ranked search against scores of every document, worked out one by one. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from tablesmith.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_score(docs, items, k):
    """Rows (item, rank, doc, score) from all pairs."""
    texts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    N, L = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in texts:
            m = 100 - 25 + 25 * c.total() * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(UPPER)))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_ranks_and_scores(spark, monkeypatch):
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ab", "É", "ça", "日本", "x9") for b in range(40)] + ["THE", "the", "of"] * 20
    prose = lambda n: draw.choice([" ", "_", ", "]).join(draw.choices(vocabulary, k=n))
    docs = [(i, prose(draw.randint(1, 80))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (None, prose(9)), (1003, docs[0][1]), (-4, docs[0][1]), (7, docs[7][1]), (1004, prose(40_000))]
    items = [(j, prose(draw.randint(1, 12))) for j in range(30)] + [(90, None), (91, "unheard"), (92, docs[0][1]), (93, "the the The")]
    table = spark.createDataFrame([(*d, "") for d in docs], "doc_id long, text string, q string").repartition(4)
    queries = spark.createDataFrame(items, "item_id int, text string")
    expected = every_score(docs, items, 20)
    found = search.search(table, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    monkeypatch.setattr(search, "QUERY_TERMS", 30)  # several passes
    assert sorted(map(tuple, search.search(table, queries).collect())) == sorted(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_bounds_are_never_below_the_score():
    draw = random.Random(1)
    docs = [Counter(b"t%d" % int(draw.expovariate(.02)) for _ in range(draw.randint(1, 3000))) for _ in range(100)]
    df = Counter(t for doc in docs for t in doc)
    queries = search.Queries([Counter(draw.choices(list(df), k=20)) for _ in range(40)], df, len(docs))
    lengths = np.array([draw.randint(75, 2000) for _ in docs])
    bounds = search.Signatures(docs).bounds(queries, lengths)
    scores = np.array([[sum(w * search.share(doc[t], int(m)) for t, w in weights.items() if t in doc) for doc, m in zip(docs, lengths)]
                       for weights in queries.weights])
    assert (bounds >= scores).all() and np.median(bounds / np.maximum(scores, 1)) < 2


def test_job_over_the_tables(spark, tiny):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{tiny}/{name}.parquet").collect()]
    assert sorted(map(tuple, search.benchmark_search(spark, tiny).collect())) == sorted(every_score(read("documents"), read("benchmark"), 20))
