"""Fill-in-middle texts against a version that works on one text at a time. All texts are made up."""

import hashlib
import random
import re

import pytest

from tablesmith.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up(n):
    draw = random.Random(3)
    pieces = ["a", "ß", "日本", "😀", " ", "\n", "\t ", " ", "<P", "<P>", "S>", "<", ">", "word", "\x0b"]
    return ["".join(draw.choices(pieces, weights=[9, 5, 5, 2, 20, 3, 2, 2, 1, .1, 1, 1, 1, 20, 1], k=draw.randint(0, 60))) for _ in range(n)]


def test_outputs_and_their_inverse(spark):
    texts = [None, "", " ", "<P>", "<S", "x " * 30_000, *made_up(600)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "one two three", ""), (7, texts[7], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    made = infill.fill_in_middle(docs)
    made = made.withColumn("back", infill.restore(made.output, made.form)).collect()
    got = sorted((tuple(r) for r in made), key=repr)
    assert got == sorted(((i, *by_hand(i, t), t or "") for i, t, _ in rows), key=repr)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_chunks_of_one_batch(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(infill, "CHUNK", 5)
    texts = ["abc", None, "défg", "", "a longer text than a chunk", "x"]
    parts = [(rows.stop - rows.start, bytes(data)) for rows, data, _ in infill._chunks(pa.array(["cut off", *texts]).slice(1))]
    assert sum(n for n, _ in parts) == 6 and b"".join(b for _, b in parts).decode() == "".join(t or "" for t in texts)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infill.fill_in_middle(empty).count() == 0


def test_a_text_without_markers_is_no_output(spark):
    broken = spark.createDataFrame([("no markers", "psm")], "output string, form string")
    with pytest.raises(Exception, match="each marker once"):
        broken.select(infill.restore(broken.output, broken.form)).collect()


def test_digests_of_the_job(spark, tiny):
    got = {r.doc_id: r for r in infill.document_infill(spark, tiny).collect()}
    docs = spark.read.parquet(f"{tiny}/documents.parquet").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(docs)
    for doc in docs:
        *figures, output = by_hand(doc.doc_id, doc.text)
        assert tuple(got[doc.doc_id]) == (doc.doc_id, *figures, sha(output), sha(doc.text or ""))
