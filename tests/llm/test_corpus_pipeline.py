"""The corpus pipeline over small, odd tables. All texts are made up."""

import random

import pytest

import corpus_pipeline


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiourstln", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, items):
        spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def test_stages_take_effect(spark, folder):
    leak = prose(1, 15)
    menu = "home news about contact imprint privacy terms help"
    rows = [(i, f"{menu}\n{prose(10 + i, 60 + i)}", "en") for i in range(12)]
    rows += [(20, prose(50)), (21, prose(50)), (5, prose(51)), (5, prose(50)), (None, prose(52)), (None, None), (22, None), (23, ""), (24, "short"),
             (25, f"{prose(53)} {leak} {prose(54)}")]
    root = folder([(*r, None)[:3] for r in rows], [(1, leak), (2, None)])
    got = corpus_pipeline.run(spark, root).collect()
    menu_left = [r.doc_id for r in got if r.text.startswith(menu)]
    assert menu_left == [0]  # the shortest document keeps the line
    texts = {(r.doc_id, r.text.removeprefix(menu + "\n")) for r in got}
    assert texts == {(i, prose(10 + i, 60 + i)) for i in range(12)} | {(5, prose(50)), (5, prose(51)), (None, prose(52))}
    assert all(r.decodes and r.token_ids for r in got)


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
