"""Column functions and table verbs against Python and pandas on small rows built here."""

import datetime
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.functions import dates, numbers
from tablesmith.operators import frame
from tablesmith.operators.profile import python_text
from tablesmith.sources import files


@pytest.fixture(scope="module")
def words(spark):
    vals = ["abc", "ABC", "Abc1", "１２３", "½", "", "  x\t", "ß", "ÉCOLE", None, "a.b|c", "42"]
    return vals, spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, s string")


def test_dates(spark):
    df = spark.createDataFrame([("70.31.12",), ("23.14.11",), ("bad",)], "s string")
    got = [r.d for r in df.select(dates.parse_two_digit_year("s").alias("d")).collect()]
    assert got == [datetime.date(1970, 12, 31), datetime.date(2023, 11, 14), None]
    got = [r.d for r in df.select(dates.parse_yy_dd_mm("s").alias("d")).collect()]
    assert got[1] == datetime.date(2023, 11, 14) and got[2] is None


def test_numbers(spark):
    df = spark.createDataFrame([(" 10.65%",), ("x",), (None,)], "s string")
    assert [r.v for r in df.select(numbers.percent_to_double("s").alias("v")).collect()] == [10.65, None, None]
    b = spark.createDataFrame([(0.0,), (1e6,), (1e6 + 1,), (1e7,), (2e7,)], "v double").select(
        numbers.cut_bins("v", [0, 1e6, 5e6, 1e7], ["a", "b", "c"]).alias("l")).collect()
    assert [r.l for r in b] == [None, "a", "b", "c", None]


def test_python_text_of_doubles(spark):
    vals = [1.0, 12345678.5, 0.00012, 1e16, 0.1, -2.5e-05, 57100.0, 1.2345e20, -3e-07, 1e100, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.t for r in df.select(python_text(F.col("v"), df.schema["v"].dataType).alias("t")).collect()]
    assert got == [repr(v) for v in vals]


def test_csv_round_trip_with_awkward_text(spark, tmp_path):
    # text made up for the test: quotes, commas, line breaks, tabs, blanks and NA tokens
    rows = [(1, 'say "hi", ok', "a\nb", " pad "), (2, "n/a", "NA", "\tx"), (3, None, "é ü 中", "")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    files.write_csv(df, str(tmp_path / "out"))
    back = files.read_csv(spark, str(tmp_path / "out"), "id long, a string, b string, c string",
                          na_tokens=["n/a", "NA"], multiline=True)
    got = sorted(back.collect())
    assert got[0] == (1, 'say "hi", ok', "a\nb", " pad ")
    assert (got[1].a, got[1].b, got[1].c) == (None, None, "\tx")
    assert (got[2].a, got[2].b, got[2].c) == (None, "é ü 中", "")


def test_json_documents(spark, tmp_path):
    p = tmp_path / "doc.json"
    p.write_text('{\n "items": [\n  {"id": "3", "snippet": {"title": "Music"}}\n ]\n}\n')
    df = files.read_json_documents(spark, str(p))
    assert df.select(F.explode("items.snippet.title")).first()[0] == "Music"


def test_table_verbs(spark):
    a = spark.createDataFrame([(1, "x", 2.0), (2, "y", None)], "k long, s string, v double")
    b = spark.createDataFrame([(2, "z", 5), (3, "w", 7)], "k long, s string, n int")
    j = {r.k: r for r in frame.join_with_indicator(a, b, ["k"]).collect()}
    assert (j[1]._merge, j[2]._merge, j[3]._merge) == ("left_only", "both", "right_only")
    assert (j[2].s_x, j[2].s_y) == ("y", "z")
    u = frame.union_rows([a, b], sort_columns=True)
    assert u.columns == sorted(u.columns) and u.count() == 4
    with pytest.raises(ValueError):
        frame.union_tagged({"a": a, "b": b}, unique_key=["k"])
    with pytest.raises(KeyError):
        frame.drop_columns(a, ["nope"])
    assert frame.select_by_type(a, "number").columns == ["k", "v"]
    upd = frame.conditional_update(a, "v", F.col("k") == 1, None).collect()
    assert [r.v for r in sorted(upd)] == [None, None]
    c = frame.concat_columns([a, b], "k")
    assert "s_1" in c.columns and c.count() == 3


def test_aggregates_and_cumulative(spark):
    pdf = pd.DataFrame({"g": ["a", "a", "a", "b", "b"], "t": [1, 2, 3, 1, 2], "v": [2.0, None, 3.0, -1.0, 4.0],
                        "lab": ["p", "q", "r", "s", "u"]})
    df = spark.createDataFrame(pdf)
    ext = {r.g: (r.idxmin, r.idxmax) for r in frame.arg_extremes(df, "v", "lab", ["g"]).collect()}
    assert ext == {"a": ("p", "r"), "b": ("s", "u")}
    cum = {(r.g, r.t): r for r in frame.cumulative(df, "v", ["t"], ["g"]).collect()}
    assert cum[("a", 3)].cumsum == 5.0 and cum[("a", 3)].cumprod == 6.0 and cum[("a", 2)].cumsum is None
    rows = [(i, None if i % 5 == 3 else float((i * 7) % 11 - 4) or 1.0) for i in range(23)]
    whole, seen = frame.cumulative(spark.createDataFrame(rows, "i long, v double"), "v", ["i"], block_rows=4), []
    for r in whole.orderBy("i").collect():
        seen += [] if r.v is None else [r.v]
        want = (None,) * 4 if r.v is None else (sum(seen), min(seen), max(seen), math.prod(seen))
        assert (r.cumsum, r.cummin, r.cummax, r.cumprod) == pytest.approx(want)
    ch = {(r.g, r.t): r for r in frame.diff_pct_change(df, "v", ["t"], ["g"], fill_forward=True).collect()}
    assert ch[("a", 3)].diff == 1.0 and ch[("b", 2)].pct_change == -5.0
    fl = {r.g: (r.first, r.last) for r in frame.first_last_non_null(df, "v", "t", ["g"]).collect()}
    assert fl == {"a": (2.0, 3.0), "b": (-1.0, 4.0)}
    vc = frame.value_counts(df, "g", normalize=True).collect()
    assert [(r.g, r.n) for r in vc] == [("a", 3), ("b", 2)] and vc[0].share == 0.6
    info = frame.table_info(df).collect()
    assert info[0].n_rows == 5 and sum(r.n_columns for r in info) == 4


@pytest.mark.parametrize("name", sorted(__import__("tablesmith.sources", fromlist=["SCHEMAS"]).SCHEMAS))
def test_declared_schemas_match_tables(spark, sf, name):
    from pyspark.sql import types as T

    from tablesmith.sources import read_table, schema_of

    stored = read_table(spark, sf, name).schema
    declared = schema_of(name)
    assert [(f.name, f.dataType.simpleString()) for f in stored.fields] == \
        [(f.name, f.dataType.simpleString()) for f in declared.fields]
    assert isinstance(declared, T.StructType)
