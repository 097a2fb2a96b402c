"""CSV files of unknown types. All cells are made up."""

import csv

from tablesmith.sources.inference import import_csv, read_cells, typed


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_types_merge_across_files(spark, tmp_path):
    header = ["id", "amount", "note", "none", "a.b", "big", "word"]
    (tmp_path / "in").mkdir()
    write(tmp_path / "in" / "1.csv", header, [["1", "2", 'say "hi",\nthen go', "", "NA", "9223372036854775807", "NONE"], ["-2", "NaN", " padded ", "null", "+7", "1", "n/a"]])
    write(tmp_path / "in" / "2.csv", header, [["3", "2.5e3", "日本\r\nß\\", "", "", "9223372036854775808", ""]])
    got = import_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [
        ("id", "bigint", 3, 0, 0), ("amount", "double", 3, 1, 1), ("note", "string", 3, 0, 0), ("none", "double", 3, 3, 1),
        ("a.b", "bigint", 3, 2, 1), ("big", "double", 3, 0, 0), ("word", "string", 3, 2, 1)]
    table = sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect()))
    assert table == [(-2, None, " padded ", None, 7, 1.0, None), (1, 2.0, 'say "hi",\nthen go', None, None, 2.0**63, "NONE"),
                     (3, 2500.0, "日本\r\nß\\", None, None, 2.0**63, None)]


def test_a_file_with_a_header_only(spark, tmp_path):
    write(tmp_path / "empty.csv", ["x", "y"], [])
    got = import_csv(spark, str(tmp_path / "empty.csv"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("x", "double", 0, 0, 0), ("y", "double", 0, 0, 0)]


def test_kept_columns_and_missing_words(spark, tmp_path):
    write(tmp_path / "x.csv", ["code", "v"], [["NA", "NA"], ["1", "x"]])
    cells = read_cells(spark, str(tmp_path / "x.csv"))
    assert sorted(map(tuple, typed(cells, {"v": "bigint"}, keep=["code"]).collect())) == [("1", None), ("NA", None)]
