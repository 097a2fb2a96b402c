"""Streams are fed the test tables as several files in arrival order, stopped part-way and
restarted from their checkpoints; the final tables must equal the batch answers."""

import shutil
import tempfile
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from tests.oracle import assert_same, duck


def _split_files(src_table: Path, order: str, parts: int, dest: Path, name: str) -> list[Path]:
    """Write the table as ``parts`` Parquet files in ``order`` (made for the test)."""
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM '{src_table}'").fetchall()[0][0]
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        f = dest / f"{name}-{i:02d}.staged"
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY {order}) - 1 AS rn "
            f"FROM '{src_table}') WHERE rn >= {lo} AND rn < {hi}) TO '{f}' (FORMAT PARQUET)")
        files.append(f)
    return files


def _arrive(f: Path, src: Path, name: str):
    shutil.copy(f, src / f"{name}-{f.stem.split('-')[-1]}.parquet")


@pytest.fixture()
def workdir():
    return Path(tempfile.mkdtemp(prefix="stream-test-"))


GOOD_LINES_SQL = """
SELECT DISTINCT * FROM invoice_lines
WHERE regexp_full_match(invoice_no, 'C?[0-9]+') AND stock_code IS NOT NULL AND trim(stock_code) <> ''
  AND quantity <> 0 AND unit_price >= 0
  AND NOT (quantity < 0 AND NOT starts_with(invoice_no, 'C') AND unit_price <> 0)
"""


DAILY_SQL = """
SELECT country, invoice_date::DATE AS day, COUNT(*) AS n_lines, SUM(quantity * unit_price) AS revenue
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1, 2
"""


TRENDING_SQL = """
SELECT country, strptime(trending_date, '%y.%d.%m')::DATE AS trending_day, COUNT(*) AS n_rows,
       COUNT(DISTINCT video_id) AS n_videos
FROM (SELECT DISTINCT * FROM trending_videos) GROUP BY 1, 2
"""


def test_registered_streams_over_one_file(spark, sf):
    from tablesmith.plans import streams

    assert_same(streams.invoice_stream_ingest(spark, sf), sf, GOOD_LINES_SQL)
    assert_same(streams.invoice_stream_daily_sales(spark, sf), sf, DAILY_SQL)
    assert_same(streams.trending_stream_counts(spark, sf), sf, TRENDING_SQL)


def test_applicants_are_scored_once_across_restarts(spark, sf, workdir):
    from tablesmith.plans import streams

    src, out = workdir / "src", str(workdir / "out")
    src.mkdir()
    first, second = _split_files(Path(sf) / "credit_applicants.parquet", "row_id", 2, workdir, "credit_applicants")
    _arrive(first, src, "credit_applicants")
    streams.fit_distress_model(streams.applicants(spark, sf)).save(f"{out}/model")
    before = {r.row_id: r for r in streams.applicant_stream_scoring(spark, str(src), out, f"{out}/model").collect()}
    _arrive(second, src, "credit_applicants")
    rows = streams.applicant_stream_scoring(spark, str(src), out, f"{out}/model").toPandas()
    assert len(before) < len(rows) == rows.row_id.nunique()
    assert all(before[r.row_id].distress_probability == r.distress_probability for r in rows.itertuples() if r.row_id in before)
    known = duck(sf, """SELECT row_id, serious_dlqin2yrs AS bad, COALESCE(monthly_income, (SELECT median(monthly_income) FROM credit_applicants)) AS income
        FROM credit_applicants""")
    both = rows.merge(known, on="row_id")
    assert len(both) == len(known) and (both.monthly_income == both.income).all()
    bad, good = (both.distress_probability[both.bad == b].to_numpy() for b in (1, 0))
    assert (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2 >= 0.65


def _batches(checkpoint: str, name: str) -> int:
    """Micro-batches that a stream has finished."""
    return len([f for f in (Path(checkpoint) / name / "commits").iterdir() if f.name.isdigit()])
