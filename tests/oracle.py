"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import re
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "invoice_lines", "trending_videos", "video_categories", "loans", "loan_dictionary",
    "passengers", "housing_listings", "credit_applicants",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists() and re.search(rf"\b{t}\b", sql):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    pdf = pdf[list(cols)].astype(object).where(pd.notna(pdf[list(cols)]), None)
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str, cols=None, rel: float = 1e-6):
    got = spark_df.toPandas()
    want = duck(root, sql)
    cols = list(cols or got.columns)
    assert list(want.columns)[: len(cols)] == cols or set(cols) <= set(want.columns), (
        f"columns differ: {list(want.columns)} vs {cols}"
    )
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x == y, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
