"""Numeric helpers: percent text, NaN handling, safe ratios and right-closed labelled bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_to_double(col: Column | str) -> Column:
    """Percent text such as `` 10.65%`` to 10.65; blanks and ``%`` removed, null when unparseable."""
    cleaned = F.regexp_replace(_c(col), r"(?U)[\s%]", "")
    return cleaned.try_cast("double")


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null, so that aggregates skip it as missing."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is 0 or either side is null (ANSI division would fail)."""
    return F.try_divide(_c(num), _c(den))


def cut_bins(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(e[i], e[i+1]]`` labelled ``labels[i]``; null outside the edges."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    c = _c(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
