"""Column scalers fitted in one aggregate pass and applied as plain expressions.

Fitted statistics are one number per column, so only they reach the driver; applying a scaler is
a projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnStats:
    """Per-column mean, population standard deviation (0 replaced by 1), minimum and maximum."""

    mean: dict
    scale: dict
    minimum: dict
    maximum: dict
    count: dict


def fit_column_stats(df: DataFrame, columns: Sequence[str]) -> ColumnStats:
    """Mean, population deviation, minimum, maximum and count of each column's non-null values."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.count(x).alias(f"n{i}"),
        ]
    row = df.agg(*aggs).first()
    mean, scale, lo, hi, n = {}, {}, {}, {}, {}
    for i, c in enumerate(columns):
        mean[c] = row[f"m{i}"]
        s = row[f"s{i}"]
        scale[c] = 1.0 if (s is None or s == 0.0) else s
        lo[c], hi[c], n[c] = row[f"lo{i}"], row[f"hi{i}"], row[f"n{i}"]
    return ColumnStats(mean, scale, lo, hi, n)


def standardize(stats: ColumnStats, column: str, value: Column | None = None) -> Column:
    """(x - mean) / s with the fitted statistics."""
    x = (F.col(column) if value is None else value).cast("double")
    return (x - F.lit(stats.mean[column])) / F.lit(stats.scale[column])


def unstandardize(stats: ColumnStats, column: str, z: Column) -> Column:
    """Inverse of :func:`standardize`: z * s + mean."""
    return z * F.lit(stats.scale[column]) + F.lit(stats.mean[column])


def minmax(stats: ColumnStats, column: str, value: Column | None = None) -> Column:
    """(x - min) / (max - min), 0 when the column is constant."""
    x = (F.col(column) if value is None else value).cast("double")
    lo, hi = stats.minimum[column], stats.maximum[column]
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def standardize_all(df: DataFrame, columns: Sequence[str], stats: ColumnStats | None = None,
                    suffix: str = "") -> tuple[DataFrame, ColumnStats]:
    """Standardise ``columns`` (fitting on ``df`` unless ``stats`` is given)."""
    stats = stats or fit_column_stats(df, columns)
    return df.withColumns({f"{c}{suffix}": standardize(stats, c) for c in columns}), stats
