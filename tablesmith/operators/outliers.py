"""Outlier rules: absolute z-score and interquartile fences.

Statistics are computed in one grouped aggregate over the unpivoted columns and returned to the
row filter as one scalar subquery holding a struct, so the table is scanned once for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.stats import exact_quantiles


def _long(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ])).alias("_kv")).select(*keys, "_kv.*")


def zscore_stats(df: DataFrame, columns: Sequence[str]) -> Column:
    """One scalar struct with ``mean_<c>`` and ``std_<c>`` (population) for every column."""
    aggs, names = [], []
    for c in columns:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}")]
        names += [f"mean_{c}", f"std_{c}"]
    return df.agg(*aggs).select(F.struct(*names)).scalar()


def zscore(stats: Column, column: str) -> Column:
    """(x - mean) / std with population std; 0 for a constant column, null for a null value."""
    x = F.col(column).cast("double")
    mean, std = stats[f"mean_{column}"], stats[f"std_{column}"]
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        (std == 0) | std.isNull(), F.lit(0.0)
    ).otherwise((x - mean) / std)


def zscore_filter(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Keep rows whose every |z| is at most ``threshold``; a row with a null in any column is
    dropped. Statistics come from the table being filtered."""
    stats = zscore_stats(df, columns)
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull() & (F.abs(zscore(stats, c)) <= threshold)
    return df.where(keep)


def zscore_cells(df: DataFrame, key: str, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Every non-null (key, column) cell with |z| above ``threshold``: key, column_name, value, z."""
    stats = zscore_stats(df, columns)
    cells = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                 zscore(stats, c).alias("z"))
        for c in columns
    ])).alias("_kv")).select(key, "_kv.*")
    return cells.where(F.col("value").isNotNull() & (F.abs("z") > threshold))


def iqr_fences(df: DataFrame, columns: Sequence[str], factor: float = 1.5) -> Column:
    """One scalar struct with ``lo_<c>`` and ``hi_<c>``: q1 - factor*iqr and q3 + factor*iqr,
    quartiles by linear interpolation over non-null values."""
    q = exact_quantiles(_long(df, columns), "value", [0.25, 0.75], "column_name", ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        "column_name",
        (F.col("q1") - factor * iqr).alias("lo"),
        (F.col("q3") + factor * iqr).alias("hi"),
    )
    fields = []
    for c in columns:
        fields += [
            F.max(F.when(F.col("column_name") == c, F.col("lo"))).alias(f"lo_{c}"),
            F.max(F.when(F.col("column_name") == c, F.col("hi"))).alias(f"hi_{c}"),
        ]
    return fences.agg(*fields).select(F.struct(*[f"lo_{c}" for c in columns] +
                                               [f"hi_{c}" for c in columns])).scalar()


def iqr_filter(df: DataFrame, columns: Sequence[str], factor: float = 1.5) -> DataFrame:
    """Drop rows with any non-null value strictly outside its column's fences; values on a
    fence, and nulls, keep the row."""
    fences = iqr_fences(df, columns, factor)
    bad = F.lit(False)
    for c in columns:
        x = F.col(c).cast("double")
        out = (x < fences[f"lo_{c}"]) | (x > fences[f"hi_{c}"])
        bad = bad | F.coalesce(out, F.lit(False))
    return df.where(~bad)
