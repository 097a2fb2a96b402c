"""The aggregates behind common charts: box plots, kernel densities, 2-D bin counts, null maps.

Each returns a small table; nothing is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.ordering import ordinals
from tablesmith.operators.relational import join_group_figures, join_null_safe
from tablesmith.operators.stats import exact_quantiles


def box_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), factor: float = 1.5) -> DataFrame:
    """Per column and group: n, q1, median, q3 (linear interpolation), whiskers at the most
    extreme values within ``factor`` IQR of the quartiles, and the count of values outside."""
    keys = list(by)
    row = F.xxhash64(*keys, *columns).alias("_row")
    cells = df.select(*keys, row, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("_kv")).select(*keys, "_row", "_kv.*").where(F.col("x").isNotNull())
    long = cells.drop("_row")
    g = ["column_name", *keys]
    q = exact_quantiles(long, "x", [0.25, 0.5, 0.75], g, ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*g, "n", "q1", "median", "q3",
                      (F.col("q1") - factor * iqr).alias("_lo"), (F.col("q3") + factor * iqr).alias("_hi"))
    j = join_group_figures(cells, fences.select(*g, "_lo", "_hi"), g, part=F.col("_row"))
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    w = j.groupBy(*g).agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return join_null_safe(fences.drop("_lo", "_hi"), w, g)


def gaussian_kde(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced grid points from min to max, with
    bandwidth ``s * n^(-1/5)`` (s the sample deviation). The four fitted numbers are read first.

    Values are counted per distinct value first; each distinct value then adds its weighted
    kernel to every grid point through one array expression, and the per-point sums are a
    grouped aggregate over ``points`` keys.
    """
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
    ).first()
    if not st["n"] or st["s"] is None or st["s"] == 0:
        raise ValueError(f"kernel density of {column} needs two or more distinct values")
    n, lo_v, hi_v = st["n"], st["lo"], st["hi"]
    h_v = st["s"] * n ** -0.2
    lo, h = F.lit(lo_v), F.lit(h_v)
    step = F.lit((hi_v - lo_v) / (points - 1))
    counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    inv = 1.0 / math.sqrt(2.0 * math.pi)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = counts.select(F.posexplode(F.transform(
        grid,
        lambda i: F.col("c") * F.lit(inv) * F.exp(-0.5 * F.pow((lo + i * step - F.col("x")) / h, 2)),
    )).alias("i", "k"))
    dens = contrib.groupBy("i").agg(F.sum("k").alias("_k"))
    return dens.select(
        F.col("i").cast("int").alias("i"),
        (lo + F.col("i") * step).alias("x"),
        (F.col("_k") / F.lit(n * h_v)).alias("density"),
    )


def pair_bin_counts(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for every unordered pair of columns (by name), ``bins`` equal-width bins per
    column from its min to max (max in the last bin; all in bin 0 for a constant column)."""
    cols = sorted(columns)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    st = df.agg(*aggs).select(F.struct(*[f"{p}_{c}" for c in cols for p in ("lo", "hi")])).scalar()

    def bin_of(c):
        lo, hi = st[f"lo_{c}"], st[f"hi_{c}"]
        w = (hi - lo) / F.lit(float(bins))
        b = F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor((F.col(c).cast("double") - lo) / w), F.lit(bins - 1)))
        return b.cast("int")

    binned = df.select(*[bin_of(c).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    long = binned.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).alias("bin_a"), F.col(b).alias("bin_b")) for a, b in pairs
    ])).alias("_p")).select("_p.*").where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def null_share_blocks(df: DataFrame, order: str, block_rows: int = 1000) -> DataFrame:
    """Share of nulls per column in consecutive blocks of ``block_rows`` rows in ``order``."""
    numbered = ordinals(df, [order], name="_pos")
    flags = numbered.select(
        F.floor(F.col("_pos") / block_rows).cast("long").alias("block"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").isNull().cast("double").alias("f"))
            for c in df.columns
        ])).alias("_kv"),
    ).select("block", "_kv.*")
    return flags.groupBy("block", "column_name").agg(F.avg("f").alias("null_share"))


def counts_by(df: DataFrame, by_columns: Sequence[str], target: str) -> DataFrame:
    """One- and two-way counts in one pass: (by_column, level as text, target, n) for each
    ``by_columns`` entry, plus by_column 'none' with a null level for the target alone."""
    entries = [F.struct(F.lit(c).alias("by_column"), F.col(c).cast("string").alias("level"))
               for c in by_columns]
    entries.append(F.struct(F.lit("none").alias("by_column"), F.lit(None).cast("string").alias("level")))
    long = df.select(target, F.explode(F.array(*entries)).alias("_e")).select("_e.*", target)
    return long.groupBy("by_column", "level", target).agg(F.count(F.lit(1)).alias("n"))
