"""Descriptive statistics as distributed aggregates.

Exact quantiles never gather a group's values into one task: values are counted per
``(group, value)`` (combined map-side), the counts are range-partitioned on (group, value) with
sampled boundaries, piece totals are prefix-summed per group, and values are numbered inside each
piece. A group holding a third of all rows is therefore spread over many tasks, and the number
of pieces grows with the cluster's shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.operators.relational import join_group_figures, join_null_safe

def _keys(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _range_pieces(df: DataFrame, keys: list[str], order: list[str], pieces: int | None) -> DataFrame:
    """Range-partition rows by (keys, order) and tag each with its partition id ``_pid``.

    Spark samples the range boundaries, so a group holding a large share of the rows spreads
    over many partitions; consecutive partitions hold consecutive ranges of each group. The
    result is persisted: its piece sizes and its rows are read by two branches, which must see
    one partitioning (a second evaluation would sample its own boundaries). Lost blocks are
    recomputed from the same shuffle output.
    """
    n = pieces or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(max(1, n), *[F.col(c) for c in keys], *[F.col(c) for c in order]) \
        .withColumn("_pid", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)


def _piece_offsets(tagged: DataFrame, keys: list[str], weight: str | None) -> DataFrame:
    """Rows (or summed ``weight``) before each (group, partition) piece, and the group total."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = tagged.groupBy(*keys, "_pid").agg(size.alias("_ps"))
    wk = Window.partitionBy(*keys)
    return sizes.select(
        *keys, "_pid",
        F.coalesce(F.sum("_ps").over(wk.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_ps").over(wk).alias("_n"),
    )


def value_ranks(
    df: DataFrame, value: str, by: Sequence[str] | str | None = None, pieces: int | None = None
) -> DataFrame:
    """Distinct values per group with their rank interval.

    Returns ``by..., _v, _c, _lo, _hi, _n``: each distinct non-null value ``_v`` holds sorted
    positions ``_lo <= pos < _hi`` of its group's ``_n`` values (``_c = _hi - _lo``).

    Values are counted per (group, value) first (combined map-side); the counts are
    range-partitioned into ``pieces`` ranges (default: the session's shuffle partitions), the
    piece totals are prefix-summed per group, and values are numbered inside each piece. No task
    ever holds more than one piece, however large a group is.
    """
    keys = _keys(by)
    base = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if dict(base.dtypes)["_v"] in ("double", "float"):
        base = base.where(~F.isnan("_v"))
    counts = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    tagged = _range_pieces(counts, keys, ["_v"], pieces)
    offsets = _piece_offsets(tagged, keys, "_c")
    ranked = join_null_safe(tagged, offsets, [*keys, "_pid"]).withColumn(
        "_cum",
        F.sum("_c").over(
            Window.partitionBy(*keys, "_pid")
            .orderBy("_v")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return ranked.select(
        *keys,
        "_v",
        "_c",
        (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_lo"),
        (F.col("_off") + F.col("_cum")).alias("_hi"),
        "_n",
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] | str | None = None,
    names: Sequence[str] | None = None,
    pieces: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q * (n - 1)`` per group.

    Returns the group columns, ``n`` (non-null values) and one double column per probability.
    Groups with no non-null value are absent.
    """
    keys = _keys(by)
    names = list(names) if names else [f"q{int(round(q * 100)):02d}" for q in probs]
    ranks = value_ranks(df, value, keys, pieces)
    pos = {q: (F.col("_n") - 1) * F.lit(float(q)) for q in probs}
    hits = []
    aggs = []
    for q, name in zip(probs, names):
        k0 = F.floor(pos[q])
        k1 = F.ceil(pos[q])
        in0 = (F.col("_lo") <= k0) & (k0 < F.col("_hi"))
        in1 = (F.col("_lo") <= k1) & (k1 < F.col("_hi"))
        hits += [in0, in1]
        aggs += [
            F.max(F.when(in0, F.col("_v"))).cast("double").alias(f"_{name}_0"),
            F.max(F.when(in1, F.col("_v"))).cast("double").alias(f"_{name}_1"),
        ]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    picked = ranks.where(cond)
    if keys:
        got = picked.groupBy(*keys).agg(F.first("_n").alias("n"), *aggs)
    else:
        got = picked.agg(F.first("_n").alias("n"), *aggs)
    cols = [*keys, F.col("n").cast("long").alias("n")]
    for q, name in zip(probs, names):
        p = (F.col("n") - 1) * F.lit(float(q))
        frac = p - F.floor(p)
        x0, x1 = F.col(f"_{name}_0"), F.col(f"_{name}_1")
        cols.append((x0 + frac * (x1 - x0)).alias(name))
    return got.select(*cols)


def mode_of(
    df: DataFrame, value: str, by: Sequence[str] | str | None = None
) -> DataFrame:
    """Most frequent non-null value per group, ties to the smallest; with its frequency.

    Returns the group columns, ``mode`` and ``freq``. Counting is combined map-side, and the
    choice is one more aggregate: ``min_by`` over ``(-count, value)``.
    """
    keys = _keys(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    pick = F.min_by(F.struct(F.col(value).alias("v"), F.col("_c").alias("c")),
                    F.struct((-F.col("_c")).alias("nc"), F.col(value).alias("v")))
    got = counts.groupBy(*keys).agg(pick.alias("_m")) if keys else counts.agg(pick.alias("_m"))
    return got.select(*keys, F.col("_m.v").alias("mode"), F.col("_m.c").alias("freq"))


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] | str | None = None,
    probs: Sequence[float] = (0.25, 0.5, 0.75), quantile_names: Sequence[str] = ("p25", "p50", "p75"),
) -> DataFrame:
    """count, mean, std (n-1), min, exact quantiles and max for each column, one row per column.

    The columns are unpivoted once, so every statistic is one grouped aggregate keyed by
    ``(group..., column_name)`` rather than a job per column.
    """
    keys = _keys(by)
    long = df.select(
        *keys,
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                for c in columns
            ])
        ).alias("_kv"),
    ).select(*keys, "_kv.column_name", F.col("_kv.value").alias("value"))
    long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    basic = long.groupBy(*keys, "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quant = exact_quantiles(long, "value", probs, [*keys, "column_name"], quantile_names).drop("n")
    out = join_null_safe(basic, quant, [*keys, "column_name"], "left")
    return out.select(
        *keys, "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", *quantile_names, "max",
    )


def central_moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] | str | None = None) -> DataFrame:
    """Population shape statistics per column: n, mean, m2, m3, m4, mean absolute deviation.

    Two passes: the means, then the central sums, joined on the (small) per-column mean table.
    Skewness and kurtosis follow as g1 = m3 / m2^1.5 and g2 = m4 / m2^2 - 3.
    """
    keys = _keys(by)
    long = df.select(
        *keys, F.xxhash64(*keys, *columns).alias("_row"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
            for c in columns
        ])).alias("_kv"),
    ).select(*keys, "_row", "_kv.column_name", "_kv.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    means = long.groupBy(*keys, "column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean")
    )
    d = F.col("x") - F.col("mean")
    sums = join_group_figures(long, means, [*keys, "column_name"], part=F.col("_row")).groupBy(*keys, "column_name").agg(
        F.first("n").alias("n"),
        F.first("mean").alias("mean"),
        F.avg(d * d).alias("m2"),
        F.avg(d * d * d).alias("m3"),
        F.avg(d * d * d * d).alias("m4"),
        F.avg(F.abs(d)).alias("mad"),
        F.sum(F.when(F.col("x") != 0, F.log(F.abs("x")))).alias("log_abs_sum"),
        F.count_if(F.col("x") == 0).alias("n_zero"),
        F.count_if(F.col("x") < 0).alias("n_negative"),
    )
    return sums


def skew_kurt(m2: Column, m3: Column, m4: Column) -> tuple[Column, Column]:
    """Population skewness g1 and excess kurtosis g2; null when m2 = 0."""
    ok = m2 > 0
    g1 = F.when(ok, m3 / F.pow(m2, 1.5))
    g2 = F.when(ok, m4 / (m2 * m2) - 3.0)
    return g1, g2


def corr_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over rows where both are non-null.

    One pass: each row emits one record per unordered pair with both values present, and a
    single grouped aggregate forms the co-moments (``regr_sxy``, ``regr_sxx``, ``regr_syy``).
    r is null with fewer than 2 rows or zero variance; the diagonal is 1 when defined.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                     F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for a, b in pairs
        ])).alias("_p")
    ).select("_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(ok & (F.col("a") == F.col("b")), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )
    half = agg.select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), r.alias("r"))
    mirror = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"
    )
    return half.unionByName(mirror)


def nearest_rank_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] | str | None = None,
    names: Sequence[str] | None = None,
    pieces: int | None = None,
) -> DataFrame:
    """Stored values at the 1-based rank nearest ``q * n`` per group (an order statistic, never
    interpolated). Counting is per distinct value, so columns with few distinct values (prices,
    codes) cost little however many rows they have.
    """
    keys = _keys(by)
    names = list(names) if names else [f"q{int(round(q * 100)):02d}" for q in probs]
    ranks = value_ranks(df, value, keys, pieces)
    idx = {
        q: F.least(F.greatest(F.floor(F.col("_n") * F.lit(float(q)) + 0.5), F.lit(1)), F.col("_n")) - 1
        for q in probs
    }
    hits = [(F.col("_lo") <= idx[q]) & (idx[q] < F.col("_hi")) for q in probs]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    aggs = [F.max(F.when(h, F.col("_v"))).alias(n) for h, n in zip(hits, names)]
    picked = ranks.where(cond)
    got = picked.groupBy(*keys).agg(F.first("_n").alias("n"), *aggs) if keys else picked.agg(
        F.first("_n").alias("n"), *aggs)
    return got.select(*keys, F.col("n").cast("long").alias("n"), *names)
