"""Table verbs: choosing, renaming and updating columns, keyed lookups, unions and joins with
provenance, per-group first/last values, arg-extremes, products, value counts and cumulative
statistics. Each is a lazy DataFrame transformation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tablesmith.operators.ordering import ordinals
from tablesmith.operators.relational import join_null_safe

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def _missing_as_null(column: str) -> Column:
    """The column with NaN turned into null, so running figures skip it as missing."""
    c = F.col(column)
    return F.when(~F.isnan(c), c)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Columns of one kind: 'number', 'text', 'bool' or 'time'."""
    kinds = {
        "number": NUMERIC_TYPES, "text": (T.StringType,), "bool": (T.BooleanType,),
        "time": (T.DateType, T.TimestampType, T.TimestampNTZType),
    }[kind]
    return df.select(*[f"`{f.name}`" for f in df.schema.fields if isinstance(f.dataType, kinds)])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, failing on names the table does not have (Spark silently ignores them)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping; unknown names fail."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.withColumnsRenamed(mapping)


def conditional_update(df: DataFrame, column: str, mask: Column, value) -> DataFrame:
    """Set ``column`` to ``value`` where ``mask`` holds (a null mask leaves the value)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(F.coalesce(mask, F.lit(False)), v.cast(dict(df.dtypes)[column]))
                         .otherwise(F.col(column)))


def key_lookup(df: DataFrame, key: str, values=None, low=None, high=None) -> DataFrame:
    """Rows whose ``key`` is in ``values``, or within [low, high] (both ends included); the
    predicate reaches the scan as a pushed filter."""
    cond = F.lit(True)
    if values is not None:
        cond = cond & F.col(key).isin(list(values))
    if low is not None:
        cond = cond & (F.col(key) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(key) <= F.lit(high))
    return df.where(cond)


def union_rows(frames: Sequence[DataFrame], sort_columns: bool = False) -> DataFrame:
    """Stack tables matching columns by name; a column missing from a table is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*sorted(out.columns)) if sort_columns else out


def union_tagged(frames: dict[str, DataFrame], tag: str = "source", shared_only: bool = True,
                 unique_key: Sequence[str] | None = None) -> DataFrame:
    """Stack tables keeping only shared columns, tagging each row with its table's name; with
    ``unique_key``, fail when a key occurs twice across the tables (checked by one aggregate)."""
    names = list(frames)
    cols = [c for c in frames[names[0]].columns if all(c in f.columns for f in frames.values())] \
        if shared_only else None
    parts = [(f.select(*cols) if cols else f).withColumn(tag, F.lit(n)) for n, f in frames.items()]
    out = union_rows(parts)
    if unique_key:
        dup = out.groupBy(*unique_key).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError(f"duplicate keys on {list(unique_key)}")
    return out


def join_with_indicator(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "full",
                        suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join that keeps one copy of the keys, suffixes other shared names, and adds
    ``_merge`` = 'both', 'left_only' or 'right_only'."""
    on = list(on)
    shared = [c for c in left.columns if c in right.columns and c not in on]
    l_ = left.select(*on, *[F.col(c).alias(c + suffixes[0] if c in shared else c)
                            for c in left.columns if c not in on], F.lit(True).alias("_in_l"))
    r_ = right.select(*[F.col(c).alias(f"_rk_{c}") for c in on],
                      *[F.col(c).alias(c + suffixes[1] if c in shared else c)
                        for c in right.columns if c not in on], F.lit(True).alias("_in_r"))
    cond = None
    for c in on:
        e = l_[c] == r_[f"_rk_{c}"]
        cond = e if cond is None else cond & e
    j = l_.join(r_, cond, how)
    keys = [F.coalesce(l_[c], r_[f"_rk_{c}"]).alias(c) for c in on]
    merge = F.when(F.col("_in_l") & F.col("_in_r"), "both").when(F.col("_in_l"), "left_only") \
        .otherwise("right_only")
    rest = [c for c in j.columns if c not in on and not c.startswith("_rk_") and c not in ("_in_l", "_in_r")]
    return j.select(*keys, *rest, merge.alias("_merge"))


def concat_columns(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Align tables side by side on a row key (full join); repeated column names get the
    table's position as a suffix."""
    out = frames[0]
    seen = set(out.columns)
    for i, f in enumerate(frames[1:], start=1):
        ren = {c: f"{c}_{i}" for c in f.columns if c != key and c in seen}
        f = f.withColumnsRenamed(ren)
        seen |= set(f.columns)
        out = out.join(f, key, "full")
    return out


def table_info(df: DataFrame) -> DataFrame:
    """Rows, columns and the number of columns of each Spark type, as one small table."""
    spark = df.sparkSession
    kinds = {}
    for f in df.schema.fields:
        kinds[f.dataType.simpleString()] = kinds.get(f.dataType.simpleString(), 0) + 1
    n = df.select(F.count(F.lit(1))).scalar()
    meta = spark.createDataFrame([(k, v) for k, v in sorted(kinds.items())], "dtype string, n_columns int")
    return meta.select(n.alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"), "dtype", "n_columns")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, null counted as one value."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str, normalize: bool = False) -> DataFrame:
    """Frequencies of non-null values, largest first (ties by value); shares of all non-null
    rows when ``normalize``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if normalize:
        total = counts.select(F.sum("n")).scalar()
        counts = counts.withColumn("share", F.col("n") / total)
    return counts.orderBy(F.col("n").desc(), F.col(column).asc())


def product_of(column: str) -> Column:
    """Product of non-null values (an aggregate)."""
    return F.product(F.col(column))


def arg_extremes(df: DataFrame, value: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Label of the smallest and largest non-null value per group; ties to the first label."""
    rows = df.where(F.col(value).isNotNull())
    aggs = [F.min_by(label, F.struct(F.col(value), F.col(label))).alias("idxmin"),
            F.min_by(label, F.struct(-F.col(value), F.col(label))).alias("idxmax")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def first_last_non_null(df: DataFrame, value: str, order: str, by: Sequence[str]) -> DataFrame:
    """First and last non-null ``value`` per group in ``order`` (aggregates, no window)."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*by).agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))


def cumulative(df: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = (),
               block_rows: int = 50_000) -> DataFrame:
    """Running sum, minimum, maximum and product of ``value`` in ``order`` within ``by``;
    rows with a null value stay null (nulls are skipped by the running figures).

    Without ``by`` the whole table is one sequence: it is cut into blocks of ``block_rows`` rows,
    and each block continues from the figures of the blocks before it.
    """
    v = _missing_as_null(value)
    figures = {"cumsum": F.sum, "cummin": F.min, "cummax": F.max, "cumprod": F.product}
    if by:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select(*df.columns, *[F.when(v.isNotNull(), f(v).over(w)).alias(name) for name, f in figures.items()])
    rows = ordinals(df, order, name="_ord").withColumn("_run", F.floor(F.col("_ord") / block_rows))
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_run").agg(*[f(v).alias(name) for name, f in figures.items()])
    carried = blocks.select("_run", *[f(name).over(before).alias(f"_{name}") for name, f in figures.items()])
    w = Window.partitionBy("_run").orderBy("_ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = {name: f(v).over(w) for name, f in figures.items()}
    joined = {"cumsum": F.coalesce("_cumsum", F.lit(0)) + own["cumsum"], "cummin": F.least("_cummin", own["cummin"]),
              "cummax": F.greatest("_cummax", own["cummax"]), "cumprod": F.coalesce("_cumprod", F.lit(1.0)) * own["cumprod"]}
    return join_null_safe(rows, carried, ["_run"]).select(
        *df.columns, *[F.when(v.isNotNull(), c).alias(name) for name, c in joined.items()])


def diff_pct_change(df: DataFrame, value: str, order: Sequence[str], by: Sequence[str],
                    fill_forward: bool = False) -> DataFrame:
    """Change from the previous row and its ratio to the previous value (null when that is 0);
    ``fill_forward`` first carries the last non-null value forward, as some readers do."""
    w = Window.partitionBy(*by).orderBy(*order)
    v = _missing_as_null(value)
    if fill_forward:
        v = F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df2 = df.withColumn("_v", v)
    prev = F.lag("_v").over(w)
    return df2.withColumn("diff", F.col("_v") - prev).withColumn(
        "pct_change", F.try_divide((F.col("_v") - prev).cast("double"), F.when(prev != 0, prev))
    ).drop("_v")


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column."""
    return df.dropna(subset=list(subset) if subset else None)
