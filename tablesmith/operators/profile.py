"""Table profiles: types, null and distinct counts, frequent values and dominated columns.

Every profile unfolds the columns of each type into ``(column, value)`` pairs and counts them in one
grouped aggregate (combined map-side), instead of running one job per column. Values are counted in
their own type; only the distinct ones become text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def python_text(col: Column | str, dtype: T.DataType) -> Column:
    """A value as text, with doubles in shortest round-trip form written like Python's ``repr``
    (``12345678.5``, not ``1.23456785E7``); other types use Spark's cast to string."""
    c = F.col(col) if isinstance(col, str) else col
    if not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.cast("string")
    s = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    a = F.abs(c)
    sci = s.contains("E") & (a >= F.lit(1e-4)) & (a < F.lit(1e16))
    # outside that range both write scientific notation: 1.0E16 -> 1e+16, 1.5E-5 -> 1.5e-05
    pattern = r"^(-?[0-9]+)(\.[0-9]+)?E(-?)([0-9]+)$"
    frac = F.regexp_extract(s, pattern, 2)
    mantissa = F.concat(F.regexp_extract(s, pattern, 1), F.when(frac == ".0", F.lit("")).otherwise(frac))
    sign = F.when(F.regexp_extract(s, pattern, 3) == "-", F.lit("-")).otherwise(F.lit("+"))
    digits = F.regexp_extract(s, pattern, 4)
    exponent = F.when(F.length(digits) >= 2, digits).otherwise(F.lpad(digits, 2, "0"))
    python_sci = F.concat(mantissa, F.lit("e"), sign, exponent)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(sci, plain)
        .when(s.contains("E"), python_sci)
        .otherwise(s)
    )


def long_text(df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``(keys..., position, column_name, value)`` with values as text."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    pos = {c: i for i, c in enumerate(df.columns)}
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[
        F.struct(
            F.lit(pos[c]).alias("position"),
            F.lit(c).alias("column_name"),
            python_text(F.col(f"`{c}`"), types[c]).alias("value"),
        )
        for c in cols
    ])
    return df.select(*keys, F.explode(pairs).alias("_kv")).select(*keys, "_kv.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, rows, null cells and distinct non-null values."""
    types = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = df.sparkSession.createDataFrame(types, "position int, column_name string, dtype string")
    nulls = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c, _ in types],
    )
    null_long = nulls.select(
        "n_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
                            for i, c, _ in types])).alias("_kv"),
    ).select("n_rows", "_kv.*")
    distinct = value_counts_long(df, df.columns).where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"))
    return (
        meta.join(null_long, "column_name")
        .join(distinct, "column_name", "left")
        .select("position", "column_name", "dtype", "n_rows", "n_null",
                F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))
    )


def value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every value of every column as text, null counted as a value."""
    by_type: dict[T.DataType, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType, []).append(c)
    counts = []
    for dtype, names in by_type.items():
        cells = df.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in names])).alias("at", "value"))
        counted = cells.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
        name = F.get(F.array(*map(F.lit, names)), F.col("at"))
        counts.append(counted.select(name.alias("column_name"), python_text("value", dtype).alias("value"), "n"))
    return reduce(DataFrame.union, counts)


def top_values(counts: DataFrame, null_last: bool = True) -> DataFrame:
    """Most frequent value per column from ``value_counts_long``: ties to the smallest text,
    null after every text (or skipped when ``null_last`` is False)."""
    if not null_last:
        counts = counts.where(F.col("value").isNotNull())
    order = F.struct((-F.col("n")).alias("nn"), F.col("value").isNull().alias("isnull"),
                     F.col("value").alias("v"))
    return counts.groupBy("column_name").agg(
        F.min_by(F.struct(F.col("value").alias("top"), F.col("n").alias("freq")), order).alias("_t"),
        F.sum("n").alias("rows"),
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("unique"),
    ).select("column_name", "_t.top", "_t.freq", "rows", "unique")


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value and its count."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = value_counts_long(df, cols)
    nonnull = counts.where(F.col("value").isNotNull())
    top = top_values(nonnull, null_last=False)
    meta = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return meta.join(top, "column_name", "left").select(
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def low_cardinality_report(df: DataFrame, max_distinct: int = 4) -> DataFrame:
    """Value frequencies of columns with fewer than ``max_distinct`` values (null is a value)."""
    counts = value_counts_long(df, df.columns)
    k = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_k")).where(
        F.col("_k") < max_distinct
    )
    return counts.join(k.select("column_name"), "column_name")


def flat_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Columns dominated by one value: top value (null counts, ties to the smallest text, null
    last), its share of rows, and whether the share exceeds ``threshold``."""
    top = top_values(value_counts_long(df, columns))
    share = F.col("freq") / F.col("rows")
    return top.select("column_name", "top", share.alias("share"), (share > threshold).alias("flat"))
