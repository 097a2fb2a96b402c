"""Relational building blocks: deduplication, null-safe joins, group statistics joined back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Whole-row (or subset) distinct; nulls compare equal, as in a grouping."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``on`` where null keys match null keys, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    joined = left.join(r, cond, how)
    keys = [F.coalesce(left[c], r[f"_r_{c}"]).alias(c) if how in ("right", "full", "outer")
            else left[c] for c in on]
    rest = [c for c in left.columns if c not in on] + [c for c in right.columns if c not in on]
    return joined.select(*keys, *rest)


#: Tasks that the rows of one group are spread over when figures of the group are joined to them.
SPREAD = 32


def join_group_figures(
    rows: DataFrame, figures: DataFrame, on: Sequence[str], how: str = "inner", part: Column | None = None
) -> DataFrame:
    """Null-safe join of ``rows`` with ``figures``, a table with one row per group, for groups that may
    be few and large.

    The rows of a group are dealt over ``SPREAD`` parts, each with its own copy of the figures, so no
    task gets a whole group. ``part`` is a whole number that deals the rows; by default a hash of
    the row, which deals equal rows alike, also when a task is repeated.
    """
    part = F.pmod(F.xxhash64(*[f"`{c}`" for c in rows.columns]) if part is None else part, F.lit(SPREAD)).cast("int")
    copies = figures.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return join_null_safe(rows.withColumn("_part", part), copies, [*on, "_part"], how).drop("_part")


def attach_group_stat(
    df: DataFrame, by: Sequence[str] | str, value: str, func: str = "avg", name: str | None = None
) -> DataFrame:
    """Attach each group's statistic of ``value`` to its rows.

    An aggregate joined back on the group key: partial aggregation bounds the first shuffle, and the
    rows of a large group are spread over tasks for the join.
    """
    keys = [by] if isinstance(by, str) else list(by)
    name = name or f"{value}_{func}"
    stat = df.groupBy(*keys).agg(getattr(F, func)(value).alias(name))
    return join_group_figures(df, stat, keys, "left")


def filter_by_group_extreme(
    df: DataFrame, by: Sequence[str] | str, value: str, largest: bool = True
) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) of their group; ties all kept."""
    keys = [by] if isinstance(by, str) else list(by)
    agg = F.max(value) if largest else F.min(value)
    ext = df.groupBy(*keys).agg(agg.alias("_ext"))
    joined = join_null_safe(df, ext, keys, "inner")
    return joined.where(F.col(value) == F.col("_ext")).drop("_ext")


def row_digest128(columns) -> tuple[Column, Column]:
    """Two independent 64-bit hashes over every column and its null flag: a 128-bit row key.

    Null flags keep positions apart (the hash skips nulls). Two different rows share a key with
    probability about n^2 / 2^129 (1e-15 for a trillion rows).
    """
    parts = []
    for c in columns:
        parts += [F.col(f"`{c}`"), F.isnull(F.col(f"`{c}`"))]
    return F.xxhash64(F.lit(0x5EED1), *parts), F.xxhash64(F.lit(0x5EED2), *parts)


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct, returning only ``keep`` columns (all by default).

    With ``keep``, rows are compared by their 128-bit digest, so the shuffle carries the digest
    and the kept columns instead of every column (wide text never moves). Use it for tables
    without floating-point columns, whose -0.0 and NaN hash apart while comparing equal.
    """
    if keep is None:
        return df.dropDuplicates()
    h1, h2 = row_digest128(df.columns)
    return df.select(h1.alias("_h1"), h2.alias("_h2"), *keep).dropDuplicates(["_h1", "_h2"]).select(*keep)
