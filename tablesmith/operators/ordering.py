"""Order-dependent operators without a single-task window: seeded hash keys, exact samples,
row ordinals, positional slices and top-k.

Ordinals follow the same plan as exact quantiles: rows are cut into ranges (fixed ranges of a
uniform hash, or range partitions of the order columns with sampled boundaries), range sizes are
prefix-summed on a small table, and rows are numbered inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.operators.relational import join_null_safe
from tablesmith.operators.stats import _range_pieces


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of ``seed`` and the key columns: a repeatable pseudo-random order that
    depends only on the seed and the key, never on partitioning or file order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_block(h: Column, bits: int = 8) -> Column:
    """Fixed equal-width ranges of a 64-bit hash (2**bits of them), in hash order."""
    return F.shiftright(h, 64 - bits)


def ordinals(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    block: Column | None = None,
    name: str = "ordinal",
    pieces: int | None = None,
) -> DataFrame:
    """Number rows 0.. in ``order`` within each ``by`` group (order should be unique).

    ``block`` is an order-preserving coarse key (such as fixed ranges of a uniform hash); without
    it, rows are range-partitioned on (group, order) with sampled boundaries into ``pieces``
    ranges (default: the session's shuffle partitions). Piece sizes are prefix-summed on a small
    table and rows are numbered inside each piece, so no task holds a whole group.
    """
    order, keys = list(order), list(by)
    if block is not None:
        df = df.withColumn("_blk", block)
    else:
        df = _range_pieces(df, keys, order, pieces).withColumnRenamed("_pid", "_blk")
    sizes = df.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    sizes = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_bn").over(Window.partitionBy(*keys).orderBy("_blk")
                              .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_bn")
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return join_null_safe(df, sizes, [*keys, "_blk"]).withColumn(
        name, (F.col("_off") + F.row_number().over(w) - 1).cast("long")
    ).drop("_off", "_blk")


def exact_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the ``n`` smallest seeded hashes of ``key`` (a top-k, so
    each task keeps at most ``n`` candidates)."""
    h = seeded_hash(seed, key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank (ties broken by the full order)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def resolve_slice(start: int | None, stop: int | None, n: int) -> tuple[int, int]:
    """Python slice bounds over n rows: negatives count from the end, clipped to 0..n."""
    s = 0 if start is None else (start + n if start < 0 else start)
    e = n if stop is None else (stop + n if stop < 0 else stop)
    s, e = max(0, min(s, n)), max(0, min(e, n))
    return s, max(s, e)


def row_slice(
    df: DataFrame, order: str, start: int | None, stop: int | None, n: int, topk_limit: int = 10000
) -> DataFrame:
    """Rows at positions [start, stop) in ``order`` (Python slice rules), with ``position``.

    A slice within ``topk_limit`` rows of either end is a top-k from that end, so each task keeps
    at most that many candidates; other slices number all rows with :func:`ordinals`.
    """
    s, e = resolve_slice(start, stop, n)
    if e <= s:
        return ordinals(df.limit(0), [order], name="position")
    if e <= topk_limit:
        head = df.orderBy(F.col(order).asc()).limit(e)
        pos = F.row_number().over(Window.orderBy(F.col(order).asc())) - 1
        return head.withColumn("position", pos.cast("long")).where(F.col("position") >= s)
    if n - s <= topk_limit:
        tail = df.orderBy(F.col(order).desc()).limit(n - s)
        pos = F.lit(n) - F.row_number().over(Window.orderBy(F.col(order).desc()))
        return tail.withColumn("position", pos.cast("long")).where(F.col("position") < e)
    numbered = ordinals(df, [order], name="position")
    return numbered.where((F.col("position") >= s) & (F.col("position") < e))
