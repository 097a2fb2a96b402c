"""Ordered window statistics that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. Here each
key's rows are first numbered in order without a per-key task (``ordinals``: coarse
order-preserving blocks, prefix-summed block sizes, numbering inside each block). Rows are then
re-blocked into fixed runs of ``block_rows`` consecutive ordinals; block totals are prefix-summed
on a small per-(key, block) table, and the last ``n - 1`` rows of each block are copied into the
next one, so rolling frames and lags that cross a block edge still see their true predecessors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.operators.ordering import ordinals
from tablesmith.operators.relational import join_null_safe


def running_stats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    coarse: Column | str | None,
    value: str,
    rolling: int = 3,
    lag_cols: Sequence[str] = (),
    block_rows: int = 50_000,
) -> DataFrame:
    """Add running and rolling statistics of ``value`` per key, in ``order`` (unique per key).

    ``coarse`` is an order-preserving key (such as the day of the order timestamp) used to number
    rows in parallel; with None, ranges are sampled. Without ``keys`` the whole table is one
    sequence. Adds ``place`` (from 1), ``running_sum``, ``running_min``, ``running_max``,
    ``rolling_sum`` (this and the previous ``rolling - 1`` rows, null until that many rows exist),
    ``prev_<value>`` and ``prev_<c>`` for each of ``lag_cols``.
    """
    keys, order = list(keys), list(order)
    tail = max(rolling - 1, 1)
    if block_rows < tail:
        raise ValueError("block_rows must be at least rolling - 1")
    coarse_col = F.col(coarse) if isinstance(coarse, str) else coarse
    numbered = ordinals(df, order, keys, block=coarse_col, name="_ord").withColumn(
        "_blk", F.floor(F.col("_ord") / block_rows)
    )
    real = numbered.withColumn("_ghost", F.lit(False))

    per_block = numbered.groupBy(*keys, "_blk").agg(
        F.sum(value).alias("_bsum"), F.min(value).alias("_bmin"), F.max(value).alias("_bmax")
    )
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *keys, "_blk",
        F.sum("_bsum").over(before).alias("_csum"),
        F.min("_bmin").over(before).alias("_cmin"),
        F.max("_bmax").over(before).alias("_cmax"),
    )
    ghosts = (
        numbered.where(F.col("_ord") % block_rows >= block_rows - tail)
        .withColumn("_blk", F.col("_blk") + 1)
        .withColumn("_ghost", F.lit(True))
    )
    rows = join_null_safe(real.unionByName(ghosts), carry, [*keys, "_blk"])

    w = Window.partitionBy(*keys, "_blk").orderBy("_ord")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = w.rowsBetween(-(rolling - 1), Window.currentRow)
    own = F.when(~F.col("_ghost"), F.col(value))
    out = rows.select(
        *df.columns,
        "_ghost",
        (F.col("_ord") + 1).alias("place"),
        (F.coalesce(F.col("_csum"), F.lit(0)) + F.sum(own).over(upto)).alias("running_sum"),
        F.least(F.col("_cmin"), F.min(own).over(upto)).alias("running_min"),
        F.greatest(F.col("_cmax"), F.max(own).over(upto)).alias("running_max"),
        F.when(F.count(F.lit(1)).over(frame) >= rolling, F.sum(value).over(frame)
               ).alias("rolling_sum"),
        F.lag(value).over(w).alias(f"prev_{value}"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in lag_cols],
    )
    return out.where(~F.col("_ghost")).drop("_ghost")
