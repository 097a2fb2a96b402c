"""Partition sizing for iterative fits.

An iterative learner (L-BFGS, gradient descent, k-means, tree levels) launches one Spark job per
pass, so a training table split into many small partitions pays task overhead on every pass.
Training tables are coalesced (no shuffle) to about ``rows_per_partition`` rows per partition and
cached; a large table keeps as many partitions as its size calls for.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def for_iterations(df: DataFrame, rows: int | None = None, rows_per_partition: int = 100_000) -> DataFrame:
    """``df`` coalesced to about ``rows / rows_per_partition`` partitions and cached."""
    n = df.count() if rows is None else rows
    target = max(1, math.ceil(n / rows_per_partition))
    if target < df.rdd.getNumPartitions():
        df = df.coalesce(target)
    return df.cache()
