"""As-of joins: each row gets the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_at: str, right_at: str, ties: Sequence[str] = ()) -> DataFrame:
    """``left`` with the other columns of the latest row of ``right`` that has the same ``by`` values and is
    dated no later; nulls where there is none.

    Both tables are merged in time order within each key and the last row of ``right`` is carried
    forward, so the work is one sort, however many rows precede another. Of rows of ``right`` with
    one date, that with the largest ``ties`` counts. Null keys match each other; rows of ``right``
    without a date match nothing, and rows of ``left`` without one find nothing.
    """
    rest = [c for c in right.columns if c not in by]
    found = F.struct(*rest)
    rows = left.select(*by, F.col(left_at).alias("_at"), F.lit(1).alias("_side"), *[F.lit(None).alias(f"_t{i}") for i, _ in enumerate(ties)],
                       F.struct(*left.columns).alias("_row"))
    events = right.where(F.col(right_at).isNotNull()).select(
        *by, F.col(right_at).alias("_at"), F.lit(0).alias("_side"), *[F.col(t).alias(f"_t{i}") for i, t in enumerate(ties)], found.alias("_found"))
    order = Window.partitionBy(*by).orderBy("_at", "_side", *[f"_t{i}" for i, _ in enumerate(ties)])
    merged = rows.unionByName(events, allowMissingColumns=True).withColumn(
        "_found", F.last("_found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return merged.where("_side = 1").select("_row.*", *[F.col("_found")[c].alias(c) for c in rest])
