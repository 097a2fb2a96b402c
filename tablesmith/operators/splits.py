"""Exact, repeatable train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their key, so the choice depends only on the seed and the
key. Sizes are exact: the test size is ``ceil(share * n)`` and classes share it by largest
remainder. Each class is numbered in fixed hash ranges (``ordinals``), so a large class is
spread over many tasks rather than one window partition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.ordering import hash_block, ordinals, seeded_hash


def holdout_size(share: float, n: int) -> int:
    """``ceil(share * n)`` with the share read as the decimal it is written as."""
    return math.ceil(Fraction(str(share)) * n)


def class_quotas(counts: dict, share: float) -> dict:
    """Test rows per class: floor of the proportional share, then the remaining places to the
    largest fractional remainders, ties to the smaller class label."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    total = holdout_size(share, n)
    exact = {c: Fraction(total * k, n) for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _numbered(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    h = df.withColumn("_h", seeded_hash(seed, key))
    return ordinals(h, ["_h", key], by=[label], block=hash_block(F.col("_h")), name="_r")


def stratified_split(
    df: DataFrame, label: str, key: str, test_share: float, seed: int, name: str = "split"
) -> DataFrame:
    """Add ``name`` = 'train' or 'test' with exact per-class test quotas.

    Only the class counts (one number per class) reach the driver.
    """
    quotas = class_quotas(_class_counts(df, label), test_share)
    qmap = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    num = _numbered(df, label, key, seed)
    return num.withColumn(
        name, F.when(F.col("_r") < qmap[F.col(label)], "test").otherwise("train")
    ).drop("_h", "_r")


def random_split(df: DataFrame, key: str, test_share: float, seed: int, name: str = "split") -> DataFrame:
    """Add ``name`` = 'train' or 'test' with exactly ``ceil(share * n)`` test rows."""
    tagged = df.withColumn("_cls", F.lit(0))
    return stratified_split(tagged, "_cls", key, test_share, seed, name).drop("_cls")


def stratified_folds(df: DataFrame, label: str, key: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """Add ``name`` in 0..k-1: within each class of c rows, folds get ceil(c/k) or floor(c/k)
    rows, the larger ones first, as consecutive splitting of the hash order does."""
    counts = _class_counts(df, label)
    cmap = F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(n))])
    num = _numbered(df, label, key, seed).withColumn("_c", cmap[F.col(label)])
    q = F.floor(F.col("_c") / k)
    rem = F.col("_c") - q * k
    big = rem * (q + 1)
    fold = F.when(F.col("_r") < big, F.floor(F.col("_r") / (q + 1))).otherwise(
        rem + F.floor((F.col("_r") - big) / F.greatest(q, F.lit(1)))
    )
    return num.withColumn(name, fold.cast("int")).drop("_h", "_r", "_c")
