"""Evaluation metrics as aggregates: confusion counts, classification reports, regression error.

Everything is computed from the confusion counts (at most classes x classes rows), so the only
pass over the scored rows is one grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str, labels: Sequence | None = None) -> DataFrame:
    """(actual, predicted, n) for every pair of ``labels`` (default: all seen), zeros included.

    The label set is small (one entry per class), so the label grid is built on the driver.
    """
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spark = df.sparkSession
    if labels is None:
        seen = counts.select(F.col("actual").alias("l")).union(counts.select(F.col("prediction")))
        labels = sorted(r[0] for r in seen.distinct().collect() if r[0] is not None)
    dtype = counts.schema["actual"].dataType.simpleString()
    grid = spark.createDataFrame(
        [(a, p) for a in labels for p in labels], f"actual {dtype}, prediction {dtype}"
    )
    return grid.join(counts, ["actual", "prediction"], "left").select(
        "actual", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _safe(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class(conf: DataFrame) -> DataFrame:
    """Per class: tp, support (actual count), predicted count, precision, recall, f1 (0/0 = 0)."""
    sup = conf.groupBy(F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("prediction"), F.col("n"))).alias("tp"),
    )
    pred = conf.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("n_pred"))
    j = sup.join(pred, "label", "full").fillna(0, subset=["support", "tp", "n_pred"])
    p = _safe(F.col("tp"), F.col("n_pred"))
    r = _safe(F.col("tp"), F.col("support"))
    return j.select(
        "label", F.col("support").cast("long").alias("support"), "tp", "n_pred",
        p.alias("precision"), r.alias("recall"), _safe(2 * p * r, p + r).alias("f1"),
    )


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows per class label (as text), then 'accuracy', 'macro avg' and 'weighted avg'
    (support = all rows); precision and recall are null on the accuracy row."""
    conf = confusion_counts(df, actual, predicted)
    pc = per_class(conf)
    classes = pc.select(
        F.col("label").cast("string").alias("row_label"), "precision", "recall", "f1", "support"
    )
    tot = pc.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n")
    acc = tot.select(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), _safe(F.col("tp"), n).alias("f1"),
                     n.cast("long").alias("support"))
    macro = tot.select(F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), n.cast("long").alias("support"))
    weighted = tot.select(F.lit("weighted avg").alias("row_label"), _safe(F.col("wp"), n).alias("precision"),
                          _safe(F.col("wr"), n).alias("recall"), _safe(F.col("wf"), n).alias("f1"),
                          n.cast("long").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def binary_rule_report(df: DataFrame, actual: str, predicted: str, labels=(0, 1)) -> DataFrame:
    """Confusion counts over ``labels`` x ``labels`` with zeros, each row carrying the
    precision, recall and f1 of its actual class and the overall accuracy."""
    conf = confusion_counts(df, actual, predicted, list(labels))
    pc = per_class(conf).select(F.col("label").alias("actual"), "precision", "recall", "f1")
    acc = conf.agg(_safe(F.sum(F.when(F.col("actual") == F.col("prediction"), F.col("n"))),
                         F.sum("n")).alias("a")).select("a").scalar()
    return conf.join(pc, "actual", "left").select(
        F.col("actual").cast("int").alias("actual"), F.col("prediction").cast("int").alias("prediction"),
        "n", F.col("precision").alias("precision_c"), F.col("recall").alias("recall_c"),
        F.col("f1").alias("f1_c"), acc.alias("accuracy"),
    )


def class_scores(df: DataFrame, actual: str, predicted: str, positive=1) -> DataFrame:
    """One row: accuracy and precision, recall and f1 of the ``positive`` class."""
    a, p = F.col(actual), F.col(predicted)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(a == p).alias("ok"),
        F.count_if((a == positive) & (p == positive)).alias("tp"),
        F.count_if(p == positive).alias("pp"),
        F.count_if(a == positive).alias("ap"),
    )
    prec = _safe(F.col("tp"), F.col("pp"))
    rec = _safe(F.col("tp"), F.col("ap"))
    return agg.select(
        _safe(F.col("ok"), F.col("n")).alias("accuracy"), prec.alias("precision"),
        rec.alias("recall"), _safe(2 * prec * rec, prec + rec).alias("f1"),
        F.col("n").alias("n"),
    )


def ordered_sum(value: Column) -> Column:
    """Sum of a few values in ascending order, so that groups of equal values get equal sums."""
    return F.aggregate(F.sort_array(F.collect_list(value)), F.lit(0.0), lambda total, v: total + v)


def weighted_f1(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted F1 per group ``by`` (one grouped count, then small aggregates).

    Each count goes to its actual and to its predicted class, so the scored rows are read once.
    """
    keys = list(by)
    conf = df.groupBy(*keys, F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    none, hit = F.lit(0).cast("long"), F.when(F.col("a") == F.col("p"), F.col("n")).otherwise(0)
    sides = F.array(
        F.struct(F.col("a").alias("c"), F.col("n").alias("support"), hit.alias("tp"), none.alias("n_pred")),
        F.struct(F.col("p").alias("c"), none.alias("support"), none.alias("tp"), F.col("n").alias("n_pred")))
    j = conf.select(*keys, F.inline(sides)).groupBy(*keys, "c").agg(*[F.sum(c).alias(c) for c in ("support", "tp", "n_pred")])
    prec = _safe(F.col("tp"), F.col("n_pred"))
    rec = _safe(F.col("tp"), F.col("support"))
    f1 = _safe(2 * prec * rec, prec + rec)
    out = j.groupBy(*keys).agg((ordered_sum(f1 * F.col("support")) / F.sum("support")).alias("f1"))
    return out


def regression_errors(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: mean absolute error, mean squared error and its root."""
    r = F.col(actual) - F.col(predicted)
    return df.agg(F.avg(F.abs(r)).alias("mae"), F.avg(r * r).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))

