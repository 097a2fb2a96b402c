"""Credit-applicant jobs: summaries, sentinel cleanup, fitted imputation and scaling, rule
evaluation, neighbour-vote classifiers with model search, and a perceptron classifier."""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.operators.metrics import binary_rule_report, classification_report, ordered_sum, weighted_f1
from tablesmith.operators.neighbors import knn, vote, vote_all
from tablesmith.operators.scaling import fit_column_stats, minmax, standardize, unstandardize
from tablesmith.operators.sizing import for_iterations
from tablesmith.operators.splits import stratified_folds, stratified_split
from tablesmith.operators.stats import describe_columns, exact_quantiles, value_ranks
from tablesmith.session import run_dir
from tablesmith.sources import read_table

LABEL = "serious_dlqin2yrs"
#: The ten applicant features, in the export's order.
FEATURES = [
    "revolving_utilization_of_unsecured_lines", "age", "number_of_time30_59_days_past_due_not_worse",
    "debt_ratio", "monthly_income", "number_of_open_credit_lines_and_loans",
    "number_of_times90_days_late", "number_real_estate_loans_or_lines",
    "number_of_time60_89_days_past_due_not_worse", "number_of_dependents",
]
#: The three late-payment counts that carry reporting codes.
LATE_COUNTS = [
    "number_of_time30_59_days_past_due_not_worse", "number_of_time60_89_days_past_due_not_worse",
    "number_of_times90_days_late",
]
#: Reporting codes in the late-payment counts that mean "unknown", not a count.
SENTINELS = [96, 98]

#: The jobs of this module, by name.
JOBS = (
    "credit_describe",
    "credit_sentinel_cleanup",
    "credit_median_impute",
    "credit_standard_scale",
    "credit_rule_evaluation",
    "credit_knn_loo_proba",
    "credit_knn_grid_search",
    "credit_knn_random_search",
    "credit_decision_grid",
    "credit_mlp",
    "credit_mlp_weights",
    "credit_income_bins",
)



def applicants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credit_applicants")


def credit_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the label and every feature."""
    return describe_columns(applicants(spark, root), [LABEL, *FEATURES])


def credit_sentinel_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Reporting codes 96 and 98 in the late-payment counts become null; count replacements."""
    a = applicants(spark, root)
    hit = {c: F.col(c).isin(SENTINELS) for c in LATE_COUNTS}
    n_replaced = sum((F.coalesce(h, F.lit(False)).cast("int") for h in hit.values()), F.lit(0))
    return a.select(
        "row_id",
        *[F.when(~F.coalesce(hit[c], F.lit(False)), F.col(c)).alias(c) for c in LATE_COUNTS],
        n_replaced.cast("int").alias("n_replaced"),
    )


def credit_median_impute(spark: SparkSession, root: str, test_share: float = 0.3, seed: int = 101) -> DataFrame:
    """Fill missing income and dependents with medians of the training applicants only."""
    a = stratified_split(applicants(spark, root), LABEL, "row_id", test_share, seed, "part")
    cols = ["monthly_income", "number_of_dependents"]
    train_long = a.where(F.col("part") == "train").select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("_kv")).select("_kv.*")
    med = exact_quantiles(train_long, "v", [0.5], "c", ["median"])
    m = med.agg(*[F.max(F.when(F.col("c") == c, F.col("median"))).alias(c) for c in cols]).select(
        F.struct(*cols)).scalar()
    return a.select(
        "row_id", "part",
        F.col("monthly_income").isNull().alias("income_was_null"),
        F.col("number_of_dependents").isNull().alias("dependents_was_null"),
        F.coalesce("monthly_income", m["monthly_income"]).alias("monthly_income"),
        F.coalesce("number_of_dependents", m["number_of_dependents"]).alias("number_of_dependents"),
    )


def credit_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Long form of z-score and min-max scaling with the inverse transform, per applicant and
    feature, from statistics fitted over non-null values."""
    a = applicants(spark, root)
    st = fit_column_stats(a, FEATURES)
    entries = []
    for c in FEATURES:
        z = standardize(st, c)
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
            z.alias("z"), minmax(st, c).alias("minmax"), unstandardize(st, c, z).alias("restored"),
        ))
    return a.select("row_id", F.explode(F.array(*entries)).alias("_kv")).select("row_id", "_kv.*")


def credit_income_bins(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Applicants and distress rate by income bin. Bins hold about equally many applicants, equal incomes
    share one, and applicants without an income are in bin 0."""
    income = F.when(~F.isnan("monthly_income"), F.col("monthly_income"))
    groups = applicants(spark, root).groupBy(income.alias("income")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("bad"))
    ranks = value_ranks(applicants(spark, root), "monthly_income")
    place = ranks.select(F.col("_v").alias("income"), F.ceil(bins * (F.col("_lo") + 1) / F.col("_n")).cast("int").alias("bin"))
    return groups.join(place, "income", "left").groupBy(F.coalesce("bin", F.lit(0)).alias("bin")).agg(
        F.min("income").alias("income_min"), F.max("income").alias("income_max"), F.sum("n").alias("n_applicants"),
        F.sum("bad").alias("n_distress"), (F.sum("bad") / F.sum("n")).alias("distress_rate"))


def credit_rule_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class report of the rule 'any ninety-day late payment'."""
    a = applicants(spark, root).select(
        F.col(LABEL).cast("int").alias("actual"),
        (F.col("number_of_times90_days_late") > 0).cast("int").alias("prediction"),
    )
    return binary_rule_report(a, "actual", "prediction")



# Neighbour votes ------------------------------------------------------------------------------

def complete_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with every feature present."""
    return applicants(spark, root).dropna(subset=FEATURES)


def _standardized(df: DataFrame, fit_on: DataFrame) -> DataFrame:
    st = fit_column_stats(fit_on, FEATURES)
    return df.withColumns({c: standardize(st, c) for c in FEATURES})


def credit_knn_loo_proba(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every applicant, the share of distress among its k nearest other applicants
    (standardised features, ties to the smaller id) and the majority prediction."""
    a = complete_applicants(spark, root)
    s = _standardized(a, a).select("row_id", LABEL, *FEATURES).cache()
    nb = knn(s, s, FEATURES, k, "row_id", "row_id", LABEL, exclude="row_id")
    v = vote(nb, "row_id", k, "uniform")
    return v.select("row_id", F.col("p_1").alias("proba"),
                    (F.col("p_1") > 0.5).cast("int").alias("prediction"))


#: The neighbour-classifier grid: k = 1..10 with uniform or inverse-distance votes, in grid order.
KNN_GRID = [(k, w) for k in range(1, 11) for w in ("uniform", "distance")]


def knn_search_frame(spark: SparkSession, root: str, test_share: float = 0.3, seed: int = 30,
                     folds: int = 5) -> DataFrame:
    """Complete applicants split train/test (stratified), standardised with training statistics,
    training rows assigned to stratified folds (test rows get fold -1)."""
    a = stratified_split(complete_applicants(spark, root), LABEL, "row_id", test_share, seed)
    a = _standardized(a, a.where(F.col("split") == "train"))
    train = stratified_folds(a.where(F.col("split") == "train"), LABEL, "row_id", folds, seed)
    test = a.where(F.col("split") == "test").withColumn("fold", F.lit(-1))
    return train.unionByName(test).select("row_id", LABEL, "split", "fold", *FEATURES).cache()


def knn_candidate_scores(frame: DataFrame, k_max: int = 10) -> DataFrame:
    """Mean over folds of the support-weighted F1 of every (k, weighting) candidate.

    One neighbour search at ``k_max`` serves every candidate: each query's neighbours come from
    the other folds only, and smaller k are prefixes of the same list.
    """
    train = frame.where(F.col("split") == "train")
    nb = knn(train, train, FEATURES, k_max, "row_id", "row_id", LABEL, exclude="fold")
    preds = vote_all(nb, "row_id", k_max).join(train.select("row_id", LABEL, "fold").hint("shuffle_hash"), "row_id")
    f1 = weighted_f1(preds, LABEL, "prediction", ["k", "weights", "fold"])
    return f1.groupBy("k", "weights").agg((ordered_sum(F.col("f1")) / F.count("f1")).alias("mean_f1"))


def _ranked(scores: DataFrame) -> DataFrame:
    rank = F.rank().over(Window.orderBy(F.col("mean_f1").desc()))
    return scores.select(F.col("k").cast("int").alias("n_neighbors"), "weights", "mean_f1",
                         rank.cast("int").alias("rank"))


def refit_test_f1(frame: DataFrame, k: int, weights: str) -> float:
    """Weighted F1 on the test rows of the candidate refitted on all training rows."""
    train = frame.where(F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    nb = knn(test, train, FEATURES, k, "row_id", "row_id", LABEL)
    pred = vote(nb, "row_id", k, weights).join(test.select("row_id", LABEL), "row_id")
    return weighted_f1(pred, LABEL, "prediction").first()["f1"]


def _search(spark: SparkSession, root: str, candidates, job: str, out: str | None) -> DataFrame:
    frame = knn_search_frame(spark, root)
    scores = knn_candidate_scores(frame).cache()
    keep = spark.createDataFrame(candidates, "k int, weights string")
    rows = _ranked(scores.join(keep, ["k", "weights"])).collect()
    best = {(r["n_neighbors"], r["weights"]): r["mean_f1"] for r in rows}
    top = max(best.values())
    k, w = next(c for c in candidates if best[c] == top)
    out = out or run_dir(spark, job)
    spark.createDataFrame([(k, w, top, refit_test_f1(frame, k, w))],
                          "n_neighbors int, weights string, mean_f1 double, test_f1 double"
                          ).write.json(f"{out}/best_candidate")
    scores.unpersist()
    frame.unpersist()
    return spark.createDataFrame(rows, "n_neighbors int, weights string, mean_f1 double, rank int")


def credit_knn_grid_search(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grid search over k = 1..10 and uniform or distance votes with five stratified folds,
    scored by support-weighted F1; the best candidate is refitted and scored on the test rows."""
    return _search(spark, root, KNN_GRID, "credit_knn_grid_search", out)


def credit_knn_random_search(spark: SparkSession, root: str, n_iter: int = 10, seed: int = 42,
                             out: str | None = None) -> DataFrame:
    """Random search: ``n_iter`` distinct candidates of the same grid drawn with ``seed``,
    scored on the same folds as the grid search."""
    picked = random.Random(seed).sample(KNN_GRID, n_iter)
    return _search(spark, root, picked, "credit_knn_random_search", out)


def credit_decision_grid(spark: SparkSession, root: str, k: int = 7, steps: int = 101) -> DataFrame:
    """Predicted class over a steps x steps mesh of age and utilisation (raw units, from min - 1
    to max + 1) by a distance-weighted k-neighbour vote: the data behind a decision-region plot."""
    feats = ["age", "revolving_utilization_of_unsecured_lines"]
    a = applicants(spark, root).dropna(subset=feats).select(
        "row_id", LABEL, *[F.col(c).cast("double").alias(c) for c in feats]).cache()
    lim = a.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(feats)],
                *[F.max(c).alias(f"hi{i}") for i, c in enumerate(feats)]).first()
    lo = [lim["lo0"] - 1.0, lim["lo1"] - 1.0]
    step = [(lim["hi0"] + 1.0 - lo[0]) / (steps - 1), (lim["hi1"] + 1.0 - lo[1]) / (steps - 1)]
    mesh = spark.range(steps * steps).select(
        "id", (F.col("id") / steps).cast("int").alias("i"), (F.col("id") % steps).cast("int").alias("j"),
    ).withColumns({
        feats[0]: F.lit(lo[0]) + F.col("i") * F.lit(step[0]),
        feats[1]: F.lit(lo[1]) + F.col("j") * F.lit(step[1]),
    })
    nb = knn(mesh, a, feats, k, "id", "row_id", LABEL)
    pred = vote(nb, "id", k, "distance")
    return mesh.join(pred, "id").select(
        "i", "j", F.col(feats[0]).alias("age"), F.col(feats[1]).alias("utilization"),
        F.col("prediction").cast("int").alias("prediction"))


# Perceptron ----------------------------------------------------------------------------------

def _matrices(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights (inputs x units) and biases of each layer, as views of MLlib's weight vector."""
    found, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        found.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return found


def _gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-loss of a network with sigmoid hidden layers and a softmax output."""
    each, values = _matrices(weights, layers), [x]
    for w, bias in each[:-1]:
        values.append(1 / (1 + np.exp(-np.clip(values[-1] @ w + bias, -50, 50))))
    out = values[-1] @ each[-1][0] + each[-1][1]
    delta = np.exp(out - out.max(axis=1, keepdims=True))
    delta /= delta.sum(axis=1, keepdims=True)
    delta[np.arange(len(y)), y] -= 1
    delta /= len(y)
    gradient = np.empty_like(weights)
    for (w, _), (dw, db), value in zip(each[::-1], _matrices(gradient, layers)[::-1], values[::-1]):
        dw[:], db[:] = value.T @ delta, delta.sum(axis=0)
        delta = (delta @ w.T) * value * (1 - value)
    return gradient


def _passes(weights: np.ndarray, layers: Sequence[int], n: int, seed: int, rate: float = 0.003, size: int = 128):
    """Train ``weights`` in ``n`` passes of Adam steps over the rows of a task; gives them times its rows."""
    def train(batches):
        rows = pd.concat(batches, ignore_index=True).sort_values("_rid")
        if not len(rows):
            return
        x, y = np.stack(rows["features"].to_numpy()), rows["label"].to_numpy().astype(int)
        w, mean, square, step = weights.copy(), np.zeros_like(weights), np.zeros_like(weights), 0
        rng = np.random.default_rng(seed)
        for _ in range(n):
            order = rng.permutation(len(x))
            for at in range(0, len(x), size):
                part, step = order[at:at + size], step + 1
                g = _gradient(w, layers, x[part], y[part])
                mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        yield pd.DataFrame({"n": [len(x)], "w": [w * len(x)]})

    return train


#: Rows that a task trains on, and rows it goes through at least between two validations.
TASK_ROWS, ROUND_ROWS = 50_000, 60_000


def passes_a_round(rows: int, most: int) -> int:
    """Passes over a training table between two validations: fewer where a pass is many steps already."""
    return max(1, min(most, -(-ROUND_ROWS // max(1, min(rows, TASK_ROWS)))))


def fit_mlp_early_stopping(train: DataFrame, layers, max_iter: int = 500, seed: int = 101,
                           validation_share: float = 0.1, round_iter: int = 5, patience: int = 5,
                           tol: float = 1e-3):
    """Perceptron trained in rounds of up to ``round_iter`` passes over all training rows, keeping the model
    with the least log-loss on a stratified validation slice; stops after ``patience`` rounds without
    an improvement above ``tol`` or after ``max_iter`` passes in all.

    In a round, every task trains the shared weights on its own rows in small batches, and the results
    are averaged by their rows. This takes far fewer passes than one step a pass over all rows."""
    parts = stratified_split(train, "label", "_rid", validation_share, seed, "_part").cache()
    rows = parts.where(F.col("_part") == "train").select("_rid", vector_to_array("features").alias("features"), "label")
    n = rows.count()
    fit_rows = for_iterations(rows, n, TASK_ROWS)
    round_iter = passes_a_round(n, round_iter)
    val_rows = for_iterations(parts.where(F.col("_part") == "test").select("features", "label"))
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum((a + 1) * b for a, b in zip(layers, layers[1:])))
    for w, _ in _matrices(weights, layers):
        w[:] = rng.normal(0, np.sqrt(2 / sum(w.shape)), w.shape)
    start = MultilayerPerceptronClassifier(layers=list(layers), maxIter=0, solver="gd", seed=seed)
    best, least, stale, used = None, float("inf"), 0, 0
    while used < max_iter and stale < patience:
        step = min(round_iter, max_iter - used)
        found = fit_rows.mapInPandas(_passes(weights, layers, step, seed + used), "n long, w array<double>").collect()
        weights = sum(np.array(r.w) for r in found) / sum(r.n for r in found)
        used += step
        # no iterations: MLlib's model with these weights
        model = start.setInitialWeights(Vectors.dense(weights)).fit(val_rows)
        chance = F.get(vector_to_array("probability"), F.col("label").cast("int"))
        loss = model.transform(val_rows).select(F.avg(-F.log(F.greatest(chance, F.lit(1e-12))))).first()[0]
        if best is None or loss < least - tol:
            least, best, stale = loss, model, 0
        else:
            stale += 1
    for rows in (fit_rows, val_rows, parts):
        rows.unpersist()
    return best


def _fitted_mlp(spark: SparkSession, root: str, hidden=(100, 100), max_iter: int = 500, seed: int = 101, test_share: float = 0.3):
    """The perceptron of the credit jobs, and the held-out applicants with standardised features."""
    a = stratified_split(complete_applicants(spark, root), LABEL, "row_id", test_share, seed)
    a = _standardized(a, a.where(F.col("split") == "train")).cache()
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = vec.transform(a.where(F.col("split") == "train")).select(
        F.col("row_id").alias("_rid"), "features", F.col(LABEL).cast("double").alias("label"))
    model = fit_mlp_early_stopping(train, [len(FEATURES), *hidden, 2], max_iter, seed)
    return model, vec.transform(a.where(F.col("split") == "test"))


def credit_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Two-hidden-layer perceptron on standardised features (training statistics), reported as
    precision, recall and F1 per class on a held-out stratified split.

    MLlib's perceptron has sigmoid hidden layers; it is trained in small batches with
    validation-based early stopping, which keeps it from fitting noise in the rare class.
    """
    model, held_out = _fitted_mlp(spark, root)
    return classification_report(
        model.transform(held_out).select(F.col(LABEL).cast("int").alias("a"), F.col("prediction").cast("int").alias("p")),
        "a", "p")


def layer_weights(weights: Sequence[float], layers: Sequence[int]) -> list[tuple[int, int, int, float]]:
    """The weight vector of a perceptron as rows ``layer, unit, input, value``, counted from 1; input 0 is
    the unit's bias. Each layer's weights come first, all units of an input together, then its biases."""
    rows, at = [], 0
    for layer, (n_in, n_out) in enumerate(zip(layers, layers[1:]), 1):
        for i in [*range(1, n_in + 1), 0]:
            rows += [(layer, unit, i, float(weights[at + unit - 1])) for unit in range(1, n_out + 1)]
            at += n_out
    return rows


def credit_mlp_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every weight and bias of the perceptron that ``credit_mlp`` fits, one per row."""
    model, _ = _fitted_mlp(spark, root)
    rows = layer_weights(model.weights.toArray(), model.getLayers())
    return spark.createDataFrame(rows, "layer int, unit int, input int, value double")


# Equivalent SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

_ALL = [LABEL, *FEATURES]

CREDIT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, "
    f"CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS std, MIN({c})::DOUBLE AS min, "
    f"QUANTILE_CONT({c}, 0.25) AS p25, QUANTILE_CONT({c}, 0.5) AS p50, QUANTILE_CONT({c}, 0.75) AS p75, "
    f"MAX({c})::DOUBLE AS max FROM credit_applicants"
    for c in _ALL
)

CREDIT_SENTINEL_CLEANUP_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IN (96, 98) THEN NULL ELSE {c} END AS {c}" for c in LATE_COUNTS
) + ", (" + " + ".join(f"COALESCE({c} IN (96, 98), false)::INT" for c in LATE_COUNTS) + \
    ")::INT AS n_replaced FROM credit_applicants"

CREDIT_STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"AVG({c}) AS m_{c}, CASE WHEN STDDEV_POP({c}) = 0 THEN 1 ELSE STDDEV_POP({c}) END AS s_{c}, "
    f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in FEATURES
) + " FROM credit_applicants)\n" + "\nUNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name, {c}::DOUBLE AS value, ({c} - m_{c}) / s_{c} AS z, "
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS minmax, "
    f"(({c} - m_{c}) / s_{c}) * s_{c} + m_{c} AS restored FROM credit_applicants, s"
    for c in FEATURES
)

CREDIT_RULE_EVALUATION_SQL = """
WITH d AS (SELECT serious_dlqin2yrs::INT AS actual, (number_of_times90_days_late > 0)::INT AS prediction
           FROM credit_applicants),
g AS (SELECT a AS actual, p AS prediction FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
c AS (SELECT g.actual, g.prediction, COUNT(d.actual) AS n FROM g LEFT JOIN d
      ON g.actual = d.actual AND g.prediction = d.prediction GROUP BY ALL),
k AS (SELECT l AS cls,
             SUM(n) FILTER (WHERE actual = l AND prediction = l) AS tp,
             SUM(n) FILTER (WHERE actual = l) AS sup, SUM(n) FILTER (WHERE prediction = l) AS pp
      FROM c, (VALUES (0), (1)) z(l) GROUP BY l),
r AS (SELECT cls, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS p, CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rc FROM k)
SELECT c.actual, c.prediction, c.n::BIGINT AS n, r.p AS precision_c, r.rc AS recall_c,
       CASE WHEN r.p + r.rc > 0 THEN 2 * r.p * r.rc / (r.p + r.rc) ELSE 0 END AS f1_c,
       (SELECT SUM(n) FILTER (WHERE actual = prediction) / SUM(n) FROM c) AS accuracy
FROM c JOIN r ON c.actual = r.cls
"""

CREDIT_INCOME_BINS_SQL = """
WITH r AS (SELECT monthly_income, serious_dlqin2yrs, CASE WHEN monthly_income IS NULL THEN 0 ELSE
             (10 * RANK() OVER (ORDER BY monthly_income NULLS LAST) + COUNT(monthly_income) OVER () - 1)
             // COUNT(monthly_income) OVER () END AS bin FROM credit_applicants)
SELECT bin, MIN(monthly_income) AS income_min, MAX(monthly_income) AS income_max, COUNT(*) AS n_applicants,
       COUNT(*) FILTER (serious_dlqin2yrs = 1) AS n_distress, n_distress / n_applicants AS distress_rate
FROM r GROUP BY 1
"""
