"""Survival models on the passenger list: logistic regression, support-vector machines, decision
trees with a cross-validated grid search, a random forest and a neighbour vote.

Splits are exact and repeatable (``operators.splits``); preparation statistics are always fitted
on training rows only. Fitted models are ``pyspark.ml`` models, so scoring is a projection.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.operators.metrics import class_scores, classification_report
from tablesmith.operators.neighbors import knn, vote
from tablesmith.operators.sizing import for_iterations
from tablesmith.operators.splits import stratified_folds, stratified_split
from tablesmith.operators.transformers import MedianImputer, ModeImputer, Standardizer
from tablesmith.plans.passengers import age_by_class, passengers
from tablesmith.session import run_dir

LABEL = "survived"

#: The jobs of this module, by name.
JOBS = (
    "survival_logistic",
    "survival_svm",
    "survival_margin_rows",
    "survival_model_save_load",
    "tree_leaf_summary",
    "survival_tree_search",
    "model_comparison",
)



def _assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def _report(scored: DataFrame) -> DataFrame:
    return classification_report(
        scored.select(F.col(LABEL).cast("int").alias("a"), F.col("prediction").cast("int").alias("p")),
        "a", "p",
    )


# Logistic regression ---------------------------------------------------------------------------

def logistic_frame(spark: SparkSession, root: str, seed: int = 101, test_share: float = 0.3):
    """Passengers with age filled by class, cabin dropped, incomplete rows dropped, sex as
    ``male`` and port as indicators (first sorted level dropped), split stratified by survival.
    Returns (table with ``split``, feature names)."""
    p = passengers(spark, root).withColumn("age", age_by_class()).drop("cabin").dropna()
    levels = sorted(r[0] for r in p.select("embarked").distinct().collect())
    ports = levels[1:]
    p = p.withColumns({
        "male": (F.col("sex") == "male").cast("double"),
        **{f"embarked_{lv}": (F.col("embarked") == lv).cast("double") for lv in ports},
    })
    features = ["pclass", "age", "sib_sp", "parch", "fare", "male", *[f"embarked_{lv}" for lv in ports]]
    return stratified_split(p, LABEL, "passenger_id", test_share, seed), features


def fit_logistic(train: DataFrame, features, c: float = 1.0):
    """L2-penalised logistic regression with penalty |w|^2 / 2 and summed data loss weighted by
    ``c``: MLlib's mean loss with ``regParam = 1 / (c * n)``, features unscaled."""
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10)
    return lr.fit(for_iterations(_assemble(train, features).select("features", LABEL), n))


def survival_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the logistic survival model on the held-out passengers."""
    df, features = logistic_frame(spark, root)
    df = df.cache()
    model = fit_logistic(df.where(F.col("split") == "train"), features)
    scored = model.transform(_assemble(df.where(F.col("split") == "test"), features))
    return _report(scored)


# Support-vector machines ---------------------------------------------------------------------

SVM_FEATURES = ["pclass", "sex_code", "age", "sib_sp", "parch", "fare"]


def svm_frame(spark: SparkSession, root: str, seed: int = 0, test_share: float = 0.3):
    """Six features, sex label-encoded in sorted order, split stratified by survival, ages filled
    with the training median, standardised with training statistics."""
    p = passengers(spark, root).where(F.col("fare").isNotNull() & F.col("sex").isNotNull())
    sexes = sorted(r[0] for r in p.select("sex").distinct().collect())
    code = F.create_map(*[x for i, s in enumerate(sexes) for x in (F.lit(s), F.lit(float(i)))])
    p = p.withColumn("sex_code", code[F.col("sex")])
    p = stratified_split(p, LABEL, "passenger_id", test_share, seed).cache()
    train = p.where(F.col("split") == "train")
    p = MedianImputer(inputCols=["age"]).fit(train).transform(p)
    scaler = Standardizer(inputCols=SVM_FEATURES).fit(p.where(F.col("split") == "train"))
    return scaler.transform(p).cache()


def fit_linear_svm(train: DataFrame, features, c: float = 1.0, col: str = "features",
                   max_iter: int = 100):
    """Linear SVM with hinge loss summed and weighted by ``c`` plus |w|^2 / 2, i.e. MLlib's
    ``LinearSVC`` with ``regParam = 1 / (c * n)``."""
    n = train.count()
    svc = LinearSVC(featuresCol=col, labelCol=LABEL, regParam=1.0 / (c * n), maxIter=max_iter,
                    tol=1e-6, standardization=False)
    return svc.fit(for_iterations(_assemble(train, features, col).select(col, LABEL), n))


def rff_vector(features, gamma: float, n_components: int = 100, seed: int = 0, out: str = "features"):
    """Random Fourier features approximating the RBF kernel exp(-gamma |a - b|^2) (Rahimi and
    Recht): sqrt(2/D) cos(w.x + b), w ~ N(0, 2 gamma I), b ~ U(0, 2 pi), as one vector column."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_components, len(features)))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_components)
    scale = float(np.sqrt(2.0 / n_components))
    terms = []
    for j in range(n_components):
        dot = F.lit(float(b[j]))
        for f, wj in zip(features, w[j]):
            dot = dot + F.col(f) * F.lit(float(wj))
        terms.append(F.lit(scale) * F.cos(dot))
    return array_to_vector(F.array(*terms)).alias(out)


def survival_svm(spark: SparkSession, root: str, c: float = 1.0, max_iter: int = 100) -> DataFrame:
    """Accuracy and class-1 F1 on held-out passengers of a linear SVM and of an RBF-kernel SVM
    approximated with random Fourier features (gamma = 1 / number of features)."""
    df = svm_frame(spark, root)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    out = []
    lin = fit_linear_svm(train, SVM_FEATURES, c, max_iter=max_iter)
    out.append(class_scores(lin.transform(_assemble(test, SVM_FEATURES)), LABEL, "prediction")
               .select(F.lit("linear").alias("kernel"), "*"))
    rff = rff_vector(SVM_FEATURES, 1.0 / len(SVM_FEATURES))
    n = train.count()
    rtrain = for_iterations(train.select(LABEL, rff), n)
    rbf = LinearSVC(featuresCol="features", labelCol=LABEL, regParam=1.0 / (c * n), maxIter=max_iter,
                    tol=1e-6, standardization=False).fit(rtrain)
    rtest = test.select(LABEL, rff)
    out.append(class_scores(rbf.transform(rtest), LABEL, "prediction")
               .select(F.lit("rbf").alias("kernel"), "*"))
    res = out[0].unionByName(out[1])
    return res.select("kernel", "accuracy", F.col("f1").alias("f1_pos"), F.col("n").alias("n_test"))


def survival_margin_rows(spark: SparkSession, root: str, c: float = 1.0, tol: float = 1e-6) -> DataFrame:
    """Training passengers on or inside the linear SVM's margin (y * f <= 1): the distributed
    stand-in for support vectors."""
    df = svm_frame(spark, root)
    train = df.where(F.col("split") == "train")
    model = fit_linear_svm(train, SVM_FEATURES, c)
    scored = model.transform(_assemble(train, SVM_FEATURES))
    f = vector_to_array("rawPrediction")[1]
    y = F.when(F.col(LABEL) == 1, 1.0).otherwise(-1.0)
    return scored.select("passenger_id", LABEL, (y * f).alias("margin")).where(
        F.col("margin") <= 1.0 + tol)


# Decision trees ---------------------------------------------------------------------------------

TREE_FEATURES = ["pclass", "male", "age0", "sib_sp", "parch", "fare0"]


def tree_frame(spark: SparkSession, root: str) -> DataFrame:
    """Six features: class, sex (male 1), age and fare with missing values as 0, family counts."""
    return passengers(spark, root).select(
        "passenger_id", LABEL, "pclass", (F.col("sex") == "male").cast("double").alias("male"),
        F.coalesce("age", F.lit(0.0)).alias("age0"), "sib_sp", "parch",
        F.coalesce("fare", F.lit(0.0)).alias("fare0"),
    )


def fit_entropy_tree(df: DataFrame, leaf_col: str = "") -> DecisionTreeClassificationModel:
    """Entropy tree with at least 10 rows per leaf and depth up to 30 (MLlib's limit)."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, impurity="entropy",
                                  minInstancesPerNode=10, maxDepth=30, maxBins=256, seed=0)
    if leaf_col:
        tree = tree.setLeafCol(leaf_col)
    return tree.fit(for_iterations(_assemble(df, TREE_FEATURES)))


def survival_model_save_load(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit an entropy tree, save it, load it in a new session, and score every passenger with
    both copies."""
    path = path or run_dir(spark, "survival_tree_model")
    df = tree_frame(spark, root).cache()
    model = fit_entropy_tree(df)
    model.write().save(path)
    fresh = spark.newSession()
    loaded = DecisionTreeClassificationModel.read().session(fresh).load(path)
    x = _assemble(df, TREE_FEATURES)
    a = model.setPredictionCol("pred_saved").setRawPredictionCol("_raw1").setProbabilityCol("_p1")
    b = loaded.setPredictionCol("pred_loaded").setRawPredictionCol("_raw2").setProbabilityCol("_p2")
    scored = b.transform(a.transform(x))
    return scored.select(
        "passenger_id", F.col("pred_saved").cast("int").alias("pred_saved"),
        F.col("pred_loaded").cast("int").alias("pred_loaded"),
    )


def tree_leaf_summary(spark: SparkSession, root: str) -> DataFrame:
    """Training passengers and class counts per leaf of the entropy tree."""
    df = tree_frame(spark, root).cache()
    model = fit_entropy_tree(df, leaf_col="leaf")
    scored = model.transform(_assemble(df, TREE_FEATURES))
    return scored.groupBy(F.col("leaf").cast("int").alias("leaf"), LABEL).agg(
        F.count(F.lit(1)).alias("n"))


NUMERIC_PREP = ["age", "fare", "sib_sp", "parch", "pclass"]
CATEGORICAL_PREP = ["sex", "embarked"]


def preparation() -> Pipeline:
    """Median imputation and standardisation of the numeric columns; most-frequent imputation
    and one-hot encoding of the categorical ones (unseen levels all zero)."""
    idx = [f"{c}_idx" for c in CATEGORICAL_PREP]
    hot = [f"{c}_hot" for c in CATEGORICAL_PREP]
    return Pipeline(stages=[
        MedianImputer(inputCols=NUMERIC_PREP),
        Standardizer(inputCols=NUMERIC_PREP),
        ModeImputer(inputCols=CATEGORICAL_PREP),
        StringIndexer(inputCols=CATEGORICAL_PREP, outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True),
        VectorAssembler(inputCols=NUMERIC_PREP + hot, outputCol="features"),
    ])


TREE_GRID = list(itertools.product(["entropy", "gini"], range(1, 7), range(1, 7)))


def _tree(criterion: str, depth: int, leaf: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, impurity=criterion,
                                  maxDepth=depth, minInstancesPerNode=leaf, maxBins=64, seed=0)


def _accuracy(scored: DataFrame) -> float:
    return scored.select(F.avg((F.col("prediction") == F.col(LABEL).cast("double")).cast("double"))).first()[0]


def _leaf_predictions(model: DecisionTreeClassificationModel, depths: Sequence[int]) -> list[list[float]]:
    """For each leaf, in the order of its ``leafCol`` number, what the tree predicts there when it is grown
    to each of ``depths`` only."""
    found = []

    def visit(node, path: list[float]) -> None:
        path = [*path, node.prediction()]
        if node.subtreeDepth() == 0:
            found.append([path[min(depth, len(path) - 1)] for depth in depths])
        else:
            visit(node.leftChild(), path)
            visit(node.rightChild(), path)

    visit(model._call_java("rootNode"), [])
    return found


def depth_accuracies(criterion: str, depths: Sequence[int], leaf: int, train: DataFrame, test: DataFrame) -> list[float]:
    """Accuracy on ``test`` of the trees of each depth.

    Trees grow level by level, so a tree is the top of any deeper one with the same settings: the deepest is
    fitted, and one count of rows by leaf and label scores all of them.
    """
    model = _tree(criterion, max(depths), leaf).setLeafCol("leaf").fit(train)
    counts = model.transform(test).groupBy(F.col("leaf").cast("int").alias("leaf"), F.col(LABEL).alias("label")).count().collect()
    predictions, n = _leaf_predictions(model, depths), sum(r["count"] for r in counts)
    return [sum(r["count"] for r in counts if predictions[r.leaf][i] == r.label) / n for i in range(len(depths))]


def tree_grid_search(spark: SparkSession, root: str, folds: int = 5, seed: int = 0,
                     parallelism: int = 16) -> tuple[DataFrame, dict]:
    """Cross-validated grid search over the prepare-and-tree pipeline.

    Preparation is refitted inside each fold (once per fold, shared by all candidates); candidates that
    differ in depth only share a fit, and the fits of a fold run concurrently. Returns the result table and
    the refitted best candidate's test accuracy.
    """
    p = passengers(spark, root).where(F.col("embarked").isNotNull())
    p = stratified_split(p, LABEL, "passenger_id", 0.2, seed).cache()
    train = stratified_folds(p.where(F.col("split") == "train"), LABEL, "passenger_id", folds, seed).cache()
    scores = {g: [] for g in TREE_GRID}
    depths = sorted({depth for _, depth, _ in TREE_GRID})
    pool = ThreadPoolExecutor(parallelism)
    try:
        for f in range(folds):
            fit_rows = train.where(F.col("fold") != f)
            prep = preparation().fit(fit_rows)
            tr = for_iterations(prep.transform(fit_rows).select("features", LABEL))
            va = for_iterations(prep.transform(train.where(F.col("fold") == f)).select("features", LABEL))

            def run(g, tr=tr, va=va):
                return g, depth_accuracies(g[0], depths, g[1], tr, va)

            for (criterion, leaf), accuracies in pool.map(run, sorted({(c, m) for c, _, m in TREE_GRID})):
                for depth, accuracy in zip(depths, accuracies):
                    scores[criterion, depth, leaf].append(accuracy)
            tr.unpersist()
            va.unpersist()
    finally:
        pool.shutdown()
    rows = [(c, d, m, float(np.mean(v))) for (c, d, m), v in scores.items()]
    table = spark.createDataFrame(
        rows, "criterion string, max_depth int, min_samples_leaf int, mean_accuracy double")
    table = table.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_accuracy").desc())).cast("int"))
    best = max(rows, key=lambda r: (r[3], -TREE_GRID.index((r[0], r[1], r[2]))))
    full = preparation().fit(p.where(F.col("split") == "train"))
    model = _tree(best[0], best[1], best[2]).fit(full.transform(p.where(F.col("split") == "train")))
    test_acc = _accuracy(model.transform(full.transform(p.where(F.col("split") == "test"))))
    train.unpersist()
    p.unpersist()
    return table, {"criterion": best[0], "max_depth": best[1], "min_samples_leaf": best[2],
                   "test_accuracy": test_acc}


def survival_tree_search(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """72-candidate tree grid search with five stratified folds; the refitted best candidate's
    test accuracy is written beside the result table."""
    table, best = tree_grid_search(spark, root)
    out = out or run_dir(spark, "survival_tree_search")
    spark.createDataFrame([best]).write.json(f"{out}/best_candidate")
    return table


# Model comparison ------------------------------------------------------------------------------

def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 (class 1) of four classifiers on one held-out split."""
    df, features = logistic_frame(spark, root)
    df = df.cache()
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    xtrain, xtest = for_iterations(_assemble(train, features)), _assemble(test, features)
    results = []

    def add(name: str, scored: DataFrame, pred: str = "prediction"):
        results.append(class_scores(scored, LABEL, pred).select(F.lit(name).alias("model"), "*"))

    add("logistic", fit_logistic(train, features).transform(xtest))
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, impurity="gini", maxDepth=5)
    add("tree", tree.fit(xtrain).transform(xtest))
    forest = RandomForestClassifier(featuresCol="features", labelCol=LABEL, numTrees=100, maxDepth=5, seed=42)
    add("forest", forest.fit(xtrain).transform(xtest))
    scaler = Standardizer(inputCols=features).fit(train)
    strain, stest = scaler.transform(train), scaler.transform(test)
    nb = knn(stest, strain, features, 5, "passenger_id", "passenger_id", LABEL)
    pred = vote(nb, "passenger_id", 5, "uniform")
    add("knn", test.select("passenger_id", LABEL).join(pred, "passenger_id"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("model", "accuracy", "precision", "recall", "f1")
