"""Laws of the model jobs on the generated tables (held-out accuracy, saved-model identity,
leaf sizes, margins) and a save/load round trip of the custom stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from tablesmith.operators.transformers import (
    IQROutlierRemover, LogTransformer, MedianImputer, ModeImputer, Standardizer, ZeroToNull,
)
from tablesmith.plans import credit as cr
from tablesmith.plans import survival as sv
from tests.oracle import duck


def _majority(rows):
    sup = {r.row_label: r.support for r in rows if r.row_label in ("0", "1")}
    return max(sup.values()) / sum(sup.values())


def test_logistic_beats_majority(spark, sf):
    rows = sv.survival_logistic(spark, sf).collect()
    acc = next(r.f1 for r in rows if r.row_label == "accuracy")
    assert acc >= _majority(rows) + 0.05
    assert [r.row_label for r in rows][-3:] == ["accuracy", "macro avg", "weighted avg"]


def test_saved_tree_predicts_like_original(spark, sf):
    rows = sv.survival_model_save_load(spark, sf).collect()
    assert len(rows) == duck(sf, "SELECT COUNT(*) AS n FROM passengers").n[0]
    assert all(r.pred_saved == r.pred_loaded and r.pred_saved in (0, 1) for r in rows)


def test_leaves_hold_at_least_ten_rows(spark, sf):
    rows = sv.tree_leaf_summary(spark, sf).collect()
    per_leaf = {}
    for r in rows:
        per_leaf[r.leaf] = per_leaf.get(r.leaf, 0) + r.n
    assert sum(per_leaf.values()) == duck(sf, "SELECT COUNT(*) AS n FROM passengers").n[0]
    assert min(per_leaf.values()) >= 10


def test_margin_rows_law(spark, tiny):
    rows = sv.survival_margin_rows(spark, tiny).collect()
    assert rows and all(r.margin <= 1 + 1e-6 for r in rows)


def test_model_comparison_beats_majority(spark, sf):
    rows = sv.model_comparison(spark, sf).collect()
    df, _ = sv.logistic_frame(spark, sf)
    test = df.where("split = 'test'").groupBy("survived").count().collect()
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    assert {r.model for r in rows} == {"logistic", "tree", "forest", "knn"}
    assert all(0 <= v <= 1 for r in rows for v in (r.accuracy, r.precision, r.recall, r.f1))
    assert all(r.accuracy > majority for r in rows)


def test_knn_search_laws(spark, sf):
    grid = {(r.n_neighbors, r.weights): r for r in cr.credit_knn_grid_search(spark, sf).collect()}
    assert len(grid) == 20 and all(0 <= r.mean_f1 <= 1 for r in grid.values())
    assert min(r.rank for r in grid.values()) == 1
    rand = cr.credit_knn_random_search(spark, sf).collect()
    assert len({(r.n_neighbors, r.weights) for r in rand}) == 10
    for r in rand:
        assert r.mean_f1 == pytest.approx(grid[(r.n_neighbors, r.weights)].mean_f1)


def test_loo_proba_matches_brute_force(spark, tiny):
    feats = cr.FEATURES
    d = duck(tiny, f"SELECT row_id, serious_dlqin2yrs AS y, {', '.join(feats)} FROM credit_applicants WHERE "
             + " AND ".join(f"{c} IS NOT NULL" for c in feats))
    x = d[feats].to_numpy(dtype=float)
    sd = x.std(0)
    x = (x - x.mean(0)) / np.where(sd == 0, 1, sd)
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(dist, np.inf)
    ids = d.row_id.to_numpy()
    got = {r.row_id: r.proba for r in cr.credit_knn_loo_proba(spark, tiny).collect()}
    for i in range(len(d)):
        nn = np.lexsort((ids, dist[i]))[:5]
        assert got[ids[i]] == pytest.approx(d.y.to_numpy()[nn].mean())


def test_decision_grid_shape(spark, tiny):
    rows = cr.credit_decision_grid(spark, tiny).collect()
    assert len(rows) == 101 * 101 and {r.prediction for r in rows} <= {0, 1}


def test_mlp_report_law(spark, sf):
    rows = cr.credit_mlp(spark, sf).collect()
    acc = next(r.f1 for r in rows if r.row_label == "accuracy")
    assert acc >= _majority(rows) - 0.01
    assert next(r.recall for r in rows if r.row_label == "1") > 0


def test_mlp_learns_in_few_passes(spark):
    # points made up for the test: the class is whether both values have the same sign
    rng = np.random.default_rng(1)
    points = rng.uniform(-2, 2, (4000, 2))
    rows = [(i, Vectors.dense(p), float(p[0] * p[1] > 0)) for i, p in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, ["_rid", "features", "label"])
    scored = cr.fit_mlp_early_stopping(df, [2, 20, 20, 2], max_iter=40).transform(df)
    assert scored.where("prediction = label").count() >= 3800


def test_large_tables_are_validated_after_fewer_passes():
    assert [cr.passes_a_round(n, 5) for n in (0, 1000, 12_000, 30_000, 2_000_000)] == [5, 5, 5, 2, 2]
    assert cr.passes_a_round(100, 1) == 1


def test_custom_stages_round_trip(spark, tmp_path):
    # passenger-like rows made up for the test
    df = spark.createDataFrame(
        [(1, 0.0, "a", 1.0), (2, 3.0, None, 2.0), (3, None, "b", 100.0), (4, 5.0, "a", 3.0)],
        "id long, fare double, port string, x double")
    pipe = Pipeline(stages=[ZeroToNull(inputCols=["fare"]), MedianImputer(inputCols=["fare"]),
                            LogTransformer(inputCols=["fare"]), ModeImputer(inputCols=["port"]),
                            Standardizer(inputCols=["x"]), IQROutlierRemover(inputCols=["x"])])
    model = pipe.fit(df)
    model.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = sorted(model.transform(df).collect())
    b = sorted(again.transform(df).collect())
    assert a == b
    assert all(r.port == "a" or r.id == 3 for r in a)
    assert sorted(r.id for r in a) == [1, 2, 4]


def test_svm_accuracies_beat_majority(spark, sf):
    rows = {r.kernel: r for r in sv.survival_svm(spark, sf).collect()}
    df = sv.svm_frame(spark, sf)
    test = df.where("split = 'test'").groupBy("survived").count().collect()
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    assert set(rows) == {"linear", "rbf"}
    for r in rows.values():
        assert r.n_test == sum(x["count"] for x in test)
        assert r.accuracy > majority and 0 <= r.f1_pos <= 1


def test_tree_search_table_and_refit(spark, tiny):
    table, best = sv.tree_grid_search(spark, tiny)
    rows = table.collect()
    assert len(rows) == 72 and len({(r.criterion, r.max_depth, r.min_samples_leaf) for r in rows}) == 72
    assert all(0 <= r.mean_accuracy <= 1 for r in rows)
    top = max(r.mean_accuracy for r in rows)
    assert all((r.rank == 1) == (r.mean_accuracy == top) for r in rows)
    assert 0 <= best["test_accuracy"] <= 1


def test_weight_rows_reproduce_the_predictions(spark):
    import numpy as np
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.linalg import Vectors

    draw = np.random.default_rng(3)
    x = draw.normal(size=(60, 3))
    train = spark.createDataFrame([(Vectors.dense(r), float(r.sum() > 0)) for r in x], ["features", "label"])
    model = MultilayerPerceptronClassifier(layers=[3, 5, 4, 2], maxIter=15, seed=1).fit(train)
    rows = cr.layer_weights(model.weights.toArray(), [3, 5, 4, 2])
    assert len(rows) == len(model.weights) == 5 * 4 + 4 * 6 + 2 * 5
    value = {(layer, unit, i): v for layer, unit, i, v in rows}
    out = x
    for layer, (n_in, n_out) in enumerate([(3, 5), (5, 4), (4, 2)], 1):
        w = np.array([[value[layer, u, i] for i in range(1, n_in + 1)] for u in range(1, n_out + 1)])
        z = out @ w.T + [value[layer, u, 0] for u in range(1, n_out + 1)]
        out = np.exp(z) / np.exp(z).sum(1, keepdims=True) if layer == 3 else 1 / (1 + np.exp(-z))
    want = np.array([r.probability.toArray() for r in model.transform(train).select("probability").collect()])
    assert np.allclose(out, want)


def test_one_fit_scores_the_trees_of_every_depth(spark, monkeypatch):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    rows = spark.range(900).select(
        F.array(*[(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(20)) * 1.0) for i in range(3)]).alias("v"), "id")
    rows = rows.select(array_to_vector("v").alias("features"), "id", (
        (F.col("v")[0] * F.col("v")[1] + 3 * F.col("v")[2] + F.pmod(F.xxhash64("id"), F.lit(60)) > 130).cast("long")).alias("survived")).cache()
    train, test = rows.where("id % 3 > 0"), rows.where("id % 3 = 0")
    want = [sv._accuracy(sv._tree("gini", depth, 4).fit(train).transform(test)) for depth in (1, 2, 4, 6)]
    fits, fit = [], DecisionTreeClassifier.fit
    monkeypatch.setattr(DecisionTreeClassifier, "fit", lambda self, *a: fits.append(1) or fit(self, *a))
    assert sv.depth_accuracies("gini", [1, 2, 4, 6], 4, train, test) == pytest.approx(want)
    assert len(set(want)) > 1 and len(fits) == 1
