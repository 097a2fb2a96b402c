"""Operator tests on small tables built here, including odd rows (nulls, NaN, ties, a hot key)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablesmith.operators.ordering import ordinals, resolve_slice, row_slice
from tablesmith.operators.splits import class_quotas, holdout_size, stratified_folds, stratified_split
from tablesmith.operators.stats import exact_quantiles, mode_of, nearest_rank_quantiles
from tablesmith.operators.windows import running_stats


@pytest.fixture(scope="module")
def skewed(spark):
    """A hot group holding most rows, a null group, NaN and null values, many ties."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        g = "hot" if i % 4 else ("cold" if i % 8 else None)
        x = float(rng.integers(0, 50)) if i % 13 else (float("nan") if i % 2 else None)
        rows.append((i, g, x))
    return spark.createDataFrame(rows, "id long, grp string, x double")


def test_exact_quantiles_match_pandas_with_hot_group(spark, skewed):
    got = {r.grp: r for r in exact_quantiles(skewed, "x", [0.1, 0.5, 0.9], "grp", ["a", "b", "c"], pieces=16).collect()}
    pdf = skewed.toPandas()
    for g, part in pdf.groupby("grp", dropna=False):
        vals = part.x.dropna()
        key = None if (isinstance(g, float) and math.isnan(g)) else g
        r = got[key]
        assert r.n == len(vals)
        for q, v in ((0.1, r.a), (0.5, r.b), (0.9, r.c)):
            assert v == pytest.approx(vals.quantile(q))


def test_nearest_rank_quantiles_are_stored_values(spark, skewed):
    r = nearest_rank_quantiles(skewed, "x", [0.5, 0.99], names=["m", "p"]).first()
    vals = np.sort(skewed.toPandas().x.dropna().to_numpy())
    n = len(vals)
    assert r.n == n
    assert r.m == vals[max(1, math.floor(0.5 * n + 0.5)) - 1]
    assert r.p == vals[max(1, math.floor(0.99 * n + 0.5)) - 1]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "v string")
    r = mode_of(df, "v").first()
    assert (r.mode, r.freq) == ("a", 2)


def test_ordinals_are_dense_and_ordered(spark, skewed):
    got = ordinals(skewed, ["id"], pieces=7).select("id", "ordinal").toPandas().sort_values("id")
    assert list(got.ordinal) == list(range(len(got)))
    per = ordinals(skewed.where("grp IS NOT NULL"), ["id"], by=["grp"], pieces=5).toPandas()
    for _, part in per.groupby("grp"):
        assert list(part.sort_values("id").ordinal) == list(range(len(part)))


def test_running_stats_across_small_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), int(t), float(rng.normal())) for k in range(3) for t in rng.permutation(40)]
    rows += [(0, 1000 + i, 5.0) for i in range(3)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = running_stats(df, ["k"], ["t"], F.floor(F.col("t") / 7), "v", rolling=3, block_rows=2).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t"])
    pdf["rs"] = pdf.groupby("k").v.cumsum()
    pdf["rm"] = pdf.groupby("k").v.cummax()
    pdf["r3"] = pdf.groupby("k").v.transform(lambda s: s.rolling(3).sum())
    pdf["pv"] = pdf.groupby("k").v.shift(1)
    m = pdf.merge(got, on=["k", "t"])
    assert len(m) == len(pdf)
    assert np.allclose(m.rs, m.running_sum)
    assert np.allclose(m.rm, m.running_max)
    assert np.allclose(m.r3.fillna(-1e9), m.rolling_sum.fillna(-1e9))
    assert np.allclose(m.pv.fillna(-1e9), m.prev_v.fillna(-1e9))


def test_slices_follow_python_rules():
    assert resolve_slice(-4, -1, 10) == (6, 9)
    assert resolve_slice(-5, None, 3) == (0, 3)
    assert resolve_slice(5, 2, 10) == (5, 5)


def test_row_slice_head_tail_middle(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    for (s, e) in ((0, 5), (-5, None), (40, 45), (-4, -1)):
        got = [r.k for r in row_slice(df, "k", s, e, 100, topk_limit=10).orderBy("position").collect()]
        assert got == list(range(100))[s:e]


def test_quotas_largest_remainder():
    assert holdout_size(0.3, 10) == 3
    assert holdout_size(0.25, 1347) == 337
    q = class_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == 3 and q == {0: 2, 1: 1}
    q = class_quotas({0: 1, 1: 1}, 0.5)
    assert q == {0: 1, 1: 0}


def test_split_and_folds_are_exact_and_partition_independent(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1000)]
    a = spark.createDataFrame(rows, "id long, y int").repartition(3)
    b = spark.createDataFrame(rows, "id long, y int").repartition(11)
    sa = {r.id: r.split for r in stratified_split(a, "y", "id", 0.3, 5).collect()}
    sb = {r.id: r.split for r in stratified_split(b, "y", "id", 0.3, 5).collect()}
    assert sa == sb
    q = class_quotas({0: 857, 1: 143}, 0.3)
    assert sum(1 for i, s in sa.items() if s == "test" and i % 7 == 0) == q[1]
    folds = stratified_folds(a, "y", "id", 5, 0).toPandas()
    for y, part in folds.groupby("y"):
        c = len(part)
        assert [int((part.fold == f).sum()) for f in range(5)] == [c // 5 + (f < c % 5) for f in range(5)]


def test_knn_many_boxes_matches_brute_force(spark):
    from tablesmith.operators.neighbors import knn

    rng = np.random.default_rng(7)
    n = 600
    x = rng.normal(size=(n, 3)).round(1)  # rounding makes distance ties
    x[:30] = x[30:60]  # repeated points: zero distances
    y = (x[:, 0] > 0).astype(int)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(y[i])) for i in range(n)],
                               "id long, a double, b double, c double, y int")
    got = knn(df, df, ["a", "b", "c"], 4, "id", "id", "y", exclude="id", box_size=50,
              query_chunk=37).toPandas()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(n):
        want = list(np.lexsort((np.arange(n), d[i]))[:4])
        assert list(got[got.id == i].sort_values("rank").neighbor_id) == want


def test_figures_of_a_large_group_reach_its_rows_from_many_tasks(spark):
    from pyspark.sql import functions as F

    from tablesmith.operators.relational import attach_group_stat

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        rows = spark.range(4000).select("id", F.when(F.col("id") % 100 == 0, F.lit(None)).otherwise("a").alias("g"), (F.col("id") * 1.0).alias("v"))
        got = attach_group_stat(rows, "g", "v", "max", "top").withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in got.where("g = 'a'").groupBy("task").count().collect()]
        assert sum(sizes) == 3960 and max(sizes) < 2000
        assert {tuple(r) for r in got.select("g", "top").distinct().collect()} == {("a", 3999.0), (None, 3900.0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_more_boxes_mean_less_to_search(spark):
    import numpy as np

    from tablesmith.operators.neighbors import Boxes, within_reach

    points = np.random.default_rng(1).normal(size=(4000, 3))
    names = ["f0", "f1", "f2"]
    table = spark.createDataFrame(points.tolist(), ", ".join(f"{n} double" for n in names)).cache()
    distance = np.sqrt(((points[:200, None] - points[None]) ** 2).sum(2))
    reach = np.sort(distance, 1)[:, 5]  # to the fifth neighbour
    boxes, shares = Boxes(3), []
    for _ in range(6):
        boxes.halve(table, names)
        place = boxes.place(points)
        ids, sizes = np.unique(place, return_counts=True)
        assert sizes.max() <= 1.2 * len(points) / len(ids)
        low, high = (np.array([side(points[place == i], axis=0) for i in ids]) for side in (np.min, np.max))
        shares.append((within_reach(low, high, points[:200], reach) @ sizes).mean() / len(points))
    assert all(b < a for a, b in zip(shares, shares[1:])) and shares[-1] < 0.15


def test_copies_of_a_point_do_not_multiply_the_search(spark):
    from pyspark.sql import functions as F

    from tablesmith.operators.neighbors import _without_spare_copies, knn

    rows = spark.range(3000).select("id", F.when(F.col("id") < 2990, 0.0).otherwise(F.col("id") * 1.0).alias("a"),
                                    (F.col("id") % 2).alias("y"), (F.col("id") % 3).alias("fold"))
    points = rows.select(F.col("id").alias("t"), F.col("a").alias("f0"), "y", F.col("fold").alias("x"))
    assert _without_spare_copies(points, ["f0"], 4, True).count() == 8 + 10
    assert _without_spare_copies(points, ["f0"], 4, False).count() == 4 + 10
    got = knn(rows, rows, ["a"], 4, "id", "id", "y", exclude="fold").where("id IN (0, 1, 1501)").groupBy("id").agg(
        F.sort_array(F.collect_list("neighbor_id")).alias("near"))
    assert {r.id: r.near for r in got.collect()} == {0: [1, 2, 4, 5], 1: [0, 2, 3, 5], 1501: [0, 2, 3, 5]}


def test_cells_out_of_reach_are_skipped():
    from tablesmith.operators.neighbors import Cells

    points = np.random.default_rng(3).normal(size=(16_000, 3))
    cells = Cells(points)
    assert max(map(len, cells.members)) <= 256 and sum(map(len, cells.members)) == len(points)
    distance = np.sqrt(((points[:50, None] - points[None]) ** 2).sum(2))
    rows, found = cells.within_reach(points[:50], np.sort(distance, 1)[:, 5])
    assert len(found) < 0.1 * 50 * np.count_nonzero([len(m) for m in cells.members])
    own = cells.place(points)
    for i, near in enumerate(np.argsort(distance, axis=1)[:, :6]):
        assert set(own[near]) <= set(found[rows == i])


def test_votes_for_every_k_come_from_running_sums(spark):
    from tablesmith.operators.neighbors import vote_all

    near = spark.createDataFrame(
        [(1, 1, 0.0, 1.0), (1, 2, 1.0, 0.0), (1, 3, 2.0, 0.0), (2, 1, 1.0, 1.0), (2, 2, 4.0, 0.0)],
        "id long, rank int, distance double, neighbor_label double")
    votes = vote_all(near, "id", 4)
    assert "Aggregate" not in votes._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.id, r.weights, r.k): r.prediction for r in votes.collect()}
    assert [got[1, "uniform", k] for k in range(1, 5)] == [1, 0, 0, 0]
    assert [got[1, "distance", k] for k in range(1, 5)] == [1, 1, 1, 1]
    # the second query has two neighbours only, which also stand for k = 3 and 4
    assert [got[2, "uniform", k] for k in range(1, 5)] == [1, 0, 0, 0]
    assert [got[2, "distance", k] for k in range(1, 5)] == [1, 1, 1, 1] and len(got) == 16


def test_weighted_f1_reads_the_predictions_once(spark):
    from tablesmith.operators.metrics import weighted_f1

    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("a", 1, 1), ("a", 1, 0), ("a", 0, 0), ("a", 0, 0), ("b", 1, 0)], "g string, y int, p int")
    got = {r.g: r.f1 for r in weighted_f1(rows.mapInPandas(count, rows.schema), "y", "p", ["g"]).collect()}
    assert got == {"a": pytest.approx((2 * 2 / 3 + 2 * 0.8) / 4), "b": 0.0}
    assert seen.value == 5


def test_cuts_are_worked_out_from_a_part_of_the_points(spark, monkeypatch):
    from tablesmith.operators.neighbors import Boxes, knn

    sizes, halve = [], Boxes.halve
    monkeypatch.setattr(Boxes, "halve", lambda self, points, names: (sizes.append(points.count()), halve(self, points, names)))
    rows = spark.range(20_000).select("id", (F.col("id") * 1.0).alias("a"), (F.col("id") % 2).alias("y"))
    near = knn(rows, rows, ["a"], 2, "id", "id", "y", exclude="id").where("rank = 2 AND neighbor_id = id + 1")
    assert near.count() == 19_998 and len(sizes) == 1 and 500 < sizes[0] < 3000


def test_boxes_within_reach_are_worked_out_once_per_query(spark, monkeypatch):
    from tablesmith.operators import neighbors

    seen, other_boxes = spark.sparkContext.accumulator(0), neighbors._other_boxes

    def counted(*args):
        others = other_boxes(*args).func

        def count(own: pd.Series, *rest: pd.Series) -> pd.Series:
            seen.add(len(own))
            return others(own, *rest)

        return F.pandas_udf(count, "array<long>")

    monkeypatch.setattr(neighbors, "_other_boxes", counted)
    rows = spark.range(900).select("id", F.rand(3).alias("a"), F.rand(4).alias("b"), (F.col("id") % 2).alias("y")).cache()
    got = neighbors.knn(rows, rows, ["a", "b"], 3, "id", "id", "y", exclude="id", box_size=100)
    assert got.count() == 2700 and seen.value == 900


def test_equal_scores_have_equal_sums_in_any_order(spark):
    from tablesmith.operators.metrics import ordered_sum

    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", 0.3), ("b", 0.3), ("b", 0.2), ("b", 0.1)], "g string, v double")
    a, b = (r.s for r in rows.coalesce(1).groupBy("g").agg(ordered_sum(F.col("v")).alias("s")).collect())
    assert a == b == pytest.approx(0.6)
