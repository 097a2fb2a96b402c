import math

import numpy as np
import pytest

from tablesmith.plans import passengers as ps
from tests.oracle import assert_same, duck

CASES = [
    ("age_fill_by_class", ps.AGE_FILL_BY_CLASS_SQL),
    ("passenger_box_stats", ps.PASSENGER_BOX_STATS_SQL),
    ("survival_counts", ps.SURVIVAL_COUNTS_SQL),
    ("passenger_title_counts", ps.PASSENGER_TITLE_COUNTS_SQL),
    ("passenger_null_map", ps.PASSENGER_NULL_MAP_SQL),
    ("fare_log_deskew", ps.FARE_LOG_DESKEW_SQL),
    ("fare_vs_class_mean", ps.FARE_VS_CLASS_MEAN_SQL),
    ("passenger_row_slice", ps.PASSENGER_ROW_SLICE_SQL),
    ("ticket_text_features", ps.TICKET_TEXT_FEATURES_SQL),
    ("survival_by_family_size", ps.SURVIVAL_BY_FAMILY_SIZE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    assert_same(getattr(ps, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(ps, name)(spark, odd), odd, sql)


def test_age_density_matches_numpy(spark, sf):
    ages = duck(sf, "SELECT age FROM passengers WHERE age IS NOT NULL").age.to_numpy()
    n, s = len(ages), ages.std(ddof=1)
    h = s * n ** -0.2
    grid = ages.min() + np.arange(200) * (ages.max() - ages.min()) / 199
    want = np.exp(-0.5 * ((grid[:, None] - ages[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    got = sorted(ps.age_density(spark, sf).collect())
    assert len(got) == 200
    for r in got:
        assert r.x == pytest.approx(grid[r.i])
        assert r.density == pytest.approx(want[r.i], rel=1e-9)


def test_folds_are_stratified_and_repeatable(spark, sf):
    rows = ps.stratified_fold_assignment(spark, sf).collect()
    assert len(rows) == len({r.passenger_id for r in rows})
    by = {}
    for r in rows:
        by.setdefault(r.survived, []).append(r.fold)
    for cls, folds in by.items():
        c = len(folds)
        counts = [folds.count(f) for f in range(5)]
        want = [c // 5 + (1 if f < c % 5 else 0) for f in range(5)]
        assert counts == want
    assert sorted(rows) == sorted(ps.stratified_fold_assignment(spark, sf).collect())


def test_row_slice_middle_uses_ordinals(spark, sf):
    from tablesmith.operators.ordering import row_slice

    p = ps.passengers(spark, sf).select("passenger_id")
    n = p.count()
    got = [r.passenger_id for r in row_slice(p, "passenger_id", 100, 110, n, topk_limit=5)
           .orderBy("position").collect()]
    ids = sorted(duck(sf, "SELECT passenger_id FROM passengers").passenger_id)
    assert got == ids[100:110]
