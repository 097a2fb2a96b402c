import numpy as np
import pytest

from tablesmith.plans import credit as cr
from tablesmith.plans import housing as hs
from tests.oracle import assert_same, duck

CASES = [
    (hs, "housing_corr_matrix", hs.HOUSING_CORR_MATRIX_SQL),
    (hs, "moment_profile", hs.MOMENT_PROFILE_SQL),
    (hs, "housing_zscore_filter", hs.HOUSING_ZSCORE_FILTER_SQL),
    (hs, "housing_zscore_cells", hs.HOUSING_ZSCORE_CELLS_SQL),
    (hs, "housing_iqr_filter", hs.HOUSING_IQR_FILTER_SQL),
    (hs, "housing_long_form", hs.HOUSING_LONG_FORM_SQL),
    (hs, "housing_pair_density", hs.HOUSING_PAIR_DENSITY_SQL),
    (cr, "credit_describe", cr.CREDIT_DESCRIBE_SQL),
    (cr, "credit_sentinel_cleanup", cr.CREDIT_SENTINEL_CLEANUP_SQL),
    (cr, "credit_standard_scale", cr.CREDIT_STANDARD_SCALE_SQL),
    (cr, "credit_rule_evaluation", cr.CREDIT_RULE_EVALUATION_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf, mod, name, sql):
    assert_same(getattr(mod, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, mod, name, sql):
    assert_same(getattr(mod, name)(spark, odd), odd, sql)


def _design(sf):
    cols = hs.FEATURES + ["price"]
    d = duck(sf, f"SELECT {', '.join(cols)} FROM housing_listings WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in cols))
    return d


def test_ols_matches_numpy(spark, sf):
    d = _design(sf)
    X = np.column_stack([np.ones(len(d))] + [d[c].to_numpy() for c in hs.FEATURES])
    beta = np.linalg.lstsq(X, d.price.to_numpy(), rcond=None)[0]
    got = {r.term: r for r in hs.house_price_ols_full(spark, sf).collect()}
    assert got["intercept"].n_rows == len(d)
    for name, b in zip(["intercept", *hs.FEATURES], beta):
        assert got[name].coefficient == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_holdout_laws(spark, sf):
    rows = hs.house_price_holdout(spark, sf).collect()
    n = len(_design(sf))
    import math
    assert len(rows) == math.ceil(0.2 * n)
    r0 = rows[0]
    assert r0.rmse == pytest.approx(math.sqrt(r0.mse))
    assert r0.mae <= r0.rmse
    assert all(r.residual == r.actual - r.predicted for r in rows)
    assert r0.rmse < np.std([r.actual for r in rows])


def test_kmeans_laws(spark, sf):
    res = hs.housing_kmeans(spark, sf)
    feats = hs.standardized_features(spark, sf)
    j = feats.join(res, "listing_id").toPandas()
    x = j[hs.FEATURES].to_numpy()
    centers = np.vstack([x[j.cluster == k].mean(0) for k in range(4)])
    d = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1))
    assert set(j.cluster) == {0, 1, 2, 3}
    assert np.allclose(d[np.arange(len(j)), j.cluster], j.distance, atol=1e-6)
    assert np.allclose(d.min(1), j.distance, atol=1e-6)


def test_elbow_k1_exact(spark, sf):
    rows = {r.k: r.mean_distance for r in hs.housing_kmeans_elbow(spark, sf).collect()}
    x = hs.standardized_features(spark, sf).toPandas()[hs.FEATURES].to_numpy()
    assert rows[1] == pytest.approx(np.sqrt(((x - x.mean(0)) ** 2).sum(1)).mean())
    assert sorted(rows) == list(range(1, 10))


def test_median_impute_laws(spark, sf):
    df = cr.credit_median_impute(spark, sf).toPandas()
    train = df[df.part == "train"]
    for col, flag in (("monthly_income", "income_was_null"), ("number_of_dependents", "dependents_was_null")):
        med = train[~train[flag]][col].median()
        filled = df[df[flag]][col]
        assert filled.notna().all()
        assert np.allclose(filled, med)
    raw = duck(sf, "SELECT row_id, monthly_income FROM credit_applicants WHERE monthly_income IS NOT NULL")
    m = df.set_index("row_id").loc[raw.row_id, "monthly_income"].to_numpy()
    assert np.allclose(m, raw.monthly_income.to_numpy())


def test_singular_design_is_refused(spark, sf, tmp_path):
    import pytest
    from tablesmith.plans import housing

    df = spark.read.parquet(f"{sf}/housing_listings.parquet")
    doubled = df.withColumn("area_population", 2 * df["avg_area_income"])
    doubled.write.parquet(str(tmp_path / "housing_listings.parquet"))
    with pytest.raises(ValueError):
        housing.house_price_ols_full(spark, str(tmp_path))
