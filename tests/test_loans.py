import pytest

from tablesmith.plans import loans as ln
from tests.oracle import assert_same, duck

CASES = [
    ("loan_status_shares", ln.LOAN_STATUS_SHARES_SQL),
    ("int_rate_by_grade", ln.INT_RATE_BY_GRADE_SQL),
    ("employer_title_counts", ln.EMPLOYER_TITLE_COUNTS_SQL),
    ("loan_fill_defaults", ln.LOAN_FILL_DEFAULTS_SQL),
    ("loans_impute", ln.LOANS_IMPUTE_SQL),
    ("fico_histogram", ln.FICO_HISTOGRAM_SQL),
    ("loan_validation_quarantine", ln.LOAN_VALIDATION_QUARANTINE_SQL),
    ("categorical_profile", ln.CATEGORICAL_PROFILE_SQL),
    ("flat_column_report", ln.FLAT_COLUMN_REPORT_SQL),
    ("loan_low_cardinality_report", ln.LOAN_LOW_CARDINALITY_REPORT_SQL),
    ("loan_default_rate_by_grade", ln.LOAN_DEFAULT_RATE_BY_GRADE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    assert_same(getattr(ln, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(ln, name)(spark, odd), odd, sql)


def test_null_profile(spark, sf):
    got = {r.column_name: r for r in ln.loan_null_profile(spark, sf).collect()}
    cols = duck(sf, "DESCRIBE loans")
    assert len(got) == len(cols)
    for c in cols.column_name:
        want = duck(sf, f'SELECT COUNT(*) AS n, COUNT(*) - COUNT("{c}") AS nn, COUNT(DISTINCT "{c}") AS d FROM loans')
        r = got[c]
        assert (r.n_rows, r.n_null, r.n_distinct) == tuple(int(x) for x in want.iloc[0])


def test_split_quotas_and_repeatability(spark, sf):
    rows = ln.loans_stratified_split(spark, sf).collect()
    by = {}
    for r in rows:
        by.setdefault(r.target, []).append(r.split)
    n = len(rows)
    import math
    t = math.ceil(0.25 * n)
    tests = {c: s.count("test") for c, s in by.items()}
    assert sum(tests.values()) == t
    for c, s in by.items():
        assert abs(tests[c] - t * len(s) / n) < 1
    again = ln.loans_stratified_split(spark, sf).collect()
    assert sorted(rows) == sorted(again)


def test_filter_stage_actions(spark, sf):
    rows = {r.column_name: r.action for r in ln.loans_filter_stage(spark, sf).collect()}
    assert rows["fico_average"] == "added"
    assert rows["desc"] == "sparse"
    assert rows["url"] in ("listed", "sparse")
    assert rows["policy_code"] == "constant"
    assert rows["pymnt_plan"] in ("listed", "constant")
    assert rows["loan_amnt"] == "kept"


def test_model_ready_long_form(spark, sf):
    df = ln.loans_model_ready(spark, sf)
    feats = {r.feature for r in df.select("feature").distinct().collect()}
    assert "grade" in feats and "emp_length" in feats
    assert any(f.startswith("term= ") for f in feats)
    per_id = df.groupBy("id").count().select("count").distinct().collect()
    assert len(per_id) == 1
    assert df.where("value IS NULL").count() == 0


def test_column_preview(spark, sf):
    rows = ln.loan_column_preview(spark, sf).collect()
    assert len(rows) == 61
    first = {r.column_name: r for r in rows}
    assert first["id"].first_value == "1000000"
    assert first["loan_amnt"].dtype == "double"


@pytest.mark.parametrize("job", ["loan_null_profile", "loan_low_cardinality_report", "flat_column_report", "categorical_profile"])
def test_profiles_compile(spark, tiny, job):
    before = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", False)
    try:
        assert getattr(ln, job)(spark, tiny).count() > 0
    finally:
        spark.conf.set("spark.sql.codegen.fallback", before)
