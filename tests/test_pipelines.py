"""The same preparation step written as plain jobs and as pipeline stages gives the same rows."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tablesmith.operators.transformers import (
    DropMissingRows, IQROutlierRemover, LogTransformer, ZeroToNull, ZScoreOutlierRemover,
)
from tablesmith.plans import housing, passengers


def _ids(df, key):
    return sorted(r[0] for r in df.select(key).collect())


def test_zscore_stage_matches_job(spark, sf):
    table = housing.listings(spark, sf)
    staged = ZScoreOutlierRemover(inputCols=housing.NUMERIC, threshold=3.0).transform(table)
    assert _ids(staged, "listing_id") == _ids(housing.housing_zscore_filter(spark, sf), "listing_id")


def test_iqr_stage_matches_job(spark, sf):
    table = housing.listings(spark, sf)
    model = IQROutlierRemover(inputCols=housing.NUMERIC, factor=1.5).fit(table)
    assert _ids(model.transform(table), "listing_id") == _ids(housing.housing_iqr_filter(spark, sf), "listing_id")


def test_log_pipeline_matches_job(spark, sf):
    p = passengers.passengers(spark, sf)
    pipe = Pipeline(stages=[ZeroToNull(inputCols=["fare"]), DropMissingRows(), LogTransformer(inputCols=["fare"])])
    staged = pipe.fit(p).transform(p)
    by_hand = passengers.fare_log_deskew(spark, sf).first()
    m = staged.agg(F.count("fare").alias("n"), F.skewness("fare").alias("g1"), F.kurtosis("fare").alias("g2")).first()
    assert m.n == by_hand.n_after
    assert abs(m.g1 - by_hand.skew_after) < 1e-9 and abs(m.g2 - by_hand.kurt_after) < 1e-9


def test_held_out_rows_never_move_fitted_medians(spark, sf, tmp_path):
    import duckdb

    from tablesmith.plans import credit

    first = credit.credit_median_impute(spark, sf).toPandas()
    test_ids = first[first.part == "test"].row_id.tolist()
    # a copy of the table made for the test: held-out applicants get wildly different incomes
    src = f"{sf}/credit_applicants.parquet"
    dst = tmp_path / "credit_applicants.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE TABLE ids AS SELECT UNNEST({test_ids}) AS row_id")
    con.execute(f"""COPY (SELECT * REPLACE (CASE WHEN row_id IN (SELECT row_id FROM ids)
                    THEN monthly_income * 1000 ELSE monthly_income END AS monthly_income)
                    FROM '{src}') TO '{dst}' (FORMAT PARQUET)""")
    second = credit.credit_median_impute(spark, str(tmp_path)).toPandas()
    a = first.set_index("row_id").sort_index()
    b = second.set_index("row_id").sort_index()
    assert (a.part == b.part).all()
    filled = a.income_was_null
    assert (a.monthly_income[filled] == b.monthly_income[filled]).all()
