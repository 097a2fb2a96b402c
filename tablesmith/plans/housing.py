"""House-listing jobs: correlations, shape statistics, outlier rules, reshaping, chart data, a
least-squares price model and k-means clustering of the area features."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import charts, outliers
from tablesmith.operators.scaling import fit_column_stats, standardize
from tablesmith.operators.sizing import for_iterations
from tablesmith.operators.splits import random_split
from tablesmith.operators.stats import central_moments, corr_pairs, skew_kurt
from tablesmith.sources import read_table

#: The numeric columns of a listing, price last.
NUMERIC = [
    "avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms",
    "avg_area_number_of_bedrooms", "area_population", "price",
]
#: The five area features that explain price.
FEATURES = NUMERIC[:-1]

#: The jobs of this module, by name.
JOBS = (
    "housing_corr_matrix",
    "moment_profile",
    "housing_zscore_filter",
    "housing_zscore_cells",
    "housing_iqr_filter",
    "housing_long_form",
    "housing_pair_density",
    "house_price_ols_full",
    "house_price_holdout",
    "housing_kmeans",
    "housing_kmeans_elbow",
    "housing_minmax_scale",
)



def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "housing_listings")


def housing_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns (pairwise complete rows)."""
    return corr_pairs(listings(spark, root), NUMERIC)


def moment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Population and bias-corrected skewness and kurtosis, mean absolute deviation and the
    product (as log of absolute value and sign) of every numeric column."""
    m = central_moments(listings(spark, root), NUMERIC)
    g1, g2 = skew_kurt(F.col("m2"), F.col("m3"), F.col("m4"))
    n = F.col("n").cast("double")
    ok = F.col("m2") > 0
    return m.select(
        "column_name", "n",
        g1.alias("skew_pop"),
        g2.alias("kurt_pop"),
        F.when(ok & (F.col("n") >= 3), g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew_sample"),
        F.when(ok & (F.col("n") >= 4),
               ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurt_sample"),
        "mad",
        F.when(F.col("n_zero") == 0, F.col("log_abs_sum")).alias("log_abs_product"),
        (F.col("n_negative") % 2 == 1).alias("product_negative"),
    )


def housing_zscore_filter(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Listings whose every numeric value lies within ``threshold`` standard deviations."""
    return outliers.zscore_filter(listings(spark, root), NUMERIC, threshold)


def housing_zscore_cells(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Every (listing, column) cell with |z| above ``threshold``."""
    return outliers.zscore_cells(listings(spark, root), "listing_id", NUMERIC, threshold)


def housing_iqr_filter(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Ids of listings with no value strictly outside the interquartile fences."""
    return outliers.iqr_filter(listings(spark, root), NUMERIC, factor).select("listing_id")


def housing_long_form(spark: SparkSession, root: str) -> DataFrame:
    """Wide to long: one row per (listing, numeric column), null cells kept."""
    return listings(spark, root).unpivot("listing_id", NUMERIC, "variable", "value")


def housing_minmax_scale(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 101) -> DataFrame:
    """The area features scaled by the range of the training listings, and scaled back.

    Held-out values aren't clipped, so they may lie outside 0 to 1. A feature that is constant in
    training is only shifted.
    """
    parts = random_split(listings(spark, root).select("listing_id", *FEATURES), "listing_id", test_share, seed, "part")
    fitted = fit_column_stats(parts.where(F.col("part") == "train"), FEATURES)
    low = F.create_map(*[F.lit(x) for c in FEATURES for x in (c, fitted.minimum[c])])[F.col("feature")]
    spans = {c: (fitted.maximum[c] - fitted.minimum[c] or 1.0) if fitted.count[c] else None for c in FEATURES}
    span = F.create_map(*[F.lit(x) for c in FEATURES for x in (c, spans[c])])[F.col("feature")]
    cells = parts.unpivot(["listing_id", "part"], FEATURES, "feature", "value")
    scaled = cells.select("listing_id", "feature", "part", "value", ((F.col("value") - low) / span).alias("scaled"))
    return scaled.withColumn("restored", F.col("scaled") * span + low)


def housing_pair_density(spark: SparkSession, root: str) -> DataFrame:
    """2-D bin counts (10 x 10 equal-width bins) for every pair of numeric columns."""
    return charts.pair_bin_counts(listings(spark, root), NUMERIC, 10)


def _complete(spark: SparkSession, root: str, cols) -> DataFrame:
    return listings(spark, root).dropna(subset=list(cols))


def fit_ols(df: DataFrame, features, label: str):
    """Ordinary least squares through the normal equations (no penalty), solved from one
    aggregate of X'X and X'y."""
    vec = VectorAssembler(inputCols=list(features), outputCol="_x").transform(df)
    lr = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True)
    return lr.fit(vec)


def _identified(df: DataFrame, features) -> bool:
    """Whether no feature is constant or a linear combination of others (one pass of covariances)."""
    pairs = [F.covar_pop(a, b) for a in features for b in features]
    cov = np.array(df.agg(*[p.alias(str(i)) for i, p in enumerate(pairs)]).first(), float).reshape(len(features), -1)
    spread = np.sqrt(np.diag(cov))
    return bool((spread > 0).all()) and np.linalg.matrix_rank(cov / np.outer(spread, spread), tol=1e-9) == len(features)


def house_price_ols_full(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and one coefficient per area feature, least squares over complete listings."""
    df = _complete(spark, root, [*FEATURES, "price"]).cache()
    n = df.count()
    if n <= len(FEATURES):
        raise ValueError("too few complete listings for a least-squares fit")
    if not _identified(df, FEATURES):
        raise ValueError("singular design: coefficients are not identified")
    model = fit_ols(df, FEATURES, "price")
    terms = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())
    ]
    df.unpersist()
    if any(math.isnan(v) for _, v in terms):
        raise ValueError("singular design: coefficients are not identified")
    return spark.createDataFrame(
        [(t, v, n) for t, v in terms], "term string, coefficient double, n_rows bigint"
    )


def house_price_holdout(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 101) -> DataFrame:
    """Fit on a repeatable random 80% of listings, score the rest: residuals, MAE, MSE, RMSE."""
    df = random_split(_complete(spark, root, [*FEATURES, "price"]), "listing_id", test_share, seed).cache()
    model = fit_ols(df.where(F.col("split") == "train"), FEATURES, "price")
    pred = F.lit(float(model.intercept))
    for f, c in zip(FEATURES, model.coefficients.toArray()):
        pred = pred + F.lit(float(c)) * F.col(f)
    scored = df.where(F.col("split") == "test").select(
        "listing_id", F.col("price").alias("actual"), pred.alias("predicted")
    ).withColumn("residual", F.col("actual") - F.col("predicted"))
    m = scored.agg(
        F.avg(F.abs("residual")).alias("mae"), F.avg(F.col("residual") ** 2).alias("mse")
    ).select(F.struct("mae", "mse")).scalar()
    return scored.select(
        "listing_id", "actual", "predicted", "residual",
        m["mae"].alias("mae"), m["mse"].alias("mse"), F.sqrt(m["mse"]).alias("rmse"),
    )


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete listings with the five area features standardised (mean, population deviation)."""
    df = _complete(spark, root, FEATURES)
    stats = fit_column_stats(df, FEATURES)
    return df.select("listing_id", *[standardize(stats, c).alias(c) for c in FEATURES])


def _sq_dist_to(center, cols) -> F.Column:
    d = F.lit(0.0)
    for c, v in zip(cols, center):
        d = d + (F.col(c) - F.lit(float(v))) ** 2
    return d


def _kmeans(df: DataFrame, k: int, seed: int, max_iter: int):
    vec = for_iterations(VectorAssembler(inputCols=FEATURES, outputCol="_x").transform(df).select("_x"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_x",
                predictionCol="cluster", initMode="k-means||")
    model = km.fit(vec)
    return model, [list(c) for c in model.clusterCenters()]


def _nearest(centers) -> tuple[F.Column, F.Column]:
    """Index of and squared distance to the nearest centre, as expressions (centres are k x d)."""
    ds = [_sq_dist_to(c, FEATURES) for c in centers]
    best = F.least(*ds) if len(ds) > 1 else ds[0]
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(ds))):
        idx = F.when(ds[i] == best, F.lit(i)).otherwise(idx)
    return idx, best


def housing_kmeans(spark: SparkSession, root: str, k: int = 4, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """K-means on the standardised area features: each listing's cluster and its distance to
    the cluster centre (iterated until the assignment is stable or ``max_iter`` rounds)."""
    df = standardized_features(spark, root).cache()
    _, centers = _kmeans(df, k, seed, max_iter)
    idx, d2 = _nearest(centers)
    return df.select("listing_id", idx.alias("cluster"), F.sqrt(d2).alias("distance"))


def housing_kmeans_elbow(spark: SparkSession, root: str, k_max: int = 9, seed: int = 42) -> DataFrame:
    """Mean unsquared distance to the nearest centre for k = 1..k_max; k = 1 uses the column
    means (all zero after standardising), so that value is exact."""
    df = standardized_features(spark, root).cache()
    rows = []
    for k in range(1, k_max + 1):
        if k == 1:
            means = df.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
            centers = [[means[c] for c in FEATURES]]
        else:
            _, centers = _kmeans(df, k, seed, 100)
        _, d2 = _nearest(centers)
        rows.append((k, df.select(F.avg(F.sqrt(d2))).first()[0]))
    df.unpersist()
    return spark.createDataFrame(rows, "k int, mean_distance double")


# Equivalent SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

_NUM_SQL = ", ".join(NUMERIC)
_LONG_SQL = f"(SELECT * FROM (SELECT listing_id, {_NUM_SQL} FROM housing_listings) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_NUM_SQL})))"

HOUSING_CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN COUNT(*) >= 2 AND VAR_POP({a}) > 0 AND VAR_POP({b}) > 0 "
    f"THEN {'1.0' if a == b else f'CORR({a}, {b})'} END AS r FROM housing_listings "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in NUMERIC for b in NUMERIC
)

MOMENT_PROFILE_SQL = f"""
WITH l AS (SELECT column_name, value AS x FROM {_LONG_SQL} WHERE value IS NOT NULL),
m AS (SELECT column_name, COUNT(*) AS n, AVG(x) AS mean FROM l GROUP BY 1),
c AS (SELECT l.column_name, n, AVG(POW(x - mean, 2)) AS m2, AVG(POW(x - mean, 3)) AS m3,
             AVG(POW(x - mean, 4)) AS m4, AVG(ABS(x - mean)) AS mad,
             SUM(CASE WHEN x <> 0 THEN ln(ABS(x)) END) AS las, COUNT(*) FILTER (WHERE x = 0) AS nz,
             COUNT(*) FILTER (WHERE x < 0) AS nneg
      FROM l JOIN m USING (column_name) GROUP BY l.column_name, n)
SELECT column_name, n,
       CASE WHEN m2 > 0 THEN m3 / POW(m2, 1.5) END AS skew_pop,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurt_pop,
       CASE WHEN m2 > 0 AND n >= 3 THEN m3 / POW(m2, 1.5) * SQRT(n * (n - 1)) / (n - 2) END AS skew_sample,
       CASE WHEN m2 > 0 AND n >= 4 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt_sample,
       mad, CASE WHEN nz = 0 THEN las END AS log_abs_product, nneg % 2 = 1 AS product_negative
FROM c
"""

_Z_SQL = ", ".join(f"AVG({c}) AS m_{c}, STDDEV_POP({c}) AS s_{c}" for c in NUMERIC)

HOUSING_ZSCORE_FILTER_SQL = f"""
WITH s AS (SELECT {_Z_SQL} FROM housing_listings)
SELECT h.* FROM housing_listings h, s WHERE """ + " AND ".join(
    f"{c} IS NOT NULL AND (CASE WHEN s_{c} = 0 THEN 0 ELSE ABS(({c} - m_{c}) / s_{c}) END) <= 3"
    for c in NUMERIC
)

HOUSING_ZSCORE_CELLS_SQL = f"""
WITH s AS (SELECT {_Z_SQL} FROM housing_listings),
z AS (""" + "\nUNION ALL ".join(
    f"SELECT listing_id, '{c}' AS column_name, {c} AS value, "
    f"CASE WHEN s_{c} = 0 THEN 0 ELSE ({c} - m_{c}) / s_{c} END AS z FROM housing_listings, s "
    f"WHERE {c} IS NOT NULL"
    for c in NUMERIC
) + ")\nSELECT * FROM z WHERE ABS(z) > 3"

HOUSING_IQR_FILTER_SQL = "WITH q AS (SELECT " + ", ".join(
    f"QUANTILE_CONT({c}, 0.25) AS q1_{c}, QUANTILE_CONT({c}, 0.75) AS q3_{c}" for c in NUMERIC
) + " FROM housing_listings) SELECT listing_id FROM housing_listings, q WHERE " + " AND ".join(
    f"NOT COALESCE({c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}), false)"
    for c in NUMERIC
)

HOUSING_LONG_FORM_SQL = (
    f"SELECT listing_id, column_name AS variable, value FROM {_LONG_SQL}"
)

HOUSING_PAIR_DENSITY_SQL = "WITH s AS (SELECT " + ", ".join(
    f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in NUMERIC
) + " FROM housing_listings), b AS (SELECT " + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0 ELSE LEAST(FLOOR(({c} - lo_{c}) / ((hi_{c} - lo_{c}) / 10.0)), 9) END::INT AS {c}"
    for c in NUMERIC
) + " FROM housing_listings, s)\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a} AS bin_a, {b} AS bin_b, COUNT(*) AS n FROM b "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"
    for i, a in enumerate(sorted(NUMERIC)) for b in sorted(NUMERIC)[i + 1:]
)
