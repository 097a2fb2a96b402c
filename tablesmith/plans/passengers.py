"""Passenger-list jobs: cleaning, text features, summaries and chart data of a ship's
passenger list (label ``survived``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import regex_extract_or_null
from tablesmith.operators import charts
from tablesmith.operators.ordering import row_slice
from tablesmith.operators.relational import attach_group_stat
from tablesmith.operators.splits import stratified_folds
from tablesmith.operators.stats import central_moments, skew_kurt
from tablesmith.sources import read_table

#: The jobs of this module, by name.
JOBS = (
    "age_fill_by_class",
    "passenger_box_stats",
    "age_density",
    "survival_counts",
    "passenger_title_counts",
    "passenger_null_map",
    "stratified_fold_assignment",
    "fare_log_deskew",
    "fare_vs_class_mean",
    "passenger_row_slice",
    "ticket_text_features",
    "survival_by_family_size",
)



def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


#: Ages used for missing values, by passenger class, read off a box plot of age per class.
AGE_BY_CLASS = {1: 37.0, 2: 29.0}
AGE_OTHER_CLASS = 24.0


def age_by_class(pclass: str = "pclass", age: str = "age"):
    """Age, or the fixed value of the passenger's class when age is missing."""
    fill = F.when(F.col(pclass) == 1, AGE_BY_CLASS[1]).when(
        F.col(pclass) == 2, AGE_BY_CLASS[2]).otherwise(AGE_OTHER_CLASS)
    return F.coalesce(F.col(age), fill)


def age_fill_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages filled from fixed per-class values, with a flag for filled rows."""
    return passengers(spark, root).select(
        "passenger_id", "pclass", age_by_class().alias("age_filled"),
        F.col("age").isNull().alias("age_was_null"),
    )


def passenger_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of age and fare per class."""
    return charts.box_stats(passengers(spark, root), ["age", "fare"], ["pclass"]).select(
        "column_name", "pclass", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        "n_outliers",
    )


def age_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of age on a 200-point grid."""
    return charts.gaussian_kde(passengers(spark, root), "age", 200)


def survival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of survival overall, by sex and by class (one pass)."""
    return charts.counts_by(passengers(spark, root), ["sex", "pclass"], "survived")


def passenger_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and survival rate per honorific title (text between the first ', ' and the
    next '.')."""
    title = regex_extract_or_null("name", r"(?s)^.*?, ([^.]*)\.", 1)
    return passengers(spark, root).groupBy(title.alias("title")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("survived").alias("survival_rate")
    )


def passenger_null_map(spark: SparkSession, root: str) -> DataFrame:
    """Null share per column in blocks of 1000 passengers in id order."""
    return charts.null_share_blocks(passengers(spark, root), "passenger_id", 1000)


def stratified_fold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Five stratified cross-validation folds by survival."""
    p = passengers(spark, root).select("passenger_id", "survived")
    return stratified_folds(p, "survived", "passenger_id", k, seed).select(
        "passenger_id", "survived", "fold")


def _shape(df: DataFrame, column: str):
    """One scalar struct (n, skew, kurt) of a column's population shape; moments are null when
    n < 2 or the variance is 0, and the struct is null when the column has no value."""
    m = central_moments(df, [column])
    g1, g2 = skew_kurt(F.col("m2"), F.col("m3"), F.col("m4"))
    ok = F.col("n") >= 2
    return m.select(F.struct(
        F.col("n").alias("n"), F.when(ok, g1).alias("skew"), F.when(ok, g2).alias("kurt"),
    )).scalar()


def fare_log_deskew(spark: SparkSession, root: str) -> DataFrame:
    """Population skewness and excess kurtosis of fare, then of log fare after treating zero fares
    as missing and dropping every incomplete row."""
    p = passengers(spark, root)
    before = _shape(p, "fare")
    kept = (
        p.withColumn("fare", F.when(F.col("fare") != 0, F.col("fare")))
        .dropna()
        .withColumn("log_fare", F.log("fare"))
    )
    after = _shape(kept, "log_fare")
    return spark.range(1).select(
        F.coalesce(before["n"], F.lit(0)).cast("long").alias("n_before"),
        before["skew"].alias("skew_before"), before["kurt"].alias("kurt_before"),
        F.coalesce(after["n"], F.lit(0)).cast("long").alias("n_after"),
        after["skew"].alias("skew_after"), after["kurt"].alias("kurt_after"),
    )


def fare_vs_class_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each passenger's fare beside the mean fare of the class, and the difference."""
    p = passengers(spark, root).select("passenger_id", "pclass", "fare")
    j = attach_group_stat(p, "pclass", "fare", "avg", "class_mean_fare")
    return j.select("passenger_id", "pclass", "fare", "class_mean_fare",
                    (F.col("fare") - F.col("class_mean_fare")).alias("fare_minus_mean"))


def passenger_row_slice(spark: SparkSession, root: str) -> DataFrame:
    """Positions [-4, -1) in id order, plus the first and last five passengers."""
    p = passengers(spark, root).select("passenger_id", "name")
    n = p.count()
    parts = []
    for part, (s, e) in {"slice": (-4, -1), "head": (0, 5), "tail": (-5, None)}.items():
        parts.append(row_slice(p, "passenger_id", s, e, n).select(
            F.lit(part).alias("part"), "position", "passenger_id", "name"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def ticket_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Ticket prefix and number, digit test, zero-padded number and length."""
    t = F.col("ticket")
    piece = F.regexp_extract(t, "([^ ]*)$", 1)
    prefix = F.when(t.contains(" "), F.upper(F.regexp_extract(t, "(?s)^(.*) ", 1)))
    number = F.when(piece.rlike("^[0-9]+$"), piece.try_cast("long"))
    padded = F.when(number.isNotNull(),
                    F.when(F.length(piece) >= 8, piece).otherwise(F.lpad(piece, 8, "0")))
    return passengers(spark, root).select(
        "passenger_id",
        F.coalesce(t.rlike(r"^\p{Nd}+$"), F.lit(False)).alias("is_digits"),
        prefix.alias("prefix"),
        number.alias("number"),
        padded.alias("number_padded"),
        F.char_length(t).cast("int").alias("ticket_len"),
    )



def survival_by_family_size(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and survival rate per family size aboard (siblings, spouses, parents,
    children and the passenger), a derived feature for survival models."""
    size = (F.col("sib_sp") + F.col("parch") + 1).alias("family_size")
    return passengers(spark, root).groupBy(size).agg(
        F.count(F.lit(1)).alias("n"), F.avg("survived").alias("survival_rate"))

# Equivalent SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

AGE_FILL_BY_CLASS_SQL = """
SELECT passenger_id, pclass,
       COALESCE(age, CASE WHEN pclass = 1 THEN 37.0 WHEN pclass = 2 THEN 29.0 ELSE 24.0 END) AS age_filled,
       age IS NULL AS age_was_null
FROM passengers
"""

PASSENGER_BOX_STATS_SQL = """
WITH l AS (SELECT 'age' AS column_name, pclass, age AS x FROM passengers WHERE age IS NOT NULL
           UNION ALL SELECT 'fare', pclass, fare FROM passengers WHERE fare IS NOT NULL),
q AS (SELECT column_name, pclass, COUNT(*) AS n, QUANTILE_CONT(x, 0.25) AS q1,
             QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT q.column_name, q.pclass, n, q1, median, q3,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       MAX(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN l ON q.column_name = l.column_name AND q.pclass = l.pclass
GROUP BY q.column_name, q.pclass, n, q1, median, q3
"""

SURVIVAL_COUNTS_SQL = """
SELECT 'sex' AS by_column, sex AS level, survived, COUNT(*) AS n FROM passengers GROUP BY ALL
UNION ALL SELECT 'pclass', pclass::VARCHAR, survived, COUNT(*) FROM passengers GROUP BY ALL
UNION ALL SELECT 'none', NULL, survived, COUNT(*) FROM passengers GROUP BY ALL
"""

PASSENGER_TITLE_COUNTS_SQL = """
SELECT CASE WHEN regexp_matches(name, '^.*?, ([^.]*)\\.') THEN regexp_extract(name, '^.*?, ([^.]*)\\.', 1) END AS title,
       COUNT(*) AS n, AVG(survived) AS survival_rate
FROM passengers GROUP BY 1
"""

PASSENGER_NULL_MAP_SQL = """
WITH b AS (SELECT * EXCLUDE (rn), (rn // 1000)::BIGINT AS block
           FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY passenger_id) - 1 AS rn FROM passengers))
SELECT block, column_name, AVG(f) AS null_share FROM (
  SELECT block, UNNEST(['passenger_id','survived','pclass','name','sex','age','sib_sp','parch',
                        'ticket','fare','cabin','embarked']) AS column_name,
         UNNEST([passenger_id IS NULL, survived IS NULL, pclass IS NULL, name IS NULL, sex IS NULL,
                 age IS NULL, sib_sp IS NULL, parch IS NULL, ticket IS NULL, fare IS NULL,
                 cabin IS NULL, embarked IS NULL])::DOUBLE AS f FROM b)
GROUP BY ALL
"""

FARE_LOG_DESKEW_SQL = """
WITH b AS (SELECT COUNT(fare) AS n, AVG(fare) AS m FROM passengers),
bm AS (SELECT n, AVG(POW(fare - m, 2)) AS m2, AVG(POW(fare - m, 3)) AS m3, AVG(POW(fare - m, 4)) AS m4
       FROM passengers, b WHERE fare IS NOT NULL GROUP BY n),
k AS (SELECT ln(fare) AS x FROM passengers WHERE fare <> 0 AND COLUMNS(*) IS NOT NULL),
a AS (SELECT COUNT(x) AS n, AVG(x) AS m FROM k),
am AS (SELECT n, AVG(POW(x - m, 2)) AS m2, AVG(POW(x - m, 3)) AS m3, AVG(POW(x - m, 4)) AS m4
       FROM k, a GROUP BY n)
SELECT (SELECT n FROM b)::BIGINT AS n_before,
       CASE WHEN bm.n >= 2 AND bm.m2 > 0 THEN bm.m3 / POW(bm.m2, 1.5) END AS skew_before,
       CASE WHEN bm.n >= 2 AND bm.m2 > 0 THEN bm.m4 / (bm.m2 * bm.m2) - 3 END AS kurt_before,
       (SELECT n FROM a)::BIGINT AS n_after,
       CASE WHEN am.n >= 2 AND am.m2 > 0 THEN am.m3 / POW(am.m2, 1.5) END AS skew_after,
       CASE WHEN am.n >= 2 AND am.m2 > 0 THEN am.m4 / (am.m2 * am.m2) - 3 END AS kurt_after
FROM (SELECT 1) LEFT JOIN bm ON TRUE LEFT JOIN am ON TRUE
"""

FARE_VS_CLASS_MEAN_SQL = """
SELECT passenger_id, pclass, fare, AVG(fare) OVER (PARTITION BY pclass) AS class_mean_fare,
       fare - AVG(fare) OVER (PARTITION BY pclass) AS fare_minus_mean
FROM passengers
"""

PASSENGER_ROW_SLICE_SQL = """
WITH o AS (SELECT passenger_id, name, ROW_NUMBER() OVER (ORDER BY passenger_id) - 1 AS position,
                  COUNT(*) OVER () AS n FROM passengers)
SELECT 'slice' AS part, position, passenger_id, name FROM o WHERE position >= n - 4 AND position < n - 1
UNION ALL SELECT 'head', position, passenger_id, name FROM o WHERE position < 5
UNION ALL SELECT 'tail', position, passenger_id, name FROM o WHERE position >= n - 5
"""

TICKET_TEXT_FEATURES_SQL = """
WITH t AS (SELECT passenger_id, ticket, regexp_extract(ticket, '([^ ]*)$', 1) AS piece FROM passengers)
SELECT passenger_id, COALESCE(regexp_full_match(ticket, '\\p{Nd}+'), false) AS is_digits,
       CASE WHEN contains(ticket, ' ') THEN upper(regexp_extract(ticket, '^(.*) ', 1)) END AS prefix,
       CASE WHEN regexp_full_match(piece, '[0-9]+') THEN TRY_CAST(piece AS BIGINT) END AS number,
       CASE WHEN regexp_full_match(piece, '[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL
            THEN CASE WHEN length(piece) >= 8 THEN piece ELSE lpad(piece, 8, '0') END END AS number_padded,
       length(ticket)::INT AS ticket_len
FROM t
"""

SURVIVAL_BY_FAMILY_SIZE_SQL = """
SELECT sib_sp + parch + 1 AS family_size, COUNT(*) AS n, AVG(survived) AS survival_rate
FROM passengers GROUP BY 1
"""

AGE_DENSITY_SQL = """
WITH a AS (SELECT age FROM passengers WHERE age IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(age) * POW(COUNT(*), -0.2) AS h, MIN(age) AS lo, MAX(age) AS hi FROM a),
g AS (SELECT i::INT AS i, lo + i * (hi - lo) / 199 AS x FROM s, range(200) r(i))
SELECT g.i, g.x, SUM(EXP(-0.5 * POW((g.x - a.age) / s.h, 2))) / (s.n * s.h * SQRT(2 * PI())) AS density
FROM g, a, s GROUP BY g.i, g.x, s.n, s.h
"""
