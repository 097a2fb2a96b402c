"""Loan-book jobs: profiling the raw export, validating it, and the two preparation stages that
turn it into a model-ready table.

The export carries banner and footer rows whose only value is text in ``id``; "loan rows" are
the rows whose id is all digits. Stages that decide the output schema from the data (sparse,
constant and one-hot columns) run a small statistics job first, then a lazy projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import collapse_ws, percent_to_double
from tablesmith.operators import profile as pf
from tablesmith.operators.relational import join_group_figures
from tablesmith.operators.splits import stratified_split
from tablesmith.operators.stats import exact_quantiles, mode_of
from tablesmith.session import run_dir
from tablesmith.sources import read_table

#: The jobs of this module, by name.
JOBS = (
    "loan_status_shares",
    "loan_null_profile",
    "categorical_profile",
    "loan_low_cardinality_report",
    "flat_column_report",
    "loan_column_preview",
    "fico_histogram",
    "int_rate_by_grade",
    "employer_title_counts",
    "loan_fill_defaults",
    "loans_impute",
    "loans_stratified_split",
    "loan_validation_quarantine",
    "loans_filter_stage",
    "loans_model_ready",
    "loan_default_rate_by_grade",
)



def loans_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loans")


def loan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loan rows only: banner and footer rows (id not all digits) are set aside."""
    return loans_raw(spark, root).where(F.col("id").rlike(r"\A[0-9]+\z"))


def loan_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each loan status among loan rows with a status."""
    rows = loan_rows(spark, root).where(F.col("loan_status").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return rows.groupBy("loan_status").agg(F.count(F.lit(1)).alias("n")).select(
        "loan_status", "n", (F.col("n") / total).alias("share")
    )


def loan_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw export (banner rows included): type, rows, nulls, distinct values."""
    return pf.null_profile(loans_raw(spark, root)).drop("position")


def categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of the raw export: non-null count, distinct values, top value, its count."""
    return pf.categorical_profile(loans_raw(spark, root))


def loan_low_cardinality_report(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of loan-row columns with fewer than four values (null is a value)."""
    return pf.low_cardinality_report(loan_rows(spark, root), 4)


def flat_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Loan columns whose most frequent value (null included) covers more than 70% of loan rows."""
    rows = loan_rows(spark, root)
    return pf.flat_columns(rows, [c for c in rows.columns if c != "id"], 0.7)


def loan_column_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each column's type and its value in the first loan row (smallest id), beside its
    data-dictionary description."""
    rows = loan_rows(spark, root)
    first = rows.orderBy(F.col("id").cast("decimal(38,0)")).limit(1)
    values = pf.long_text(first).withColumnRenamed("value", "first_value")
    meta = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(rows.schema.fields)],
        "position int, column_name string, dtype string",
    )
    dictionary = read_table(spark, root, "loan_dictionary").select(
        F.regexp_replace("loan_stat_new", r"(?U)^\s+|\s+$", "").alias("column_name"), "description"
    ).groupBy("column_name").agg(F.first("description", ignorenulls=True).alias("description"))
    return (
        meta.join(values.select("column_name", "first_value"), "column_name", "left")
        .join(dictionary, "column_name", "left")
        .select("position", "column_name", "dtype", "first_value", "description")
    )


def fico_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Counts of both FICO bounds on shared equal-width bins from the pooled minimum to maximum;
    the last bin is closed on the right, and every (column, bin) is reported, empty ones as 0."""
    rows = loan_rows(spark, root)
    cols = ["fico_range_low", "fico_range_high"]
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in cols
    ])).alias("_kv")).select("_kv.*").where(F.col("x").isNotNull())
    lo = long.select(F.min("x")).scalar()
    hi = long.select(F.max("x")).scalar()
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / w), F.lit(bins - 1))
    ).cast("int")
    counts = long.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"), "bin"
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (lo + F.col("bin") * w).alias("lower"),
        (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def int_rate_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Interest-rate statistics per grade after turning percent text into numbers."""
    rows = loan_rows(spark, root).where(F.col("grade").isNotNull()).select(
        "grade", percent_to_double("int_rate").alias("rate")
    )
    basic = rows.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("rate").alias("n_rate"),
        F.avg("rate").alias("mean"),
        F.stddev_samp("rate").alias("std"),
        F.min("rate").alias("min"),
        F.max("rate").alias("max"),
    )
    med = exact_quantiles(rows, "rate", [0.5], "grade", ["median"]).drop("n")
    return basic.join(med, "grade", "left").select(
        "grade", "n", "n_rate", "mean",
        F.when(F.col("n_rate") > 1, F.col("std")).alias("std"), "min", "median", "max",
    )


def employer_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loans per normalised employer title (lower case, white space collapsed; empty is null)."""
    norm = F.lower(collapse_ws("emp_title"))
    norm = F.when(norm != "", norm)
    return loan_rows(spark, root).groupBy(norm.alias("emp_title_norm")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("emp_title").alias("n_variants")
    )


#: Fixed fill values per column; each keeps its column's type.
LOAN_DEFAULTS = {
    "emp_title": "unknown",
    "emp_length": "n/a",
    "mths_since_last_delinq": -1.0,
    "mths_since_last_record": -1.0,
    "pub_rec_bankruptcies": 0.0,
    "revol_util": "0%",
}


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls per column with a fixed value cast to the column's own type."""
    types = dict(df.dtypes)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()
    })


def loan_fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Loan rows with missing values filled by fixed per-column defaults."""
    return fill_constant(loan_rows(spark, root), LOAN_DEFAULTS).select("id", *LOAN_DEFAULTS)


def loans_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill revolving utilisation and bankruptcies with their means and employment length with
    its most frequent value (ties to the smallest text), all fitted on loan rows."""
    rows = loan_rows(spark, root).withColumn("revol_util", percent_to_double("revol_util"))
    util_mean = rows.select(F.avg("revol_util")).scalar()
    bank_mean = rows.select(F.avg("pub_rec_bankruptcies")).scalar()
    emp_mode = mode_of(rows, "emp_length").select("mode").scalar()
    return rows.select(
        "id",
        F.coalesce("revol_util", util_mean).alias("revol_util"),
        F.coalesce("pub_rec_bankruptcies", bank_mean).alias("pub_rec_bankruptcies"),
        F.coalesce("emp_length", emp_mode).alias("emp_length"),
    )


def loans_stratified_split(
    spark: SparkSession, root: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Repeatable stratified split of final-outcome loans (Fully Paid 1, Charged Off 0)."""
    rows = loan_rows(spark, root).where(F.col("loan_status").isin("Fully Paid", "Charged Off"))
    tagged = rows.select(
        "id", F.when(F.col("loan_status") == "Fully Paid", 1).otherwise(0).alias("target")
    )
    return stratified_split(tagged, "target", "id", test_share, seed).select("id", "target", "split")


# Validation -----------------------------------------------------------------------------------

_RATE = r"^\s*[0-9]+(\.[0-9]+)?%\z"


def loan_rule_failures() -> list[tuple[str, object]]:
    """(rule, failing condition) pairs checked on every raw loan row."""
    c = F.col
    return [
        ("id_not_numeric", ~F.coalesce(c("id").rlike(r"\A[0-9]+\z"), F.lit(False))),
        ("member_id_null", c("member_id").isNull()),
        ("int_rate_format", ~F.coalesce(c("int_rate").rlike(_RATE), F.lit(False))),
        ("revol_util_format", c("revol_util").isNotNull()
         & ~F.coalesce(c("revol_util").rlike(_RATE), F.lit(False))),
        ("term_value", ~F.coalesce(c("term").isin(" 36 months", " 60 months"), F.lit(False))),
        ("grade_value", ~F.coalesce(c("grade").isin(*"ABCDEFG"), F.lit(False))),
        ("loan_amnt_range", ~F.coalesce(c("loan_amnt") > 0, F.lit(False))),
    ]


def validate_loans(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows (with their failed rules); check nothing is lost."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(r)) for r, cond in loan_rule_failures()]))
    tagged = raw.withColumn("failed_rules", failed)
    tagged.where(F.size("failed_rules") == 0).drop("failed_rules").write.parquet(f"{out}/clean")
    tagged.where(F.size("failed_rules") > 0).write.parquet(f"{out}/quarantine")
    spark = raw.sparkSession
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    n_in, n_clean, n_bad = raw.count(), clean.count(), quarantine.count()
    if n_clean + n_bad != n_in:
        raise ValueError(f"validation lost rows: {n_clean} + {n_bad} != {n_in}")
    return clean, quarantine


def loan_validation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the raw export, write clean and quarantined rows, return one row per failure."""
    out = out or run_dir(spark, "loan_validation")
    _, quarantine = validate_loans(loans_raw(spark, root), out)
    return quarantine.select("id", F.explode("failed_rules").alias("rule"))


# Preparation stages ---------------------------------------------------------------------------

#: Columns the first stage drops by name.
LISTED = [
    "url", "desc", "id", "member_id", "funded_amnt", "funded_amnt_inv", "int_rate", "sub_grade",
    "emp_title", "issue_d", "zip_code", "out_prncp", "out_prncp_inv", "total_pymnt",
    "total_pymnt_inv", "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
    "collection_recovery_fee", "last_pymnt_d", "last_pymnt_amnt",
]
FICO_DROPPED = ["fico_range_low", "fico_range_high", "last_fico_range_low", "last_fico_range_high"]


def filter_stage(rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """First preparation stage over loan rows: the kept table (``id`` carried as row key) and
    the action taken on every column."""
    n = rows.count()
    nonnull = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns]).first().asDict()
    action: dict[str, str] = {}
    for c in rows.columns:
        if nonnull[c] * 2 < n:
            action[c] = "sparse"
    for c in LISTED:
        if c in rows.columns:
            action.setdefault(c, "listed")
    stage = rows.where(F.col("fico_range_low").isNotNull() & F.col("fico_range_high").isNotNull())
    stage = stage.withColumn("fico_average", (F.col("fico_range_low") + F.col("fico_range_high")) / 2)
    for c in FICO_DROPPED:
        action.setdefault(c, "listed")
    stage = stage.where(F.col("loan_status").isin("Fully Paid", "Charged Off")).withColumn(
        "loan_status", F.when(F.col("loan_status") == "Fully Paid", 1).otherwise(0)
    )
    remaining = [c for c in rows.columns if c not in action]
    same = stage.agg(*[(F.min(f"`{c}`") == F.max(f"`{c}`")).alias(c) for c in remaining]).first().asDict()
    for c in remaining:
        if same[c]:
            action[c] = "constant"
    action.setdefault("pymnt_plan", "listed")
    for c in rows.columns:
        action.setdefault(c, "kept")
    action["fico_average"] = "added"
    keep = [c for c in rows.columns if action[c] == "kept"] + ["fico_average"]
    return stage.select("id", *[c for c in keep if c != "id"]), action


def loans_filter_stage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run and write the first preparation stage; one row per column with the action taken."""
    out = out or run_dir(spark, "loans_filter_stage")
    stage, action = filter_stage(loan_rows(spark, root))
    stage.write.parquet(out)
    n_after = spark.read.parquet(out).count()
    return spark.createDataFrame(
        [(c, a, n_after) for c, a in action.items()], "column_name string, action string, rows_after bigint"
    )


#: Grade letters to integers.
GRADE_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}
NOMINAL = ["home_ownership", "verification_status", "purpose", "term"]
MODEL_DROPPED = ["last_credit_pull_d", "addr_state", "title", "earliest_cr_line"]


def emp_length_years(col: str = "emp_length"):
    """'10+ years' -> 10, 'N years' -> N, '1 year' -> 1, '< 1 year' and 'n/a' -> 0."""
    c = F.col(col)
    return (
        F.when(c.isin("< 1 year", "n/a"), F.lit(0))
        .when(c.rlike(r"^[0-9]+\+? years?\z"), F.regexp_extract(c, r"^([0-9]+)", 1).cast("int"))
    )


def model_table(stage: DataFrame) -> tuple[DataFrame, list[str]]:
    """Second stage, one row per loan: complete rows with grade and employment length as numbers, and
    the names of the numeric features."""
    df = stage.drop("pub_rec_bankruptcies").dropna()
    df = df.drop(*MODEL_DROPPED)
    df = df.withColumn("revol_util", percent_to_double("revol_util"))
    grade = F.create_map(*[x for k, v in GRADE_CODES.items() for x in (F.lit(k), F.lit(v))])
    df = df.withColumn("grade", grade[F.col("grade")]).withColumn("emp_length", emp_length_years())
    types = dict(df.dtypes)
    numeric = [c for c in df.columns if c not in ("id", "loan_status", *NOMINAL)
               and types[c] in ("double", "float", "int", "bigint", "smallint", "tinyint")]
    return df, numeric


def model_ready(stage: DataFrame) -> DataFrame:
    """Second stage in long form: one row per (id, feature) with value and the 0/1 target."""
    df, numeric = model_table(stage)
    dense = df.select("id", "loan_status", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric
    ])).alias("_kv")).select("id", "loan_status", "_kv.*")
    own = df.select("id", "loan_status", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in NOMINAL
    ])).alias("_kv")).select("id", "loan_status", "_kv.*")
    levels = own.groupBy("column").agg(F.collect_set("level").alias("levels"))
    ind = join_group_figures(own, levels, ["column"]).withColumn("lvl", F.explode("levels")).select(
        "id", "loan_status",
        F.concat(F.col("column"), F.lit("="), F.col("lvl")).alias("feature"),
        (F.col("level") == F.col("lvl")).cast("double").alias("value"),
    )
    return dense.unionByName(ind).select(
        "id", F.col("loan_status").cast("int").alias("loan_status"), "feature", "value"
    )


def loans_model_ready(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the first stage, write it, build the model-ready long table from it and write that."""
    out = out or run_dir(spark, "loans_model_ready")
    stage, _ = filter_stage(loan_rows(spark, root))
    stage.write.parquet(f"{out}/filter_stage")
    model_ready(spark.read.parquet(f"{out}/filter_stage")).write.parquet(f"{out}/model_ready")
    return spark.read.parquet(f"{out}/model_ready")



def loan_default_rate_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per grade, among final-outcome loans: loans, charged-off loans, the default rate and the
    mean interest rate; the risk ladder that grade encoding relies on."""
    rows = loan_rows(spark, root).where(
        F.col("grade").isNotNull() & F.col("loan_status").isin("Fully Paid", "Charged Off"))
    return rows.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(F.col("loan_status") == "Charged Off").alias("n_defaults"),
        F.avg((F.col("loan_status") == "Charged Off").cast("double")).alias("default_rate"),
        F.avg(percent_to_double("int_rate")).alias("mean_int_rate"),
    )

# Equivalent SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

#: Text columns of the loan export.
LOAN_TEXT_COLUMNS = [
    "id", "term", "int_rate", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "verification_status", "issue_d", "loan_status", "pymnt_plan", "url", '"desc"', "purpose",
    "title", "zip_code", "addr_state", "earliest_cr_line", "revol_util", "initial_list_status",
    "last_pymnt_d", "last_credit_pull_d", "application_type",
]

_LOAN_ROWS_SQL = "(SELECT * FROM loans WHERE regexp_full_match(id, '[0-9]+'))"
_TEXT_LONG_SQL = (
    "(SELECT * FROM (SELECT COLUMNS(* EXCLUDE (id))::VARCHAR FROM {src}) "
    "UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))"
)

LOAN_STATUS_SHARES_SQL = f"""
SELECT loan_status, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {_LOAN_ROWS_SQL} WHERE loan_status IS NOT NULL GROUP BY 1
"""

INT_RATE_BY_GRADE_SQL = f"""
WITH r AS (SELECT grade, TRY_CAST(regexp_replace(int_rate, '[\\s%]', '', 'g') AS DOUBLE) AS rate
           FROM {_LOAN_ROWS_SQL} WHERE grade IS NOT NULL)
SELECT grade, COUNT(*) AS n, COUNT(rate) AS n_rate, AVG(rate) AS mean, STDDEV_SAMP(rate) AS std,
       MIN(rate) AS min, QUANTILE_CONT(rate, 0.5) AS median, MAX(rate) AS max
FROM r GROUP BY 1
"""

EMPLOYER_TITLE_COUNTS_SQL = f"""
WITH t AS (SELECT emp_title, NULLIF(lower(regexp_replace(regexp_replace(emp_title,
             '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '') AS emp_title_norm
           FROM {_LOAN_ROWS_SQL})
SELECT emp_title_norm, COUNT(*) AS n, COUNT(DISTINCT emp_title) AS n_variants FROM t GROUP BY 1
"""

LOAN_FILL_DEFAULTS_SQL = f"""
SELECT id, COALESCE(emp_title, 'unknown') AS emp_title, COALESCE(emp_length, 'n/a') AS emp_length,
       COALESCE(mths_since_last_delinq, -1.0) AS mths_since_last_delinq,
       COALESCE(mths_since_last_record, -1.0) AS mths_since_last_record,
       COALESCE(pub_rec_bankruptcies, 0.0) AS pub_rec_bankruptcies,
       COALESCE(revol_util, '0%') AS revol_util
FROM {_LOAN_ROWS_SQL}
"""

LOANS_IMPUTE_SQL = f"""
WITH r AS (SELECT id, TRY_CAST(regexp_replace(revol_util, '[\\s%]', '', 'g') AS DOUBLE) AS revol_util,
                  pub_rec_bankruptcies, emp_length FROM {_LOAN_ROWS_SQL}),
m AS (SELECT emp_length FROM r WHERE emp_length IS NOT NULL GROUP BY 1
      ORDER BY COUNT(*) DESC, emp_length LIMIT 1)
SELECT id, COALESCE(revol_util, (SELECT AVG(revol_util) FROM r)) AS revol_util,
       COALESCE(pub_rec_bankruptcies, (SELECT AVG(pub_rec_bankruptcies) FROM r)) AS pub_rec_bankruptcies,
       COALESCE(emp_length, (SELECT emp_length FROM m)) AS emp_length
FROM r
"""

FICO_HISTOGRAM_SQL = f"""
WITH v AS (SELECT 'fico_range_low' AS column_name, fico_range_low AS x FROM {_LOAN_ROWS_SQL}
           UNION ALL SELECT 'fico_range_high', fico_range_high FROM {_LOAN_ROWS_SQL}),
s AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v),
b AS (SELECT column_name, CASE WHEN hi = lo THEN 0
                               ELSE LEAST(FLOOR((x - lo) / ((hi - lo) / 20.0)), 19) END::INT AS bin
      FROM v, s WHERE x IS NOT NULL),
g AS (SELECT c.column_name, i::INT AS bin FROM (VALUES ('fico_range_low'), ('fico_range_high')) c(column_name),
      range(20) r(i))
SELECT g.column_name, g.bin, lo + g.bin * ((hi - lo) / 20.0) AS lower,
       lo + (g.bin + 1) * ((hi - lo) / 20.0) AS upper, COUNT(b.bin)::BIGINT AS n
FROM g CROSS JOIN s LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin
GROUP BY g.column_name, g.bin, lo, hi
"""

LOAN_VALIDATION_QUARANTINE_SQL = """
WITH f AS (SELECT id, [
    CASE WHEN NOT COALESCE(regexp_full_match(id, '[0-9]+'), false) THEN 'id_not_numeric' END,
    CASE WHEN member_id IS NULL THEN 'member_id_null' END,
    CASE WHEN NOT COALESCE(regexp_full_match(int_rate, '\\s*[0-9]+(\\.[0-9]+)?%'), false) THEN 'int_rate_format' END,
    CASE WHEN revol_util IS NOT NULL AND NOT regexp_full_match(revol_util, '\\s*[0-9]+(\\.[0-9]+)?%') THEN 'revol_util_format' END,
    CASE WHEN term IS NULL OR term NOT IN (' 36 months', ' 60 months') THEN 'term_value' END,
    CASE WHEN grade IS NULL OR grade NOT IN ('A','B','C','D','E','F','G') THEN 'grade_value' END,
    CASE WHEN NOT COALESCE(loan_amnt > 0, false) THEN 'loan_amnt_range' END] AS rules FROM loans)
SELECT id, rule FROM (SELECT id, UNNEST(rules) AS rule FROM f) WHERE rule IS NOT NULL
"""

CATEGORICAL_PROFILE_SQL = """
WITH l AS (SELECT * FROM (SELECT LOAN_TEXT_COLUMNS FROM loans)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, value, COUNT(*) AS k FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, SUM(k)::BIGINT AS count, COUNT(*)::BIGINT AS unique,
       arg_min(value, (-k, value)) AS top, arg_min(k, (-k, value))::BIGINT AS freq
FROM c GROUP BY 1
""".replace("LOAN_TEXT_COLUMNS", ", ".join(LOAN_TEXT_COLUMNS))

FLAT_COLUMN_REPORT_SQL = f"""
WITH l AS {_TEXT_LONG_SQL.format(src=_LOAN_ROWS_SQL)},
c AS (SELECT column_name, value, COUNT(*) AS k FROM l GROUP BY ALL)
SELECT column_name, arg_min([value], (-k, value IS NULL, value))[1] AS top,
       MAX(k) / SUM(k) AS share, MAX(k) / SUM(k) > 0.7 AS flat
FROM c GROUP BY 1
"""

LOAN_LOW_CARDINALITY_REPORT_SQL = f"""
WITH l AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {_LOAN_ROWS_SQL})
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
c AS (SELECT column_name, value, COUNT(*) AS n FROM l GROUP BY ALL)
SELECT * FROM c WHERE column_name IN (SELECT column_name FROM c GROUP BY 1 HAVING COUNT(*) < 4)
"""

LOAN_DEFAULT_RATE_BY_GRADE_SQL = f"""
SELECT grade, COUNT(*) AS n_loans, COUNT(*) FILTER (WHERE loan_status = 'Charged Off') AS n_defaults,
       AVG((loan_status = 'Charged Off')::DOUBLE) AS default_rate,
       AVG(TRY_CAST(regexp_replace(int_rate, '[\\s%]', '', 'g') AS DOUBLE)) AS mean_int_rate
FROM {_LOAN_ROWS_SQL} WHERE grade IS NOT NULL AND loan_status IN ('Fully Paid', 'Charged Off')
GROUP BY 1
"""

LOAN_NULL_PROFILE_SQL = """
WITH t AS (SELECT column_name, column_type FROM (DESCRIBE loans)),
l AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT l.column_name,
       CASE t.column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(t.column_type) END AS dtype,
       COUNT(*) AS n_rows, COUNT(*) - COUNT(value) AS n_null, COUNT(DISTINCT value) AS n_distinct
FROM l JOIN t USING (column_name) GROUP BY l.column_name, t.column_type
"""
