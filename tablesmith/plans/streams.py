"""Streaming jobs run end to end over a table folder: each streams the table's files through a
checkpointed query into a fresh run folder and returns the resulting table."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators.sizing import for_iterations
from tablesmith.operators.transformers import MedianImputer
from tablesmith.plans.credit import FEATURES, LABEL, applicants
from tablesmith.session import run_dir
from tablesmith.streaming import jobs

#: The jobs of this module, by name.
JOBS = (
    "invoice_stream_ingest",
    "invoice_stream_daily_sales",
    "trending_stream_counts",
    "applicant_stream_scoring",
)
#: Files that one micro-batch takes, by size: each batch has a fixed cost, so small files share one.
BATCH = 1 << 30


def invoice_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated, deduplicated invoice lines appended by the streaming ingest."""
    out = out or run_dir(spark, "invoice_stream_ingest")
    jobs.ingest_invoice_lines(spark, jobs.table_glob(root, "invoice_lines"), out, f"{out}/_checkpoints",
        bytes_per_trigger=BATCH)
    return spark.read.parquet(f"{out}/lines")


def invoice_stream_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily lines and revenue per country from the streaming aggregate with late lines."""
    out = out or run_dir(spark, "invoice_stream_daily_sales")
    jobs.stream_daily_sales(spark, jobs.table_glob(root, "invoice_lines"), out, f"{out}/_checkpoints",
        bytes_per_trigger=BATCH)
    return jobs.daily_sales_table(spark, out)


def trending_stream_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-country daily counts of distinct trending rows and videos, from the streaming
    deduplication; the result table is written beside the stream's output."""
    out = out or run_dir(spark, "trending_stream_counts")
    jobs.stream_distinct_trending(spark, jobs.table_glob(root, "trending_videos"), out, f"{out}/_checkpoints",
        bytes_per_trigger=BATCH)
    jobs.trending_counts(spark.read.parquet(f"{out}/rows")).write.parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def fit_distress_model(people: DataFrame, seed: int = 101) -> PipelineModel:
    """A random forest for credit distress, which keeps the medians that fill missing values."""
    rows = for_iterations(people)
    model = Pipeline(stages=[
        MedianImputer(inputCols=["monthly_income", "number_of_dependents"]),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol=LABEL, numTrees=30, maxDepth=6, seed=seed)]).fit(rows)
    rows.unpersist()
    return model


def applicant_stream_scoring(spark: SparkSession, root: str, out: str | None = None, model: str | None = None) -> DataFrame:
    """Fit and save a distress model, then score the applicants as they arrive with the loaded model.

    Give a later run the same ``out`` and the saved ``model`` (``<out>/model``): it fits nothing and
    scores new files only.
    """
    out = out or run_dir(spark, "applicant_scores")
    if model is None:
        model = f"{out}/model"
        fit_distress_model(applicants(spark, root)).save(model)
    jobs.score_applicants(spark, jobs.table_glob(root, "credit_applicants"), PipelineModel.load(model), out, f"{out}/_checkpoints")
    return spark.read.parquet(f"{out}/scores")


# Equivalent SQL (DuckDB dialect) stating what the jobs above return once the table has streamed.

INVOICE_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM invoice_lines
WHERE regexp_full_match(invoice_no, 'C?[0-9]+') AND stock_code IS NOT NULL
  AND regexp_replace(stock_code, '\\s', '', 'g') <> ''
  AND quantity <> 0 AND unit_price >= 0
  AND NOT (quantity < 0 AND NOT starts_with(invoice_no, 'C') AND unit_price <> 0)
"""

INVOICE_STREAM_DAILY_SALES_SQL = """
SELECT country, invoice_date::DATE AS day, COUNT(*) AS n_lines, SUM(quantity * unit_price) AS revenue
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1, 2
"""

TRENDING_STREAM_COUNTS_SQL = """
SELECT country, strptime(trending_date, '%y.%d.%m')::DATE AS trending_day, COUNT(*) AS n_rows,
       COUNT(DISTINCT video_id) AS n_videos
FROM (SELECT DISTINCT * FROM trending_videos) GROUP BY 1, 2
"""
