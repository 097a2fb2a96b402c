"""From raw documents to training tokens, in five stages.

Documents that fail the quality rules go; boilerplate lines that recur across documents are cut; one
document of each group of near duplicates stays; documents with benchmark passages go; what is left
is tokenised. Each stage is written before the next one reads it, so a failed run loses one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import bpe, contamination, lines, near_duplicates, quality
from tablesmith.llm.tables import stored
from tablesmith.session import run_dir
from tablesmith.sources import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return lines.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with ``token_ids`` and whether these decode to the very same text."""
    vocabulary = bpe.share_vocabulary(spark)
    tokens = docs.withColumn("token_ids", bpe.encode(F.col("text"), vocabulary))
    same = bpe.decode(F.col("token_ids"), vocabulary) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return tokens.withColumn("decodes", same)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line templates", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_benchmark_leaks),
    ("byte-level tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokenised rest."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), folder, str(i))
    return docs
