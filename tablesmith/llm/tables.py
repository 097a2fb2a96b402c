"""Intermediate tables of the corpus operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written and read again: computed once, and of known size when joins are planned.

    Later steps start from the table, also when executors are lost, so the shuffle files behind it are
    removed at once instead of filling the disks until the driver next collects garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        # Spark reads the setting when a DataFrame is made, not when it is written
        df.select("*").write.parquet(f"{folder}/{name}")
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def discard(spark: SparkSession, folder: str, name: str) -> None:
    """Remove a table that ``stored`` wrote into this run's folder, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
