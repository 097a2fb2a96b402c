"""CSV files of unknown types: which cells are missing, what type each column has, and the typed table.

Types come from a small summary per column that merges across parts of files: the number of cells,
missing cells and missing-value words, and the widest kind of value met. Cells never leave the task
that reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.sources.files import NA_TOKENS

#: Types from narrow to wide; a column without values is a double, as numeric tools read it.
KINDS = {0: "double", 1: "bigint", 2: "double", 3: "string"}
_WHOLE = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Every cell of header-bearing CSV files as text, just as it stands; an empty cell is null.

    Quoted line breaks belong to their cell, so a file is read by one task: write large exports in
    several files. Subfolders named ``column=value`` give a text column of that name.
    """
    return (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("inferSchema", False).option("emptyValue", "").option("enforceSchema", False).csv(path)
    )


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def kind_of(cell: Column) -> Column:
    """1 for a whole number within 64 bits, 2 for any other number, 3 for text."""
    whole = cell.rlike(_WHOLE) & cell.try_cast("bigint").isNotNull()
    return F.when(whole, 1).when(cell.rlike(_NUMBER), 2).otherwise(3)


def column_types(cells: DataFrame, missing: Sequence[str] = NA_TOKENS) -> DataFrame:
    """One row per column: ``column_name, inferred_type, n_rows, n_missing, n_words``.

    A cell is missing if it is null, empty or exactly one of ``missing``; ``n_words`` counts those that
    held a word. The type follows from the other cells: bigint, double or string.
    """
    # one expression for all columns: the cells of a row are unfolded before they are judged
    each = cells.select(F.posexplode(F.array(*map(_column, cells.columns))).alias("position", "cell"))
    blank = F.coalesce(F.col("cell"), F.lit("")) == ""
    word = ~blank & F.col("cell").isin(list(missing))
    summary = each.groupBy("position").agg(
        F.max(F.when(blank | word, 0).otherwise(kind_of(F.col("cell")))).alias("kind"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(blank | word).alias("n_missing"), F.count_if(word).alias("n_words"))
    names = cells.sparkSession.createDataFrame(list(enumerate(cells.columns)), "position int, column_name string")
    kind = F.coalesce(*[F.when(F.col("kind") == k, F.lit(name)) for k, name in KINDS.items()], F.lit(KINDS[0]))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_missing", "n_words")]
    return names.join(summary, "position", "left").orderBy("position").select("column_name", kind.alias("inferred_type"), *counts)


def typed(cells: DataFrame, types: dict[str, str], missing: Sequence[str] = NA_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """``cells`` with null in every missing cell and each column cast to its type (text by default);
    columns in ``keep`` stay as they are."""
    return cells.select(*[
        _column(c) if c in keep else F.when(~_column(c).isin(["", *missing]), _column(c)).try_cast(types.get(c, "string")).alias(c) for c in cells.columns])


def import_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files without a schema, write them as the typed Parquet ``table``, and return the
    profile that ``column_types`` describes."""
    cells = read_cells(spark, path)
    profile = column_types(cells).collect()  # a row per column
    typed(cells, {row.column_name: row.inferred_type for row in profile}).write.parquet(table)
    return spark.createDataFrame(profile, "column_name string, inferred_type string, n_rows bigint, n_missing bigint, n_words bigint")
