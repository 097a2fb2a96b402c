"""CSV and JSON sources and sinks with the conventions of hand-made data files.

CSV: a header row, doubled quotes inside quoted text, optional embedded line breaks, and a
configurable set of "missing" tokens turned into nulls before columns are cast. Spark's own
defaults break on doubled quotes and leave tokens such as ``NA`` as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text read as missing by default, as common data-analysis readers do.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


#: How :func:`write_csv` writes a null, so that it differs from empty text (written as "").
NULL_MARKER = "\\N"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    na_tokens: Sequence[str] = NA_TOKENS,
    multiline: bool = False,
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Read header-bearing CSV files; ``null_marker`` and tokens in ``na_tokens`` become null,
    then columns are cast to ``schema`` (``try_cast``: unparseable text becomes null) or kept
    as text.

    ``multiline`` reads quoted line breaks, at the cost of one task per file.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
        .option("nullValue", null_marker).option("inferSchema", False).option("mode", "PERMISSIVE")
        .csv(path)
    )
    tokens = list(na_tokens)
    cleaned = raw.select(*[
        F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    if schema is None:
        return cleaned
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in st.fields])


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              null_marker: str = NULL_MARKER) -> None:
    """Write header-bearing CSV to a new folder (one file per task), quoting text so that commas,
    quotes, line breaks and surrounding blanks read back unchanged; nulls are ``null_marker``."""
    w = (df.write.mode("error").option("header", True).option("escape", '"')
         .option("nullValue", null_marker)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_json_documents(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read JSON files holding one document each (possibly spread over many lines)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
