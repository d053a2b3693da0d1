"""CSV scan and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostar.functions.text import na_to_null


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header: every field as text first, NA tokens to NULL,
    then each column converted to its type in ``schema`` with ``try_cast``
    (unreadable values become NULL instead of failing the job). With
    ``multi_line`` quoted fields may hold line breaks; each file is then read
    by one task."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = na_to_null(f.name)
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def sink_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path``: header, no index, missing values as
    empty fields, values written exactly (no trimming). The files are
    compressed with gzip, which CSV readers know by their names (``.csv.gz``)."""
    (
        df.select(*[F.col(c) for c in df.columns])
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
