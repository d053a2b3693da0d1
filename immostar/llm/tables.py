"""The tables that the queries of this subpackage read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and the whole text of every document."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def unused(table: DataFrame, name: str) -> str:
    """``name``, made longer until ``table`` has no column of that name."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
