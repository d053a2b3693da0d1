"""Database tables over JDBC: a partitioned parallel read, an append, and a
reload that truncates and inserts (so reruns do not accumulate rows)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table. With ``partition_column`` (numeric, date or
    timestamp), the read is split into ``num_partitions`` parallel range
    queries between the column's bounds, found with one small query."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .options(**props)
        .load()
        .select(F.col("lo").cast("string").alias("lo"), F.col("hi").cast("string").alias("hi"))
        .first()
    )
    if bounds is None or bounds.lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", bounds.lo)
        .option("upperBound", bounds.hi)
        .option("numPartitions", num_partitions)
        .load()
    )


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Insert rows, matching columns by name; parallel writers, batched inserts."""
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def reload_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    cascade: bool = False,
    batch_size: int = 10_000,
) -> None:
    """Replace the table's contents: ``TRUNCATE`` (keeping its definition and
    keys), then insert. ``cascade`` also truncates tables whose foreign keys
    reference it, where the database supports that."""
    w = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", True)
        .option("cascadeTruncate", cascade)
        .option("batchsize", batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
