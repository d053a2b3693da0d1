"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from immostar.sources.catalog import checkpoint_root


def shared_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir`` and return its address.
    The file system removes it when the application ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return str(fs.makeQualified(path).toString())


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back: the
    plan behind it runs once, and a lost executor costs a reread of files."""
    folder = f"{shared_folder(df.sparkSession, label)}/table"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
