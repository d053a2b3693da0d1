"""Session settings sized for the input, for jobs run at cluster scale.

Shuffle partitions are sized from the input's bytes on disk so that each
shuffle task handles about ``target_partition_bytes`` of (decompressed,
usually several times larger) data; adaptive execution then coalesces small
partitions, splits skewed ones and switches joins to broadcast from runtime
sizes. Explicit settings already in the session are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

MIB = 1 << 20

# Parquet and CSV inputs expand when decoded into rows; partitions are sized
# for the expanded data.
EXPANSION = 4


def input_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Bytes on disk under ``paths`` (files or folders), on any file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def shuffle_partitions_for(n_bytes: int, target_partition_bytes: int = 256 * MIB, minimum: int = 16, maximum: int = 100_000) -> int:
    """Shuffle partitions so that one task sees about ``target_partition_bytes``
    of decoded rows."""
    wanted = -(-(n_bytes * EXPANSION) // target_partition_bytes)
    return int(max(minimum, min(maximum, wanted)))


def configure_for_input(spark: SparkSession, paths: Sequence[str], target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Apply scale settings for an input; returns the settings applied."""
    n = input_bytes(spark, paths)
    wanted = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(n, target_partition_bytes)),
    }
    explicit = spark.conf.getAll
    applied = {key: value for key, value in wanted.items() if key not in explicit}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied
