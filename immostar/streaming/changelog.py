"""A log of changes that is rewritten now and then into one row per key.

Micro-batches add their entries, each under its number. A rewrite merges the
rewritten rows with the entries added since into the one of two folders that is not
in use, and marks them with the last batch they cover; then it empties the
old folder and the entries. Readers take the folder that covers more, and only
entries beyond it. So a stop at any point, and the replay after it, loses and
repeats nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostar.operators.rows import dedup_last
from immostar.sources.catalog import path_exists
from immostar.streaming.deliveries import read_batches, write_batch_partition


class ChangeLog:
    """Entries of ``schema`` under ``path``; of each ``key`` the last in ``order``
    counts. Entries with a null key are one key's."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], order: Sequence[str]):
        self.spark, self.path, self.schema, self.key, self.order = spark, path, schema, list(key), list(order)
        self.entries = f"{path}/entries"
        self.marked = T.StructType([*schema.fields, T.StructField("lot", T.LongType())])

    def _rewritten(self) -> tuple[DataFrame, int, str]:
        """The rewritten rows, the last batch they cover, and the folder not in use."""
        folders = [f"{self.path}/rewritten-{i}" for i in (0, 1)]
        # A folder without its success mark was not written to the end.
        tables = [self.spark.read.schema(self.marked).parquet(f) if path_exists(self.spark, f"{f}/_SUCCESS") else self.spark.createDataFrame([], self.marked) for f in folders]
        covered = [t.agg(F.coalesce(F.max("lot"), F.lit(-1))).first()[0] for t in tables]
        newest = int(covered[1] > covered[0])
        return tables[newest].drop("lot"), covered[newest], folders[1 - newest]

    def add(self, entries: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's entries; adding it again replaces them."""
        write_batch_partition(entries.select(*self.schema.fieldNames()), batch_id, self.entries)

    def read(self) -> DataFrame:
        """The log as it is: rewritten rows and the entries since."""
        rows, covered, _ = self._rewritten()
        return rows.unionByName(read_batches(self.spark, self.entries, self.schema).where(F.col("lot") > covered).drop("lot"))

    def rewrite(self) -> None:
        """Keep each key's last entry only. Batches must not be added meanwhile."""
        rows, covered, free = self._rewritten()
        added = read_batches(self.spark, self.entries, self.schema).where(F.col("lot") > covered)
        last = added.agg(F.max("lot")).first()[0]
        if last is not None:
            merged = dedup_last(rows.unionByName(added.drop("lot")), self.key, self.order)
            merged.select(*self.schema.fieldNames(), F.lit(last).cast("long").alias("lot")).write.mode("overwrite").option("compression", "zstd").parquet(free)
        self._free_superseded()

    def _free_superseded(self) -> None:
        """Empty what the rewritten rows replace, if a stop or a rewrite left any."""
        _, covered, unused = self._rewritten()
        old = self.spark.read.schema(self.marked).parquet(unused) if path_exists(self.spark, unused) else self.spark.createDataFrame([], self.marked)
        if covered < 0 or old.isEmpty() and read_batches(self.spark, self.entries, self.schema).isEmpty():
            return
        nothing = self.spark.createDataFrame([], self.marked)
        nothing.write.mode("overwrite").parquet(unused)
        # Without rows no partition is written, so the folder ends up empty.
        nothing.write.mode("overwrite").partitionBy("lot").parquet(self.entries)
