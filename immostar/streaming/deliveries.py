"""Streaming source of delivered raw files and shared sink helpers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from immostar.sources.catalog import checkpoint_root, output_root, path_exists, qualified
from immostar.sources.listings import RAW_STORED_SCHEMA, lines_beyond

# Files per micro-batch; lines of one file always arrive together.
DEFAULT_FILES_PER_BATCH = 128


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Stream of stored raw lines from parquet files dropped into
    ``landing_dir``, oldest file first, with the fixed raw schema. A file is
    read whatever its age: Spark would otherwise pass over files a week older
    than the newest one seen."""
    return (
        spark.readStream.schema(RAW_STORED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


class StreamPaths:
    """Output and checkpoint folders of one streaming job over one landing
    folder: ``<output root>/streams/<tag>/<job>`` and a checkpoint under the
    cluster's checkpoint folder keyed by that output."""

    def __init__(self, spark: SparkSession, landing_dir: str, job: str, out_root: str | None = None, ckpt_root: str | None = None):
        out_root = out_root or output_root(spark)
        landing = qualified(spark, landing_dir)
        tag = hashlib.sha1(landing.encode()).hexdigest()[:10]
        self.output = os.path.join(out_root, "streams", tag, job)
        # A checkpoint belongs to one output: key it by both, so a new output
        # folder never resumes from another output's progress.
        pair = hashlib.sha1(f"{landing}|{self.output}".encode()).hexdigest()[:16]
        self.checkpoint = os.path.join(ckpt_root or checkpoint_root(spark), "streams", pair, job)

    def sub(self, name: str) -> str:
        return os.path.join(self.output, name)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, re-raising a
    failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows into ``path/lot=<batch_id>``, replacing
    that partition: replaying the batch after a restart overwrites instead
    of duplicating."""
    (
        batch.withColumn("lot", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("lot")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch_partition` so far, with the
    batch number ``lot`` (empty when nothing was written)."""
    schema = T.StructType([*schema.fields, T.StructField("lot", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def new_lines(batch: DataFrame, batch_id: int, log: DataFrame) -> DataFrame:
    """The batch's lines, each once, without those that an earlier batch
    handled. ``log`` names them by ``fichier``, ``derniere_ligne`` and ``lot``;
    entries of this batch do not count, so a replay after a restart does the
    same again."""
    return lines_beyond(batch.dropDuplicates(["fichier", "ligne"]), log.where(F.col("lot") < batch_id))


class StateTable:
    """A table that each micro-batch replaces with its merged successor.

    Two folders take turns: a batch reads the one that its predecessor wrote
    and overwrites the other. A stop during the write leaves the predecessor's
    table whole, and the replay starts from it again."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _side(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("lot", T.LongType())])).parquet(folder)

    def before(self, batch_id: int) -> DataFrame:
        """The table as the batch before ``batch_id`` left it."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self._read(self._side(batch_id - 1)).drop("lot")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("lot", F.lit(int(batch_id)).cast("long")).write.mode("overwrite").option("compression", "zstd").parquet(self._side(batch_id))

    def latest(self) -> DataFrame:
        """The newest table that was written to its end."""
        whole = [self._read(self._side(i)) for i in (0, 1) if path_exists(self.spark, f"{self._side(i)}/_SUCCESS")]
        if not whole:
            return self.spark.createDataFrame([], self.schema)
        lots = [t.agg(F.coalesce(F.max("lot"), F.lit(-1))).first()[0] for t in whole]
        return whole[lots.index(max(lots))].drop("lot")
