"""Parquet-backed catalog tables.

Tables are external parquet tables at ``<root>/<namespace>/<name>`` and are
registered in the session catalog under ``<namespace>_<tag>.<name>`` (or
``<namespace>.<name>`` for an untagged warehouse). Because the
data lives at a known path, a new session (or another cluster) finds the same
table again, and a reload replaces its contents with ``INSERT OVERWRITE``.
Parquet tables cannot enforce keys, so jobs validate keys before they write.
They are compressed with zstd, which suits the many alike phrases of long titles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "immostar.output.dir"


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system of ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, scheme included, on whatever file system
    the cluster uses. A remote address does not depend on the working folder."""
    fs, p = file_system(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables and exports: the ``immostar.output.dir``
    setting, else the session's warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.removeprefix("file:") if root.startswith("file:/") else root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; when the
    session does not set one, a folder under :func:`output_root`."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(output_root(spark), "_checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's checkpoint folder; set one (under the shared output
    root) only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A set of parquet catalog tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, tag: str = ""):
        self.spark = spark
        self.root = root or output_root(spark)
        self.tag = tag
        # Tables this object has created or checked: later calls skip the
        # catalog round trips.
        self._known: set[str] = set()

    def namespace(self, namespace: str) -> str:
        """Catalog namespace, suffixed with the warehouse's tag if it has one."""
        return f"{namespace}_{self.tag}" if self.tag else namespace

    def path(self, namespace: str, name: str) -> str:
        return os.path.join(self.root, namespace, name)

    def _location(self, fq: str) -> str | None:
        if not self.spark.catalog.tableExists(fq):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {fq}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        return None

    def ensure_table(self, namespace: str, name: str, schema: T.StructType, partitioned_by: tuple[str, ...] = (), bucketed_by: str | None = None) -> str:
        """Create the namespace and the typed table if absent; returns the
        qualified name. ``bucketed_by`` deals the rows to as many buckets as the
        session has shuffle partitions, so joins on that column need not
        shuffle the table. A table registered at another root is re-pointed
        (its old files are left alone)."""
        ns = self.namespace(namespace)
        fq = f"{ns}.{name}"
        path = self.path(namespace, name)
        if fq in self._known:
            return fq
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
        loc = self._location(fq)
        if loc is not None and loc.removeprefix("file:").rstrip("/") != path.removeprefix("file:").rstrip("/"):
            self.spark.sql(f"DROP TABLE {fq}")
        part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        buckets = f" CLUSTERED BY ({bucketed_by}) INTO {self.spark.conf.get('spark.sql.shuffle.partitions')} BUCKETS" if bucketed_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {fq} ({_ddl(schema)}) USING parquet OPTIONS (compression 'zstd'){part}{buckets} LOCATION '{path}'"
        )
        self._known.add(fq)
        return fq

    def reload(self, df: DataFrame, namespace: str, name: str) -> str:
        """Replace the table's whole contents with ``df`` (never appends), so
        reruns do not accumulate rows."""
        fq = self.ensure_table(namespace, name, df.schema)
        cols = self.spark.table(fq).columns
        df.select(*cols).write.insertInto(fq, overwrite=True)
        self.spark.catalog.refreshTable(fq)
        return fq

    def append(self, df: DataFrame, namespace: str, name: str) -> str:
        """Add rows, matching columns by name."""
        fq = self.ensure_table(namespace, name, df.schema)
        cols = self.spark.table(fq).columns
        df.select(*cols).write.insertInto(fq, overwrite=False)
        self.spark.catalog.refreshTable(fq)
        return fq

    def table(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace(namespace)}.{name}")
