"""Sets of tables that change together.

A release names, for each table, the folders that hold its rows. All tables
are written first, each once and to a folder of its own; then one small file
with the names appears under the next number. Readers take the highest number, so
they see either the old tables or the new ones, whenever a job stops. A
release can also add folders to those of the one before.

Older releases stay readable for whoever has them open. Their folders can be
deleted by hand once the newest one no longer names them.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from immostar.sources.catalog import file_system


class ReleaseConflict(RuntimeError):
    """Another job has published since this one began."""


class Releases:
    """The releases of the tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.fs, self.names = file_system(spark, os.path.join(folder, "_releases"))

    def newest(self) -> int:
        """The highest number, 0 before the first release."""
        found = self.fs.listStatus(self.names) if self.fs.exists(self.names) else []
        return max((int(n) for n in (f.getPath().getName() for f in found) if n.isdigit()), default=0)

    def parts(self, number: int | None = None) -> dict[str, list[str]]:
        """The folders of each table, those of the newest release by default."""
        number = self.newest() if number is None else number
        if not number:
            return {}
        stream = self.fs.open(file_system(self.spark, os.path.join(self.folder, "_releases", str(number)))[1])
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the newest release."""
        return {name: self.spark.read.parquet(*[os.path.join(self.folder, p) for p in parts]) for name, parts in self.parts().items()}

    def draft(self) -> Draft:
        """Begin the next release."""
        return Draft(self)

    def register(self, namespace: str) -> None:
        """Show the newest release in the session's catalog, as one view for each table."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        for name, parts in self.parts().items():
            columns = ", ".join(f"`{c}`" for c in self.spark.read.parquet(os.path.join(self.folder, parts[0])).columns)
            rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{os.path.join(self.folder, p)}`" for p in parts)
            self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {rows}")


class Draft:
    """Tables that nobody sees before :meth:`publish`."""

    def __init__(self, releases: Releases):
        self.releases, self.base = releases, releases.newest()
        self.name = uuid.uuid4().hex
        self.parts: dict[str, str] = {}

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the rows of a table and return them as written."""
        part = f"{self.name}/{table}"
        path = os.path.join(self.releases.folder, part)
        rows.write.option("compression", "zstd").parquet(path)
        self.parts[table] = part
        return self.releases.spark.read.schema(rows.schema).parquet(path)

    def leave_out(self, table: str) -> None:
        """Don't publish what was written for a table."""
        del self.parts[table]

    def publish(self, adding: bool = False) -> int:
        """Make this the newest release and return its number. With ``adding``
        the rows are added to those of the release before."""
        known = self.releases.parts(self.base) if adding else {}
        named = {t: known.get(t, []) + ([self.parts[t]] if t in self.parts else []) for t in {**known, **self.parts}}
        fs, number = self.releases.fs, self.base + 1
        _, written = file_system(self.releases.spark, os.path.join(self.releases.folder, self.name, "release"))
        _, name = file_system(self.releases.spark, os.path.join(self.releases.folder, "_releases", str(number)))
        out = fs.create(written)
        out.write(json.dumps(named).encode())
        out.close()
        fs.mkdirs(self.releases.names)
        if fs.exists(name) or not fs.rename(written, name):
            raise ReleaseConflict(f"release {number} of {self.releases.folder} was published by another job")
        return number

    def discard(self) -> None:
        """Delete what this draft has written."""
        fs, path = file_system(self.releases.spark, os.path.join(self.releases.folder, self.name))
        fs.delete(path, True)
