"""A change log that is rewritten while entries arrive, stopped at each step."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from immostar.streaming.changelog import ChangeLog

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.LongType())])
BATCHES = [[("a", 1), ("b", 1), ("a", 2)], [("b", 5), (None, 1)], [("c", 1), ("b", 4)], [("a", 9)]]
LAST = [(None, 1), ("a", 9), ("b", 5), ("c", 1)]


def rows(log):
    return sorted(map(tuple, log.read().collect()), key=lambda r: (r[0] or "", r[1]))


def stored_rows(spark, path):
    return spark.read.option("recursiveFileLookup", True).schema(SCHEMA).parquet(path).count()


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9])
def test_log_survives_a_stop_at_any_write(spark, tmp_path, monkeypatch, stop_at):
    log = ChangeLog(spark, str(tmp_path / "log"), SCHEMA, ["id"], ["at"])
    write, writes = DataFrameWriter.parquet, []

    def counted(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) - 1 == stop_at:
            # The write began: what lay there is gone, and nothing is complete.
            if "rewritten" in path:
                write(spark.createDataFrame([("torn", 0, -5)], log.marked).write.mode("overwrite"), path)
                (tmp_path / "log" / path.rsplit("/", 1)[1] / "_SUCCESS").unlink()
            raise Stopped
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    stops = 0
    for number, batch in enumerate(BATCHES):
        for _ in range(2):  # a stopped batch is run again
            try:
                log.add(spark.createDataFrame(batch, SCHEMA), number)
                if number % 2:
                    log.rewrite()
                break
            except Stopped:
                stops += 1
    assert stops == (stop_at is not None)
    log.rewrite()
    assert rows(log) == LAST
    assert stored_rows(spark, str(tmp_path / "log")) == len(LAST)
    before = len(writes)
    log.rewrite()  # nothing was added
    assert len(writes) == before and rows(log) == LAST


def test_empty_log(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"), SCHEMA, ["id"], ["at"])
    log.rewrite()
    assert rows(log) == []
    log.add(spark.createDataFrame([], SCHEMA), 0)
    log.rewrite()
    assert rows(log) == []
