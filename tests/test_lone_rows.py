"""Rows that are the only ones of their key are compared with nothing, so they
are neither sorted nor shuffled. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immostar.operators import rows as R
from immostar.streaming.jobs import price_change_events_of_batch

PRICED = "annonce_id string, recu_le timestamp, fichier string, ligne bigint, prix double"


def leaves_rows_in_place(df):
    """Whether a part of the result is taken from its source without a window or a shuffle."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Union" and any("Window" not in c.toString() and "Repartition" not in c.toString() for c in children):
            return True
        nodes += children
    return False


@pytest.mark.parametrize("words", [1, R.NOTE_WORDS])
def test_lone_rows_stay_in_place(spark, monkeypatch, words):
    """With a single word nearly every key shares its bit with a repeated one."""
    monkeypatch.setattr(R, "NOTE_WORDS", words)
    rows = spark.range(3_000).select(F.when(F.col("id") > 0, F.greatest("id", F.lit(500))).cast("string").alias("k"), "id")
    rows = rows.unionByName(rows.where("id > 2900 OR id = 0").withColumn("id", F.col("id") + 5_000))
    for one, which in ((R.dedup_first, F.min), (R.dedup_last, F.max)):
        kept = one(rows, ["k"], ["id"])
        assert leaves_rows_in_place(kept)
        assert sorted(kept.collect(), key=str) == sorted(rows.groupBy("k").agg(which("id").alias("id")).collect(), key=str)


def test_events_of_ids_with_one_line_need_no_window(spark):
    day = lambda n: dt.datetime(2024, 5, n)
    lines = [("1", day(2), "b", 1, 10.0), ("2", day(2), "b", 2, 20.0), ("2", day(2), "b", 3, 25.0), ("2", day(3), "c", 1, 30.0), ("3", day(3), "c", 2, 5.0), (None, day(3), "c", 3, 1.0)]
    before = [("1", day(1), "a", 1, 9.0), ("2", day(1), "a", 2, 20.0), ("9", day(1), "a", 3, 1.0)]
    events, lasts = price_change_events_of_batch(spark.createDataFrame(lines, PRICED), spark.createDataFrame(before, PRICED))
    assert leaves_rows_in_place(events)
    assert sorted((r.annonce_id, r.fichier, r.ligne, r.ancien_prix, r.nouveau_prix) for r in events.collect()) == [("1", "b", 1, 9.0, 10.0), ("2", "b", 3, 20.0, 25.0), ("2", "c", 1, 25.0, 30.0)]
    assert sorted((r.annonce_id or "", r.prix) for r in lasts.collect()) == [("", 1.0), ("1", 10.0), ("2", 30.0), ("3", 5.0)]
