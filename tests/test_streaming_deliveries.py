"""Streaming jobs over files that come again, come late, or lack a city. All
lines are made up for the test."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from immostar.plans.incremental import merge_history
from immostar.sources.catalog import Warehouse
from immostar.sources.listings import RAW_STORED_SCHEMA, type_raw_columns
from immostar.streaming import jobs as J
from immostar.streaming.deliveries import StreamPaths

DAY = dt.datetime(2024, 5, 20, 8)


def line(file, number, day, listing, price, city="Rabat", published="2024-05-10"):
    row = dict(annonce_id=listing, date_publication=published, ville=city, prix=price, fichier=file, ligne=number, recu_le=day)
    return tuple(row.get(c) for c in RAW_STORED_SCHEMA.fieldNames())


A = [line("a", 1, DAY, "1", "100"), line("a", 2, DAY, "2", "50", city=None)]
B = [line("b", 1, DAY + dt.timedelta(1), "1", "200"), line("b", 2, DAY + dt.timedelta(1), "3", "x")]
LATE = [line("late", 1, DAY - dt.timedelta(9), "4", "70"), line("late", 2, DAY - dt.timedelta(9), "2", "50")]


@pytest.fixture()
def deliver(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def one(rows, number, age_days=0):
        path = str(landing / f"{number}.parquet")
        pq.write_table(spark.createDataFrame(rows, RAW_STORED_SCHEMA).toArrow(), path)
        at = 1_700_000_000 + number - 86400 * age_days
        os.utime(path, (at, at))

    return str(landing), one


def run(spark, job, landing, tmp_path, **extra):
    paths = StreamPaths(spark, landing, job, out_root=str(tmp_path / "out"), ckpt_root=str(tmp_path / "ckpt"))
    getattr(J, f"{job}_stream")(spark, landing, files_per_batch=1, paths=paths, **extra)
    return lambda **kw: sorted((tuple(r) for r in getattr(J, f"{job}_result")(spark, landing, paths=paths, **kw).collect()), key=str)


def test_repeated_and_late_files(spark, deliver, tmp_path):
    """Files a and b, then a again, then a file from the week before, each in
    its own micro-batch and the last two after a restart."""
    landing, add = deliver
    aliases = spark.createDataFrame([("rabat", "Rabat")], "alias string, ville string")
    jobs = {"stage_listings": {}, "latest_listing_state": {}, "daily_new_listings": {}, "monthly_city_counts": {"aliases": aliases}, "raw_quality_monitor": {}, "price_change_events": {}}
    add(A, 0)
    add(B, 1)
    for job, extra in jobs.items():
        run(spark, job, landing, tmp_path, **extra)
    add(A, 2)
    add(LATE, 3, age_days=9)
    read = {job: run(spark, job, landing, tmp_path, **extra) for job, extra in jobs.items()}

    day = lambda n: (DAY + dt.timedelta(n)).date()
    assert [r[0] for r in read["stage_listings"]()] == ["1", "2", "3", "4"]
    state = {r[0]: (r[7], r[-1].date()) for r in read["latest_listing_state"]()}
    assert len(read["latest_listing_state"]()) == 4
    assert state == {"1": (200.0, day(1)), "2": (50.0, day(0)), "3": (None, day(1)), "4": (70.0, day(-9))}
    assert read["daily_new_listings"]() == [(day(-9), 2, 2), (day(0), 2, 1), (day(1), 2, 1)]
    may = dt.date(2024, 5, 1)
    assert read["monthly_city_counts"]() == [("Rabat", may, 5)]
    assert read["monthly_city_counts"](statut="tardif") == [(None, may, 1)]
    assert read["raw_quality_monitor"]() == [(day(-9), 2, 0, 0, 0), (day(0), 2, 0, 0, 0), (day(1), 2, 0, 1, 0)]
    assert [(r[0], r[1], r[4], r[5]) for r in read["price_change_events"]()] == [("1", "b", 100.0, 200.0)]


def test_grown_files_give_their_new_lines(spark, deliver, tmp_path):
    """File b comes again with two more lines."""
    landing, add = deliver
    aliases = spark.createDataFrame([("rabat", "Rabat")], "alias string, ville string")
    jobs = {"daily_new_listings": {}, "monthly_city_counts": {"aliases": aliases}, "raw_quality_monitor": {}, "price_change_events": {}}
    add(A, 0)
    add(B, 1)
    for job, extra in jobs.items():
        run(spark, job, landing, tmp_path, **extra)
    later = DAY + dt.timedelta(1)
    add([*B, line("b", 3, later, "1", "300"), line("b", 4, later, "5", None)], 2)
    read = {job: run(spark, job, landing, tmp_path, **extra) for job, extra in jobs.items()}
    assert read["daily_new_listings"]() == [(DAY.date(), 2, 2), (later.date(), 4, 2)]
    assert read["monthly_city_counts"]() == [("Rabat", dt.date(2024, 5, 1), 5)]
    assert read["raw_quality_monitor"]() == [(DAY.date(), 2, 0, 0, 0), (later.date(), 4, 1, 1, 0)]
    assert [(r[0], r[2], r[4], r[5]) for r in read["price_change_events"]()] == [("1", 1, 100.0, 200.0), ("1", 3, 200.0, 300.0)]


def test_grown_files_are_merged_into_staging(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"), tag="grown_files")
    raw = lambda rows: type_raw_columns(spark.createDataFrame(rows, RAW_STORED_SCHEMA))
    merge_history(warehouse, raw(A + B))
    grown = raw([*A, *B, line("b", 3, B[0][-1], "7", "1")])
    assert sorted(r.annonce_id for r in merge_history(warehouse, grown).collect()) == ["1", "2", "3", "7"]
    assert merge_history(warehouse, grown).count() == 4
