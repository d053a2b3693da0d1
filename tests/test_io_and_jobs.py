"""Round trips through CSV and catalog tables, reload idempotence and key
validation of the publishing jobs."""

import os

import pytest
from pyspark.sql import types as T

from immostar.plans import jobs
from immostar.sources.catalog import Warehouse
from immostar.sources.csv import scan_csv, sink_csv
from immostar.sources.listings import RAW_TYPED_SCHEMA, read_raw_listings


def test_csv_na_tokens_and_quotes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b,c\nNA,1.5," x "\nnull,,"a ""b"""\n,abc,N/A\n')
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()), T.StructField("c", T.StringType())])
    rows = [tuple(r) for r in scan_csv(spark, path, schema).collect()]
    assert sorted(rows, key=repr) == sorted([(None, 1.5, " x "), (None, None, 'a "b"'), (None, None, None)], key=repr)
    out = os.path.join(scratch_dir, "out")
    sink_csv(scan_csv(spark, path, schema), out)
    again = [tuple(r) for r in scan_csv(spark, out, schema).collect()]
    assert sorted(again, key=repr) == sorted(rows, key=repr)


def test_reload_is_idempotent(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), tag="t1")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    fq = wh.reload(df, "ns", "tbl")
    fq2 = wh.reload(df, "ns", "tbl")
    assert fq == fq2 and spark.table(fq).count() == 2
    wh.append(df, "ns", "tbl")
    assert spark.table(fq).count() == 4
    wh.reload(df, "ns", "tbl")
    assert spark.table(fq).count() == 2


def test_staging_fails_on_missing_id_before_writing(spark, scratch_dir, sf0001):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), tag="t2")
    raw = read_raw_listings(spark, sf0001)
    rep = jobs.publish_staging(raw, wh)
    before = spark.table(rep.table).count()
    broken = raw.limit(5).union(spark.createDataFrame([(None,) + (None,) * 12 + ("f", 1, None)], RAW_TYPED_SCHEMA))
    with pytest.raises(jobs.ValidationError):
        jobs.publish_staging(broken, wh)
    assert spark.table(rep.table).count() == before
    assert rep.figures["n_lignes"] - rep.figures["n_ids"] == rep.figures["n_doublons"]


def test_full_flow_rerun_gives_same_tables(spark, sf0001):
    first = sorted(tuple(r) for r in jobs.listings_to_star(spark, sf0001).collect())
    again = sorted(tuple(r) for r in jobs.listings_to_star(spark, sf0001).collect())
    assert first == again and len(first) > 0


def test_delivered_csv_files_read_back_as_raw_lines(spark, scratch_dir, sf0001):
    import csv

    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from immostar.sources.listings import LISTING_COLUMNS, read_delivered_csv, type_raw_columns

    table = pq.read_table(os.path.join(sf0001, "annonces_brutes.parquet")).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["fichier"], {})[r["ligne"]] = r
    folder = os.path.join(scratch_dir, "deliveries")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f)
            w.writerow(LISTING_COLUMNS)
            for n in sorted(lines):
                w.writerow(["" if lines[n][c] is None else lines[n][c] for c in LISTING_COLUMNS])
    got = type_raw_columns(read_delivered_csv(spark, folder)).drop("recu_le")
    got = got.withColumn("fichier", F.element_at(F.split("fichier", "/"), -1))
    want = type_raw_columns(spark.read.parquet(os.path.join(sf0001, "annonces_brutes.parquet"))).drop("recu_le")
    # Copies of a line are written once per line number here.
    want = want.dropDuplicates(["fichier", "ligne"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert got.where(F.col("ligne") < 1).count() == 0


def test_job_results_stay_apart_when_collected_later(spark, sf0001):
    star_only = jobs.load_star_schema(spark, sf0001)
    whole = jobs.listings_to_star(spark, sf0001)
    clean_rows = spark.read.parquet(os.path.join(sf0001, "annonces_propres.parquet")).count()
    assert star_only.count() == clean_rows
    assert whole.count() != clean_rows


def test_shuffle_partitions_follow_input_size(spark, sf0001):
    from immostar.session import MIB, input_bytes, shuffle_partitions_for

    n = input_bytes(spark, [os.path.join(sf0001, "annonces_brutes.parquet")])
    assert n > 0
    assert shuffle_partitions_for(n) == 16
    assert shuffle_partitions_for(100 * (1 << 40)) == 100_000
    assert shuffle_partitions_for(64 * (1 << 30)) == 64 * 1024 * 4 // 256
    assert MIB == 1 << 20
