"""What publishing leaves behind when checks fail, and how files are told apart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immostar.operators.transforms import parse_dates
from immostar.plans import incremental, jobs
from immostar.plans import listings as L
from immostar.plans import star as S
from immostar.sources.catalog import Warehouse
from immostar.sources.csv import scan_csv, sink_csv
from immostar.sources.listings import LISTING_COLUMNS, read_city_aliases, read_clean_listings, read_delivered_csv, read_raw_listings
from immostar.sources.scratch import stored


def test_failed_key_check_leaves_the_whole_star(spark, sf0001, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"), tag="failed_check")
    feat = L.listing_features(read_clean_listings(spark, sf0001))
    jobs.publish_star(feat, wh)
    before = {t: sorted(map(str, wh.table("bi", t).collect())) for t in jobs.STAR_TABLES}
    keyed = S.fact_of_dims
    monkeypatch.setattr(S, "fact_of_dims", lambda f, dims: keyed(f, dims).withColumn("bien_id", F.lit(-1).cast("long")))
    with pytest.raises(jobs.ValidationError):
        jobs.publish_star(feat.where("prix > 500000"), wh)
    assert before == {t: sorted(map(str, wh.table("bi", t).collect())) for t in jobs.STAR_TABLES}


def test_later_star_refreshes_only_append(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "warehouse_for", lambda *_: Warehouse(spark, str(tmp_path / "wh"), tag="later_refresh"))
    clean = read_clean_listings(spark, sf0001)
    monkeypatch.setattr(incremental, "read_clean_listings", lambda *_: clean.where("prix > 500000"))
    before = incremental.incremental_star_refresh(spark, sf0001)
    files, rows = set(before.inputFiles()), set(before.collect())
    monkeypatch.setattr(incremental, "read_clean_listings", lambda *_: clean)
    after = incremental.incremental_star_refresh(spark, sf0001)
    added = clean.where("NOT coalesce(prix > 500000, false)").count()
    assert added and after.count() == len(rows) + added
    assert files <= set(after.inputFiles()) and rows <= set(after.collect())


def test_statistics_read_the_written_rows(spark, sf0001):
    """The deduplication runs once, before the rows are written."""
    typed = L.typed_listings(L.first_line_per_listing(read_raw_listings(spark, sf0001)), read_city_aliases(spark, sf0001))
    filled = L.group_filled_listings(stored(L.row_filled_listings(typed), "typed"))
    assert "Window" not in filled._jdf.queryExecution().optimizedPlan().toString()
    direct = L.imputed_listings(typed)
    assert filled.exceptAll(direct).isEmpty() and direct.exceptAll(filled).isEmpty()


def test_files_of_one_name_stay_apart_and_fields_may_break_lines(spark, tmp_path):
    for folder in ("d1", "d2"):
        (tmp_path / folder).mkdir()
        fields = [folder, "2024-01-02", '"two\nlines"'] + [""] * (len(LISTING_COLUMNS) - 3)
        (tmp_path / folder / "annonces.csv").write_text(",".join(LISTING_COLUMNS) + "\n" + ",".join(fields) + "\n")
    got = read_delivered_csv(spark, [str(tmp_path / "d1"), str(tmp_path / "d2")], multi_line=True).collect()
    assert sorted((r.annonce_id, r.titre, r.ligne) for r in got) == [("d1", "two\nlines", 1), ("d2", "two\nlines", 1)]
    assert len({r.fichier for r in got}) == 2


def test_exported_line_breaks_read_back(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", 1), ("c", 2)], "t string, n long")
    sink_csv(df, str(tmp_path / "out"))
    assert sorted(scan_csv(spark, str(tmp_path / "out"), df.schema, multi_line=True).collect()) == sorted(df.collect())


def test_dates_by_pattern(spark):
    df = spark.createDataFrame([("02/01/2024",), ("2024-01-02",), (None,)], "d string")
    assert [r.d for r in parse_dates(df, "d", pattern="dd/MM/yyyy").collect()] == [dt.date(2024, 1, 2), None, None]
    with pytest.raises(Exception, match="not a date written"):
        parse_dates(df, "d", strict=True, pattern="dd/MM/yyyy").collect()
