"""Hand-derived edge cases for the column functions and operators, on small
rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immostar.functions import na_to_null, parse_plain_decimal, parse_ymd, round_half_even_long
from immostar.operators.impute import (
    fill_by_threshold,
    fill_constant_where,
    fill_group_median,
    fill_group_mode,
    fill_with_global_max,
    replace_above_with_group_median,
)
from immostar.operators.outliers import iqr_report, iqr_total
from immostar.operators.profile import count_duplicate_keys, group_describe
from immostar.operators.rows import dedup_first, dedup_last, filter_bounds
from immostar.operators.star import assign_surrogate_keys, check_foreign_keys, check_primary_key, lookup_keys
from immostar.plans import listings as L


def col_values(df, c):
    return [r[c] for r in df.collect()]


def test_na_tokens_and_plain_decimals(spark):
    vals = ["NA", "null", "", " NA", "a \"b\"", None, "1 250 000", "85.25", "-1", "NaN", "1e5", "850000 DH", "RDC", "2."]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string").orderBy("i")
    out = df.select(na_to_null("v").alias("t"), parse_plain_decimal("v").alias("n")).collect()
    assert [r.t for r in out] == [None, None, None, " NA", "a \"b\"", None, "1 250 000", "85.25", "-1", None, "1e5", "850000 DH", "RDC", "2."]
    assert [r.n for r in out] == [None] * 7 + [85.25, -1.0] + [None] * 5


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (3.5,), (-0.5,), (None,), (float("nan"),)], "v double")
    assert col_values(df.select(round_half_even_long("v").alias("r")), "r") == [0, 2, 2, 4, 0, None, None]


def test_strict_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "bad", "2024-2-3", "2024-02-03 10:00", "19/05/2021", "0000-00-00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = col_values(df.select(parse_ymd("t").alias("d")), "d")
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 2, 3), None, None, None, None]


def test_city_normalisation(spark):
    # Made-up spellings, including a tab, a no-break space and a blank.
    aliases = spark.createDataFrame([("casa", "Casablanca"), ("fès", "Fes"), ("rabat", "Rabat")], "alias string, ville string")
    df = spark.createDataFrame([(" CASA ",), ("Fès",), ("Kénitra",), (None,), ("\tRabat ",), ("   ",), ("El  Jadida",)], "ville string")
    out = col_values(L.normalize_city(df, aliases), "ville")
    assert out == ["Casablanca", "Fes", "kénitra", None, "Rabat", "", "el  jadida"]


def test_keyword_priority(spark):
    df = spark.createDataFrame([("Villa avec appartement",), ("VILLAGE calme",), ("Studio",), (None,), ("terrain DUPLEX",)], "t string")
    assert col_values(df.select(L.title_type_label("t").alias("k")), "k") == ["Appartement", "Villa", None, None, "Terrain"]


def test_dedup_first_and_last_by_file_order(spark):
    rows = [("A1", 1, "x"), ("A1", 2, "y"), ("A2", 3, "z"), ("A2", 3, "z"), ("A1", 0, None)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r.k: r.v for r in dedup_first(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in dedup_last(df, ["k"], ["o"]).collect()}
    assert first == {"A1": None, "A2": "z"}
    assert last == {"A1": "y", "A2": "z"}
    dup = count_duplicate_keys(df, ["k"]).first()
    assert (dup.n_lignes, dup.n_ids, dup.n_doublons) == (5, 2, 3)
    empty = count_duplicate_keys(df.limit(0), ["k"]).first()
    assert (empty.n_lignes, empty.n_ids, empty.n_doublons) == (0, 0, 0)


def test_bounds(spark):
    df = spark.createDataFrame(
        [(1, 29.9, 0, 0, 1), (2, 30.0, 10, 6, 20_000_000), (3, None, 1, 1, 1), (4, 30.0, 1, 1, 20_000_001), (5, 30.0, 1, 1, 0), (6, float("nan"), 1, 1, 1)],
        "id int, surface double, nb_chambres long, nb_salles_bain long, prix long",
    )
    assert sorted(col_values(filter_bounds(df, L.LISTING_BOUNDS), "id")) == [2, 5]


def test_features(spark):
    rows = [
        ("a", 250, 100.0, 2000, dt.date(2024, 3, 31), ""),
        ("b", 350, 100.0, 2030, dt.date(2024, 4, 1), "NULL"),
        ("c", 0, 0.0, None, None, "Rabat"),
        ("d", 300_000, 80.0, 2025, None, None),
        ("e", 300_001, 80.5, 1, None, None),
        ("f", 3_000_000, 150.0, 1, None, None),
        ("g", 3_000_001, 150.5, 1, None, None),
        ("h", -1, 30.0, 1, None, None),
    ]
    base = spark.createDataFrame(rows, "annonce_id string, prix long, surface double, annee_construction long, date_publication date, ville string")
    for c in L.LISTING_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string" if c in ("titre", "quartier", "type_bien", "transaction") else "long"))
    f = {r.annonce_id: r for r in L.listing_features(base, as_of_year=2025).collect()}
    assert (f["a"].prix_m2, f["b"].prix_m2, f["c"].prix_m2) == (2, 4, None)
    assert (f["a"].age_bien, f["b"].age_bien, f["c"].age_bien) == (25, -5, None)
    assert [f[k].categorie_prix for k in "cdefgh"] == [None, "Economique", "Moyen", "Haut Standing", "Luxe", None]
    assert [f[k].categorie_surface for k in "defg"] == ["Petit", "Moyen", "Moyen", "Grand"]
    assert (f["a"].annee_publication, f["a"].mois_publication, f["a"].trimestre_publication) == (2024, 3, 1)
    assert (f["b"].annee_publication, f["b"].mois_publication, f["b"].trimestre_publication) == (2024, 4, 2)
    assert (f["a"].ville, f["b"].ville, f["c"].ville) == (None, None, "Rabat")


def test_fill_dates_and_modes(spark):
    d = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, None), (3, dt.date(2024, 3, 1))], "id int, d date")
    assert dict((r.id, r.d) for r in fill_with_global_max(d, "d").collect())[2] == dt.date(2024, 3, 1)
    none = spark.createDataFrame([(1, None)], "id int, d date")
    assert fill_with_global_max(none, "d").first().d is None
    q = spark.createDataFrame(
        [(1, "Rabat", "B"), (2, "Rabat", "A"), (3, "Rabat", None), (4, "Fes", None), (5, None, "X"), (6, "", None), (7, "", "Z")],
        "id int, ville string, quartier string",
    )
    got = {r.id: r.quartier for r in fill_group_mode(q, "quartier", ["ville"], "Unknown").collect()}
    assert got == {1: "B", 2: "A", 3: "A", 4: "Unknown", 5: None, 6: "Z", 7: "Z"}


def test_fill_transaction_and_land(spark):
    t = spark.createDataFrame([(1, 30000, None), (2, 30001, None), (3, None, None), (4, 1, "vente")], "id int, prix long, transaction string")
    got = {r.id: r.transaction for r in fill_by_threshold(t, "transaction", "prix", 30000, "Location", "Vente").collect()}
    assert got == {1: "Location", 2: "Vente", 3: None, 4: "vente"}
    r = spark.createDataFrame([(1, "Terrain", None), (2, "Terrain", 2), (3, "Villa", None)], "id int, type_bien string, nb_chambres long")
    got = {x.id: x.nb_chambres for x in fill_constant_where(r, ["nb_chambres"], F.col("type_bien") == "Terrain", 0).collect()}
    assert got == {1: 0, 2: 2, 3: None}


def test_group_medians(spark):
    rows = [(1, "Villa", 1), (2, "Villa", 3), (3, "Villa", None), (4, "Bureau", 2), (5, "Bureau", 3), (6, "Bureau", None), (7, None, 4), (8, "Riad", None)]
    df = spark.createDataFrame(rows, "id int, type_bien string, n long")
    for small in (True, False):
        got = {r.id: r.n for r in fill_group_median(df, ["n"], ["type_bien"], small_domain=small).collect()}
        assert got == {1: 1, 2: 3, 3: 2, 4: 2, 5: 3, 6: 2, 7: None, 8: None}
    assert dict(fill_group_median(df, ["n"], ["type_bien"]).dtypes)["n"] == "bigint"
    y = spark.createDataFrame(
        [(1, "a", 2000), (2, "a", 2001), (3, "a", None), (4, "b", 2001), (5, "b", 2002), (6, "b", None), (7, "c", None)],
        "id int, g string, y long",
    )
    got = {r.id: r.y for r in fill_group_median(y, ["y"], ["g"]).collect()}
    assert (got[3], got[6], got[7]) == (2000, 2002, None)


def test_replace_with_group_median(spark):
    df = spark.createDataFrame([(1, "g", 2), (2, "g", 3), (3, "g", 15), (4, None, 15), (5, None, None)], "id int, k string, n long")
    got = {r.id: r.n for r in replace_above_with_group_median(df, {"n": 10}, ["k"]).collect()}
    assert got == {1: 2, 2: 3, 3: 3, 4: None, 5: None}


def test_iqr_report_and_total(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (100.0, 100.0), (None, None)], "a double, b double")
    rep = {r.colonne: r for r in iqr_report(df, ["a", "b"]).collect()}
    a = rep["a"]
    assert (a.q1, a.q3, a.borne_basse, a.borne_haute, a.n_aberrants, a.n_lignes) == (2.0, 4.0, -1.0, 7.0, 1, 6)
    assert a.pct == pytest.approx(100 / 6)
    tot = iqr_total(iqr_report(df, ["a", "b"])).first()
    assert (tot.total, tot.n_lignes) == (2, 6) and tot.pct == pytest.approx(200 / 6)
    empty = iqr_total(iqr_report(df.limit(0), ["a"])).first()
    assert (empty.total, empty.n_lignes, empty.pct) == (0, 0, None)


def test_group_describe(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("x", 4), (None, 9), ("y", None)], "g string, v long")
    got = {r.g: r for r in group_describe(df, "v", ["g"]).collect()}
    assert set(got) == {"x", "y"}
    x = got["x"]
    assert (x.n, x.moyenne, x.minimum, x.q25, x.q50, x.q75, x.maximum) == (4, 2.5, 1, 1.75, 2.5, 3.25, 4)
    assert x.ecart_type == pytest.approx(1.290994, abs=1e-6)
    assert (got["y"].n, got["y"].moyenne, got["y"].q50) == (0, None, None)


def test_star_keys_and_checks(spark):
    rows = spark.createDataFrame([("Rabat", "A"), ("Rabat", "A"), (None, None)], "ville string, quartier string")
    dim = assign_surrogate_keys(rows.distinct(), ["ville", "quartier"], "location_id")
    assert sorted((r.location_id, r.ville) for r in dim.collect()) == [(1, "Rabat"), (2, None)]
    assert col_values(lookup_keys(rows, dim, ["ville", "quartier"], "location_id"), "location_id").count(None) == 0
    ids = spark.createDataFrame([("A1",), ("A1",), ("A2",), (None,)], "annonce_id string")
    assert sorted((r.annonce_id or "", r.n) for r in check_primary_key(ids, ["annonce_id"]).collect()) == [("", 1), ("A1", 2)]
    fact = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    d = spark.createDataFrame([(1,)], "k long")
    assert col_values(check_foreign_keys(fact, "k", d), "k") == [9]


def test_surrogate_keys_match_a_global_ranking(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("a"), (F.col("id") % 3).alias("b"))
    df = df.union(spark.createDataFrame([(None, 1), ("5", None)], "a string, b long")).distinct()
    ours = {(r.a, r.b): r.k for r in assign_surrogate_keys(df, ["a", "b"], "k", partitions=7).collect()}
    ordered = sorted(ours, key=lambda t: (t[0] is None, t[0] or "", t[1] is None, t[1] or 0))
    assert [ours[t] for t in ordered] == list(range(1, len(ordered) + 1))


def test_forward_backward_fill_matches_brute_force(spark):
    import random

    from immostar.operators.impute import fill_forward_backward

    rnd = random.Random(11)
    vals = [None if rnd.random() < 0.6 else rnd.randint(0, 99) for _ in range(500)]
    vals[:7] = [None] * 7
    df = spark.createDataFrame(list(enumerate(vals)), "o long, v long")
    got = {r.o: r.v for r in fill_forward_backward(df, "v", ["o"], partitions=6).collect()}
    expected, last = [], None
    for v in vals:
        last = v if v is not None else last
        expected.append(last)
    first_present = next(v for v in vals if v is not None)
    expected = [first_present if e is None else e for e in expected]
    assert [got[i] for i in range(len(vals))] == expected
    grouped = df.withColumn("g", F.col("o") % 3)
    got_g = {r.o: r.v for r in fill_forward_backward(grouped, "v", ["o"], ["g"]).collect()}
    for g in range(3):
        seq = [(i, v) for i, v in enumerate(vals) if i % 3 == g]
        last, exp = None, {}
        for i, v in seq:
            last = v if v is not None else last
            exp[i] = last
        head = next(v for _, v in seq if v is not None)
        for i, _ in seq:
            assert got_g[i] == (exp[i] if exp[i] is not None else head)


def test_strict_dates_raise(spark):
    df = spark.createDataFrame([("2024-01-02",), (None,), ("bad",)], "t string")
    assert parse_ymd("t", strict=True) is not None
    with pytest.raises(Exception):
        df.select(parse_ymd("t", strict=True).alias("d")).collect()
    ok = df.where(F.col("t") != "bad").select(parse_ymd("t", strict=True).alias("d")).collect()
    assert [r.d for r in ok] == [dt.date(2024, 1, 2)]


def test_jdbc_round_trip(spark, scratch_dir):
    import os

    from immostar.sources.jdbc import append_jdbc, reload_jdbc, scan_jdbc

    url = f"jdbc:derby:{os.path.join(scratch_dir, 'db')};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "K long, V string")
    reload_jdbc(df, url, "T1", props)
    append_jdbc(df.limit(5), url, "T1", props)
    assert scan_jdbc(spark, url, "T1", props, partition_column="K", num_partitions=4).count() == 55
    reload_jdbc(df, url, "T1", props)
    back = scan_jdbc(spark, url, "T1", props, partition_column="K", num_partitions=4)
    assert back.count() == 50 and back.rdd.getNumPartitions() == 4


def test_transform_operators(spark):
    from immostar.operators import transforms as X

    df = spark.createDataFrame(
        [("0.5", 250.0, 100.0, 2000), ("1.5", 350.0, 100.0, 2030), ("2.5", 1.0, 0.0, None), ("abc", None, 1.0, 1), ("NaN", 1.0, None, 1)],
        "t string, num double, den double, y long",
    )
    out = X.coerce_integers(df, ["t"])
    out = X.rounded_ratio(out, "num", "den", "r")
    out = X.age_in_years(out, "y", "age", 2025)
    rows = out.collect()
    assert [r.t for r in rows] == [0, 2, 2, None, None]
    assert [r.r for r in rows] == [2, 4, None, None, None]
    assert [r.age for r in rows] == [25, -5, None, 2024, 2024]
    d = spark.createDataFrame([("2024-3-31",), ("bad",)], "d string")
    parts = X.date_parts(X.parse_dates(d, "d"), "d", ("y", "m", "q")).collect()
    assert (parts[0].y, parts[0].m, parts[0].q) == (2024, 3, 1) and parts[1].y is None


def test_replace_with_group_median_large_domain_path(spark):
    df = spark.createDataFrame([(1, "g", 2), (2, "g", 3), (3, "g", 15), (4, None, 15), (5, None, None), (6, "h", 12)], "id int, k string, n long")
    got = {r.id: r.n for r in replace_above_with_group_median(df, {"n": 10}, ["k"], large_domain=("n",)).collect()}
    assert got == {1: 2, 2: 3, 3: 3, 4: None, 5: None, 6: 12}
