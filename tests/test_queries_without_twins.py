"""Queries whose result SQL cannot state: held-out accuracy, rank error
against exact ranks, brute-force clusters, and equivalence with full loads."""

import os

import pytest
from pyspark.sql import functions as F

from immostar.plans import incremental, jobs, learning, relisted, reports, star
from immostar.plans.sql_twins import TYPE_LISTINGS
from immostar.sources.listings import read_clean_listings

from tests.compare import duck
from tests.test_algorithms import brute_components

DATASETS = ["odd", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_title_classifier_accuracy_and_case(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    out = learning.learn_type_from_title(spark, data_dir)
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("type_bien") == F.col("type_predit")).cast("double")).alias("acc"),
                    F.count_if(F.col("type_predit").isNull()).alias("nulls")).first()
    assert stats.n > 0 and stats.nulls == 0 and stats.acc >= 0.9
    clean = read_clean_listings(spark, data_dir)
    shouted = learning.learn_type_from_title_of(clean.withColumn("titre", F.upper("titre")))
    a = {r.annonce_id: r.type_predit for r in out.collect()}
    b = {r.annonce_id: r.type_predit for r in shouted.collect()}
    same = sum(1 for k in a if a[k] == b.get(k)) / len(a)
    assert same >= 0.99
    train_labels = {r.type_bien for r in clean.where(~F.col("annonce_id").endswith("0")).select("type_bien").distinct().collect()}
    assert set(b.values()) <= train_labels


@pytest.mark.parametrize("dataset", DATASETS)
def test_price_estimate_error(spark, data_root, dataset):
    out = learning.estimate_listing_price(spark, os.path.join(data_root, dataset))
    s = out.agg(F.median("ecart_pct").alias("m"), F.min("prix_estime").alias("lo"), F.count_if(F.col("prix_estime").isNull()).alias("nulls")).first()
    assert s.m <= 30 and s.lo > 0 and s.nulls == 0


def test_price_estimate_without_a_surface(spark, data_root):
    clean = read_clean_listings(spark, os.path.join(data_root, "sf0.01"))
    held_out = clean.withColumn("surface", F.when(~learning.is_test_row(), F.col("surface")))
    low, high = clean.where("transaction = 'Vente' AND prix > 0").agg(F.percentile("prix", 0.01), F.percentile("prix", 0.99)).first()
    typical = learning.estimate_listing_price_of(held_out).agg(F.median("prix_estime")).first()[0]
    assert low < typical < high


def _rank_ok(values, got, p):
    n = len(values)
    if got not in values:
        return False
    first, last = values.index(got), n - 1 - values[::-1].index(got)
    tol = max(1.0, 0.01 * n)
    return any(abs((r + 1) - p * n) <= tol or abs(r - p * n) <= tol for r in range(first, last + 1))


def test_approx_price_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = reports.approx_price_quantiles_by_city_type(spark, data_dir).collect()
    clean = read_clean_listings(spark, data_dir).where(F.col("prix").isNotNull())
    groups = {}
    for r in clean.select("ville", "type_bien", "transaction", "prix").collect():
        groups.setdefault((r.ville, r.type_bien, r.transaction), []).append(r.prix)
    assert len(out) == len([k for k in groups if None not in k])
    for r in out:
        vals = sorted(groups[(r.ville, r.type_bien, r.transaction)])
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_approx_monthly_median_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    feat = reports.features_of(spark, data_dir)
    out = reports.approx_median_price_m2_of(feat).collect()
    exact = {}
    rows = feat.where(F.col("ville").isNotNull() & F.col("transaction").isNotNull() & F.col("prix_m2").isNotNull())
    for r in rows.select("ville", "annee_publication", "mois_publication", "transaction", "prix_m2").collect():
        exact.setdefault((r.ville, r.annee_publication, r.mois_publication, r.transaction), []).append(r.prix_m2)
    assert len(out) == len(exact)
    for r in out:
        vals = sorted(exact[(r.ville, r.annee_publication, r.mois_publication, r.transaction)])
        assert r.n == len(vals) and _rank_ok(vals, r.mediane_approx, 0.5)


@pytest.mark.parametrize("dataset", DATASETS)
def test_relisting_clusters_match_union_find(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    cols, typed = duck(data_dir, TYPE_LISTINGS)
    idx = {c: i for i, c in enumerate(cols)}
    pairs = []
    for r in typed:
        detail = tuple(r[idx[c]] for c in relisted.DETAIL_COLUMNS)
        if all(v is not None for v in detail):
            pairs.append((r[idx["annonce_id"]], ("d",) + detail))
        t = r[idx["titre"]]
        if t is not None and len(t) > relisted.LONG_TITLE_CHARS:
            pairs.append((r[idx["annonce_id"]], ("t", t)))
    comps = brute_components(pairs)
    got = {r.annonce_id: (r.groupe, r.taille) for r in relisted.cluster_relisted_properties(spark, data_dir).collect()}
    assert len(got) == len(typed)
    for r in typed:
        i = r[idx["annonce_id"]]
        assert got[i] == comps.get(i, (i, 1))


def test_incremental_staging_equals_full_load(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    inc = incremental.incremental_stage_listings(spark, data_dir)
    full = jobs.stage_listings(spark, data_dir)
    assert inc.count() == full.count()
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    again = incremental.incremental_stage_listings(spark, data_dir)
    assert again.count() == full.count()


def test_star_refresh_keeps_keys_and_reproduces_features(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fact = incremental.incremental_star_refresh(spark, data_dir)
    wh = jobs.warehouse_for(spark, data_dir, "incremental_star_refresh")
    base = star.star_of(reports.features_of(spark, data_dir))
    for name, (id_col, attrs) in incremental.DIMENSIONS.items():
        published = {tuple(r[a] for a in attrs): r[id_col] for r in wh.table("bi", name).collect()}
        for r in base[name].collect():
            assert published[tuple(r[a] for a in attrs)] == r[id_col]
        ids = list(published.values())
        assert sorted(ids) == list(range(1, len(ids) + 1))
    assert fact.select("annonce_id").distinct().count() == fact.count()
    loc = wh.table("bi", "dim_location")
    joined = fact.join(loc, "location_id").select("annonce_id", "ville", "quartier")
    feats = wh.table("features", "annonces").select("annonce_id", "ville", "quartier")
    assert feats.exceptAll(joined).count() == 0
