"""Properties of the pipeline: fills keep rows, results do not depend on how
the input is partitioned, and the star reproduces its feature rows."""

import os

from pyspark.sql import functions as F

from immostar.plans import listings as L
from immostar.plans import reports, star
from immostar.sources.listings import read_city_aliases, read_raw_listings


def test_fills_keep_every_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    typed = L.typed_listings(L.first_line_per_listing(read_raw_listings(spark, data_dir)), read_city_aliases(spark, data_dir))
    imputed = L.imputed_listings(typed)
    assert imputed.count() == typed.count()
    assert imputed.select("annonce_id").distinct().count() == typed.count()


def test_cleaning_does_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = read_raw_listings(spark, data_dir)
    aliases = read_city_aliases(spark, data_dir)

    def cleaned(r):
        return L.cleaned_listings(L.typed_listings(L.first_line_per_listing(r), aliases))

    a = cleaned(raw)
    b = cleaned(raw.repartition(13, "fichier").sortWithinPartitions(F.rand(7)))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_joined_to_dimensions_reproduces_features(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    feat = reports.features_of(spark, data_dir)
    s = star.star_of(feat)
    fact = s["fact_annonces"]
    assert fact.count() == feat.count()
    assert fact.where(F.greatest(*[F.col(k).isNull() for k in star.FACT_KEYS])).count() == 0
    back = (
        fact.join(s["dim_date"], "date_id")
        .join(s["dim_location"], "location_id")
        .join(s["dim_bien"], "bien_id")
        .join(s["dim_transaction"], "transaction_id")
    )
    cols = ["annonce_id", "date_publication", "ville", "quartier", "type_bien", "categorie_surface", "transaction", "categorie_prix", "prix", "prix_m2"]
    assert back.select(*cols).exceptAll(feat.select(*cols)).count() == 0
    assert feat.select(*cols).exceptAll(back.select(*cols)).count() == 0
