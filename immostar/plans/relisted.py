"""Relisted properties: staged listings that describe the same property under
different ids, linked through shared details and grouped transitively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.operators.graph import connected_components
from immostar.operators.quantiles import small_domain_median
from immostar.plans import listings as L
from immostar.sources.listings import read_city_aliases, read_raw_listings
from immostar.sources.scratch import stored

# A title longer than this (in characters) is specific enough to identify a property.
LONG_TITLE_CHARS = 200

DETAIL_COLUMNS = ("ville", "quartier", "type_bien", "surface", "prix")


def long_title_key(titre: str) -> Column:
    """A digest of the exact title when it is long, else NULL."""
    return F.when(F.length(titre) > LONG_TITLE_CHARS, F.sha2(F.to_json(F.struct(F.lit("title").alias("k"), F.col(titre).alias("titre"))), 256))


def listings_with_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listings, written once, with the key of a long title as
    ``titre``. Lines get it before the first of each listing is picked, so that
    long titles are not shuffled."""
    keyed = read_raw_listings(spark, data_dir).withColumn("titre", long_title_key("titre"))
    return stored(L.typed_listings(L.first_line_per_listing(keyed), read_city_aliases(spark, data_dir)), "typed-listings")


def relisting_keys(typed: DataFrame, title_key: Column | None = None) -> DataFrame:
    """(annonce_id, key) memberships: the full detail tuple when all five
    details are present, and the exact title when it is long. ``title_key`` names
    the title's key where the listings already have it."""
    detail = F.when(
        F.greatest(*[F.col(c).isNull() for c in DETAIL_COLUMNS]) == F.lit(False),
        F.sha2(F.to_json(F.struct(F.lit("details").alias("k"), *[F.col(c) for c in DETAIL_COLUMNS])), 256),
    )
    title = long_title_key("titre") if title_key is None else title_key
    keys = typed.select("annonce_id", F.explode(F.array(detail, title)).alias("cle"))
    return keys.where(F.col("cle").isNotNull())


def clusters_of(typed: DataFrame, title_key: Column | None = None) -> DataFrame:
    # Digests are shuffled as bytes, half as long as their text.
    keys = relisting_keys(typed, title_key).select("annonce_id", F.unhex("cle").alias("cle"))
    comps = connected_components(keys, "annonce_id", "cle")
    ids = typed.select("annonce_id")
    out = ids.join(comps, "annonce_id", "left")
    return out.select(
        "annonce_id",
        F.coalesce(F.col("component"), F.col("annonce_id")).alias("groupe"),
        F.coalesce(F.col("size"), F.lit(1)).cast("long").alias("taille"),
    )


def cluster_relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged listing: its cluster (the smallest id of the
    cluster) and the cluster's size."""
    return clusters_of(listings_with_title_keys(spark, data_dir), F.col("titre"))


ROOM_AND_YEAR_COLUMNS = ("nb_chambres", "nb_salles_bain", "etage", "annee_construction")


def merged_properties(typed: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record for each cluster of listings. Texts are the most frequent
    value among them (the smallest of equally frequent ones), numbers the exact
    median, prices and dates the range; each over the values present. ``taille``,
    the cluster's size, is counted if ``clusters`` does not have it. Most
    listings are alone in their cluster: they are taken as they are, and only
    the others are shuffled by cluster."""
    texts = ("ville", "quartier", "type_bien", "transaction")
    if "taille" not in clusters.columns:
        clusters = clusters.withColumn("taille", F.count(F.lit(1)).over(Window.partitionBy("groupe")))
    details = typed.select("annonce_id", *texts, "surface", *ROOM_AND_YEAR_COLUMNS, "prix", "date_publication")
    members = stored(details.join(clusters.select("annonce_id", "groupe", "taille"), "annonce_id"), "clustered-listings")
    alone = members.where(F.col("taille") == 1).select(
        "groupe",
        F.lit(1).cast("long").alias("n_annonces"),
        *texts,
        "surface",
        *ROOM_AND_YEAR_COLUMNS,
        F.col("prix").alias("prix_min"),
        F.col("prix").alias("prix_max"),
        F.col("date_publication").alias("premiere_publication"),
        F.col("date_publication").alias("derniere_publication"),
    )
    merged = members.where(F.col("taille") > 1).groupBy("groupe").agg(
        F.count(F.lit(1)).alias("n_annonces"),
        *[F.mode(c, True).alias(c) for c in texts],
        small_domain_median("surface").alias("surface"),
        *[F.bround(small_domain_median(c), 0).cast("long").alias(c) for c in ROOM_AND_YEAR_COLUMNS],
        F.min("prix").alias("prix_min"),
        F.max("prix").alias("prix_max"),
        F.min("date_publication").alias("premiere_publication"),
        F.max("date_publication").alias("derniere_publication"),
    )
    return alone.unionByName(merged)


def merge_relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per property: the staged listings of each cluster merged, so
    that market figures count a property once."""
    typed = listings_with_title_keys(spark, data_dir)
    return merged_properties(typed, clusters_of(typed, F.col("titre")))
