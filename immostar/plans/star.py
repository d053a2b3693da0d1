"""The listing star schema: four dimensions and one fact table.

Dimension members are the observed attribute tuples (NULL being a value);
their surrogate keys number them 1..N in attribute order, NULLs last, so the
same members always get the same ids. Fact rows look their keys up with
NULL-safe joins, so every listing gets all four keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.operators.star import assign_surrogate_keys, build_fact, extract_dimension
from immostar.plans.reports import features_of

DATE_ATTRS = ("date_publication",)
LOCATION_ATTRS = ("ville", "quartier")
BIEN_ATTRS = ("type_bien", "categorie_surface")
TRANSACTION_ATTRS = ("transaction", "categorie_prix")

FACT_MEASURES = ("annonce_id", "prix", "surface", "prix_m2", "nb_chambres", "nb_salles_bain", "etage", "age_bien")
FACT_KEYS = ("date_id", "location_id", "bien_id", "transaction_id")


def dim_date_of(feat: DataFrame) -> DataFrame:
    dim = assign_surrogate_keys(extract_dimension(feat, DATE_ATTRS), DATE_ATTRS, "date_id")
    d = F.col("date_publication")
    return dim.select(
        "date_id",
        "date_publication",
        F.year(d).alias("annee_publication"),
        F.month(d).alias("mois_publication"),
        F.quarter(d).alias("trimestre_publication"),
    )


def dim_location_of(feat: DataFrame) -> DataFrame:
    return assign_surrogate_keys(extract_dimension(feat, LOCATION_ATTRS), LOCATION_ATTRS, "location_id")


def dim_bien_of(feat: DataFrame) -> DataFrame:
    return assign_surrogate_keys(extract_dimension(feat, BIEN_ATTRS), BIEN_ATTRS, "bien_id")


def dim_transaction_of(feat: DataFrame) -> DataFrame:
    return assign_surrogate_keys(extract_dimension(feat, TRANSACTION_ATTRS), TRANSACTION_ATTRS, "transaction_id")


def star_of(feat: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact table built from feature rows."""
    dims = {
        "dim_date": dim_date_of(feat),
        "dim_location": dim_location_of(feat),
        "dim_bien": dim_bien_of(feat),
        "dim_transaction": dim_transaction_of(feat),
    }
    fact = build_fact(
        feat,
        {
            "date_id": (dims["dim_date"], DATE_ATTRS),
            "location_id": (dims["dim_location"], LOCATION_ATTRS),
            "bien_id": (dims["dim_bien"], BIEN_ATTRS),
            "transaction_id": (dims["dim_transaction"], TRANSACTION_ATTRS),
        },
        FACT_MEASURES,
    )
    return {**dims, "fact_annonces": fact}


def fact_of(feat: DataFrame) -> DataFrame:
    return star_of(feat)["fact_annonces"]


def fact_of_dims(feat: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows keyed against already built (or published) dimensions."""
    return build_fact(
        feat,
        {
            "date_id": (dims["dim_date"], DATE_ATTRS),
            "location_id": (dims["dim_location"], LOCATION_ATTRS),
            "bien_id": (dims["dim_bien"], BIEN_ATTRS),
            "transaction_id": (dims["dim_transaction"], TRANSACTION_ATTRS),
        },
        FACT_MEASURES,
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed publication dates with year, month, quarter and a key."""
    return dim_date_of(features_of(spark, data_dir))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed (city, district) pairs with a key."""
    return dim_location_of(features_of(spark, data_dir))


def build_dim_bien(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed (property type, size tier) pairs with a key."""
    return dim_bien_of(features_of(spark, data_dir))


def build_dim_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed (transaction kind, price tier) pairs with a key."""
    return dim_transaction_of(features_of(spark, data_dir))


def build_fact_annonces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per listing: measures and the four dimension keys."""
    return fact_of(features_of(spark, data_dir))
