"""Jobs and queries over the delivered raw lines: staging, typing, the
individual imputation steps and first-look profiles of a delivery.

Every function named after a job takes ``(spark, data_dir)`` where
``data_dir`` holds the ``annonces_brutes`` and ``alias_villes`` parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.functions.dates import parse_ymd
from immostar.functions.numbers import parse_plain_decimal, round_half_even_long
from immostar.operators.impute import replace_above_with_group_median
from immostar.operators.profile import (
    count_duplicate_keys,
    distinct_values,
    group_describe,
    profile_columns,
)
from immostar.operators.rows import distinct_rows
from immostar.operators.star import check_primary_key
from immostar.plans import listings as L
from immostar.sources.listings import (
    LISTING_COLUMNS,
    read_city_aliases,
    read_raw_listings,
    read_raw_stored,
)
from immostar.sources.scratch import stored

__all__ = [
    "read_raw_listings",
    "staged_listings",
    "typed_listings_of",
    "count_duplicate_listing_ids",
    "check_listing_primary_key",
    "profile_raw_columns",
    "categorical_domains",
    "distinct_listing_rows",
    "normalize_city_names",
    "parse_publication_dates",
    "coerce_numeric_fields",
    "type_from_title",
    "type_listings",
    "fill_publication_dates",
    "fill_district_by_city_mode",
    "fill_type_from_title",
    "fill_transaction_by_price",
    "fill_terrain_zero_rooms",
    "fill_rooms_by_type_median",
    "fill_build_year_by_city_type_median",
    "filter_listing_bounds",
    "replace_outliers_with_group_median",
    "raw_price_stats_by_transaction",
    "outlier_treatment_comparison",
]


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line per listing id in file order (the staging rows), computed
    without publishing; :func:`immostar.plans.jobs.stage_listings` publishes."""
    return L.first_line_per_listing(read_raw_listings(spark, data_dir))


def typed_listings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with cities normalised and fields cast."""
    return L.typed_listings(staged_listings(spark, data_dir), read_city_aliases(spark, data_dir))


def count_duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids (exact text) and rows beyond the first per id."""
    return count_duplicate_keys(read_raw_stored(spark, data_dir).select("annonce_id"), ["annonce_id"])


def check_listing_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that would break the staging key: repeated ids and missing ids,
    with their row counts."""
    return check_primary_key(read_raw_stored(spark, data_dir).select("annonce_id"), ["annonce_id"], "n")


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and filled count of every stored raw column, with the row count."""
    return profile_columns(read_raw_stored(spark, data_dir))


def categorical_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value of the city, type and transaction columns."""
    return distinct_values(read_raw_stored(spark, data_dir), ["ville", "type_bien", "transaction"])


def distinct_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored listing tuples, ignoring file and line, with counts."""
    return distinct_rows(read_raw_stored(spark, data_dir), list(LISTING_COLUMNS), count_col="n")


def normalize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored city spelling and its normalised city."""
    villes = read_raw_stored(spark, data_dir).select("ville").distinct()
    return L.normalize_city(villes, read_city_aliases(spark, data_dir), "ville", "ville_normalisee")


def parse_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored date text and the date it parses to."""
    texts = read_raw_stored(spark, data_dir).select("date_publication").distinct()
    return texts.select("date_publication", parse_ymd("date_publication").alias("date"))


def coerce_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored text of the integer fields and its rounded value."""
    raw = read_raw_stored(spark, data_dir)
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("t")) for c in L.INTEGER_COLUMNS])).alias("_p")
    ).select(F.col("_p.c").alias("colonne"), F.col("_p.t").alias("texte"))
    return pairs.distinct().select(
        "colonne", "texte", round_half_even_long(parse_plain_decimal("texte")).alias("valeur")
    )


def type_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored title and the property type it names."""
    titles = read_raw_stored(spark, data_dir).select("titre").distinct()
    return titles.select("titre", L.title_type_label("titre").alias("type_bien"))


def type_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging rows (one per listing id)."""
    return typed_listings_of(spark, data_dir)


def fill_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing dates set to the latest date present."""
    from immostar.operators.impute import fill_with_global_max

    typed = typed_listings_of(spark, data_dir).select("annonce_id", "date_publication")
    return fill_with_global_max(typed, "date_publication")


def fill_district_by_city_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing districts from the city's most frequent district, else Unknown."""
    typed = typed_listings_of(spark, data_dir).select("annonce_id", "ville", "quartier")
    return L.with_district_filled(stored(typed, "typed-listings"))


def _typed_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings, missing property types taken from the title. Lines are
    labelled before the first of each listing is picked, so that their long
    titles are not shuffled."""
    labelled = L.with_type_filled(read_raw_listings(spark, data_dir))
    return L.typed_listings(L.first_line_per_listing(labelled), read_city_aliases(spark, data_dir))


def fill_type_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing property types from the title keywords."""
    return _typed_with_types(spark, data_dir).select("annonce_id", "type_bien")


def fill_transaction_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing transaction kinds from the rounded price."""
    return L.with_transaction_filled(typed_listings_of(spark, data_dir)).select("annonce_id", "prix", "transaction")


def _terrain_zeroed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.with_land_zero_rooms(_typed_with_types(spark, data_dir))


def fill_terrain_zero_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land plots get 0 for missing bedrooms, bathrooms and floor."""
    return _terrain_zeroed(spark, data_dir).select("annonce_id", "type_bien", *L.ROOM_COLUMNS)


def fill_rooms_by_type_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rooms and floor from the property type's rounded median."""
    df = _terrain_zeroed(spark, data_dir).select("annonce_id", "type_bien", *L.ROOM_COLUMNS)
    return L.with_rooms_filled(stored(df, "typed-listings"))


def fill_build_year_by_city_type_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing build years from the city-and-type rounded median."""
    typed = _typed_with_types(spark, data_dir)
    return L.with_build_year_filled(stored(typed.select("annonce_id", "ville", "type_bien", "annee_construction"), "typed-listings"))


def filter_listing_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings inside the hard bounds, before any fill."""
    typed = typed_listings_of(spark, data_dir).select("annonce_id", "prix", "surface", "nb_chambres", "nb_salles_bain")
    return L.within_bounds(typed)


def _limited_columns_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listings' limited columns and groups, written once: each
    median reads them again."""
    typed = typed_listings_of(spark, data_dir).select("annonce_id", "ville", "type_bien", *L.OUTLIER_LIMITS)
    return stored(typed, "typed-listings")


def replace_outliers_with_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excessive rooms, bathrooms and prices replaced by the city-and-type
    median, as an alternative to dropping those rows."""
    typed = _limited_columns_of(spark, data_dir)
    out = replace_above_with_group_median(typed, L.OUTLIER_LIMITS, ["ville", "type_bien"], large_domain=("prix",))
    return out.select("annonce_id", "prix", "nb_chambres", "nb_salles_bain")


def outlier_treatment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropping versus replacing excessive values, per limited column
    (bedrooms, bathrooms, price) of the typed listings: non-null values,
    values above the limit, and the column mean as is, without the excessive
    values, and with them replaced by the city-and-type median."""
    given = _limited_columns_of(spark, data_dir).withColumns({f"_v_{c}": F.col(c) for c in L.OUTLIER_LIMITS})
    both = replace_above_with_group_median(given, L.OUTLIER_LIMITS, ["ville", "type_bien"], large_domain=("prix",))
    both = both.where(F.col("annonce_id").isNotNull())
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("colonne"),
                F.lit(float(lim)).alias("limite"),
                F.col(f"_v_{c}").cast("double").alias("v"),
                F.col(c).cast("double").alias("r"),
            )
            for c, lim in L.OUTLIER_LIMITS.items()
        ]
    )
    long = both.select(F.explode(entries).alias("_e")).select("_e.*")
    return long.groupBy("colonne", "limite").agg(
        F.count("v").alias("n_valeurs"),
        F.count_if(F.col("v") > F.col("limite")).alias("n_hors_limite"),
        F.avg("v").alias("moyenne_brute"),
        F.avg(F.when(F.col("v") <= F.col("limite"), F.col("v"))).alias("moyenne_sans_hors_limite"),
        F.avg("r").alias("moyenne_remplacee"),
    )


def raw_price_stats_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price distribution per transaction text, straight from the deliveries:
    first line per id, price rounded, summary statistics per kind."""
    typed = typed_listings_of(spark, data_dir).select("transaction", "prix")
    return group_describe(stored(typed, "typed-prices"), "prix", ["transaction"])
