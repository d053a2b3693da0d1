"""The listing pipeline: raw lines -> staging -> typed -> cleaned -> features.

Each stage is a pure ``DataFrame -> DataFrame`` function; the jobs that
publish tables and exports live in :mod:`immostar.plans.jobs`. The constants
below are the business rules of the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.functions.dates import parse_ymd
from immostar.functions.numbers import round_half_even_long
from immostar.functions.text import keyword_label, na_to_null, normalize_text
from immostar.operators.impute import (
    fill_by_threshold,
    fill_constant_where,
    fill_group_median,
    fill_group_mode,
    fill_with_global_max,
)
from immostar.operators.lookup import map_values
from immostar.operators.rows import dedup_first, filter_bounds
from immostar.operators.transforms import age_in_years, bin_values, date_parts, fill_from_keywords, rounded_ratio
from immostar.sources.listings import FILE_ORDER, LISTING_COLUMNS

# Title keywords -> property type, in priority order (priority beats position).
TYPE_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("appartement", "Appartement"),
    ("villa", "Villa"),
    ("bureau", "Bureau"),
    ("terrain", "Terrain"),
    ("duplex", "Duplex"),
)

# Hard bounds of a cleaned listing; a missing value fails its bound.
LISTING_BOUNDS: dict[str, tuple[str, float]] = {
    "surface": (">=", 30),
    "nb_chambres": ("<=", 10),
    "nb_salles_bain": ("<=", 6),
    "prix": ("<=", 20_000_000),
}

# Upper limits above which the median replacement applies.
OUTLIER_LIMITS: dict[str, float] = {"nb_chambres": 10, "nb_salles_bain": 6, "prix": 20_000_000}

# Columns checked by the interquartile outlier report.
OUTLIER_COLUMNS: tuple[str, ...] = ("prix", "surface", "nb_chambres", "nb_salles_bain")

# A listing with no transaction kind is a rental at or below this price.
RENT_PRICE_LIMIT = 30_000
RENTAL, SALE = "Location", "Vente"

# The district given to a city that has no district at all.
UNKNOWN_DISTRICT = "Unknown"

# The property type whose missing room counts and floor mean "none".
LAND_TYPE = "Terrain"

# Price tiers, right-closed: (0, 300000] ... (3000000, inf).
PRICE_TIER_EDGES = (0, 300_000, 1_000_000, 3_000_000, float("inf"))
PRICE_TIER_LABELS = ("Economique", "Moyen", "Haut Standing", "Luxe")

# Surface tiers in m2, right-closed: (0, 80], (80, 150], (150, inf).
SURFACE_TIER_EDGES = (0, 80, 150, float("inf"))
SURFACE_TIER_LABELS = ("Petit", "Moyen", "Grand")

DEFAULT_AS_OF_YEAR = 2025

INTEGER_COLUMNS = ("prix", "nb_chambres", "nb_salles_bain", "etage", "annee_construction")
ROOM_COLUMNS = ("nb_chambres", "nb_salles_bain", "etage")

FEATURE_COLUMNS = (
    "prix_m2",
    "age_bien",
    "categorie_prix",
    "categorie_surface",
    "annee_publication",
    "mois_publication",
    "trimestre_publication",
)


def first_line_per_listing(raw: DataFrame) -> DataFrame:
    """Staging rows: for each ``annonce_id`` (compared exactly as stored) the
    line that comes first in file order, with the 13 listing columns. Lines of
    one file and number are copies, so file order decides alone."""
    firsts = dedup_first(raw.select(*LISTING_COLUMNS, *FILE_ORDER), ["annonce_id"], list(FILE_ORDER), only_copies_tie=True)
    return firsts.select(*LISTING_COLUMNS)


def title_type_label(titre) -> F.Column:
    """Property type named by the title, by keyword priority; NULL when none."""
    return keyword_label(titre, TYPE_KEYWORDS)


def normalize_city(df: DataFrame, aliases: DataFrame, col: str = "ville", out: str = "ville") -> DataFrame:
    """Strip outer Unicode white space and lower-case the city, then map a
    known alias to its canonical city; unknown names stay stripped and
    lower-case (accents and inner spaces kept)."""
    return map_values(df, normalize_text(col), aliases.select("alias", "ville"), out)


def typed_listings(staged: DataFrame, aliases: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Normalise cities and cast: dates by the strict year-month-day rule,
    price, counts, floor and year rounded half to even to bigint, surface kept
    as double. Columns named in ``also`` come along as they are."""
    out = normalize_city(staged, aliases)
    cols = []
    for c in LISTING_COLUMNS:
        if c == "date_publication":
            cols.append(parse_ymd(c).alias(c))
        elif c in INTEGER_COLUMNS:
            cols.append(round_half_even_long(c).alias(c))
        elif c == "surface":
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols, *also)


def with_type_filled(typed: DataFrame) -> DataFrame:
    """Missing property types taken from the title; given values kept."""
    return fill_from_keywords(typed, "type_bien", "titre", TYPE_KEYWORDS)


def with_transaction_filled(typed: DataFrame) -> DataFrame:
    """Missing transaction kinds from the rounded price: a rental at or below
    the limit, a sale above it, NULL without a price."""
    return fill_by_threshold(typed, "transaction", "prix", RENT_PRICE_LIMIT, RENTAL, SALE)


def with_land_zero_rooms(df: DataFrame) -> DataFrame:
    """Land plots: missing bedrooms, bathrooms and floor become 0."""
    return fill_constant_where(df, ROOM_COLUMNS, F.col("type_bien") == F.lit(LAND_TYPE), 0)


def with_rooms_filled(df: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Missing rooms and floor from the rounded median of the property type;
    rows without a type lose these values."""
    return fill_group_median(df, ROOM_COLUMNS, ["type_bien"], null_keys="erase", stats_from=stats_from)


def with_build_year_filled(df: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Missing build year from the rounded median of city and type; rows
    without a city or type lose it."""
    return fill_group_median(df, ["annee_construction"], ["ville", "type_bien"], null_keys="erase", stats_from=stats_from)


def with_district_filled(df: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Missing district from the city's most frequent one, else ``Unknown``;
    rows without a city lose it."""
    return fill_group_mode(df, "quartier", ["ville"], default=UNKNOWN_DISTRICT, null_keys="erase", stats_from=stats_from)


def row_filled_listings(typed: DataFrame) -> DataFrame:
    """The imputations that need only the row itself: type, transaction, land
    zeros."""
    return with_land_zero_rooms(with_transaction_filled(with_type_filled(typed)))


def group_filled_listings(rows: DataFrame) -> DataFrame:
    """The imputations from statistics: date, district, rooms, year. All
    statistics come from ``rows`` itself, so a written table is only read
    again for each of them."""
    df = fill_with_global_max(rows, "date_publication", stats_from=rows)
    df = with_district_filled(df, rows)
    df = with_rooms_filled(df, rows)
    df = with_build_year_filled(df, rows)
    return df.select(*LISTING_COLUMNS)


def imputed_listings(typed: DataFrame) -> DataFrame:
    """All imputations, every statistic taken over all typed rows (before any
    filter)."""
    return group_filled_listings(row_filled_listings(typed))


def within_bounds(df: DataFrame) -> DataFrame:
    """Rows inside the hard bounds; a missing value fails."""
    return filter_bounds(df, LISTING_BOUNDS)


def cleaned_listings(typed: DataFrame) -> DataFrame:
    """The cleaning stage: imputations, then the hard bounds."""
    return within_bounds(imputed_listings(typed))


def listing_features(clean: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """The cleaned columns (an empty or NA-token city becomes NULL) plus price
    per m2, age, price and size tiers and publication year, month, quarter.
    All steps are column expressions, so Spark fuses them into one
    projection."""
    df = clean.select(*[na_to_null("ville").alias("ville") if c == "ville" else F.col(c) for c in LISTING_COLUMNS])
    df = rounded_ratio(df, "prix", "surface", "prix_m2")
    df = age_in_years(df, "annee_construction", "age_bien", as_of_year)
    df = bin_values(df, "prix", PRICE_TIER_EDGES, PRICE_TIER_LABELS, "categorie_prix")
    df = bin_values(df, "surface", SURFACE_TIER_EDGES, SURFACE_TIER_LABELS, "categorie_surface")
    df = date_parts(df, "date_publication", ("annee_publication", "mois_publication", "trimestre_publication"))
    return df.select(*LISTING_COLUMNS, *FEATURE_COLUMNS)
