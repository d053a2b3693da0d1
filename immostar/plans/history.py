"""Every version of every listing with its period of validity, so that the
market can be seen as it stood on any day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.operators.lookup import join_stats
from immostar.operators.running import OrderedGroups
from immostar.plans import listings as L
from immostar.plans.quality import each_line_once
from immostar.sources.listings import FILE_ORDER, read_city_aliases, read_raw_stored, type_raw_columns
from immostar.sources.scratch import stored

KNOWN_COLUMNS = ("ville", "quartier", "type_bien", "transaction", "prix", "surface")


def listing_versions(lines: DataFrame) -> DataFrame:
    """``lines`` holds each delivered line once: ``annonce_id``, the file order
    and typed ``KNOWN_COLUMNS``. What is known of a listing is the latest value
    of each column that was present. A version begins with a listing's first
    line and with each line that changes what is known.

    An id that is posted again in every file has its lines spread over many
    tasks; each takes over what the ones before know."""
    listings = OrderedGroups(lines.select("annonce_id", *FILE_ORDER, *KNOWN_COLUMNS), ["annonce_id"], FILE_ORDER, "listing-lines")
    one = F.lit(1)
    rows = listings.running(_line=("sum", one), _lines=("total", one), **{f"_{c}": ("before", F.col(c)) for c in KNOWN_COLUMNS})
    changed = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KNOWN_COLUMNS]
    rows = rows.withColumn("_begins", ((F.col("_line") == 1) | reduce(Column.__or__, changed)).cast("long"))
    rows = listings.running(rows, version=("sum", F.col("_begins"))).where("_begins = 1")
    known = [F.coalesce(c, f"_{c}").alias(c) for c in KNOWN_COLUMNS]
    versions = stored(rows.select("annonce_id", "version", *known, F.col("recu_le").alias("valide_du"), "_line", "_lines"), "listing-versions")
    following = versions.select("annonce_id", (F.col("version") - 1).alias("version"), F.col("valide_du").alias("valide_au"), F.col("_line").alias("_next"))
    joined = join_stats(versions, following, ["annonce_id", "version"])
    count = F.coalesce("_next", F.col("_lines") + 1) - F.col("_line")
    return joined.select("annonce_id", "version", *KNOWN_COLUMNS, "valide_du", "valide_au", count.alias("n_lignes"))


def build_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all listings in the raw deliveries."""
    raw = type_raw_columns(each_line_once(read_raw_stored(spark, data_dir)))
    typed = L.typed_listings(raw, read_city_aliases(spark, data_dir), also=FILE_ORDER)
    return listing_versions(typed.withColumn("ville", F.nullif("ville", F.lit(""))))
