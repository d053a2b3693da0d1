"""Quality reports over the raw deliveries: unreadable values, re-delivered
files, late publications and re-posted prices.

Functions named after a report take ``(spark, data_dir)`` with ``data_dir``
holding ``annonces_brutes``; the ``*_of`` helpers take the stored raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.functions.dates import month_start, parse_ymd, utc_date
from immostar.functions.numbers import is_plain_decimal, parse_plain_decimal
from immostar.functions.text import is_na_token
from immostar.operators.sequences import change_summary
from immostar.sources.listings import LISTING_COLUMNS, NUMERIC_COLUMNS, read_raw_stored

# Lines more than this many days older than their file are late.
LATE_AFTER_DAYS = 30


def _present(c: str):
    """Not NULL and not an NA token."""
    return F.col(c).isNotNull() & ~is_na_token(c)


def unreadable(c: str):
    """Present but unreadable: a date not under the year-month-day rule, or a
    number that is not a plain decimal; never true for other columns."""
    if c == "date_publication":
        return _present(c) & parse_ymd(c).isNull()
    if c in NUMERIC_COLUMNS:
        return _present(c) & ~is_plain_decimal(c)
    return F.lit(False)


def each_line_once(stored: DataFrame) -> DataFrame:
    """One row per delivered line ``(fichier, ligne)``: re-delivered copies are
    identical, so any copy stands for the line. Combined map-side."""
    return stored.dropDuplicates(["fichier", "ligne"])


def raw_quality_report_of(stored: DataFrame) -> DataFrame:
    cols = list(LISTING_COLUMNS)
    agg = stored.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~_present(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.coalesce(unreadable(c), F.lit(False))).alias(f"_u{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("c"), F.col(f"_m{i}").alias("m"), F.col(f"_u{i}").alias("u")) for i, c in enumerate(cols)]
    )
    return agg.select("_rows", F.explode(entries).alias("_e")).select(
        F.col("_e.c").alias("colonne"),
        F.col("_rows").cast("long").alias("n_lignes"),
        F.col("_e.m").cast("long").alias("n_manquants"),
        F.col("_e.u").cast("long").alias("n_illisibles"),
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing column: rows, missing values and unreadable values."""
    return raw_quality_report_of(read_raw_stored(spark, data_dir))


def quarantine_of(stored: DataFrame, keep_raw: bool = False) -> DataFrame:
    flags = [
        unreadable("date_publication").alias("mauvaise_date"),
        unreadable("prix").alias("mauvais_prix"),
        unreadable("surface").alias("mauvaise_surface"),
    ]
    extra = [c for c in LISTING_COLUMNS if c != "annonce_id"] if keep_raw else []
    out = stored.select("fichier", "ligne", "annonce_id", "recu_le", *flags, *extra)
    # Copies of a line are equally unreadable, so only what is kept is shuffled.
    return each_line_once(out.where(F.col("mauvaise_date") | F.col("mauvais_prix") | F.col("mauvaise_surface")))


def quarantine_unparseable_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside lines whose date, price or surface is present but unreadable:
    the lines, with their raw text, replace the quarantine table, and the
    flagged lines are returned."""
    from immostar.plans.jobs import warehouse_for

    wh = warehouse_for(spark, data_dir, "quarantine_unparseable_raw_rows")
    fq = wh.reload(quarantine_of(read_raw_stored(spark, data_dir), keep_raw=True), "quarantine", "lignes_illisibles")
    return spark.table(fq).select(
        "fichier", "ligne", "annonce_id", "recu_le", "mauvaise_date", "mauvais_prix", "mauvaise_surface"
    )


def file_duplicate_report_of(stored: DataFrame) -> DataFrame:
    files = stored.groupBy("fichier").agg(
        F.min("recu_le").alias("recu_le"),
        F.count(F.lit(1)).alias("n_lignes_stockees"),
        F.count_distinct("ligne").alias("n_lignes"),
    )
    # One row per (file, id): a hot id contributes one row per file, not per line.
    pairs = stored.select("fichier", "recu_le", "annonce_id").dropDuplicates(["fichier", "annonce_id"])
    first_file = pairs.groupBy("annonce_id").agg(F.min(F.struct("recu_le", "fichier")).alias("_first"))
    seen = pairs.join(first_file, "annonce_id").select(
        "fichier",
        (F.struct("recu_le", "fichier") > F.col("_first")).alias("_seen_before"),
    )
    ids = seen.groupBy("fichier").agg(
        F.count(F.lit(1)).alias("n_ids"), F.count_if("_seen_before").alias("n_ids_deja_vus")
    )
    out = files.join(ids, "fichier", "left")
    return out.select(
        "fichier",
        "recu_le",
        F.col("n_lignes_stockees").cast("long"),
        F.col("n_lignes").cast("long"),
        F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"),
        F.coalesce("n_ids_deja_vus", F.lit(0)).cast("long").alias("n_ids_deja_vus"),
    )


def file_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: stored rows, distinct lines, distinct ids and ids
    already seen in an earlier file."""
    return file_duplicate_report_of(read_raw_stored(spark, data_dir))


def late_listing_report_of(stored: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    lines = each_line_once(stored.select("fichier", "ligne", "recu_le", "date_publication"))
    arrival = utc_date("recu_le")
    lag = F.datediff(arrival, parse_ymd("date_publication"))
    rows = lines.select(month_start(arrival).alias("mois_arrivee"), lag.alias("_lag"))
    return rows.groupBy("mois_arrivee").agg(
        F.count(F.lit(1)).cast("long").alias("n_lignes"),
        F.count("_lag").cast("long").alias("n_dates"),
        F.count_if(F.col("_lag") > late_after_days).cast("long").alias("n_tardives"),
        F.max("_lag").cast("int").alias("retard_max"),
    )


def late_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month: lines, lines with a parsed date, lines published
    more than 30 days before arrival, and the largest such lag."""
    return late_listing_report_of(read_raw_stored(spark, data_dir))


def repost_price_changes_of(stored: DataFrame) -> DataFrame:
    lines = each_line_once(stored.select("annonce_id", "fichier", "ligne", "recu_le", "prix"))
    priced = lines.select(
        "annonce_id", "fichier", "ligne", "recu_le", parse_plain_decimal("prix").alias("prix")
    ).where(F.col("prix").isNotNull())
    summary = change_summary(
        priced,
        "annonce_id",
        ["recu_le", "fichier", "ligne"],
        "prix",
        levels=[F.struct("recu_le", "fichier"), F.trunc(utc_date("recu_le"), "month")],
        extra_first="recu_le",
        extra_last="recu_le",
    )
    return summary.where(F.col("n") >= 2).select(
        "annonce_id",
        F.col("n").alias("n_lignes"),
        F.col("first_value").alias("premier_prix"),
        F.col("last_value").alias("dernier_prix"),
        F.col("n_changes").alias("n_changements"),
        F.col("first_extra").alias("premiere_vue"),
        F.col("last_extra").alias("derniere_vue"),
    )


def repost_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ids posted at least twice with a price: first and last price, how
    often it changed, and when the id was first and last seen."""
    return repost_price_changes_of(read_raw_stored(spark, data_dir))


def approx_distinct_ids_by_day_of(stored: DataFrame, exact_below: int = 100) -> DataFrame:
    """Per UTC arrival day: exact line count and an estimate of distinct ids
    (HyperLogLog++ with 1% relative standard error). Days whose estimate is
    small are recounted exactly, so small counts are exact."""
    rows = stored.select(utc_date("recu_le").alias("jour"), "annonce_id")
    daily = rows.groupBy("jour").agg(
        F.count(F.lit(1)).cast("long").alias("n_lignes"),
        F.approx_count_distinct("annonce_id", 0.01).alias("_approx"),
    )
    # Any day whose true count is at most `exact_below` has an estimate
    # well below twice that; the day list is bounded by the calendar.
    small = daily.where(F.col("_approx") <= 2 * exact_below).select("jour")
    exact = (
        rows.join(F.broadcast(small), "jour", "left_semi")
        .groupBy("jour")
        .agg(F.count_distinct("annonce_id").alias("_exact"))
    )
    out = daily.join(exact, "jour", "left")
    return out.select("jour", "n_lignes", F.coalesce("_exact", "_approx").cast("long").alias("n_ids_approx"))


def approx_distinct_ids_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: lines and approximately how many distinct ids."""
    return approx_distinct_ids_by_day_of(read_raw_stored(spark, data_dir))


__all__ = [
    "raw_quality_report",
    "quarantine_unparseable_raw_rows",
    "file_duplicate_report",
    "late_listing_report",
    "repost_price_changes",
    "approx_distinct_ids_by_day",
]
