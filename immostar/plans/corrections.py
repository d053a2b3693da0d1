"""Unreadable lines that need not be lost: lines fixed by hand and sent again are
merged into the staging table, and fields merely written in another common form
are repaired.

A resent line answers the delivered line that it names. It counts if that line is
in quarantine, both carry the same listing id, and its own date, price and surface
can be read. The last counting answer in file order takes the line's place.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostar.functions.dates import parse_date, parse_ymd
from immostar.functions.numbers import parse_plain_decimal
from immostar.operators.rows import dedup_first, dedup_last
from immostar.plans.jobs import warehouse_for
from immostar.plans.quality import each_line_once, quarantine_of, unreadable
from immostar.sources.catalog import Warehouse
from immostar.sources.csv import scan_csv, sink_csv
from immostar.sources.listings import FILE_ORDER, LISTING_COLUMNS, RAW_STORED_SCHEMA, RAW_TYPED_SCHEMA, load_table, read_raw_stored, type_raw_columns
from immostar.sources.scratch import stored

CORRECTION_SCHEMA = T.StructType(
    RAW_STORED_SCHEMA.fields + [T.StructField("fichier_origine", T.StringType()), T.StructField("ligne_origine", T.LongType())]
)
STAGING_SCHEMA = T.StructType([RAW_TYPED_SCHEMA[c] for c in LISTING_COLUMNS])
STAGED_LINES, QUARANTINE, REFUSED = ("staging", "annonces_par_ligne"), ("quarantine", "lignes_en_attente"), ("quarantine", "reponses_refusees")

# Date forms that a repair accepts besides year-month-day: what the text looks
# like, and how it is read. A time of day is dropped.
DATE_FORMS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-M-d HH:mm:ss"),
)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resent lines as stored, with the line that each answers."""
    return load_table(spark, data_dir, "annonces_corrigees", CORRECTION_SCHEMA)


def publish_staged_lines(raw: DataFrame, wh: Warehouse) -> None:
    """Replace the staging table, which also names the line each listing comes
    from, and the quarantine table, in which no line is answered yet."""
    firsts = dedup_first(type_raw_columns(raw), ["annonce_id"], list(FILE_ORDER))
    wh.reload(firsts.select(*LISTING_COLUMNS, "fichier", "ligne"), *STAGED_LINES)
    unanswered = F.lit(None).cast("struct<recu_le timestamp, fichier string, ligne bigint>")
    wh.reload(quarantine_of(raw).select("fichier", "ligne", "annonce_id", unanswered.alias("reponse")), *QUARANTINE)


def merge_corrections(corrections: DataFrame, wh: Warehouse) -> None:
    """Merge resent lines into the tables of :func:`publish_staged_lines`.

    A counting answer marks its quarantined line as answered and, if a listing
    comes from that line, replaces the listing's fields, nulls included. Other
    resent lines are kept with their text and the reason. Merging lines again,
    or an older answer after a newer one, changes nothing. The listings are
    written before the marks, so a stopped merge can be repeated."""
    waiting = wh.table(*QUARANTINE).select(
        F.col("fichier").alias("fichier_origine"), F.col("ligne").alias("ligne_origine"), F.col("annonce_id").alias("_id"), F.col("reponse").alias("_avant")
    )
    still_unreadable = unreadable("date_publication") | unreadable("prix") | unreadable("surface")
    reason = (
        F.when(F.col("_id").isNull(), "no quarantined line")
        .when(~F.col("annonce_id").eqNullSafe(F.col("_id")), "another listing")
        .when(still_unreadable, "still unreadable")
    )
    answers = each_line_once(corrections).join(waiting, ["fichier_origine", "ligne_origine"], "left").withColumn("raison", reason)
    answers = stored(answers, "answers")

    refused = answers.where(F.col("raison").isNotNull()).select(*CORRECTION_SCHEMA.fieldNames(), "raison")
    known = wh.spark.table(wh.ensure_table(*REFUSED, refused.schema))
    wh.append(refused.join(known.select("fichier", "ligne"), ["fichier", "ligne"], "left_anti"), *REFUSED)

    order = F.struct(*FILE_ORDER)
    newer = answers.where(F.col("raison").isNull() & (F.col("_avant").isNull() | (order > F.col("_avant"))))
    last = stored(dedup_last(newer, ["fichier_origine", "ligne_origine"], list(FILE_ORDER)).withColumn("reponse", order), "last-answers")

    line = [F.col("fichier_origine").alias("fichier"), F.col("ligne_origine").alias("ligne")]
    fields = type_raw_columns(last.select(*LISTING_COLUMNS, *line, "recu_le"))
    fields = fields.select("fichier", "ligne", F.struct(*LISTING_COLUMNS).alias("_new"))
    staged = wh.table(*STAGED_LINES).join(fields, ["fichier", "ligne"], "left")
    merged = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in LISTING_COLUMNS]
    wh.reload(stored(staged.select(*merged, "fichier", "ligne"), "merged-listings"), *STAGED_LINES)

    marks = wh.table(*QUARANTINE).join(last.select(*line, F.col("reponse").alias("_new")), ["fichier", "ligne"], "left")
    marks = marks.select("fichier", "ligne", "annonce_id", F.coalesce("_new", "reponse").alias("reponse"))
    wh.reload(stored(marks, "marked-lines"), *QUARANTINE)


def _corrected_listings(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, Warehouse]:
    wh = warehouse_for(spark, data_dir, job)
    publish_staged_lines(read_raw_stored(spark, data_dir), wh)
    merge_corrections(read_corrections(spark, data_dir), wh)
    return wh.table(*STAGED_LINES).select(*LISTING_COLUMNS), wh


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw deliveries, merge the resent lines, and return the
    corrected staging rows, one for each listing id."""
    return _corrected_listings(spark, data_dir, "quarantine_reprocess")[0]


def export_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corrected staging rows as CSV, replacing the export before,
    and return what the files hold when they are read back."""
    rows, wh = _corrected_listings(spark, data_dir, "export_staging_csv")
    folder = os.path.join(wh.root, "exports", "annonces_staging")
    sink_csv(rows, folder)
    return scan_csv(spark, folder, STAGING_SCHEMA, multi_line=True)


def _repaired_number(c: str) -> Column:
    """``env. 1 250 000 DH`` -> 1250000; NULL if no plain number remains."""
    text = F.regexp_replace(c, r"\p{IsWhite_Space}+", "")
    return parse_plain_decimal(F.regexp_replace(F.regexp_replace(text, r"(?i)^env\.", ""), r"(?i)dh\z", ""))


def repaired_lines(raw: DataFrame, date_forms: Sequence[tuple[str, str]] = DATE_FORMS) -> DataFrame:
    """The quarantined lines of ``raw`` with their date, price and surface read
    in more forms than staging accepts. ``repare`` tells whether every
    unreadable field of the line was recovered."""
    date = F.coalesce(*[F.when(F.col("date_publication").rlike(looks), parse_date("date_publication", form)) for looks, form in date_forms])
    lines = quarantine_of(raw, keep_raw=True).select(
        "fichier", "ligne", "annonce_id", "mauvaise_date", "mauvais_prix", "mauvaise_surface",
        F.when(F.col("mauvaise_date"), date).otherwise(parse_ymd("date_publication")).alias("date_publication"),
        *[F.when(F.col(bad), _repaired_number(c)).otherwise(parse_plain_decimal(c)).alias(c) for bad, c in (("mauvais_prix", "prix"), ("mauvaise_surface", "surface"))],
    )
    lost = [F.col(bad) & F.col(c).isNull() for bad, c in (("mauvaise_date", "date_publication"), ("mauvais_prix", "prix"), ("mauvaise_surface", "surface"))]
    return lines.select("fichier", "ligne", "annonce_id", "date_publication", "prix", "surface", (~(lost[0] | lost[1] | lost[2])).alias("repare"))


def repair_unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates, prices and surfaces of the raw deliveries that are
    readable in another common form."""
    return repaired_lines(read_raw_stored(spark, data_dir))
