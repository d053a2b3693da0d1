"""Incremental loads: merge newly received raw files into staging, and refresh
the star schema with newly cleaned listings, without full reloads.

Both are insert-only, which makes them safe to replay: a row is inserted only
when its key is absent, and the staging merge records which files it has
merged, so a stopped run resumes at the first unmerged batch.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostar.functions.dates import utc_date
from immostar.operators.star import assign_surrogate_keys, check_primary_key
from immostar.operators.transforms import date_parts
from immostar.plans import listings as L
from immostar.plans import star as S
from immostar.plans.jobs import ValidationError, checked_star, publish_features, publish_star, star_releases, warehouse_for
from immostar.sources.catalog import Warehouse
from immostar.sources.listings import RAW_TYPED_SCHEMA, lines_beyond, read_city_aliases, read_clean_listings, read_raw_listings

log = logging.getLogger(__name__)

MERGED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("fichier", T.StringType()),
        T.StructField("recu_le", T.TimestampType()),
        T.StructField("lot", T.StringType()),
        T.StructField("derniere_ligne", T.LongType()),
    ]
)
STAGING_SCHEMA = T.StructType([f for f in RAW_TYPED_SCHEMA.fields if f.name in L.LISTING_COLUMNS])


def merge_raw_batch(wh: Warehouse, batch: DataFrame, batch_id: str, table: str = "annonces_cumul") -> None:
    """Insert-only merge of one batch of raw lines (typed as read) into a
    staging table: lines already merged are skipped, each unseen id is
    inserted with its first line in file order within the batch, staged ids
    keep their row. The merged lines are recorded after the rows, so a
    replay after a stop in between inserts nothing twice. Two jobs: the
    insert (files are listed when it is planned, so it reads the table as
    it was before the batch) and the record. The table is bucketed by id, so
    only the batch is shuffled, however long the history is."""
    spark = wh.spark
    fq = wh.ensure_table("staging", table, STAGING_SCHEMA, bucketed_by="annonce_id")
    log_fq = wh.ensure_table("staging", f"{table}_fichiers", MERGED_FILES_SCHEMA)
    fresh = lines_beyond(batch, spark.table(log_fq))
    firsts = L.first_line_per_listing(fresh)
    new = firsts.join(spark.table(fq).select("annonce_id"), "annonce_id", "left_anti")
    new.select(*STAGING_SCHEMA.fieldNames()).write.insertInto(fq)
    files = fresh.groupBy("fichier").agg(F.min("recu_le").alias("recu_le"), F.lit(batch_id).alias("lot"), F.max("ligne").alias("derniere_ligne"))
    files.write.insertInto(log_fq)
    spark.catalog.refreshTable(fq)
    spark.catalog.refreshTable(log_fq)


PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _period_bounds(start: dt.date, period: str) -> tuple[int, int]:
    """UTC epoch seconds of the period's first instant and of the next
    period's first instant."""
    months = start.year * 12 + start.month - 1 + PERIOD_MONTHS[period]
    end = dt.date(months // 12, months % 12 + 1, 1)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def secs(d: dt.date) -> int:
        return int((dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) - epoch).total_seconds())

    return secs(start), secs(end)


def merge_history(wh: Warehouse, raw: DataFrame, table: str = "annonces_cumul", period: str = "month") -> DataFrame:
    """Replay a history of deliveries batch by batch, one batch per arrival
    ``period`` (``"month"``, ``"quarter"`` or ``"year"``, UTC), oldest first.
    Each batch is selected with a plain range on ``recu_le``, which the
    parquet reader applies, so a batch only types its own lines. Batches
    whose lines are all merged already are skipped, so a stopped replay
    resumes where it stopped."""
    spark = wh.spark
    wh.ensure_table("staging", table, STAGING_SCHEMA, bucketed_by="annonce_id")
    log_fq = wh.ensure_table("staging", f"{table}_fichiers", MERGED_FILES_SCHEMA)
    merged = spark.table(log_fq)
    # One row per pending period: a list bounded by the calendar.
    starts = [
        r.debut
        for r in lines_beyond(raw, merged)
        .select(F.trunc(utc_date("recu_le"), period).alias("debut"))
        .distinct()
        .orderBy("debut")
        .collect()
    ]
    for start in starts:
        lo, hi = _period_bounds(start, period)
        batch = raw.where(
            (F.col("recu_le") >= F.timestamp_seconds(F.lit(lo))) & (F.col("recu_le") < F.timestamp_seconds(F.lit(hi)))
        )
        merge_raw_batch(wh, batch, start.strftime("%Y-%m"), table)
        log.info("merged batch %s", start)
    return spark.table(f"{wh.namespace('staging')}.{table}")


def incremental_stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw deliveries into staging one arrival quarter at a time;
    the result equals a full staging load."""
    wh = warehouse_for(spark, data_dir, "incremental_stage_listings")
    return merge_history(wh, read_raw_listings(spark, data_dir), period="quarter")


# ---------------------------------------------------------------- star refresh

DIMENSIONS = {
    "dim_date": ("date_id", S.DATE_ATTRS),
    "dim_location": ("location_id", S.LOCATION_ATTRS),
    "dim_bien": ("bien_id", S.BIEN_ATTRS),
    "dim_transaction": ("transaction_id", S.TRANSACTION_ATTRS),
}


def _new_members(feat: DataFrame, dim: DataFrame, id_col: str, attrs: tuple[str, ...]) -> DataFrame:
    """Members of ``feat`` absent from ``dim`` (NULL matching NULL), numbered
    after the dimension's largest key in attribute order."""
    key = F.struct(*[F.col(a) for a in attrs])
    fresh = feat.select(*attrs).distinct().withColumn("_k", key).join(dim.select(key.alias("_k")), "_k", "left_anti").drop("_k")
    return assign_surrogate_keys(fresh, attrs, id_col, after=dim.agg(F.max(id_col)).first()[0] or 0)


def refresh_star(feat: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Add new dimension members (existing keys never change) and fact rows for
    listings not yet in the fact table; returns how many of each. Only new rows are written. They
    appear in all five tables at once, after the key checks."""
    if not check_primary_key(feat.select("annonce_id"), ["annonce_id"]).isEmpty():
        raise ValidationError("new listings have missing or repeated ids; star left unchanged")
    releases = star_releases(wh)
    draft, star = releases.draft(), releases.tables()
    new = feat.join(star["fact_annonces"].select("annonce_id"), "annonce_id", "left_anti")
    counts = {}

    def add(name: str, rows: DataFrame) -> DataFrame:
        written = draft.write(name, rows)
        counts[name] = written.count()
        if not counts[name]:
            draft.leave_out(name)
        return written

    dims = {}
    for name, (id_col, attrs) in DIMENSIONS.items():
        members = _new_members(new, star[name], id_col, attrs)
        if name == "dim_date":
            members = date_parts(members, "date_publication", ("annee_publication", "mois_publication", "trimestre_publication"))
        dims[name] = star[name].unionByName(add(name, members.select(*star[name].columns)))
    checked_star(draft, dims, add("fact_annonces", S.fact_of_dims(new, dims)))
    if any(counts.values()):
        draft.publish(adding=True)
    else:
        draft.discard()
    releases.register(wh.namespace("bi"))
    return counts


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a star schema of the cleaned listings and of those cleaned from the
    raw deliveries. The first run publishes it; every later run adds only
    new members and fact rows, and existing surrogate keys stay. Returns the
    fact table."""
    from immostar.plans.jobs import publish_cleaned, publish_staging

    wh = warehouse_for(spark, data_dir, "incremental_star_refresh")
    base = spark.table(publish_features(read_clean_listings(spark, data_dir), wh).table)
    if star_releases(wh).newest():
        refresh_star(base, wh)
    else:
        publish_star(base, wh)
    staged = spark.table(publish_staging(read_raw_listings(spark, data_dir), wh).table)
    cleaned = spark.table(publish_cleaned(staged, read_city_aliases(spark, data_dir), wh).table)
    counts = refresh_star(L.listing_features(cleaned), wh)
    log.info("star refresh: %s", counts)
    return spark.table(f"{wh.namespace('bi')}.fact_annonces")
