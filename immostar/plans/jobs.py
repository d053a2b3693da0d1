"""Publishing jobs: the listing pipeline stages that write tables and exports.

Each stage validates before it writes and replaces (never appends) its
outputs, so a rerun on the same input gives the same tables. Each stage of
:func:`run_listings_to_star` reads the previous stage's written output, which
also cuts the lineage between stages.

Outputs live under a :class:`~immostar.sources.catalog.Warehouse` root (by
default the session's ``immostar.output.dir`` or warehouse folder):

* ``staging_<tag>.annonces`` - one row per listing id (13 raw columns);
* ``cleaned_<tag>.annonces_imputees`` - typed and imputed rows before the bounds;
* ``cleaned_<tag>.annonces`` and the CSV export ``<root>/exports/annonces_propres``;
* ``cleaned_<tag>.rapport_aberrants`` and ``rapport_aberrants_total`` - the
  interquartile outlier report per column and its total;
* ``features_<tag>.annonces`` and ``<root>/exports/annonces_features``;
* ``bi_<tag>.dim_date``, ``dim_location``, ``dim_bien``, ``dim_transaction``
  and ``fact_annonces``: views of the newest release under ``<root>/bi``, whose
  five tables change together (:mod:`immostar.sources.releases`).

The ``<tag>`` names the input and the job, so different jobs over the same
input never overwrite each other's tables.
"""

from __future__ import annotations

import hashlib
import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.operators.outliers import iqr_report, iqr_total
from immostar.operators.star import check_foreign_keys, check_primary_key
from immostar.plans import listings as L
from immostar.plans import star as S
from immostar.sources.catalog import Warehouse, output_root, qualified
from immostar.sources.csv import sink_csv
from immostar.sources.listings import read_city_aliases, read_clean_listings, read_raw_listings
from immostar.sources.releases import Draft, Releases
from immostar.sources.scratch import stored

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """A key check failed; nothing was written by the failing stage."""


@dataclass
class StageReport:
    """Figures a stage reports alongside its output."""

    name: str
    table: str
    figures: dict = field(default_factory=dict)


def warehouse_for(spark: SparkSession, source: str, job: str = "", root: str | None = None) -> Warehouse:
    """A warehouse whose namespaces are tagged by the input's location and the
    job, so that runs over different inputs, or different jobs publishing
    tables of the same name, never share tables in one session."""
    tag = hashlib.sha1(f"{qualified(spark, source)}|{job}".encode()).hexdigest()[:10]
    return Warehouse(spark, root or os.path.join(output_root(spark), "immostar", tag), tag=tag)


# ---------------------------------------------------------------- staging


def publish_staging(raw: DataFrame, wh: Warehouse) -> StageReport:
    """Count duplicate ids, fail on a missing id, then replace the staging
    table with the first line per id in file order."""
    # One pass gives the duplicate figures and the missing-id check.
    per_id = raw.groupBy("annonce_id").agg(F.count(F.lit(1)).alias("_n"))
    dup = per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_lignes"),
        F.count(F.lit(1)).alias("n_ids"),
        F.coalesce(F.sum(F.when(F.col("annonce_id").isNull(), F.col("_n"))), F.lit(0)).alias("n_sans_id"),
    ).first()
    figures = {"n_lignes": dup.n_lignes, "n_ids": dup.n_ids, "n_doublons": dup.n_lignes - dup.n_ids}
    log.info("staging: %s", figures)
    if dup.n_sans_id:
        raise ValidationError("raw lines without annonce_id; staging left unchanged")
    fq = wh.reload(L.first_line_per_listing(raw), "staging", "annonces")
    return StageReport("staging", fq, figures)


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table from the raw deliveries and return it."""
    wh = warehouse_for(spark, data_dir, "stage_listings")
    rep = publish_staging(read_raw_listings(spark, data_dir), wh)
    return spark.table(rep.table)


# ---------------------------------------------------------------- cleaning


def publish_cleaned(staged: DataFrame, aliases: DataFrame, wh: Warehouse) -> StageReport:
    """Type and impute, report interquartile outliers over the imputed rows
    (before the bounds), then publish the rows inside the bounds as a table
    and as a CSV export."""
    # The imputed rows (before the bounds) are written once as a table: the
    # outlier report and the cleaned rows both read it, and it keeps the
    # statistics' input for audit.
    spark = staged.sparkSession
    rows = stored(L.row_filled_listings(L.typed_listings(staged, aliases)), "typed-listings")
    imputed = spark.table(wh.reload(L.group_filled_listings(rows), "cleaned", "annonces_imputees"))
    report = spark.table(wh.reload(iqr_report(imputed, L.OUTLIER_COLUMNS), "cleaned", "rapport_aberrants"))
    total = spark.table(wh.reload(iqr_total(report), "cleaned", "rapport_aberrants_total"))
    t = total.first()
    figures = {"outliers_total": t.total, "n_lignes": t.n_lignes, "pct": t.pct}
    log.info("cleaning: %s", figures)
    fq = wh.reload(L.within_bounds(imputed), "cleaned", "annonces")
    sink_csv(wh.spark.table(fq), os.path.join(wh.root, "exports", "annonces_propres"))
    return StageReport("cleaning", fq, figures)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage over the raw deliveries and return the cleaned
    listings as published."""
    wh = warehouse_for(spark, data_dir, "clean_listings")
    staged = L.first_line_per_listing(read_raw_listings(spark, data_dir))
    rep = publish_cleaned(staged, read_city_aliases(spark, data_dir), wh)
    return spark.table(rep.table)


# ---------------------------------------------------------------- features


def publish_features(clean: DataFrame, wh: Warehouse, as_of_year: int = L.DEFAULT_AS_OF_YEAR) -> StageReport:
    """Derive the feature columns and publish them as a table and a CSV export."""
    fq = wh.reload(L.listing_features(clean, as_of_year), "features", "annonces")
    sink_csv(wh.spark.table(fq), os.path.join(wh.root, "exports", "annonces_features"))
    return StageReport("features", fq)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the cleaned listings, as published."""
    wh = warehouse_for(spark, data_dir, "engineer_features")
    rep = publish_features(read_clean_listings(spark, data_dir), wh)
    return spark.table(rep.table)


# ---------------------------------------------------------------- star schema

STAR_TABLES = ("dim_date", "dim_location", "dim_bien", "dim_transaction", "fact_annonces")


def star_releases(wh: Warehouse) -> Releases:
    """The star's tables, which always change together."""
    return Releases(wh.spark, os.path.join(wh.root, "bi"))


def checked_star(draft: Draft, dims: dict[str, DataFrame], fact: DataFrame) -> None:
    """Fail, and leave nothing behind, if a fact key has no dimension row."""
    for fk, dim in zip(S.FACT_KEYS, STAR_TABLES[:4]):
        if not check_foreign_keys(fact, fk, dims[dim]).isEmpty():
            draft.discard()
            raise ValidationError(f"{fk} has no row in {dim}; star left unchanged")


def publish_star(feat: DataFrame, wh: Warehouse) -> StageReport:
    """Publish a new star schema. Dimensions and facts are written once, to
    folders that nobody reads yet, and all keys are checked there; then the five
    tables are switched at once. A failed check, or a stop at any point, leaves
    the old star."""
    if not check_primary_key(feat.select("annonce_id"), ["annonce_id"]).isEmpty():
        raise ValidationError("fact annonce_id is missing or repeated; star left unchanged")
    releases = star_releases(wh)
    draft, star = releases.draft(), S.star_of(feat)
    dims = {name: draft.write(name, star[name]) for name in STAR_TABLES[:4]}
    checked_star(draft, dims, draft.write("fact_annonces", S.fact_of_dims(feat, dims)))
    draft.publish()
    releases.register(wh.namespace("bi"))
    return StageReport("star", f"{wh.namespace('bi')}.fact_annonces")


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star schema from the cleaned listings' features;
    returns the published fact rows."""
    wh = warehouse_for(spark, data_dir, "load_star_schema")
    feat = spark.table(publish_features(read_clean_listings(spark, data_dir), wh).table)
    return spark.table(publish_star(feat, wh).table)


# ---------------------------------------------------------------- whole flow


def run_listings_to_star(
    spark: SparkSession, raw: DataFrame, aliases: DataFrame, wh: Warehouse, as_of_year: int = L.DEFAULT_AS_OF_YEAR
) -> list[StageReport]:
    """Staging, cleaning, features and star, in order; each stage reads the
    previous stage's published table and the first failure stops the run."""
    reports = [publish_staging(raw, wh)]
    reports.append(publish_cleaned(spark.table(reports[-1].table), aliases, wh))
    reports.append(publish_features(spark.table(reports[-1].table), wh, as_of_year))
    reports.append(publish_star(spark.table(reports[-1].table), wh))
    return reports


def listings_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from the raw deliveries to the published star schema;
    returns the fact rows."""
    wh = warehouse_for(spark, data_dir, "listings_to_star")
    reports = run_listings_to_star(spark, read_raw_listings(spark, data_dir), read_city_aliases(spark, data_dir), wh)
    return spark.table(reports[-1].table)
