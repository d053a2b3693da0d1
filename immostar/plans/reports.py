"""Reports over cleaned listings and their features: price distributions,
outliers, market dashboards and drill-downs.

Functions named after a report take ``(spark, data_dir)`` where ``data_dir``
holds the ``annonces_propres`` parquet table, and return a DataFrame. The
``*_of`` helpers take the feature rows directly, so the same report runs on
the output of the full pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.operators.outliers import grouped_iqr_outliers, iqr_outliers, iqr_report, iqr_total
from immostar.operators.profile import group_describe, group_quantiles, profile_columns, value_counts
from immostar.operators.quantiles import approx_quantiles, grouped_quantiles
from immostar.operators.rows import head
from immostar.plans import listings as L
from immostar.sources.listings import read_clean_listings

SALE, RENTAL = L.SALE, L.RENTAL


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the cleaned listings (as-of year 2025)."""
    return L.listing_features(read_clean_listings(spark, data_dir))


def _key(*cols: str):
    return F.struct(*[F.col(c) for c in cols])


def _with_medians(base: DataFrame, rows: DataFrame, by: list[str], medians: dict[str, tuple[str, object]]) -> DataFrame:
    """Left-join exact medians onto ``base`` (one row per group). ``medians``
    maps an output name to ``(value column, row filter)``. All medians come
    from one pass: the measures are stacked as ``(group, measure, value)``
    rows and one grouped quantile computation serves them all."""
    parts = []
    for name, (col, cond) in medians.items():
        value = F.col(col).cast("double")
        if cond is not None:
            value = F.when(cond, value)
        parts.append(F.struct(F.lit(name).alias("m"), value.alias("v")))
    long = rows.select(*by, F.explode(F.array(*parts)).alias("_mv")).select(
        *by, F.col("_mv.m").alias("_measure"), F.col("_mv.v").alias("_value")
    )
    q = grouped_quantiles(long, by + ["_measure"], "_value", [0.5], ["_median"])
    wide = q.groupBy(*by).agg(
        *[F.max(F.when(F.col("_measure") == name, F.col("_median"))).alias(name) for name in medians]
    )
    out = base.withColumn("_g", _key(*by)).join(wide.withColumn("_g", _key(*by)).drop(*by), "_g", "left")
    return out.drop("_g")


# ---------------------------------------------------------------- profiles


def profile_clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and filled count of every cleaned column, with the row count."""
    return profile_columns(read_clean_listings(spark, data_dir))


def city_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per non-null city value."""
    return value_counts(read_clean_listings(spark, data_dir).select("ville"), "ville", "n")


def latest_listings_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty most recently published listings, ranked."""
    df = read_clean_listings(spark, data_dir).select("annonce_id", "date_publication", "ville", "type_bien", "prix")
    order = [F.col("date_publication").desc_nulls_last(), F.col("annonce_id").asc()]
    return head(df, 30, order, rank_col="rang").select("rang", "annonce_id", "date_publication", "ville", "type_bien", "prix")


# ---------------------------------------------------------------- price distribution


def price_stats_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of price per kind."""
    return group_describe(read_clean_listings(spark, data_dir).select("transaction", "prix"), "prix", ["transaction"])


def price_quantiles_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """90th, 95th and 99th price percentiles per kind."""
    df = read_clean_listings(spark, data_dir).select("transaction", "prix")
    return group_quantiles(df, "prix", ["transaction"], [0.90, 0.95, 0.99])


# ---------------------------------------------------------------- outliers


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and outlier counts per checked column."""
    return iqr_report(read_clean_listings(spark, data_dir), L.OUTLIER_COLUMNS)


def iqr_outlier_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total outliers over the checked columns and their share of rows."""
    return iqr_total(iqr_report(read_clean_listings(spark, data_dir), L.OUTLIER_COLUMNS))


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price lies strictly outside the global fences."""
    df = read_clean_listings(spark, data_dir).select("annonce_id", "ville", "type_bien", "transaction", "prix", "surface")
    return iqr_outliers(df, "prix")


def iqr_outliers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price fences and outlier counts within each city and kind."""
    df = read_clean_listings(spark, data_dir).select("ville", "transaction", "prix")
    df = df.where(F.col("ville").isNotNull() & F.col("transaction").isNotNull())
    out = grouped_iqr_outliers(df, "prix", ["ville", "transaction"])
    return out.select("ville", "transaction", "q1", "q3", "borne_basse", "borne_haute", "n_aberrants", "n_lignes")


# ---------------------------------------------------------------- market dashboards


def monthly_price_m2_of(feat: DataFrame) -> DataFrame:
    by = ["ville", "annee_publication", "mois_publication", "transaction"]
    rows = feat.select(*by, "prix_m2").where(
        F.col("ville").isNotNull() & F.col("transaction").isNotNull() & F.col("prix_m2").isNotNull()
    )
    base = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("prix_m2").cast("double")).alias("moyenne_prix_m2")
    )
    out = _with_medians(base, rows, by, {"mediane_prix_m2": ("prix_m2", None)})
    return out.select(*by, "n", "mediane_prix_m2", "moyenne_prix_m2")


def monthly_price_m2_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price per m2 trend per city and kind: count, median, mean."""
    return monthly_price_m2_of(features_of(spark, data_dir))


def district_price_m2_top10_of(feat: DataFrame) -> DataFrame:
    by = ["ville", "quartier"]
    rows = feat.select(*by, "transaction", "prix_m2").where(
        (F.col("transaction") == SALE)
        & F.col("ville").isNotNull()
        & F.col("quartier").isNotNull()
        & F.col("prix_m2").isNotNull()
    )
    base = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    stats = _with_medians(base, rows, by, {"mediane_prix_m2": ("prix_m2", None)})
    # One row per district: the ranking window sees a city's districts only.
    w = Window.partitionBy("ville").orderBy(F.col("mediane_prix_m2").desc(), F.col("quartier").asc())
    ranked = stats.withColumn("rang", F.row_number().over(w).cast("int")).where(F.col("rang") <= 10)
    return ranked.select("ville", "rang", "quartier", "n", "mediane_prix_m2")


def district_price_m2_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the ten districts with the highest median sale price per m2."""
    return district_price_m2_top10_of(features_of(spark, data_dir))


def rental_yield_of(feat: DataFrame) -> DataFrame:
    by = ["ville", "quartier"]
    rows = feat.select(*by, "transaction", "prix_m2").where(
        F.col("ville").isNotNull() & F.col("quartier").isNotNull() & F.col("prix_m2").isNotNull()
    )
    base = rows.groupBy(*by).agg(
        F.count_if(F.col("transaction") == RENTAL).alias("n_location"),
        F.count_if(F.col("transaction") == SALE).alias("n_vente"),
    ).where((F.col("n_location") > 0) & (F.col("n_vente") > 0))
    out = _with_medians(
        base,
        rows,
        by,
        {
            "loyer_m2": ("prix_m2", F.col("transaction") == RENTAL),
            "vente_m2": ("prix_m2", F.col("transaction") == SALE),
        },
    ).where(F.col("vente_m2") > 0)
    return out.select(
        "ville",
        "quartier",
        F.col("n_location").cast("long").alias("n_location"),
        "loyer_m2",
        F.col("n_vente").cast("long").alias("n_vente"),
        "vente_m2",
        (F.lit(100.0) * 12 * F.col("loyer_m2") / F.col("vente_m2")).alias("rendement_pct"),
    )


def rental_yield_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross yearly rental yield per district from median rent and sale price
    per m2."""
    return rental_yield_of(features_of(spark, data_dir))


def city_market_summary_of(feat: DataFrame) -> DataFrame:
    rows = feat.select("ville", "transaction", "prix", "prix_m2", "categorie_prix").where(F.col("ville").isNotNull())
    sale = F.col("transaction") == SALE
    base = rows.groupBy("ville").agg(
        F.count_if(sale).cast("long").alias("n_vente"),
        F.count_if(F.col("transaction") == RENTAL).cast("long").alias("n_location"),
        F.count_if(sale & (F.col("categorie_prix") == "Luxe")).alias("_n_luxe"),
    )
    out = _with_medians(
        base,
        rows,
        ["ville"],
        {
            "prix_vente_median": ("prix", sale),
            "loyer_median": ("prix", F.col("transaction") == RENTAL),
            "vente_m2_median": ("prix_m2", sale),
        },
    )
    luxe = F.when(F.col("n_vente") > 0, F.lit(100.0) * F.col("_n_luxe") / F.col("n_vente"))
    return out.select(
        "ville", "n_vente", "n_location", "prix_vente_median", "loyer_median", "vente_m2_median", luxe.alias("part_luxe_pct")
    )


def city_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: sale and rental counts, median sale price, median rent,
    median sale price per m2 and the share of luxury sales."""
    return city_market_summary_of(features_of(spark, data_dir))


def _share(df: DataFrame, whole: list[str], part: list[str]) -> DataFrame:
    counts = df.groupBy(*whole, *part).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*whole).agg(F.sum("n").alias("_tot"))
    k = _key(*whole)
    out = counts.withColumn("_g", k).join(totals.withColumn("_g", k).drop(*whole), "_g").drop("_g")
    return out.select(*whole, *part, "n", (F.lit(100.0) * F.col("n") / F.col("_tot")).alias("part_pct"))


def price_tier_mix_of(feat: DataFrame) -> DataFrame:
    rows = feat.select("ville", "transaction", "categorie_prix").where(
        (F.col("transaction") == SALE) & F.col("ville").isNotNull()
    )
    return _share(rows, ["ville"], ["categorie_prix"])


def price_tier_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each price tier among each city's sales."""
    return price_tier_mix_of(features_of(spark, data_dir))


def surface_tier_mix_of(feat: DataFrame) -> DataFrame:
    return _share(feat.select("type_bien", "categorie_surface"), ["type_bien"], ["categorie_surface"])


def surface_tier_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each size tier within each property type."""
    return surface_tier_mix_of(features_of(spark, data_dir))


def listing_counts_rollup_of(feat: DataFrame) -> DataFrame:
    rows = feat.select(
        F.col("annee_publication").alias("annee"),
        F.col("trimestre_publication").alias("trimestre"),
        "type_bien",
        "transaction",
        "prix",
    )
    cube = rows.rollup("annee", "trimestre", "type_bien", "transaction").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("prix").cast("double")).alias("prix_moyen"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has one bit per rolled-up column; 4 minus the set bits is
    # the number of grouping columns in use.
    niveau = F.lit(4) - F.bit_count(F.col("_gid"))
    return cube.select(niveau.cast("int").alias("niveau"), "annee", "trimestre", "type_bien", "transaction", "n", "prix_moyen")


def listing_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean price with subtotals over year, quarter, type and
    transaction (a drill-down; ``niveau`` is the number of grouping columns)."""
    return listing_counts_rollup_of(features_of(spark, data_dir))


def district_price_trend_of(feat: DataFrame) -> DataFrame:
    by = ["ville", "quartier", "annee_publication"]
    rows = feat.select(*by, "transaction", "prix_m2").where(
        (F.col("transaction") == SALE)
        & F.col("ville").isNotNull()
        & F.col("quartier").isNotNull()
        & F.col("annee_publication").isNotNull()
        & F.col("prix_m2").isNotNull()
    )
    base = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    yearly = _with_medians(base, rows, by, {"mediane_prix_m2": ("prix_m2", None)})
    # One row per district and year on each side: the previous year is a
    # lookup, not a window over the district's history.
    prev = yearly.select(
        F.col("ville").alias("_v"),
        F.col("quartier").alias("_q"),
        (F.col("annee_publication") + 1).alias("_a"),
        F.col("mediane_prix_m2").alias("mediane_annee_precedente"),
    )
    out = yearly.join(
        prev,
        (F.col("ville") == F.col("_v")) & (F.col("quartier") == F.col("_q")) & (F.col("annee_publication") == F.col("_a")),
        "left",
    )
    change = F.when(
        F.col("mediane_annee_precedente") != 0,
        F.lit(100.0) * (F.col("mediane_prix_m2") - F.col("mediane_annee_precedente")) / F.col("mediane_annee_precedente"),
    )
    return out.select(
        "ville",
        "quartier",
        F.col("annee_publication").alias("annee"),
        F.col("n").cast("long").alias("n"),
        "mediane_prix_m2",
        "mediane_annee_precedente",
        change.alias("variation_pct"),
    )


def district_price_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and publication year: sales, the exact median sale price
    per m2, last year's median and the change in percent (NULL without a
    previous year or with a zero median)."""
    return district_price_trend_of(features_of(spark, data_dir))


# ---------------------------------------------------------------- approximate


def approx_price_quantiles_by_city_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per city, type and
    kind, with bounded memory per group (rank error at most 0.1% of n)."""
    df = read_clean_listings(spark, data_dir).select("ville", "type_bien", "transaction", "prix")
    df = df.where(F.col("ville").isNotNull() & F.col("type_bien").isNotNull() & F.col("transaction").isNotNull())
    by = ["ville", "type_bien", "transaction"]
    q = approx_quantiles(df, by, "prix", [0.5, 0.9], ["p50", "p90"], relative_rank_error=0.001, count_col="n")
    return q.select(*by, "n", F.col("p50").cast("long").alias("p50"), F.col("p90").cast("long").alias("p90"))


def approx_median_price_m2_of(feat: DataFrame) -> DataFrame:
    by = ["ville", "annee_publication", "mois_publication", "transaction"]
    rows = feat.select(*by, "prix_m2").where(
        F.col("ville").isNotNull() & F.col("transaction").isNotNull() & F.col("prix_m2").isNotNull()
    )
    q = approx_quantiles(rows, by, "prix_m2", [0.5], ["mediane_approx"], relative_rank_error=0.001, count_col="n")
    return q.select(*by, "n", F.col("mediane_approx").cast("long").alias("mediane_approx"))


def approx_median_price_m2_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly median price per m2 per city and kind."""
    return approx_median_price_m2_of(features_of(spark, data_dir))


__all__ = [
    "profile_clean_columns",
    "city_value_counts",
    "latest_listings_top30",
    "price_stats_by_transaction",
    "price_quantiles_by_transaction",
    "iqr_outlier_report",
    "iqr_outlier_total",
    "iqr_outlier_rows",
    "iqr_outliers_by_city",
    "monthly_price_m2_by_city",
    "district_price_m2_top10",
    "rental_yield_by_district",
    "city_market_summary",
    "price_tier_mix_by_city",
    "surface_tier_mix_by_type",
    "listing_counts_rollup",
    "district_price_trend_yoy",
    "approx_price_quantiles_by_city_type",
    "approx_median_price_m2_by_city_month",
]
