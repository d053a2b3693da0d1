"""Interquartile-range outlier detection. Reports only: no row is removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.operators.lookup import attach_scalars
from immostar.operators.quantiles import grouped_quantiles


def _long_form(df: DataFrame, cols: Sequence[str], name_col: str = "colonne") -> DataFrame:
    """One row per (input row, column): the column name and its value as a
    double."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("_cv")
    ).select(F.col("_cv.c").alias(name_col), F.col("_cv.v").alias("_v"))


def iqr_bounds(df: DataFrame, cols: Sequence[str], k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Per column (and per group of ``by``): q1, q3 (exact, interpolated), iqr
    and the fences ``q1 - k*iqr`` and ``q3 + k*iqr``."""
    by = list(by)
    if by:
        if len(cols) != 1:
            raise ValueError("grouped fences take one column")
        q = grouped_quantiles(df, by, cols[0], [0.25, 0.75], ["q1", "q3"])
    else:
        q = grouped_quantiles(_long_form(df, cols), ["colonne"], "_v", [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *(by or ["colonne"]),
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("borne_basse"),
        (F.col("q3") + F.lit(k) * iqr).alias("borne_haute"),
    )


def iqr_report(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per column: fences, the count of values strictly outside them,
    the row count (NULLs included) and the outlier percentage (NULL on empty
    input). Columns whose values are all NULL report NULL fences and 0."""
    long = _long_form(df, cols)
    bounds = iqr_bounds(df, cols, k)
    # Every checked column gets a row, even one whose values are all NULL.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "colonne string")
    # The fences table has one row per checked column, so broadcasting it is bounded.
    flagged = long.join(F.broadcast(bounds.select("colonne", "borne_basse", "borne_haute")), "colonne", "left")
    outside = (F.col("_v") < F.col("borne_basse")) | (F.col("_v") > F.col("borne_haute"))
    counts = flagged.groupBy("colonne").agg(
        F.count_if(F.coalesce(outside, F.lit(False))).alias("n_aberrants"),
        F.count(F.lit(1)).alias("n_lignes"),
    )
    rep = names.join(bounds, "colonne", "left").join(counts, "colonne", "left")
    n_lignes = F.coalesce(F.col("n_lignes"), F.lit(0)).cast("long")
    n_ab = F.coalesce(F.col("n_aberrants"), F.lit(0)).cast("long")
    return rep.select(
        "colonne",
        "q1",
        "q3",
        "iqr",
        "borne_basse",
        "borne_haute",
        n_ab.alias("n_aberrants"),
        n_lignes.alias("n_lignes"),
        F.when(n_lignes > 0, F.lit(100.0) * n_ab / n_lignes).alias("pct"),
    )


def iqr_total(report: DataFrame) -> DataFrame:
    """Sum of the per-column outlier counts and that sum as a percentage of
    rows; a row counts once per offending column, so it may exceed 100."""
    agg = report.agg(
        F.coalesce(F.sum("n_aberrants"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.max("n_lignes"), F.lit(0)).cast("long").alias("n_lignes"),
    )
    return agg.select(
        "total", "n_lignes", F.when(F.col("n_lignes") > 0, F.lit(100.0) * F.col("total") / F.col("n_lignes")).alias("pct")
    )


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the column's fences; a value on
    a fence is kept out, NULLs never appear."""
    bounds = iqr_bounds(df, [col], k).select("borne_basse", "borne_haute")
    flagged = attach_scalars(df, bounds)
    out = (F.col(col) < F.col("borne_basse")) | (F.col(col) > F.col("borne_haute"))
    return flagged.where(out).drop("borne_basse", "borne_haute")


def grouped_iqr_outliers(df: DataFrame, col: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Fences and outlier counts computed within each group: one row per group
    with at least one non-null value, with ``n_aberrants`` and ``n_lignes``
    (all rows of the group)."""
    by = list(by)
    bounds = iqr_bounds(df, [col], k, by=by)
    key = F.struct(*[F.col(b) for b in by])
    rows = df.select(key.alias("_g"), F.col(col).cast("double").alias("_v"))
    b = bounds.select(key.alias("_g"), "borne_basse", "borne_haute")
    outside = (F.col("_v") < F.col("borne_basse")) | (F.col("_v") > F.col("borne_haute"))
    counts = (
        rows.join(b, "_g", "left")
        .groupBy("_g")
        .agg(F.count_if(F.coalesce(outside, F.lit(False))).alias("n_aberrants"), F.count(F.lit(1)).alias("n_lignes"))
    )
    return bounds.withColumn("_g", key).join(counts, "_g", "left").drop("_g")
