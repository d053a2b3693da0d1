"""Profiling and summary aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.operators.quantiles import grouped_quantiles


def row_count(df: DataFrame, name: str = "n_lignes") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys (compared exactly, NULL being a value) and
    rows beyond the first per key (0 on empty input)."""
    keys = list(keys)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_lignes"),
        F.count(F.lit(1)).cast("long").alias("n_ids"),
    )
    return agg.select("n_lignes", "n_ids", (F.col("n_lignes") - F.col("n_ids")).alias("n_doublons"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: its Spark SQL type name, the count of non-null
    values, and the row count. One pass over the data."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)]
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"), F.lit(c).alias("colonne"), F.lit(types[c]).alias("type"), F.col(f"_nn{i}").alias("non_nuls")
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.col("_rows").alias("n_lignes"), F.explode(entries).alias("_e")).select(
        F.col("_e.colonne").alias("colonne"),
        F.col("_e.type").alias("type"),
        F.col("_e.non_nuls").cast("long").alias("non_nuls"),
        F.col("n_lignes").cast("long").alias("n_lignes"),
    )


def distinct_values(df: DataFrame, cols: Sequence[str], name_col: str = "colonne", value_col: str = "valeur") -> DataFrame:
    """The value domain of each column: one row per (column, distinct value),
    NULL included once per column that has NULLs."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("_cv")
    ).select(F.col("_cv.c").alias(name_col), F.col("_cv.v").alias(value_col))
    return long.distinct()


def value_counts(df: DataFrame, col: str, count_col: str = "n", rarest_first: bool = False) -> DataFrame:
    """Frequency of each non-null value; optionally sorted rarest first (ties
    by value)."""
    out = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return out.orderBy(count_col, col) if rarest_first else out


def group_describe(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Per group with a non-null key (NULL groups are left out): n, mean,
    sample standard deviation, min, exact quartiles and max of the non-null
    values. A group whose values are all NULL has n 0 and NULLs elsewhere."""
    by = list(by)
    keyed = df.where(~F.array_contains(F.array(*[F.col(b).isNull() for b in by]), True)) if by else df
    base = keyed.groupBy(*by).agg(
        F.count(F.col(col)).alias("n"),
        F.avg(F.col(col).cast("double")).alias("moyenne"),
        F.stddev_samp(F.col(col).cast("double")).alias("ecart_type"),
        F.min(col).alias("minimum"),
        F.max(col).alias("maximum"),
    )
    q = grouped_quantiles(keyed, by, col, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    key = F.struct(*[F.col(b) for b in by])
    joined = base.withColumn("_g", key).join(q.withColumn("_g", key).drop(*by), "_g", "left").drop("_g")
    return joined.select(*by, "n", "moyenne", "ecart_type", "minimum", "q25", "q50", "q75", "maximum")


def group_quantiles(df: DataFrame, col: str, by: Sequence[str], probs: Sequence[float], prob_col: str = "probabilite") -> DataFrame:
    """One row per (group with a non-null key, probability): the exact
    quantile of the group's non-null values."""
    by = list(by)
    keyed = df.where(~F.array_contains(F.array(*[F.col(b).isNull() for b in by]), True)) if by else df
    names = [f"_p{i}" for i in range(len(probs))]
    q = grouped_quantiles(keyed, by, col, probs, names)
    arr = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(n).alias("v")) for p, n in zip(probs, names)])
    return q.select(*by, F.explode(arr).alias("_pv")).select(
        *by, F.col("_pv.p").alias(prob_col), F.col("_pv.v").alias(col)
    )
