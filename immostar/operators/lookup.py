"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.sources.scratch import stored


def map_values(df: DataFrame, key: Column, mapping: DataFrame, out: str) -> DataFrame:
    """Replace whole values: ``out`` becomes ``mapping[key]`` when ``key`` is a
    mapped value, else ``key`` itself. ``mapping`` has two columns (from, to);
    of a repeated ``from`` the smallest ``to`` counts. One join serves every
    size: Spark broadcasts the mapping where it is small enough."""
    src, dst = mapping.columns[:2]
    m = mapping.where(F.col(src).isNotNull()).groupBy(F.col(src).alias("_map_from")).agg(F.min(dst).alias("_map_to"))
    joined = df.withColumn("_map_key", key).join(m, F.col("_map_key") == F.col("_map_from"), "left")
    return joined.withColumn(out, F.coalesce("_map_to", "_map_key")).drop("_map_key", "_map_from", "_map_to")


def join_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-group statistics back onto rows, matching NULL keys to
    NULL keys. Statistics tables hold one row per group, so the join never
    multiplies rows. They are written first: Spark then knows their size when it
    plans the join, and does not shuffle the rows for statistics that are small
    enough to broadcast."""
    keys = list(keys)
    if not keys:
        return attach_scalars(df, stats)
    cond = None
    s = stored(stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in stats.columns if c not in keys]), "group-statistics")
    for k in keys:
        c = df[k].eqNullSafe(s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    return df.join(s, cond, "left").drop(*[f"_s_{k}" for k in keys])


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (exactly one row, so its size
    is bounded) to every row of ``df``."""
    return df.join(F.broadcast(one_row), F.lit(True), "left")
