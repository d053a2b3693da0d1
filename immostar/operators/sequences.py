"""Ordered summaries of long per-key sequences without a per-key window.

The summary of an ordered run of values - first and last value, length and
number of changes between consecutive values - combines associatively:
``(A, B) -> (A.first, B.last, A.n + B.n, A.changes + B.changes + [A.last != B.first])``.
:func:`change_summary` folds it level by level over a hierarchy of segments
(for deliveries: file, then month, then all), so every window sees one
segment's children only. A key holding a third of all rows is split into
many small windows instead of one huge one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_summary(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    levels: Sequence[Sequence[Column]],
    extra_first: str | None = None,
    extra_last: str | None = None,
) -> DataFrame:
    """Per ``key``: ``n`` (rows), ``first_value``, ``last_value``,
    ``n_changes`` (consecutive pairs in ``order`` whose values differ),
    and optionally ``first_extra``/``last_extra`` (``extra_*`` of the first
    and last row). ``levels`` lists segment expressions from finest to
    coarsest; each must be constant within the previous level's segments
    and monotone in ``order`` (e.g. file, then month of arrival).

    Rows with a NULL value are expected to be filtered out by the caller."""
    order = list(order)
    ord_struct = F.struct(*[F.col(c) for c in order])
    ex_first = F.col(extra_first) if extra_first else F.lit(None)
    ex_last = F.col(extra_last) if extra_last else F.lit(None)
    cur = df.select(
        F.col(key).alias("_key"),
        *[lvl.alias(f"_l{i}") for i, lvl in enumerate(levels)],
        ord_struct.alias("_ord"),
        F.col(value).alias("_fv"),
        F.col(value).alias("_lv"),
        F.lit(1).cast("long").alias("_n"),
        F.lit(0).cast("long").alias("_ch"),
        ex_first.alias("_fx"),
        ex_last.alias("_lx"),
    )
    n_levels = len(levels)
    for i in range(n_levels + 1):
        seg = [f"_l{j}" for j in range(i, n_levels)]
        w = Window.partitionBy("_key", *seg).orderBy("_ord")
        prev_last = F.lag("_lv").over(w)
        cur = cur.withColumn("_brk", F.when(prev_last.isNotNull() & (prev_last != F.col("_fv")), 1).otherwise(0))
        cur = cur.groupBy("_key", *seg).agg(
            F.min(F.struct("_ord", F.col("_fv").alias("v"), F.col("_fx").alias("x"))).alias("_first"),
            F.max(F.struct("_ord", F.col("_lv").alias("v"), F.col("_lx").alias("x"))).alias("_last"),
            F.sum("_n").alias("_n"),
            (F.sum("_ch") + F.sum("_brk")).alias("_ch"),
        ).select(
            "_key",
            *seg,
            F.col("_first._ord").alias("_ord"),
            F.col("_first.v").alias("_fv"),
            F.col("_last.v").alias("_lv"),
            "_n",
            "_ch",
            F.col("_first.x").alias("_fx"),
            F.col("_last.x").alias("_lx"),
        )
    return cur.select(
        F.col("_key").alias(key),
        F.col("_n").cast("long").alias("n"),
        F.col("_fv").alias("first_value"),
        F.col("_lv").alias("last_value"),
        F.col("_ch").cast("long").alias("n_changes"),
        F.col("_fx").alias("first_extra"),
        F.col("_lx").alias("last_extra"),
    )
