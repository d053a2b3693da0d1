"""Exact and approximate grouped quantiles.

``percentile``/``median`` keep one entry per distinct value per group in a
single task, which is fine for a column with a small domain (rooms, years) but
not for prices over hundreds of millions of rows where one city can hold a
third of them. :func:`grouped_quantiles` computes the same exact values
(linear interpolation between closest ranks, rank ``(n - 1) * p`` counted from
0) without ever holding a whole group in one task:

1. count rows per ``(group, value)`` - combined map-side, so a hot group
   shrinks to its distinct values before the shuffle;
2. sort the counts by group and value over all partitions and write them once.
   Spark draws the limits of the partitions from a sample of the values, so a
   few extreme ones don't crowd all others into one task;
3. a running count gives the ranks that each value holds
   (:mod:`immostar.operators.running`), and one aggregate picks the values at
   ``floor`` and ``ceil`` of each rank and interpolates between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.operators.running import OrderedGroups


def _group_struct(by: Sequence[str]):
    return F.struct(*[F.col(b) for b in by]) if by else F.struct(F.lit(0).alias("_all"))


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group: one row per group that has at
    least one non-null value, with the group columns and one double column per
    probability. NULL (and NaN) values are ignored; group keys may be NULL and
    then form their own group. ``partitions`` sets into how many parts the
    sorted counts are cut; Spark chooses by default."""
    by = list(by)
    if len(probs) != len(names):
        raise ValueError("one name per probability")
    vals = df.select(_group_struct(by).alias("_g"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counts = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ordered = OrderedGroups(counts, ["_g"], ["_v"], "value-counts", partitions)
    ranked = ordered.running(_upto=("sum", F.col("_c")), _n=("total", F.col("_c")))

    def at(rank):
        """The group's value that holds this rank."""
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    ranks = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    found = [F.struct(F.max(r - F.floor(r)).alias("part"), at(F.floor(r)).alias("lo"), at(F.ceil(r)).alias("hi")) for r in ranks]
    picked = ranked.groupBy("_g").agg(*[f.alias(f"_q{i}") for i, f in enumerate(found)])
    between = lambda q: F.col(f"{q}.lo") + F.col(f"{q}.part") * (F.col(f"{q}.hi") - F.col(f"{q}.lo"))
    return picked.select(*[F.col(f"_g.{b}").alias(b) for b in by], *[between(f"_q{i}").alias(name) for i, name in enumerate(names)])


def grouped_median(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even
    count); see :func:`grouped_quantiles`."""
    return grouped_quantiles(df, by, value, [0.5], [name])


def small_domain_median(col: str):
    """Exact median aggregate for a column whose distinct values per group are
    few (room counts, build years): Spark's ``median`` holds one entry per
    distinct value, which such a column keeps small."""
    return F.median(F.col(col))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    relative_rank_error: float = 0.001,
    count_col: str | None = None,
) -> DataFrame:
    """Approximate quantiles per group with bounded memory (Greenwald-Khanna
    summaries merged map-side). Each result is a value of the group whose rank
    is within ``relative_rank_error * n`` of the exact rank. With
    ``count_col``, also the exact number of non-null values."""
    accuracy = int(round(1.0 / relative_rank_error))
    arr = F.percentile_approx(F.col(value), list(map(float, probs)), accuracy)
    aggs = [arr.alias("_q")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(*aggs)
    return out.select(*by, *([count_col] if count_col else []), *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
