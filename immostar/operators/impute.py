"""Imputation: ordered fills and whole-group statistics written back to rows.

Group statistics are computed as one small aggregate (one row per group) and
joined back, rather than as a window over all rows: a handful of cities or
property types would otherwise put the whole table into a few window
partitions. The group fills take their statistics from ``stats_from`` where it
is given, so that several fills can share one written table instead of each
repeating the work before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostar.operators.lookup import attach_scalars, join_stats
from immostar.operators.quantiles import grouped_median, small_domain_median
from immostar.operators.running import OrderedGroups

NULL_KEYS = ("keep", "erase")


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def fill_with_global_max(df: DataFrame, col: str, stats_from: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the column's greatest value over all rows (a forward
    fill over rows sorted by the column itself, without the sort). An
    all-NULL column stays NULL."""
    top = (stats_from or df).agg(F.max(col).alias("_fill_max"))
    return attach_scalars(df, top).withColumn(col, F.coalesce(F.col(col), F.col("_fill_max"))).drop("_fill_max")


def fill_group_mode(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    default: str | None = None,
    null_keys: str = "erase",
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Fill NULLs in ``col`` with the most frequent non-null value of the row's
    group, ties to the smallest value; groups with no value get ``default``.
    With ``null_keys="erase"`` a row with a NULL group key gets NULL, even
    where a value was given; with ``"keep"`` NULL keys form a group.

    Counting is per ``(group, value)`` and is combined map-side; the winner
    per group is ``min(struct(-count, value))``."""
    if null_keys not in NULL_KEYS:
        raise ValueError(null_keys)
    by = list(by)
    counts = (stats_from or df).where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias("_m"))
    modes = modes.select(*by, F.col("_m.v").alias("_mode"))
    out = join_stats(df, modes, by)
    filled = F.coalesce(F.col(col), F.col("_mode"), F.lit(default))
    if null_keys == "erase":
        filled = F.when(~_any_null(by), filled)
    return out.withColumn(col, filled).drop("_mode")


def fill_group_median(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    null_keys: str = "erase",
    integral: bool = True,
    small_domain: bool = True,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Fill NULLs in each of ``cols`` with the exact median of its non-null
    values in the row's group (mean of the middle pair). ``integral`` rounds the
    median half to even and keeps the column's integer type. Groups with no
    value leave NULL. ``null_keys`` as in :func:`fill_group_mode`.

    ``small_domain`` uses Spark's ``median`` aggregate, which suits columns
    with few distinct values per group; otherwise the bucketed exact
    quantile operator is used."""
    if null_keys not in NULL_KEYS:
        raise ValueError(null_keys)
    by = list(by)
    cols = list(cols)
    source = stats_from or df
    if small_domain:
        stats = source.groupBy(*by).agg(*[small_domain_median(c).alias(f"_med_{c}") for c in cols])
        out = join_stats(df, stats, by)
    else:
        out = df
        for c in cols:
            out = join_stats(out, grouped_median(source, by, c, f"_med_{c}"), by)
    erase = _any_null(by) if null_keys == "erase" else F.lit(False)
    for c in cols:
        med = F.col(f"_med_{c}")
        if integral:
            med = F.bround(med, 0).cast(df.schema[c].dataType)
        out = out.withColumn(c, F.when(~erase, F.coalesce(F.col(c), med)))
    return out.drop(*[f"_med_{c}" for c in cols])


def replace_above_with_group_median(
    df: DataFrame,
    limits: dict[str, float],
    by: Sequence[str],
    integral: bool = True,
    large_domain: Sequence[str] = (),
) -> DataFrame:
    """Replace values above their limit with the exact median of the row's
    group, taken over all non-null values, the excessive ones included. A row
    with a NULL group key gets NULL where a replacement was due. Values
    within the limit and NULLs stay.

    Columns listed in ``large_domain`` (prices) take the bucketed exact
    quantile path, which never holds a group's distinct values in one task;
    the others use Spark's ``median``."""
    by = list(by)
    small = [c for c in limits if c not in large_domain]
    out = df
    if small:
        out = join_stats(out, df.groupBy(*by).agg(*[small_domain_median(c).alias(f"_med_{c}") for c in small]), by)
    for c in limits:
        if c in large_domain:
            out = join_stats(out, grouped_median(df, by, c, f"_med_{c}"), by)
    for c, lim in limits.items():
        med = F.col(f"_med_{c}")
        if integral:
            med = F.bround(med, 0).cast(df.schema[c].dataType)
        med = F.when(~_any_null(by), med)
        out = out.withColumn(c, F.when(F.col(c) > F.lit(lim), med).otherwise(F.col(c)))
    return out.drop(*[f"_med_{c}" for c in limits])


def fill_constant_where(df: DataFrame, cols: Sequence[str], cond: Column, value) -> DataFrame:
    """Where ``cond`` holds, NULLs in ``cols`` become ``value``; present values
    and other rows are unchanged."""
    for c in cols:
        df = df.withColumn(c, F.when(cond & F.col(c).isNull(), F.lit(value).cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return df


def fill_by_threshold(df: DataFrame, col: str, by: str, limit: float, at_or_below: str, above: str) -> DataFrame:
    """Fill NULLs in ``col`` from another column: ``at_or_below`` when
    ``by <= limit`` (inclusive), ``above`` when ``by > limit``, NULL when
    ``by`` is NULL."""
    guess = F.when(F.col(by) <= F.lit(limit), F.lit(at_or_below)).when(F.col(by) > F.lit(limit), F.lit(above))
    return df.withColumn(col, F.coalesce(F.col(col), guess))


def fill_forward_backward(
    df: DataFrame,
    col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Forward fill ``col`` along ``order_by`` (within ``partition_by``
    groups), then backward fill what is still missing at the start.
    ``order_by`` must give a total order (add a unique tie-break). No task
    holds a whole group, nor the whole table where there are no groups."""
    rows = OrderedGroups(df, partition_by, order_by, "ordered-fill", partitions)
    filled = rows.running(_fill_before=("last", F.col(col)), _fill_after=("next", F.col(col)))
    return filled.withColumn(col, F.coalesce("_fill_before", "_fill_after")).select(*df.columns)
