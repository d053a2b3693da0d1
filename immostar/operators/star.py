"""Dimensional modelling: dimensions, surrogate keys, fact lookups and key
checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostar.operators.running import OrderedGroups


def extract_dimension(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples; NULL equals NULL."""
    return df.select(*attrs).distinct()


def assign_surrogate_keys(dim: DataFrame, attrs: Sequence[str], id_col: str, after: int = 0, partitions: int | None = None) -> DataFrame:
    """Number the members from ``after`` + 1 in ascending attribute order
    (code-point order for strings, NULLs last), so ids repeat for the same
    members. No single task sorts the whole dimension."""
    attrs = list(attrs)
    last = [F.col(a).isNull().alias(f"_no_{a}") for a in attrs]
    order = [c for a in attrs for c in (f"_no_{a}", a)]
    members = OrderedGroups(dim.select(*attrs, *last), [], order, "dimension-members", partitions)
    return members.running(_id=("sum", F.lit(1))).select((F.col("_id") + after).cast("long").alias(id_col), *attrs)


def lookup_keys(df: DataFrame, dim: DataFrame, attrs: Sequence[str], id_col: str) -> DataFrame:
    """Many-to-one left join on all attributes, NULL matching NULL; adds
    ``id_col``. Adaptive execution broadcasts a small dimension and falls
    back to a (skew-splitting) sort-merge join for a large one."""
    attrs = list(attrs)
    key = F.struct(*[F.col(a) for a in attrs])
    d = dim.select(key.alias("_dimkey"), id_col)
    return df.withColumn("_dimkey", key).join(d, "_dimkey", "left").drop("_dimkey")


def build_fact(
    df: DataFrame,
    dims: Mapping[str, tuple[DataFrame, Sequence[str]]],
    measures: Sequence[str],
) -> DataFrame:
    """Look up every dimension's id, then keep the measures and the ids.
    ``dims`` maps an id column to ``(dimension, attributes)``."""
    out = df
    for id_col, (dim, attrs) in dims.items():
        out = lookup_keys(out, dim, attrs, id_col)
    return out.select(*measures, *dims.keys())


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values that break a primary key: those on more than one row, and
    NULL keys. One row per offending value with its row count."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return counts.where((F.col(count_col) > 1) | any_null)


def check_foreign_keys(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Non-null foreign keys of ``fact`` with no row in ``dim``."""
    dim_key = dim_key or fk
    d = dim.select(F.col(dim_key).alias("_dk"))
    return fact.where(F.col(fk).isNotNull()).join(d, F.col(fk) == F.col("_dk"), "left_anti")
