"""Row-level operators: projection, bounds, ordering, deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Keys with more rows than this are combined before a shuffle.
FREQUENT = 1_000

# Words of 64 bits in which repeated keys are noted; a full note holds 8 MB of bits.
NOTE_WORDS = 1 << 20


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select and order columns."""
    return df.select(*cols)


def filter_bounds(df: DataFrame, bounds: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Keep rows inside every bound. ``bounds`` maps a column to ``(op, value)``
    with op one of ``>=, >, <=, <``. A NULL (or NaN) value fails its bound."""
    ops = {
        ">=": lambda c, v: c >= v,
        ">": lambda c, v: c > v,
        "<=": lambda c, v: c <= v,
        "<": lambda c, v: c < v,
    }
    cond: Column | None = None
    for col, (op, value) in bounds.items():
        c = F.col(col)
        test = c.isNotNull() & ~F.isnan(c.cast("double")) & ops[op](c, F.lit(value))
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def sort_rows(df: DataFrame, by: Sequence[Column]) -> DataFrame:
    """Global sort; pass a unique tie-break last for a deterministic order."""
    return df.orderBy(*by)


def head(df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows in the given order (a top-k: each partition keeps its
    own top ``n`` before a single small merge). With ``rank_col``, adds the
    1-based position."""
    top = df.orderBy(*order_by).limit(n)
    if rank_col is None:
        return top
    # The window runs over at most n rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def _tie_breaks(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """Remaining orderable columns, so that rows equal on the requested order
    are still ranked the same way when a partition is recomputed."""
    nested = (T.ArrayType, T.MapType, T.StructType, T.VariantType)
    return [F.col(f.name).asc_nulls_first() for f in df.schema.fields if f.name not in skip and not isinstance(f.dataType, nested)]


def _hash_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows each key has, by the hash of the key."""
    return df.groupBy(F.xxhash64(*keys).alias("_h")).agg(F.count(F.lit(1)).alias("_n"))


def split_frequent(df: DataFrame, keys: Sequence[str], counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of keys with more than ``FREQUENT`` rows, and all other rows,
    dealt out by key. Only the former must be combined before a shuffle. To
    combine all would hold a whole input split, decoded, in each task. Keys are
    counted by their hash, in ``counted`` if given: a collision only moves rows
    to the other part."""
    hashed = F.xxhash64(*keys)
    counts = _hash_counts(df if counted is None else counted, keys)
    # At most one key in FREQUENT rows, so broadcasting them is bounded.
    frequent = F.broadcast(counts.where(F.col("_n") > FREQUENT).select("_h"))
    among = hashed == F.col("_h")
    return df.join(frequent, among, "left_semi"), df.join(frequent, among, "left_anti").repartition(*keys)


def split_noted(df: DataFrame, keys: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``hashes`` (``_h``, made by ``xxhash64``),
    and those whose key surely is not. Each hash sets one bit in a note of bounded
    size that every task gets, so neither part is shuffled. Keys that share a
    bit stay in the first part: a full note leaves more rows there and loses none."""
    word = lambda h: h.bitwiseAND(F.lit(NOTE_WORDS - 1))
    bit = lambda h: F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(63)).cast("int")
    bits = hashes.select(word(F.col("_h")).alias("_word"), bit(F.col("_h")).alias("_bit"))
    note = F.broadcast(bits.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    hashed = F.xxhash64(*keys)
    noted = (word(hashed) == F.col("_word")) & (F.getbit("_bits", bit(hashed)) == 1)
    return df.join(note, noted, "left_semi"), df.join(note, noted, "left_anti")


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may share their key with another row, and those that surely
    do not, which need no shuffle to be compared."""
    return split_noted(df, keys, _hash_counts(df, keys).where(F.col("_n") > 1))


def _keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    first = lambda rows: rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    repeated, lone = split_repeated(df, keys)
    frequent, rest = split_frequent(repeated, keys, counted=df)
    return first(frequent).unionByName(first(rest)).unionByName(lone)


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], only_copies_tie: bool = False) -> DataFrame:
    """Keep, for each key, the row that comes first in ``order`` (ascending).

    Written as ``row_number() = 1``. For frequent keys Spark plans it as a
    partial ``WindowGroupLimit`` before the shuffle: each map task keeps only
    its first row per key, so a key holding a large share of all rows crosses
    the network as one row per task. Other repeated keys are sorted after the
    shuffle only (:func:`split_frequent`), and rows that are the only ones of
    their key are not shuffled at all (:func:`split_repeated`). Ties on ``order`` fall back to the
    other columns, so the result is deterministic; identical copies count
    as one. Where ``order`` leaves nothing but copies tied, say so with
    ``only_copies_tie``: columns that nobody reads later are then not
    shuffled."""
    keys, order = list(keys), list(order)
    ties = [] if only_copies_tie else _tie_breaks(df, keys + order)
    return _keep_one(df, keys, [F.col(c).asc_nulls_first() for c in order] + ties)


def dedup_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that comes last in ``order``; see
    :func:`dedup_first`."""
    keys, order = list(keys), list(order)
    return _keep_one(df, keys, [F.col(c).desc_nulls_last() for c in order] + _tie_breaks(df, keys + order))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None, count_col: str | None = None) -> DataFrame:
    """Distinct tuples of ``cols`` (all columns by default); NULL equals NULL.
    With ``count_col``, also how many rows carry each tuple."""
    cols = list(cols or df.columns)
    if count_col is None:
        return df.select(*cols).distinct()
    counted = lambda rows: rows.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    frequent, rest = split_frequent(df.select(*cols), cols)
    return counted(rest).unionByName(counted(frequent))
