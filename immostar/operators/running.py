"""Running values along ordered groups, without one task for a whole group.

The rows are sorted by group and order over all partitions and written once.
Each partition is a stretch of that order. Windows run within a group's part
of one stretch; a group that goes on over several stretches brings along what
its earlier (or later) stretches amount to. At most one group goes on from a
stretch to the next, so that table has no more than two rows for each stretch, whatever the size of
the groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostar.sources.scratch import stored

STRETCH = "_stretch"


class OrderedGroups:
    """``rows`` are those of ``df`` with the column ``_stretch``. ``by`` may be
    empty: all rows are then one group. ``order`` must tell rows of a group
    apart, or give equal rows equal values. Nulls come first, and null keys form a group."""

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str], label: str = "ordered-groups", partitions: int | None = None):
        self.by, self.order = list(by), list(order)
        ranges = [*([partitions] if partitions else []), *self.by, *self.order]
        self.rows = stored(df.repartitionByRange(*ranges).withColumn(STRETCH, F.spark_partition_id()), label)

    def _same(self, one: DataFrame, names: Sequence[str], two: DataFrame) -> Column:
        return reduce(Column.__and__, [one[n].eqNullSafe(two[f"_of_{n}"]) for n in names], F.lit(True))

    def _long_groups(self) -> DataFrame:
        """The groups that lie in more than one stretch."""
        group = F.struct(*[F.col(c).alias(f"_of_{c}") for c in self.by], F.lit(0).alias("_of"))
        ends = self.rows.groupBy(STRETCH).agg(F.array(F.min(group), F.max(group)).alias("_ends"))
        found = ends.select(STRETCH, F.explode("_ends").alias("_group")).groupBy("_group").agg(F.min(STRETCH).alias("_a"), F.max(STRETCH).alias("_b"))
        return found.where("_a < _b").select("_group.*").drop("_of")

    def running(self, rows: DataFrame | None = None, **values: tuple[str, Column]) -> DataFrame:
        """Add a column for each of ``values``, given as (kind, column):

        * ``sum``, ``xor``: over the group's rows up to this one
        * ``last``: the last value that is not null up to this row
        * ``before``: the same, up to the row before
        * ``next``: the first value that is not null from this row on
        * ``total``: the sum over the whole group

        ``rows`` can be an earlier result, so that values build on each other."""
        rows = self.rows if rows is None else rows
        place = F.struct(*[F.col(c) for c in self.order]) if self.order else F.lit(0)
        part = Window.partitionBy(*self.by, STRETCH)
        upto = part.orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        earlier = part.orderBy(*self.order).rowsBetween(Window.unboundedPreceding, -1)
        onwards = part.orderBy(*[F.desc(c) for c in self.order]).rowsBetween(Window.unboundedPreceding, 0)
        parts = Window.partitionBy(*[f"_of_{c}" for c in self.by])
        past = parts.orderBy("_of_stretch").rowsBetween(Window.unboundedPreceding, -1)
        future = parts.orderBy(F.desc("_of_stretch")).rowsBetween(Window.unboundedPreceding, -1)
        filled = lambda c: F.when(c.isNotNull(), place)
        plus = lambda own, carried: F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0))
        either = lambda own, carried: F.coalesce(own, carried)
        # Within a stretch; over a part; over the parts before; both together.
        kinds = {
            "sum": (lambda c: F.sum(c).over(upto), F.sum, lambda c: F.sum(c).over(past), plus),
            "xor": (lambda c: F.bit_xor(c).over(upto), F.bit_xor, lambda c: F.bit_xor(c).over(past), lambda own, carried: own.bitwiseXOR(F.coalesce(carried, F.lit(0)))),
            "last": (lambda c: F.last(c, True).over(upto), lambda c: F.max_by(c, filled(c)), lambda c: F.last(c, True).over(past), either),
            "before": (lambda c: F.last(c, True).over(earlier), lambda c: F.max_by(c, filled(c)), lambda c: F.last(c, True).over(past), either),
            "next": (lambda c: F.last(c, True).over(onwards), lambda c: F.min_by(c, filled(c)), lambda c: F.last(c, True).over(future), either),
            "total": (lambda c: F.sum(c).over(part), F.sum, lambda c: F.sum(c).over(parts), lambda own, carried: F.coalesce(carried, own)),
        }
        long = self._long_groups()
        carried = rows.join(F.broadcast(long), self._same(rows, self.by, long)) if self.by else rows
        names = [F.col(c).alias(f"_of_{c}") for c in self.by]
        carried = carried.select(*[c for c in rows.columns]).groupBy(*names, F.col(STRETCH).alias("_of_stretch"))
        carried = carried.agg(*[kinds[kind][1](c).alias(f"_from_{n}") for n, (kind, c) in values.items()])
        carried = carried.select(*[f"_of_{c}" for c in self.by], "_of_stretch", *[kinds[kind][2](F.col(f"_from_{n}")).alias(f"_from_{n}") for n, (kind, _) in values.items()])
        own = rows.withColumns({n: kinds[kind][0](c) for n, (kind, c) in values.items()})
        joined = own.join(F.broadcast(carried), self._same(own, self.by, carried) & (own[STRETCH] == carried["_of_stretch"]), "left")
        out = [kinds[values[c][0]][3](own[c], F.col(f"_from_{c}")).alias(c) if c in values else own[c] for c in own.columns]
        return joined.select(*out)
