"""The nearest of many known texts by edit distance, without comparing each
text with all of them.

A few of the known texts serve as pivots, and each known text belongs to its
nearest pivot. Edit distance obeys the triangle inequality: a group whose pivot
is ``d`` away and whose farthest member is ``r`` from the pivot holds nothing nearer
than ``d - r``. Only groups that can match the nearest pivot are searched, and
in them only texts of a fitting length. The result is exact.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_PIVOTS = 32


def nearest_texts(texts: DataFrame, text: str, known: DataFrame, name: str, value: str) -> DataFrame:
    """Add to ``texts`` (one row for each ``text``) the ``distance`` to the nearest
    ``name`` in ``known``, counted in characters inserted, deleted or replaced,
    and its ``value``: of equally near names the smallest. Both are null for a null text and where nothing is known."""
    names = known.where(F.col(name).isNotNull()).select(F.col(name).alias("_name"), F.col(value).alias("_value"))
    pivots = names.select("_name").distinct().orderBy(F.xxhash64("_name"), "_name")
    pivots = [r[0] for r in pivots.limit(min(MOST_PIVOTS, ceil(sqrt(names.count())))).collect()]
    if not pivots:
        return texts.select("*", F.lit(None).cast("int").alias("distance"), F.lit(None).cast(known.schema[value].dataType).alias(value))
    away = lambda c: F.transform(F.array(*map(F.lit, pivots)), lambda p, i: F.named_struct(F.lit("d"), F.levenshtein(c, p), F.lit("i"), i))
    grouped = names.withColumn("_pivot", F.array_min(away(F.col("_name"))))
    members = grouped.select("_name", "_value", F.col("_pivot.i").alias("_group"), F.col("_pivot.d").alias("_d"))
    radii = {r[0]: r[1] for r in members.groupBy("_group").agg(F.max("_d")).collect()}
    reach = F.array(*[F.lit(radii.get(i)) for i in range(len(pivots))])

    asked = texts.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    asked = asked.withColumn("_away", away(F.col("_text"))).withColumn("_most", F.array_min("_away")["d"])
    groups = F.filter("_away", lambda x: x["d"] - F.get(reach, x["i"]) <= F.col("_most"))
    pairs = asked.select("_text", "_most", F.explode(groups).alias("_near")).withColumn("_group", F.col("_near.i")).join(members, "_group")
    pairs = pairs.where(F.abs(F.length("_text") - F.length("_name")) <= F.col("_most"))
    best = pairs.groupBy("_text").agg(F.min(F.struct(F.levenshtein("_text", "_name").alias("d"), F.col("_value").alias("v"))).alias("_best"))
    found = texts.join(best, F.col(text) == F.col("_text"), "left")
    return found.select(*[texts[c] for c in texts.columns], F.col("_best.d").alias("distance"), F.col("_best.v").alias(value))
