"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / size`` times. Within the
source, documents lie in order of their size; a running sum of the expected
copies, shifted by one random offset, crosses a whole number once for each
copy to take. Neighbours have similar sizes, so what a source gives comes near
its target whatever the offset.

Only DataFrame functions run here. The running sum needs no window over a
source: rows are sorted over all partitions, numbered where they lie, and each
partition adds the number of rows that its source has in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.tables import unused
from immostar.sources.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` has one row for each source (``source``, ``source_size``).
    Adds ``target``: sources by code point, null last, weigh ``weights`` in
    turn and divide ``share`` times all sizes among them. No target exceeds
    ``most`` times its source; what is over goes to the others by weight.

    Sources reach their limit in order of limit over weight. Two running sums
    in that order give the level (target per weight) of the others after each
    one is limited. It rises as long as the limits are real, so the highest
    is the level of the mix."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    order = Window.orderBy("own_level", F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("own_level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("level", F.max("level").over(everything))
    )
    return levels.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def _offset(seed: int) -> Column:
    """One number in [0, 1) for each source, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / F.lit(float(1 << 30))


def source_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``, ``source``):
    ``doc_id``, ``source``, ``size`` (words, 0 for null), ``source_size``,
    ``target`` and ``copies``, how often the mix takes the document (0 to 2).
    Sources without words have the target 0 and give nothing."""
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # The numbering must be the same for every reader, so it is written once.
    rows = stored(
        sized.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id").withColumn("place", F.monotonically_increasing_id()), "sized-documents"
    ).withColumn("part", F.shiftright("place", 33))
    runs = rows.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("begin"), F.sum("size").alias("words"))
    runs = stored(runs, "runs")  # a few rows for each partition
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("source", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"))
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")))
    plan = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = plan.withColumnsRenamed({"source": "of", "part": "of_part"})

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    position = F.col("place") + F.col("shift")
    crossed = F.floor(_offset(seed) + (position + 1) * rate) - F.floor(_offset(seed) + position * rate)
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return joined.select("doc_id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: how many words of each it takes, and the size
    and target of its source."""
    mix = source_mix(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, as often as the mix takes them. Rows
    that share an id and a source are taken alike."""
    of, origin, copies, copy = (unused(docs, n) for n in ("taken_id", "taken_source", "copies", "copy"))
    taken = source_mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias(of), F.col("source").alias(origin)).agg(F.max("copies").alias(copies))
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(of)) & F.col("source").eqNullSafe(F.col(origin)))
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).select(*[F.col(f"`{c}`") for c in docs.columns])
