"""Proposals for extending the map of city spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.functions.text import na_to_null, normalize_text
from immostar.operators.nearest_text import nearest_texts
from immostar.plans.quality import each_line_once
from immostar.sources.listings import read_city_aliases, read_raw_stored
from immostar.sources.scratch import stored

#: A spelling with more differences than this is taken for another place.
MOST_TYPOS = 2


def proposed_aliases(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each city spelling in ``lines`` that ``aliases`` lacks: how many lines
    have it, its distance from the nearest alias, and that alias's city if the
    distance is at most ``MOST_TYPOS``."""
    spelled = lines.select(na_to_null("ville").alias("ville")).select(normalize_text("ville").alias("graphie"))
    counts = spelled.where("graphie <> ''").groupBy("graphie").agg(F.count(F.lit(1)).alias("n"))
    unknown = stored(counts.join(aliases.select(F.col("alias").alias("graphie")), "graphie", "left_anti"), "unknown-spellings")
    found = nearest_texts(unknown, "graphie", aliases, "alias", "ville")
    return found.select("graphie", "n", "distance", F.when(F.col("distance") <= MOST_TYPOS, F.col("ville")).alias("ville_proposee"))


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city spelling in the raw deliveries that the alias map lacks, the
    known city it most likely means."""
    lines = each_line_once(read_raw_stored(spark, data_dir).select("fichier", "ligne", "ville"))
    return proposed_aliases(lines, read_city_aliases(spark, data_dir))
