"""Schemas and readers for the listing tables.

Raw deliveries arrive as text: every listing field is a string exactly as the
advertiser's portal wrote it, plus the delivered file's name (``fichier``), the
line number in that file (``ligne``) and the file's arrival time (``recu_le``).
File order - ``(recu_le, fichier, ligne)`` - is what "first" and "last" mean
for every later job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostar.functions.numbers import parse_plain_decimal
from immostar.functions.text import na_to_null

# The thirteen listing fields, in delivery order.
LISTING_COLUMNS: tuple[str, ...] = (
    "annonce_id",
    "date_publication",
    "titre",
    "ville",
    "quartier",
    "type_bien",
    "transaction",
    "prix",
    "surface",
    "nb_chambres",
    "nb_salles_bain",
    "etage",
    "annee_construction",
)
TEXT_COLUMNS: tuple[str, ...] = LISTING_COLUMNS[:7]
NUMERIC_COLUMNS: tuple[str, ...] = LISTING_COLUMNS[7:]
FILE_COLUMNS: tuple[str, ...] = ("fichier", "ligne", "recu_le")
FILE_ORDER: tuple[str, ...] = ("recu_le", "fichier", "ligne")

RAW_STORED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS]
    + [
        T.StructField("fichier", T.StringType()),
        T.StructField("ligne", T.LongType()),
        T.StructField("recu_le", T.TimestampType()),
    ]
)

RAW_TYPED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS]
    + [
        T.StructField("fichier", T.StringType()),
        T.StructField("ligne", T.LongType()),
        T.StructField("recu_le", T.TimestampType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("annonce_id", T.StringType()),
        T.StructField("date_publication", T.DateType()),
        T.StructField("titre", T.StringType()),
        T.StructField("ville", T.StringType()),
        T.StructField("quartier", T.StringType()),
        T.StructField("type_bien", T.StringType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("prix", T.LongType()),
        T.StructField("surface", T.DoubleType()),
        T.StructField("nb_chambres", T.LongType()),
        T.StructField("nb_salles_bain", T.LongType()),
        T.StructField("etage", T.LongType()),
        T.StructField("annee_construction", T.LongType()),
    ]
)

ALIAS_SCHEMA = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("ville", T.StringType())]
)


def load_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with a schema, read with that
    schema and no inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_raw_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery lines exactly as stored (all listing fields as text)."""
    return load_table(spark, data_dir, "annonces_brutes", RAW_STORED_SCHEMA)


def type_raw_columns(stored: DataFrame) -> DataFrame:
    """Stored text -> the raw typed view: NA tokens become NULL in the text
    fields (other text kept exactly, spaces included), numeric fields become
    doubles when they are plain decimal numbers and NULL otherwise."""
    cols: list[Column] = [na_to_null(c).alias(c) for c in TEXT_COLUMNS]
    cols += [parse_plain_decimal(c).alias(c) for c in NUMERIC_COLUMNS]
    cols += [F.col(c) for c in FILE_COLUMNS]
    return stored.select(*cols)


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line, repeats kept, with the fixed raw schema."""
    return type_raw_columns(read_raw_stored(spark, data_dir))


def lines_beyond(lines: DataFrame, handled: DataFrame) -> DataFrame:
    """The lines that ``handled`` does not cover. It names files (``fichier``) with
    the last line taken from each (``derniere_ligne``; null for all lines), so a
    file delivered again gives only what it has grown by."""
    done = handled.groupBy(F.col("fichier").alias("_f")).agg(F.max(F.coalesce("derniere_ligne", F.lit((1 << 63) - 1))).alias("_l"))
    joined = lines.join(done, F.col("fichier").eqNullSafe(F.col("_f")), "left")
    return joined.where(F.col("_l").isNull() | (F.col("ligne") > F.col("_l"))).drop("_f", "_l")


def read_delivered_csv(spark: SparkSession, paths: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read delivered CSV files (UTF-8, header, doubled quotes) into the stored
    raw shape. Every field is read as text with an explicit schema;
    ``fichier`` is the file's full address, so files of one name in different
    folders stay apart, ``ligne`` the data line number within the file and
    ``recu_le`` the file's modification time. With ``multi_line`` quoted fields
    may hold line breaks; each file is then read by one task."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(paths)
        .select(
            "*",
            F.col("_metadata.file_path").alias("fichier"),
            F.col("_metadata.file_modification_time").alias("recu_le"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    # Line numbers: a window per file, which is bounded by one file's size.
    by_file = Window.partitionBy("fichier").orderBy("_block", "_pos")
    return raw.withColumn("ligne", F.row_number().over(by_file).cast("long")).select(
        *LISTING_COLUMNS, *FILE_COLUMNS
    )


def read_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings as handed over by the cleaning stage."""
    return load_table(spark, data_dir, "annonces_propres", CLEAN_SCHEMA)


def read_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed lower-case city spelling -> canonical city map."""
    return load_table(spark, data_dir, "alias_villes", ALIAS_SCHEMA)
