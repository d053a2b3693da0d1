"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last returns an index of the token files.
Between stages the documents are written as Parquet, so a stage can be
repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immostar.llm.benchmark_leaks import without_leaks
from immostar.llm.mixing import mixed_rows
from immostar.llm.near_duplicates import first_of_each_group
from immostar.llm.token_files import files_and_index
from immostar.llm.toxicity import document_lexicon, without_toxic
from immostar.sources.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the learned lexicon finds toxic."""
    return without_toxic(docs, document_lexicon(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks."""
    return mixed_rows(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token files and list what they hold."""
    return files_and_index(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
