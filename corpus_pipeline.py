"""From raw documents to a training mix, in stages.

Each stage takes the documents that the one before kept. Its result is stored
in the folder that all executors share, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import jobs
from storelens.llm.benchmark_hits import without_benchmark
from storelens.llm.exact_copies import without_copies
from storelens.llm.near_copies import without_near_copies
from storelens.llm.source_mix import mixed
from storelens.llm.stored import stored
from storelens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the bound."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return docs.where(jobs.toxicity_column(docs, labels) < jobs.REJECT_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return without_near_copies(docs, words=3, distance=3)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents repeated and thinned so that sources reach their weights."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
