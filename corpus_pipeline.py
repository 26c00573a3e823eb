"""From raw documents to a training mix: clean, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, tables_dir) and returns the documents that go
on, with the columns of ``documents``; the last returns the mix, in which a
document can occur several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecensus.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from sitecensus.llm.tables import read_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones among them, rejects."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return near_dedup.drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of benchmark items; drop documents that are mostly such passages."""
    return decontamination.remove_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out each source to its share of the mix."""
    return mixing.mix(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, each written before the next one starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
