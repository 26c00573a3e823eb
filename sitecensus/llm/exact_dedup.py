"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest. A new
batch is reduced to one winner per digest, matched to the index by a
sort-merge anti-join that moves only the batch, and the winners the index did
not know are appended. Only digests and ids are shuffled, never texts, and
groups of equal texts are counted before the shuffle, so a text that makes up
a third of the batch costs one row per task.

Everything is a DataFrame expression; nothing runs in Python workers.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.tables import DOCUMENT_COLUMNS, kept_rows, numbered, read_table
from sitecensus.session import shared_dir

BUCKETS = 64


class DigestIndex:
    """Digests of every text accepted so far, and the id of the document that stands for each.

    ``path`` is the folder of the index. An index that is already there is
    opened with the buckets it was made with, also by a session whose catalog
    doesn't know it; otherwise an empty one with ``buckets`` is made. The
    session's catalog lists it as ``table``, a name made from the path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        layout = f"{path}/layout"
        try:
            self.buckets = spark.read.schema("buckets int").parquet(layout).first()[0]
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
        location = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        """(digest, keep_id) of the index; empty before the first batch."""
        return self.spark.table(self.table)

    def append(self, new: DataFrame) -> None:
        """Add (digest, keep_id) rows, one sorted file per bucket.

        Rows are shuffled by their bucket, so a bucket lies in one task and
        gets one file whatever the number of partitions. With more partitions
        than buckets, few tasks hold two.
        """
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        new.select("digest", "keep_id").repartition(4 * self.buckets, bucket).write.insertInto(self.table)


def decide(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """(row, doc_id, keep_id, group_size, kept, text_sha256) of numbered rows; see :func:`deduplicate`."""
    best = F.max(F.struct(F.col("doc_id").isNotNull(), "doc_id", "row"))
    groups = rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    own = groups.select("digest", "group_size", F.col("best.doc_id").alias("own_id"), F.col("best.row").alias("own_row"))
    new = own.withColumnRenamed("own_id", "keep_id").hint("merge").join(index.rows().select("digest"), "digest", "left_anti")
    index.append(new)
    decided = own.join(index.rows().hint("merge"), "digest")
    return rows.select("row", "doc_id", "digest").join(decided, "digest").select(
        "row",
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("row") == F.col("own_row")) & F.col("own_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document whether it stays, and add the new texts to the index.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per input
    row. Texts are equal when they are identical; null counts as the empty
    text. Of equal texts in the batch the row with the largest id stays, unless
    the index already holds the text: then the indexed document stays and
    ``keep_id`` names it. ``group_size`` counts the batch's rows with that
    text. Of rows that repeat id and text one stays. A row without id stays
    only if no row with that text has one; ``keep_id`` is null then. Running
    the same batch again gives the same answer and adds nothing. An empty batch
    gives an empty result.
    """
    return decide(numbered(docs, "doc_id"), index).drop("row")


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that :func:`deduplicate` keeps, as a document table."""
    rows = numbered(docs, *DOCUMENT_COLUMNS)
    return kept_rows(rows, decide(rows, index))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own, with its files in the shared work folder."""
    return DigestIndex(spark, shared_dir(spark, "llm", "digest_index"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, starting from an empty index."""
    return deduplicate(read_table(spark, tables_dir, "documents"), new_index(spark))
