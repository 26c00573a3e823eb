"""Shared steps of the corpus operators: reading tables, ids and written intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.session import shared_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def whole_text(text: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Used where a result feeds several later steps: the files survive lost
    executors, and nothing before them runs twice.
    """
    path = shared_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest(text: str = "text") -> Column:
    """The SHA-256 of the whole text, in 32 bytes."""
    return F.unhex(F.sha2(whole_text(text), 256))


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns with a number for each ``row`` and the ``digest`` of its text, written.

    Ids can be missing or repeated; the numbers, once written, tell every row
    from all others.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), text_digest().alias("digest"), *columns)
    return written(rows, "numbered")


def kept_rows(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """The document columns of the numbered rows that ``decisions`` (row, kept) keep."""
    return rows.join(decisions.where("kept").select("row"), "row", "left_semi").select(*DOCUMENT_COLUMNS)
