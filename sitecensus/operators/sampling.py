"""Approximate summaries and review samples for very large inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.operators.scope import excel_pdf_flag


def approx_companies_by_folder(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct assigned companies per top folder (0 when none)."""
    company = F.when(C.not_unassigned("company_id"), F.col("company_id"))
    return (
        files.where(F.col("top_folder").isNotNull())
        .groupBy("top_folder")
        .agg(F.approx_count_distinct(company, rsd).alias("companies_estimate"))
    )


def approx_size_quantiles_by_kind(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate 50th, 90th and 99th percentile size per kind.

    ``percentile_approx`` keeps a bounded sketch per kind that is merged
    across tasks; its rank error is at most n / ``accuracy``.
    """
    kept = files.where(excel_pdf_flag(files) & F.col("content_kind").isNotNull() & F.col("size").isNotNull())
    agg = kept.groupBy("content_kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "content_kind",
        "n",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def review_sample_by_kind(files: DataFrame, per_kind: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``per_kind`` distinct paths per kind among Excel/PDF rows, drawn uniformly without replacement.

    Each distinct (kind, path) gets a seeded hash as its random key; the
    smallest keys per kind are kept. The row-number filter is planned with a
    per-group limit before the shuffle, so no task holds a whole kind.
    """
    strata = (
        files.where(excel_pdf_flag(files) & F.col("content_kind").isNotNull() & F.col("file_path").isNotNull())
        .select("content_kind", "file_path")
        .distinct()
    )
    key = F.xxhash64(F.lit(seed), F.col("content_kind"), F.col("file_path"))
    w = Window.partitionBy("content_kind").orderBy(key, F.col("file_path"))
    return strata.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= per_kind).select(
        "content_kind", "file_path"
    )
