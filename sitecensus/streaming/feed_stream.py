"""Structured Streaming jobs over the crawl feed and the statement units.

Each job is a stateful streaming aggregation whose state lives in Spark's
state store and is checkpointed with the source offsets, so a stopped and
restarted job neither loses nor re-applies rows. No watermark is set: rows
may arrive arbitrarily late or out of order and still count, which is what
an exact final result needs.

Sinks run in update mode through ``foreachBatch``: every micro-batch is merged
by key into a published current table, which readers see whole, before or after
the merge. A batch replayed after a failure puts the same rows in place again.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitecensus.functions import columns as C
from sitecensus.operators import listing as L
from sitecensus.operators.periods import month_entries
from sitecensus.sources.snapshot import publish, read_published, try_read_published
from sitecensus.sources.tables import LISTING_SCHEMA, UNIT_SCHEMA


def stream_source_path(path: str) -> str:
    """Path for the file stream source, which lists folders.

    A table kept as a single Parquet file is given as a one-file glob
    pattern; folders and patterns pass unchanged.
    """
    if path.endswith(".parquet") and not re.search(r"[*?\[{]", path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _merge_into(table_dir: str, keys: list[str]):
    """Replace the rows of the current table that the batch has new values for, and add its new keys."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Written first, since reading the batch twice would run its aggregation twice.
        rows = changed = batch.sparkSession.read.parquet(publish(batch, os.path.join(table_dir, "changes")))
        current = try_read_published(batch.sparkSession, table_dir)
        if current is not None:
            new = changed.select(*[F.col(k).alias(f"__{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
            rows = current.join(new, same, "left_anti").unionByName(changed)
        publish(rows, table_dir)

    return merge


def start_update_sink(
    updates: DataFrame, keys: list[str], out_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Start an update-mode query that keeps the current row of every key in the table at ``out_dir``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(_merge_into(out_dir, keys))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- crawl feed: per-item current state -------------------------------------------------------


def _with_crawl_flag(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    dim = crawls.select("crawl_id").distinct().withColumn("__known", F.lit(True))
    return listing.join(dim, "crawl_id", "left").withColumn("__known", C.is_true("__known"))


def item_state_updates(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Streaming aggregate: each item's winning observation (deletes kept as tombstones)."""
    usable = _with_crawl_flag(listing, crawls).where(L.usable_condition()).drop("__known")
    usable = usable.withColumn("version", C.etag_version("etag")).withColumn("change", C.change_kind("change_type"))
    return usable.groupBy("drive_item_id").agg(F.max(L.winner_struct()).alias("w"))


def quarantine_rows(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Streaming filter: feed rows failing a check, with the first failing check as ``reason``."""
    checked = _with_crawl_flag(listing, crawls).withColumn("reason", L.first_failure()).drop("__known")
    return checked.where(F.col("reason").isNotNull()).select(
        "drive_item_id", "crawl_id", "observed_at", "change_type", "file_path", "etag", "reason"
    )


def start_listing_upsert_stream(
    listing: DataFrame, crawls: DataFrame, work_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the item-state stream and the quarantine stream under ``work_dir``."""
    state = start_update_sink(
        item_state_updates(listing, crawls),
        ["drive_item_id"],
        os.path.join(work_dir, "item_state"),
        os.path.join(work_dir, "_checkpoints", "item_state"),
        available_now,
    )
    quarantine = (
        quarantine_rows(listing, crawls)
        .writeStream.format("parquet")
        .option("path", os.path.join(work_dir, "quarantine"))
        .option("checkpointLocation", os.path.join(work_dir, "_checkpoints", "quarantine"))
    )
    if available_now:
        quarantine = quarantine.trigger(availableNow=True)
    return [state, quarantine.start()]


def read_item_state(spark: SparkSession, work_dir: str) -> DataFrame:
    """Present items of the current-state table (deleted items removed)."""
    latest = read_published(spark, os.path.join(work_dir, "item_state"))
    return L.present_items(latest.select("drive_item_id", "w.*"))


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_dir, "quarantine"))


def company_item_counts(items: DataFrame) -> DataFrame:
    """Present items and their bytes per company (null is its own group)."""
    return items.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("size_bytes")
    )


# ---- crawl feed: hourly observation counts ------------------------------------------------------


HOURLY_KEYS = ["window_start", "drive_item_id"]


def hourly_updates(listing: DataFrame) -> DataFrame:
    """Streaming aggregate per (hour, item): rows and deletes."""
    return listing.groupBy(F.window("observed_at", "1 hour").alias("w"), F.col("drive_item_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        C.count_where(C.change_kind("change_type") == "delete").alias("deletes"),
    ).select(F.col("w.start").alias("window_start"), "drive_item_id", "rows", "deletes")


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows, distinct items and deletes per hour of observation."""
    return read_published(spark, out_dir).groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("drive_item_id").alias("items"),
        F.sum("deletes").cast("long").alias("deletes"),
    )


# ---- statement units: running unit-month counts ------------------------------------------------


UNIT_MONTH_KEYS = ["period"]


def unit_month_updates(units: DataFrame) -> DataFrame:
    """Streaming aggregate: unit-months per real calendar month, any company."""
    entries = month_entries(units).where(C.is_valid_month("period"))
    return entries.groupBy("period").agg(F.count(F.lit(1)).alias("unit_count"))


def read_unit_months(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_published(spark, out_dir)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def unit_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, UNIT_SCHEMA, max_files_per_trigger)


def listing_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, LISTING_SCHEMA, max_files_per_trigger)

