"""Streaming jobs: run each stream over the whole table until it is caught up, then read the result.

Each job keeps its state, checkpoints and output under a folder of the
session's shared checkpoint folder; calling it again with the same
``work_dir`` resumes from the checkpoints instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitecensus.session import shared_dir
from sitecensus.sources.tables import read_table, table_path
from sitecensus.streaming import feed_stream as S


def listing_upsert_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the crawl feed into the item current-state table and the quarantine; return present items."""
    work_dir = work_dir or shared_dir(spark, "listing_stream")
    listing = S.listing_source(spark, table_path(tables_dir, "listing_changes"), max_files_per_trigger)
    crawls = read_table(spark, tables_dir, "crawl_runs")
    S.await_all(S.start_listing_upsert_stream(listing, crawls, work_dir))
    return S.read_item_state(spark, work_dir)


def streaming_company_item_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Present items and their bytes per company, from the streamed item state."""
    return S.company_item_counts(listing_upsert_stream(spark, tables_dir, work_dir))


def streaming_hourly_observations(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or shared_dir(spark, "hourly_stream")
    listing = S.listing_source(spark, table_path(tables_dir, "listing_changes"))
    out_dir = os.path.join(work_dir, "hourly")
    query = S.start_update_sink(S.hourly_updates(listing), S.HOURLY_KEYS, out_dir, os.path.join(work_dir, "_checkpoints", "hourly"))
    query.awaitTermination()
    return S.read_hourly(spark, out_dir)


def streaming_units_by_period(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or shared_dir(spark, "unit_month_stream")
    units = S.unit_source(spark, table_path(tables_dir, "statement_units"))
    out_dir = os.path.join(work_dir, "unit_months")
    query = S.start_update_sink(S.unit_month_updates(units), S.UNIT_MONTH_KEYS, out_dir, os.path.join(work_dir, "_checkpoints", "months"))
    query.awaitTermination()
    return S.read_unit_months(spark, out_dir)
