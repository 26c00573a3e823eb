"""Streams over the crawl feed give the batch answer whatever the batching, and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from sitecensus.operators import listing as L
from sitecensus.streaming import feed_stream as S


def same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    listing = spark.read.parquet(os.path.join(small_dir, "listing_changes.parquet"))
    crawls = spark.read.parquet(os.path.join(small_dir, "crawl_runs.parquet"))
    return listing, crawls


def write_chunks(listing, folder, chunks, of):
    """Append the rows of the given hash buckets as new files of a stream source folder."""
    bucket = F.pmod(F.xxhash64(*listing.columns), F.lit(of))
    for c in chunks:
        listing.where(bucket == c).coalesce(1).write.mode("append").parquet(folder)


def test_upsert_stream_restarts_without_loss_or_double_apply(spark, feed, tmp_path):
    listing, crawls = feed
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_chunks(listing, src, [3, 1], 4)
    stream = S.listing_source(spark, src, max_files_per_trigger=1)
    S.await_all(S.start_listing_upsert_stream(stream, crawls, work))
    write_chunks(listing, src, [0, 2], 4)
    stream = S.listing_source(spark, src, max_files_per_trigger=1)
    S.await_all(S.start_listing_upsert_stream(stream, crawls, work))
    same(S.read_item_state(spark, work), L.current_listing_state(listing, crawls))
    stream = S.listing_source(spark, src)
    S.await_all(S.start_listing_upsert_stream(stream, crawls, work))
    same(S.read_item_state(spark, work), L.current_listing_state(listing, crawls))
    assert S.read_quarantine(spark, work).count() == L.quarantined_listing_rows(listing, crawls).count()


def test_company_counts_follow_moves_and_deletes(spark, feed, tmp_path):
    listing, crawls = feed
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_chunks(listing, src, [0, 1, 2], 3)
    S.await_all(S.start_listing_upsert_stream(S.listing_source(spark, src, 1), crawls, work))
    got = S.company_item_counts(S.read_item_state(spark, work))
    same(got, S.company_item_counts(L.current_listing_state(listing, crawls)))


def test_hourly_counts_match_batch(spark, feed, tmp_path):
    listing, _ = feed
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_chunks(listing, src, [2, 0, 1], 3)
    q = S.start_update_sink(S.hourly_updates(S.listing_source(spark, src, 1)), S.HOURLY_KEYS, out, str(tmp_path / "ck"))
    q.awaitTermination()
    want = listing.groupBy(F.window("observed_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("drive_item_id").alias("items"),
        F.count(F.when(F.lower(F.trim("change_type")) == "delete", 1)).alias("deletes"),
    )
    same(S.read_hourly(spark, out), want)


def test_unit_months_stream_matches_batch(spark, small_dir, tmp_path):
    from sitecensus.operators.periods import month_entries
    from sitecensus.functions import columns as C

    units = spark.read.parquet(os.path.join(small_dir, "statement_units.parquet"))
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_chunks(units, src, [1, 0], 2)
    q = S.start_update_sink(S.unit_month_updates(S.unit_source(spark, src, 1)), S.UNIT_MONTH_KEYS, out, str(tmp_path / "ck"))
    q.awaitTermination()
    want = month_entries(units).where(C.is_valid_month("period")).groupBy("period").agg(
        F.count(F.lit(1)).alias("unit_count")
    )
    same(S.read_unit_months(spark, out), want)
