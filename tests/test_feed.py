"""Crawl-feed semantics on made-up observations: versions, tombstones, late and stale rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitecensus.operators import listing as L
from sitecensus.sources.tables import LISTING_SCHEMA

CRAWLS = "crawl_id long, site_id string, started_at timestamp, finished_at timestamp, status string, " \
         "resumed_from long, exported_at timestamp"


def t(h):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)


def obs(item, crawl, hour, change, path, version, size=10, modified="2026-03-01T00:00:00Z"):
    name = None if path is None else path.rsplit("/", 1)[-1]
    return (item, crawl, t(hour), change, path, name, "Co", "F", "live", size, "https://docs.example.net/x",
            modified, f'"{{abc}},{version}"')


@pytest.fixture(scope="module")
def crawls(spark):
    return spark.createDataFrame(
        [(1, "s", t(0), t(5), "complete", None, None), (2, "s", t(10), None, "stopped", None, None),
         (3, "s", t(20), t(30), "complete", 2, t(31))],
        CRAWLS,
    )


def test_higher_version_wins_over_later_arrival(spark, crawls):
    rows = [
        obs("i1", 1, 1, "upsert", "a/x.pdf", 2),
        obs("i1", 3, 21, "upsert", "a/old.pdf", 1),  # an older version seen again later
        obs("i2", 1, 1, "upsert", "a/y.pdf", 1),
        obs("i2", 3, 22, "delete", None, 2, size=None),
        obs("i3", 1, 2, " UPSERT ", "a/z.pdf", 1),
        obs("i4", 99, 2, "upsert", "a/w.pdf", 5),  # unknown crawl
        obs("i5", 1, 2, "moved", "a/v.pdf", 5),
    ]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    state = {r.drive_item_id: r.file_path for r in L.current_listing_state(listing, crawls).collect()}
    assert state == {"i1": "a/x.pdf", "i3": "a/z.pdf"}


def test_late_and_stale(spark, crawls):
    rows = [
        obs("i1", 1, 1, "upsert", "a/x.pdf", 2),
        obs("i1", 1, 6, "upsert", "a/x.pdf", 1),  # after crawl 1 finished, and older than version 2
        obs("i2", 2, 11, "upsert", "a/y.pdf", 1),  # stopped crawl: never late
    ]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    got = [(r.drive_item_id, r.lateness) for r in L.late_observations(listing, crawls).collect()]
    assert got == [("i1", "late_and_stale")]


def test_quarantine_reasons_in_order(spark, crawls):
    rows = [
        obs(None, 1, 1, "upsert", "a", 1),
        obs("i", 99, 1, "upsert", "a", 1),
        obs("i", 1, 1, None, "a", 1),
        obs("i", 1, 1, "upsert", None, 1),
        obs("i", 1, 1, "upsert", "a", 1, size=-1),
        obs("i", 1, 1, "upsert", "a", 1, modified="not available"),
        obs("i", 1, 1, "delete", None, 1, size=None),
    ]
    rows[-1] = rows[-1][:-1] + ('"{abc}"',)
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    reasons = [r.reason for r in L.check_listing_rows(listing, crawls).orderBy(F.monotonically_increasing_id())
               .collect()]
    assert sorted(reasons) == sorted(
        ["null_item", "unknown_crawl", "bad_change_type", "missing_path", "bad_size", "bad_timestamp", "bad_etag"]
    )


def test_version_history_intervals(spark, crawls):
    rows = [
        obs("i1", 1, 1, "upsert", "a/x.pdf", 1),
        obs("i1", 1, 3, "upsert", "a/x2.pdf", 1),
        obs("i1", 3, 21, "upsert", "a/x3.pdf", 2),
        obs("i1", 3, 25, "delete", None, 3, size=None),
    ]
    listing = spark.createDataFrame(rows, LISTING_SCHEMA)
    h = {r.version: r for r in L.item_version_history(listing, crawls).collect()}
    assert h[1].file_path == "a/x2.pdf" and h[1].valid_to == t(21)
    assert h[2].valid_to == t(25) and h[3].change_type == "delete" and h[3].valid_to is None
    assert not any(r.is_current for r in h.values())
