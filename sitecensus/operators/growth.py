"""How many files, and how much data, a site held over time.

The feed is turned into changes (a file more or less, bytes more or less) at
the moment each one took effect. Changes are summed between the ends of crawls
before they are added up over time, so the running sum sees a few rows per crawl
and day, however many files the site has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecensus.operators.listing import usable_rows


def crawl_ends(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """(crawl_id, site_id, ended_at): when each crawl finished, or else its last observation."""
    last = listing.groupBy("crawl_id").agg(F.max("observed_at").alias("last"))
    return crawls.join(last, "crawl_id", "left").select("crawl_id", "site_id", F.coalesce("finished_at", "last").alias("ended_at"))


def size_changes(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """(site_id, at, files, size_bytes): what each observation that changed an item's state added or took away.

    The highest version seen so far is an item's state. Among differing rows of
    one version and moment, a present file wins, then the larger one.
    """
    sites = crawls.select("crawl_id", "site_id").dropDuplicates(["crawl_id"])
    present = ((F.col("change") == "upsert") & F.col("file_path").isNotNull()).cast("long")
    size = F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long")
    seen = (
        usable_rows(listing, crawls)
        .join(sites, "crawl_id")
        .groupBy("site_id", "drive_item_id", "observed_at")
        .agg(F.max(F.struct("version", present.alias("files"), (present * size).alias("size_bytes"))).alias("s"))
    )
    history = Window.partitionBy("site_id", "drive_item_id").orderBy("observed_at")
    state = F.max(F.struct("s.version", "observed_at", "s.files", "s.size_bytes")).over(history)
    states = seen.select("site_id", "drive_item_id", "observed_at", state.alias("now"))
    before = F.lag("now").over(history)
    moved = [(F.col("now")[c] - F.coalesce(before[c], F.lit(0))).alias(c) for c in ("files", "size_bytes")]
    changes = states.select("site_id", F.col("observed_at").alias("at"), *moved)
    return changes.where((F.col("files") != 0) | (F.col("size_bytes") != 0))


def site_size_over_time(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """(crawl_id, ended_at, files, size_bytes): what the crawl's site held when the crawl ended.

    An observation counts from its own time on, whichever crawl delivered it.
    All but the id are null for a crawl that never finished nor observed anything.
    """
    ends = crawl_ends(listing, crawls)
    day_of_end = F.to_date("ended_at").alias("day")
    known = ends.where(F.col("ended_at").isNotNull()).select("site_id", day_of_end, "ended_at").distinct()
    by_day = known.groupBy("site_id", "day").agg(F.sort_array(F.collect_list("ended_at")).alias("ends"))
    # The first end of the day at or after the change; null if only a later day has one.
    next_end = F.get(F.filter("ends", lambda e: e >= F.col("at")), F.lit(0))
    steps = (
        size_changes(listing, crawls)
        .withColumn("day", F.to_date("at"))
        .join(by_day, ["site_id", "day"], "left")
        .groupBy("site_id", "day", next_end.alias("ended_at"))
        .agg(F.sum("files").alias("files"), F.sum("size_bytes").alias("size_bytes"))
    )
    none = F.lit(0).cast("long")
    points = known.withColumn("files", none).withColumn("size_bytes", none).withColumn("is_end", F.lit(True))
    points = points.unionByName(steps.withColumn("is_end", F.lit(False)))
    so_far = Window.partitionBy("site_id").orderBy("day", F.col("ended_at").asc_nulls_last())
    totals = points.select("site_id", "ended_at", "is_end", *[F.sum(c).over(so_far).alias(c) for c in ("files", "size_bytes")])
    return ends.join(totals.where("is_end"), ["site_id", "ended_at"], "left").select("crawl_id", "ended_at", "files", "size_bytes")
