"""The crawl change feed: validation, present state, version history and crawl audits.

Each crawl of the site delivers one row per observed item (``upsert`` or
``delete``). Rows may repeat, arrive late, be redelivered by a resumed crawl,
or carry an older version seen again; the version number inside the etag,
not arrival order, decides which observation wins.

``crawl_runs`` is a small dimension table (one row per crawl). It is joined
without a hint: Spark broadcasts it when its measured size is under the
broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecensus.functions import columns as C

STATE_COLUMNS = [
    "drive_item_id",
    "file_path",
    "file_name",
    "company_id",
    "fund",
    "site_copy",
    "size",
    "webUrl",
    "lastModifiedDateTime",
    "version",
    "observed_at",
]

CHANGE_TYPES = ("upsert", "delete")


def _known_crawl(listing: DataFrame, crawls: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Listing rows with ``__known`` (crawl exists) and any ``extra`` crawl columns."""
    cols = ["crawl_id", *(extra or [])]
    dim = crawls.select(*cols).withColumn("__known", F.lit(True)).dropDuplicates(["crawl_id"])
    return listing.join(dim, "crawl_id", "left").withColumn("__known", C.is_true("__known"))


def usable_condition() -> Column:
    """Item set, crawl known, and change type upsert or delete (after trim and lower-case)."""
    return F.col("drive_item_id").isNotNull() & F.col("__known") & C.change_kind("change_type").isin(*CHANGE_TYPES)


def usable_rows(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Rows that may change an item's state, with ``version`` and the normalised ``change``."""
    rows = _known_crawl(listing, crawls).where(usable_condition())
    return rows.drop("__known").withColumn("version", C.etag_version("etag")).withColumn(
        "change", C.change_kind("change_type")
    )


def winner_struct() -> Column:
    """Struct ordered by version, then observation time, then the row's values (a total order)."""
    rest = [c for c in STATE_COLUMNS if c not in ("drive_item_id", "version", "observed_at")]
    return F.struct(F.col("version"), F.col("observed_at"), F.col("change"), *[F.col(c) for c in rest])


def latest_versions(usable: DataFrame) -> DataFrame:
    """The winning observation of every item, deletes included (tombstones)."""
    best = usable.groupBy("drive_item_id").agg(F.max(winner_struct()).alias("w"))
    return best.select("drive_item_id", "w.*")


def present_items(winners: DataFrame) -> DataFrame:
    """Items whose winning observation is an upsert with a path."""
    return winners.where((F.col("change") == "upsert") & F.col("file_path").isNotNull()).select(*STATE_COLUMNS)


def current_listing_state(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per item present on the site, with the values of its winning observation."""
    return present_items(latest_versions(usable_rows(listing, crawls)))


def quarantine_checks() -> list[tuple[str, Column]]:
    """Feed-row checks in the order they are applied; a row's reason is the first that fails."""
    return [
        ("null_item", F.col("drive_item_id").isNull()),
        ("unknown_crawl", ~F.col("__known")),
        ("bad_change_type", F.coalesce(~C.change_kind("change_type").isin(*CHANGE_TYPES), F.lit(True))),
        ("missing_path", (C.change_kind("change_type") == "upsert") & F.col("file_path").isNull()),
        (
            "bad_size",
            (C.change_kind("change_type") == "upsert") & F.coalesce(F.col("size") < 0, F.lit(True)),
        ),
        ("bad_timestamp", C.iso_timestamp("lastModifiedDateTime").isNull()),
        ("bad_etag", C.etag_version("etag").isNull()),
    ]


def first_failure(checks: list[tuple[str, Column]] | None = None) -> Column:
    """The name of the first failing check, null when all pass."""
    expr = None
    for name, failed in checks or quarantine_checks():
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def check_listing_rows(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Every listing row with ``reason``, the first failed check (null for a good row)."""
    return _known_crawl(listing, crawls).withColumn("reason", first_failure()).drop("__known")


def quarantined_listing_rows(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    checked = check_listing_rows(listing, crawls)
    return checked.where(F.col("reason").isNotNull()).select(
        "drive_item_id", "crawl_id", "observed_at", "change_type", "file_path", "etag", "reason"
    )


def item_version_history(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Validity intervals of every version of every item.

    Rows are first reduced to one per (item, version); the window that finds
    the next version then sees one row per version of an item.
    """
    usable = usable_rows(listing, crawls)
    per_version = usable.groupBy("drive_item_id", "version").agg(
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.max((F.col("change") == "delete").cast("int")).alias("__deleted"),
        F.max(F.when(F.col("file_path").isNotNull(), F.struct("observed_at", "file_path"))).alias("__path"),
    )
    w = Window.partitionBy("drive_item_id").orderBy(F.col("version").asc_nulls_first())
    top = F.max("version").over(Window.partitionBy("drive_item_id"))
    return per_version.select(
        "drive_item_id",
        "version",
        F.when(F.col("__deleted") == 1, F.lit("delete")).otherwise(F.lit("upsert")).alias("change_type"),
        F.col("__path.file_path").alias("file_path"),
        "first_seen",
        "last_seen",
        F.col("first_seen").alias("valid_from"),
        F.lead("first_seen").over(w).alias("valid_to"),
        ((F.col("version") == top) & (F.col("__deleted") == 0)).alias("is_current"),
    )


def with_staleness(listing: DataFrame) -> DataFrame:
    """Add ``version`` and ``stale``: a higher version of the item was observed strictly earlier.

    A running maximum over the item's earlier observation times; the window
    holds one item's observations.
    """
    ts = F.unix_micros(F.col("observed_at"))
    earlier = Window.partitionBy("drive_item_id").orderBy(ts).rangeBetween(Window.unboundedPreceding, -1)
    with_version = listing.withColumn("version", C.etag_version("etag"))
    prior_max = F.when(F.col("drive_item_id").isNotNull(), F.max("version").over(earlier))
    return with_version.withColumn("stale", F.coalesce(F.col("version") < prior_max, F.lit(False)))


def late_observations(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Rows observed after their crawl finished, rows carrying an outdated version, or both."""
    rows = with_staleness(_known_crawl(listing, crawls, ["finished_at"]))
    late = F.coalesce(F.col("observed_at") > F.col("finished_at"), F.lit(False))
    lateness = (
        F.when(late & F.col("stale"), F.lit("late_and_stale"))
        .when(late, F.lit("late"))
        .when(F.col("stale"), F.lit("stale"))
    )
    return rows.select("drive_item_id", "crawl_id", "observed_at", "version", lateness.alias("lateness")).where(
        F.col("lateness").isNotNull()
    )


def crawl_run_summary(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per crawl: rows, items, deletes, repeated rows, late rows and stale rows (0 when none).

    Repeats are counted by grouping identical rows first, so no row-level
    distinct over the whole feed is needed.
    """
    raw_cols = listing.columns
    rows = with_staleness(_known_crawl(listing, crawls, ["finished_at"]))
    late = F.coalesce(F.col("observed_at") > F.col("finished_at"), F.lit(False))
    same = rows.groupBy(*raw_cols).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(late.cast("int")).alias("__late"),
        F.max(F.col("stale").cast("int")).alias("__stale"),
    )
    per_crawl = same.groupBy("crawl_id").agg(
        F.sum("__n").alias("rows"),
        F.count_distinct("drive_item_id").alias("items"),
        F.sum(F.when(C.change_kind("change_type") == "delete", F.col("__n")).otherwise(0)).alias("deletes"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("__n") * F.col("__late")).alias("late_rows"),
        F.sum(F.col("__n") * F.col("__stale")).alias("stale_rows"),
    )
    counts = ["rows", "items", "deletes", "repeated_rows", "late_rows", "stale_rows"]
    return crawls.select("crawl_id", "status").join(per_crawl, "crawl_id", "left").select(
        "crawl_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def resumed_crawl_overlap(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """For each crawl that resumed a stopped one: the stopped crawl's items and how many came again."""
    resumes = crawls.where(F.col("resumed_from").isNotNull()).select("crawl_id", "resumed_from")
    seen = listing.select("crawl_id", "drive_item_id", "etag").where(F.col("drive_item_id").isNotNull()).distinct()
    stopped = seen.join(resumes.withColumnRenamed("crawl_id", "__resumer"), seen["crawl_id"] == F.col("resumed_from"))
    stopped = stopped.select(F.col("__resumer").alias("crawl_id"), "drive_item_id", "etag")
    again = stopped.join(seen, ["crawl_id", "drive_item_id", "etag"], "left_semi")
    stopped_items = stopped.groupBy("crawl_id").agg(F.count_distinct("drive_item_id").alias("stopped_items"))
    redelivered = again.groupBy("crawl_id").agg(F.count_distinct("drive_item_id").alias("redelivered"))
    out = resumes.join(stopped_items, "crawl_id", "left").join(redelivered, "crawl_id", "left")
    stopped_n = F.coalesce(F.col("stopped_items"), F.lit(0)).cast("long")
    again_n = F.coalesce(F.col("redelivered"), F.lit(0)).cast("long")
    return out.select("crawl_id", "resumed_from", stopped_n.alias("stopped_items"), again_n.alias("redelivered"),
                      (stopped_n - again_n).alias("missing"))


def crawl_throughput(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per crawl: items delivered by its end, items per hour, and the share of its site's items.

    A crawl without ``finished_at`` ends with its latest observation. Rates
    and shares that would divide by nothing are null.
    """
    seen = listing.select("crawl_id", "drive_item_id", F.col("observed_at").cast("timestamp").alias("observed_at"))
    last = seen.groupBy("crawl_id").agg(F.max("observed_at").alias("__last"))
    runs = crawls.join(last, "crawl_id", "left").select(
        "crawl_id", "site_id", "status", F.col("started_at").cast("timestamp").alias("__start"),
        F.coalesce(F.col("finished_at").cast("timestamp"), "__last").alias("__end"),
    )
    owned = seen.join(runs.select("crawl_id", "site_id", "__end"), "crawl_id")
    items = owned.where(F.col("observed_at") <= F.col("__end")).groupBy("crawl_id").agg(F.count_distinct("drive_item_id").alias("items"))
    sites = owned.groupBy("site_id").agg(F.count_distinct("drive_item_id").alias("__site"))
    hours = (F.unix_micros("__end") - F.unix_micros("__start")) / F.lit(3.6e9)
    found = runs.join(items, "crawl_id", "left").join(sites, "site_id", "left").withColumn("items", F.coalesce("items", F.lit(0).cast("long")))
    return found.select(
        "crawl_id", "status", "items", F.when(hours > 0, F.col("items") / hours).alias("items_per_hour"),
        F.try_divide("items", "__site").alias("site_share"),
    )


def latest_snapshot_export(crawls: DataFrame) -> DataFrame:
    """The crawl with the newest export time (ties: smaller crawl id); no row if none was exported."""
    exported = crawls.where(F.col("exported_at").isNotNull())
    return exported.orderBy(F.col("exported_at").desc(), F.col("crawl_id").asc()).limit(1).select(
        "crawl_id", "started_at", "exported_at", "status"
    )
