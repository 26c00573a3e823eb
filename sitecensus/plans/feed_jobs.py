"""Crawl change-feed jobs: validation, present state, history, audits and inventory builds.

Jobs that publish a table write it under the session's shared checkpoint
folder (see :func:`sitecensus.session.shared_dir`) and return what was
written, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.operators import enrich as E
from sitecensus.operators import listing as L
from sitecensus.operators import growth, moves, quality, summaries
from sitecensus.operators.coverage import coverage_change
from sitecensus.session import named_dir, shared_dir
from sitecensus.sources.snapshot import publish, publish_together, read_published
from sitecensus.sources.tables import load_files, read_table, table_path


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "listing_changes"), read_table(spark, tables_dir, "crawl_runs")


def current_listing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.current_listing_state(*_feed(spark, tables_dir))


def validate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine failing feed rows into their own table; return the quarantined rows."""
    listing, crawls = _feed(spark, tables_dir)
    checked = L.check_listing_rows(listing, crawls).persist(StorageLevel.MEMORY_AND_DISK)
    base = shared_dir(spark, "listing_validation")
    quarantine_dir = f"{base}/quarantine"
    passing_dir = f"{base}/passing"
    publish(
        checked.where(F.col("reason").isNotNull()).select(
            "drive_item_id", "crawl_id", "observed_at", "change_type", "file_path", "etag", "reason"
        ),
        quarantine_dir,
    )
    publish(checked.where(F.col("reason").isNull()).drop("reason"), passing_dir)
    checked.unpersist()
    return read_published(spark, quarantine_dir)


def item_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.item_version_history(*_feed(spark, tables_dir))


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.crawl_run_summary(*_feed(spark, tables_dir))


def late_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_observations(*_feed(spark, tables_dir))


def site_size_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes on the site at the end of each crawl."""
    return growth.site_size_over_time(*_feed(spark, tables_dir))


def resumed_crawl_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.resumed_crawl_overlap(*_feed(spark, tables_dir))


def latest_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_snapshot_export(read_table(spark, tables_dir, "crawl_runs"))


def derive_file_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, "listing_changes")
    return E.derive_file_attributes(listing).select(
        "drive_item_id", "crawl_id", "file_path", "file_name", "extension", "format", "is_excel_pdf", "size_mb",
        "top_folder",
    )


def classify_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "inventory_files")
    rules = read_table(spark, tables_dir, "kind_rules")
    return E.classify_content(files, rules).select(
        "file_path", "file_name", "content_kind", "kind_source", "rule_id", "is_core_kind"
    )


def classification_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "inventory_files")
    return E.classification_agreement(files, read_table(spark, tables_dir, "kind_rules"))


def inventory_from_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified inventory rows of the items present on the site."""
    items = current_listing_state(spark, tables_dir)
    return E.inventory_from_items(items, read_table(spark, tables_dir, "kind_rules"))


def build_inventory_from_listing(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace the inventory built from the feed; the previous one stays in place until the write completes.

    ``table_dir`` holds the published table, by default one table in the
    session's work folder that every run replaces.
    """
    table_dir = table_dir or named_dir(spark, "inventory_from_listing")
    return spark.read.parquet(publish(inventory_from_listing(spark, tables_dir), table_dir))


REFRESH_COLUMNS = ["drive_item_id", "file_path", "file_name", "company_id", "content_kind", "format", "size",
                   "lastModifiedDateTime"]


def refreshed_inventory(spark: SparkSession, tables_dir: str, columns: list[str] = REFRESH_COLUMNS) -> DataFrame:
    """The exported inventory with the feed's touched paths replaced by its present items.

    ``columns`` starts with ``drive_item_id``, which exported files don't have.
    """
    listing, crawls = _feed(spark, tables_dir)
    files = load_files(spark, table_path(tables_dir, "inventory_files"))
    touched = L.usable_rows(listing, crawls).select("file_path").where(F.col("file_path").isNotNull()).distinct()
    raw_cols = [c for c in files.columns if c != "last_modified"]
    kept = files.select(*raw_cols).distinct().join(touched, "file_path", "left_anti")
    if "extension" in columns:
        kept = kept.withColumn("extension", C.extension())
    kept = kept.select(F.lit(None).cast("string").alias("drive_item_id"), *columns[1:])
    fresh = inventory_from_listing(spark, tables_dir).select(*columns)
    return kept.unionByName(fresh)


def refresh_inventory_from_listing(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace the refreshed inventory table and return what was written (see :func:`build_inventory_from_listing`)."""
    table_dir = table_dir or named_dir(spark, "refreshed_inventory")
    return spark.read.parquet(publish(refreshed_inventory(spark, tables_dir), table_dir))


def relinked_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.relink_units(read_table(spark, tables_dir, "statement_units"), *_feed(spark, tables_dir))


def relink_moved_units(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the statement units under their files' present paths; return what became of each unit's path."""
    relinked = relinked_units(spark, tables_dir)
    publish(moves.present_units(relinked), table_dir or named_dir(spark, "relinked_units"))
    return relinked.select("file_path", "unit_index", "link", "present_path")


def publish_refreshed_snapshot(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace inventory, statement units and summary of the published snapshot in one step; return the summary.

    The version's folder has ``inventory_files``, ``statement_units`` and
    ``summary.json``; :func:`sitecensus.sources.snapshot.published_path` finds it.
    """
    tables = {
        "inventory_files": refreshed_inventory(spark, tables_dir, E.INVENTORY_FROM_LISTING_COLUMNS),
        "statement_units": moves.present_units(relinked_units(spark, tables_dir)),
    }
    path = publish_together(
        tables,
        table_dir or named_dir(spark, "refreshed_snapshot"),
        lambda done: summaries.snapshot_summary(done["inventory_files"], done["statement_units"]),
    )
    return spark.read.schema("section string, label string, rows long, size_mb double").json(f"{path}/summary.json")


def coverage_change_since_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core document kinds that companies gained or lost since the inventory was exported."""
    columns = ["drive_item_id", "company_id", "fund", "site_copy", "content_kind", "is_excel_pdf"]
    now = refreshed_inventory(spark, tables_dir, columns)
    return coverage_change(read_table(spark, tables_dir, "inventory_files"), now)


def folder_owner_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders of the up-to-date inventory whose files name more than one company."""
    return quality.folder_owner_conflicts(refreshed_inventory(spark, tables_dir, ["drive_item_id", "file_path", "company_id"]))


def crawl_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each crawl delivered items, and how much of its site it covered."""
    return L.crawl_throughput(*_feed(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths added, changed in size or removed between the exported inventory and the present feed state."""
    listing, crawls = _feed(spark, tables_dir)
    files = read_table(spark, tables_dir, "inventory_files").where(F.col("file_path").isNotNull())
    usable = L.usable_rows(listing, crawls)
    winners = L.latest_versions(usable)
    present = L.present_items(winners)
    new = present.groupBy("file_path").agg(F.min("size").alias("new_size"))
    gone_items = winners.join(present.select("drive_item_id"), "drive_item_id", "left_anti").select("drive_item_id")
    gone = usable.join(gone_items, "drive_item_id", "left_semi").select("file_path", F.lit(True).alias("gone")).distinct()
    old = files.select("file_path", F.col("size").alias("old_size"), F.lit(True).alias("old")).distinct()
    paths = old.join(new.withColumn("new", F.lit(True)), "file_path", "full").groupBy("file_path").agg(
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        F.min("new_size").alias("new_size"),
        F.bool_or(F.col("old_size").eqNullSafe(F.col("new_size"))).alias("same_size"),
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new") & ~F.col("same_size"), "changed")
        .when(F.col("new").isNull() & F.col("gone"), "removed")
    )
    compared = paths.join(gone, "file_path", "left").select("file_path", change.alias("change"), "new_size")
    return compared.where(F.col("change").isNotNull())
