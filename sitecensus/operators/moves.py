"""Statement units of files that were renamed, moved or deleted since their extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecensus.operators import listing as L


def path_history(listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """(file_path, occupied, now) for every path the feed has named.

    ``occupied`` tells whether a present item has the path. ``now`` is the
    present path of the item seen there last, null if that item is gone.
    Deletes count as sightings; ties go to the smallest item id.
    """
    usable = L.usable_rows(listing, crawls)
    present = L.present_items(L.latest_versions(usable)).select("drive_item_id", F.col("file_path").alias("now"))
    last = F.min(F.struct((-F.unix_micros(F.col("observed_at").cast("timestamp"))).alias("age"), "drive_item_id")).alias("last")
    seen = usable.where(F.col("file_path").isNotNull()).groupBy("file_path").agg(last)
    seen = seen.select("file_path", F.col("last.drive_item_id").alias("drive_item_id")).join(present, "drive_item_id", "left")
    taken = present.select(F.col("now").alias("file_path"), F.lit(True).alias("occupied")).distinct()
    return seen.join(taken, "file_path", "left").select("file_path", F.coalesce("occupied", F.lit(False)).alias("occupied"), "now")


def relink_units(units: DataFrame, listing: DataFrame, crawls: DataFrame) -> DataFrame:
    """All units with ``link`` ('kept', 'moved' or 'deleted') and ``present_path``.

    A path that a present item has, or that the feed never named, is kept.
    Otherwise the unit follows the item that was seen at its path last.
    """
    known = path_history(listing, crawls).withColumn("seen", F.lit(True))
    kept = F.col("seen").isNull() | F.col("occupied")
    link = F.when(kept, "kept").when(F.col("now").isNull(), "deleted").otherwise("moved")
    return units.join(known, "file_path", "left").select(
        *units.columns, link.alias("link"), F.when(kept, F.col("file_path")).otherwise(F.col("now")).alias("present_path")
    )


def present_units(relinked: DataFrame) -> DataFrame:
    """Units with their present path as ``file_path``, without those of deleted files."""
    columns = [c for c in relinked.columns if c not in ("link", "present_path")]
    return relinked.where("link <> 'deleted'").withColumn("file_path", F.col("present_path")).select(*columns)
