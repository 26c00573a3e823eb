"""Data-quality and housekeeping jobs over the inventory and its statement units."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.operators import quality as Q
from sitecensus.plans.inventory_reports import view_files
from sitecensus.session import named_dir, shared_dir
from sitecensus.sources.snapshot import publish, publish_together, read_published, write_snapshot
from sitecensus.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory_files")


def _units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_units")


def deduplicated_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.deduplicate_inventory(_files(spark, tables_dir))


def deduplicate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the deduplicated inventory and return it."""
    table_dir = shared_dir(spark, "deduplicated_inventory")
    publish(deduplicated_inventory(spark, tables_dir), table_dir)
    return read_published(spark, table_dir)


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.company_name_variants(_files(spark, tables_dir), _units(spark, tables_dir))


def unify_company_names(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish inventory and statement units with one spelling per company; return the inventory."""
    files, units = _files(spark, tables_dir), _units(spark, tables_dir)
    names = Q.unified_names(files, units)
    tables = {"inventory_files": Q.with_unified_names(files, names), "statement_units": Q.with_unified_names(units, names)}
    path = publish_together(tables, table_dir or named_dir(spark, "unified_names"))
    return spark.read.parquet(f"{path}/inventory_files")


def unit_company_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unit_company_mismatch(_units(spark, tables_dir), _files(spark, tables_dir))


def statement_files_without_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.statement_files_without_units(view_files(spark, tables_dir), _units(spark, tables_dir))


def unit_extraction_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unit_extraction_backlog(_files(spark, tables_dir), _units(spark, tables_dir))


def validate_statement_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable units into their own table; return the quarantined units."""
    checked = Q.validate_statement_units(_units(spark, tables_dir), _files(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    base = shared_dir(spark, "unit_validation")
    publish(
        checked.where(F.col("reason").isNotNull()).select(
            "file_path", "company_id", "statement_family", "unit_index", "reason"
        ),
        f"{base}/quarantine",
    )
    publish(checked.where(F.col("reason").isNull()).drop("reason"), f"{base}/passing")
    checked.unpersist()
    return read_published(spark, f"{base}/quarantine")


def folder_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.folder_size_rollup(_files(spark, tables_dir))


def stale_companies(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return Q.stale_companies(_files(spark, tables_dir), as_of)


def monthly_file_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.monthly_file_activity(_files(spark, tables_dir))


def size_outliers_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.size_outliers_by_kind(_files(spark, tables_dir))


def infer_unassigned_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.infer_unassigned_company(_files(spark, tables_dir))


def write_inventory_snapshot(spark: SparkSession, tables_dir: str, exported_at: str | None = None) -> DataFrame:
    """Publish both tables and the metadata record as a snapshot; return the record.

    Without ``exported_at`` the snapshot is stamped with the latest unit
    extraction time, the as-of time of its data, so a rerun gives the same record.
    """
    files, units = _files(spark, tables_dir), _units(spark, tables_dir)
    if exported_at is None:
        stamp = F.date_format(F.max("extracted_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        latest = units.agg(stamp.alias("t")).first()
        exported_at = latest["t"] if latest and latest["t"] is not None else "1970-01-01 00:00:00"
    return write_snapshot(files, units, shared_dir(spark, "snapshots"), exported_at)
