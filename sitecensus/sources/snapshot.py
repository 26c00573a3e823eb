"""Sinks: published tables and inventory snapshots.

A published table is written once per run into its own folder and only then
recorded in the table's publish log, an append-only Parquet table with one
row per completed write. Readers resolve the newest log entry, so a reader
never sees a half-written table, a failed run leaves the previous version in
place, and a rerun on the same input publishes the same rows again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecensus.operators import summaries as S

# Timestamps in the metadata JSON keep microseconds and an explicit offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("unit_count", T.LongType()),
        T.StructField("all_files", T.LongType()),
        T.StructField("all_size_mb", T.DoubleType()),
        T.StructField("excel", T.LongType()),
        T.StructField("pdf", T.LongType()),
        T.StructField("excel_pdf", T.LongType()),
        T.StructField("excel_pdf_size_mb", T.DoubleType()),
    ]
)


def _new_version(table_dir: str) -> tuple[str, str, dt.datetime]:
    """(run id, folder, time) of a version that is about to be written."""
    now = dt.datetime.now(dt.timezone.utc)
    run_id = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    return run_id, os.path.join(table_dir, "data", run_id), now.replace(tzinfo=None)


def _record(spark: SparkSession, table_dir: str, version: tuple[str, str, dt.datetime]) -> str:
    """Make a complete version the one that readers see; return its folder."""
    spark.createDataFrame([version], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "_log"))
    return version[1]


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return the version's folder."""
    version = _new_version(table_dir)
    df.write.mode("errorifexists").parquet(version[1])
    return _record(df.sparkSession, table_dir, version)


def publish_together(
    tables: dict[str, DataFrame], table_dir: str, summarise: Callable[[dict[str, DataFrame]], DataFrame] | None = None
) -> str:
    """Publish several tables as one version; return its folder, with a subfolder for each.

    ``summarise`` gets the written tables and returns a small one, which is
    stored as JSON under ``summary.json``. Readers see the version when all of
    it is complete; after a failure they keep the one before.
    """
    spark = next(iter(tables.values())).sparkSession
    version = _new_version(table_dir)
    done = {}
    for name, df in tables.items():
        path = os.path.join(version[1], name)
        df.write.mode("errorifexists").parquet(path)
        done[name] = spark.read.schema(df.schema).parquet(path)
    if summarise:
        summarise(done).coalesce(1).write.mode("errorifexists").json(os.path.join(version[1], "summary.json"))
    return _record(spark, table_dir, version)


def published_path(spark: SparkSession, table_dir: str) -> str:
    """The folder of the newest complete version."""
    log = spark.read.parquet(os.path.join(table_dir, "_log"))
    latest = log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
    if not latest:
        raise FileNotFoundError(f"nothing published at {table_dir}")
    return latest[0]["path"]


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest completed version of a published table."""
    return spark.read.parquet(published_path(spark, table_dir))


def try_read_published(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Like :func:`read_published`, but None while nothing has been published."""
    try:
        return read_published(spark, table_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def snapshot_record(files: DataFrame, units: DataFrame, exported_at: dt.datetime | str) -> DataFrame:
    """The metadata record of a snapshot: export time, row counts and size totals."""
    totals = S.inventory_totals(files)
    unit_count = units.agg(F.count(F.lit(1))).scalar()
    return totals.select(
        F.lit(str(exported_at)).cast("timestamp").alias("exported_at"),
        F.col("all_files").alias("file_count"),
        unit_count.alias("unit_count"),
        "all_files",
        "all_size_mb",
        "excel",
        "pdf",
        "excel_pdf",
        "excel_pdf_size_mb",
    )


def write_snapshot(
    files: DataFrame, units: DataFrame, path: str, exported_at: dt.datetime | str, top_extensions: int = 25
) -> DataFrame:
    """Publish an inventory snapshot to ``path`` and return its metadata record.

    Writes ``inventory_files.parquet`` and ``statement_units.parquet``
    unchanged, the summaries a reader shows first (kind counts, commonest
    extensions, download scopes, statement and candidate files per top folder)
    as small tables under ``summaries/``, and the record as JSON in
    ``meta.json``. The record is computed from the written tables, and their
    counts are checked against the inputs.
    """
    spark = files.sparkSession
    files_path = os.path.join(path, "inventory_files.parquet")
    units_path = os.path.join(path, "statement_units.parquet")
    files.write.mode("errorifexists").parquet(files_path)
    units.write.mode("errorifexists").parquet(units_path)
    written_files = spark.read.parquet(files_path)
    written_units = spark.read.parquet(units_path)
    summaries = {
        "kind_counts": S.inventory_kind_counts(written_files),
        "top_extensions": S.top_extensions(written_files, top_extensions),
        "download_scopes": S.download_scopes(written_files),
        "statements_by_folder": S.statements_by_folder(written_files),
        "candidates_by_folder": S.candidates_by_folder(written_files),
    }
    for name, df in summaries.items():
        df.write.mode("errorifexists").parquet(os.path.join(path, "summaries", name))
    record = snapshot_record(written_files, written_units, exported_at)
    record.coalesce(1).write.mode("errorifexists").option("timestampFormat", JSON_TIME_FORMAT).json(
        os.path.join(path, "meta.json")
    )
    meta = read_metadata(spark, path)
    got = meta.select("file_count", "unit_count").first()
    want = (files.count(), units.count())
    if got is None or (got["file_count"], got["unit_count"]) != want:
        raise RuntimeError(f"snapshot at {path} holds {got} rows, expected {want}")
    return meta


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot's metadata record; an empty table when the snapshot has none."""
    meta_path = os.path.join(path, "meta.json")
    try:
        return spark.read.schema(META_SCHEMA).option("timestampFormat", JSON_TIME_FORMAT).json(meta_path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], META_SCHEMA)


# Metadata written by the discovery exporter next to its snapshot: one
# multi-line JSON object with totals, kind counts, the commonest extensions as
# [extension, count] pairs, download scopes and per-folder counts.
EXPORT_META_SCHEMA = T.StructType(
    [
        T.StructField("generated_at", T.StringType()),
        T.StructField("exported_at", T.StringType()),
        T.StructField("source_inventory", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("unit_count", T.LongType()),
        T.StructField("precomputed", T.BooleanType()),
        T.StructField(
            "totals",
            T.StructType(
                [
                    T.StructField("all_files", T.LongType()),
                    T.StructField("all_size_mb", T.DoubleType()),
                    T.StructField("excel_pdf", T.LongType()),
                    T.StructField("excel", T.LongType()),
                    T.StructField("pdf", T.LongType()),
                    T.StructField("excel_pdf_size_mb", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("content_kind_counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("extension_top", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField(
            "download_scopes",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField("files", T.LongType()),
                        T.StructField("size_mb", T.DoubleType()),
                        T.StructField("eta_minutes_at_3MBps", T.DoubleType()),
                        T.StructField("note", T.StringType()),
                    ]
                ),
            ),
        ),
        T.StructField("statement_files_by_top_folder", T.MapType(T.StringType(), T.LongType())),
        T.StructField("candidate_files_by_top_folder", T.MapType(T.StringType(), T.LongType())),
        T.StructField(
            "site",
            T.StructType(
                [
                    T.StructField("displayName", T.StringType()),
                    T.StructField("webUrl", T.StringType()),
                    T.StructField("id", T.StringType()),
                ]
            ),
        ),
    ]
)


def read_export_metadata(spark: SparkSession, path: str) -> DataFrame:
    """The exporter's metadata object as one typed row; no rows when the file is missing.

    Times become UTC timestamps (unparseable text gives null) and the
    ``[extension, count]`` pairs become structs.
    """
    try:
        raw = spark.read.schema(EXPORT_META_SCHEMA).option("multiLine", True).json(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        raw = spark.createDataFrame([], EXPORT_META_SCHEMA)
    pairs = F.transform(
        "extension_top",
        lambda p: F.struct(p[0].alias("extension"), p[1].try_cast("long").alias("files")),
    )
    return raw.withColumn("generated_at", F.col("generated_at").try_cast("timestamp")).withColumn(
        "exported_at", F.col("exported_at").try_cast("timestamp")
    ).withColumn("extension_top", pairs)
